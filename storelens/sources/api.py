"""Saved ERP API pages turned into flat tables.

Each API page holds whole documents (orders with their line items, kits with
their components).  The flattening keeps the parent's columns on each line
with ``inline``; no join back to the parent is needed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.functions import PO_KEY_CHARS, clean_key
from storelens.operators.relational import latest_per_key
from storelens.policy import DEFAULT_POLICY, Policy
from storelens.session import ship_package
from storelens.sources.files import UNREADABLE, unreadable_values

ORDER_COLUMNS = (
    "id", "reference", "status", "stage", "firstName", "lastName", "company",
    "internalComments", "createdDate", "estimatedDeliveryDate", "dispatchedDate",
    "branchId", "distributionBranchId", "lineItems", "page_no", "fetched_at",
)


def latest_saved_orders(api_sales_orders: DataFrame) -> DataFrame:
    """One row per order id: the latest fetch, then the highest page.

    An order can be saved on several pages while the listing moves; copies
    with the same fetch time and page are identical.  The choice is an
    aggregate combined map-side, so an order saved many times never gathers
    its copies in one task.
    """
    cols = [c for c in ORDER_COLUMNS if c in api_sales_orders.columns]
    return latest_per_key(api_sales_orders.select(*cols), "id", ["fetched_at", "page_no"])


def bo_qty(qty: str = "qty", shipped: str = "qtyShipped", holding: str = "holdingQty"):
    """Quantity still owed: ordered less shipped less held, nulls as 0."""
    z = F.lit(0.0)
    return F.coalesce(F.col(qty), z) - F.coalesce(F.col(shipped), z) - F.coalesce(F.col(holding), z)


def flatten_sales_order_lines(api_sales_orders: DataFrame) -> DataFrame:
    """One row per line item of every saved sales order, no filter applied."""
    orders = latest_saved_orders(api_sales_orders)
    lines = orders.select(
        F.col("id").alias("order_id"), "reference", "status", "stage", "company",
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        F.col("internalComments").alias("internal_comments"),
        F.col("createdDate").alias("created_date"),
        F.col("estimatedDeliveryDate").alias("so_eta"),
        F.col("dispatchedDate").alias("dispatched_date"),
        "branchId", "distributionBranchId",
        F.inline("lineItems"),
    )
    return lines.select(
        F.col("id").alias("line_id"), "order_id", "reference", "status", "stage", "company",
        "first_name", "last_name", "internal_comments", "created_date", "so_eta",
        "dispatched_date", "branchId", "distributionBranchId", "code", "name",
        F.col("option2").alias("po_text"), "qty",
        F.col("qtyShipped").alias("qty_shipped"), F.col("holdingQty").alias("holding_qty"),
        bo_qty().alias("bo_qty"), F.col("lineComments").alias("line_comments"),
    )


FLATTEN_SALES_ORDER_LINES_COLUMNS = (
    "line_id", "order_id", "reference", "status", "stage", "company", "created_date",
    "so_eta", "dispatched_date", "code", "name", "po_text", "qty", "qty_shipped",
    "holding_qty", "bo_qty", "line_comments",
)


def open_order_lines(api_sales_orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Lines of approved, undispatched orders that still owe stock."""
    lines = flatten_sales_order_lines(api_sales_orders)
    return lines.where(
        (F.col("status") == policy.approved_status)
        & F.col("dispatched_date").isNull()
        & (F.col("bo_qty") > 0)
    )


OPEN_ORDER_LINES_COLUMNS = (
    "line_id", "order_id", "reference", "first_name", "last_name", "company", "stage",
    "created_date", "so_eta", "code", "name", "qty", "qty_shipped", "holding_qty", "bo_qty",
    "po_text", "internal_comments", "line_comments",
)


def flatten_purchase_order_lines(api_purchase_orders: DataFrame) -> DataFrame:
    """One row per line of every saved purchase order, with its position."""
    return api_purchase_orders.select(
        F.col("id").alias("po_id"), "reference", "status", "stage",
        F.col("estimatedArrivalDate").alias("po_eta"),
        F.col("fullyReceivedDate").alias("fully_received_date"),
        F.posexplode("lineItems").alias("pos", "line"),
    ).select(
        "po_id", (F.col("pos") + 1).cast("int").alias("line_no"), "reference", "status",
        "stage", "po_eta", "fully_received_date", "line.code", "line.name", "line.qty",
    )


def _open_orders(api_purchase_orders: DataFrame, policy: Policy) -> DataFrame:
    return api_purchase_orders.where(
        (F.col("status") == policy.approved_status) & F.col("fullyReceivedDate").isNull()
    )


def open_purchase_orders(api_purchase_orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Approved, unreceived purchase orders with a cleaned reference key."""
    return _open_orders(api_purchase_orders, policy).select(
        F.col("id").alias("po_id"), "reference",
        clean_key("reference", PO_KEY_CHARS).alias("po_key"), "stage",
        F.col("estimatedArrivalDate").alias("po_eta"),
    )


def incoming_stock(api_purchase_orders: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Quantity still on order per product code across open purchase orders."""
    lines = flatten_purchase_order_lines(_open_orders(api_purchase_orders, policy))
    return (
        lines.where(F.col("code").isNotNull() & (F.col("qty") > 0))
        .groupBy("code")
        .agg(F.sum("qty").alias("incoming"))
    )


def product_option_stock(api_products: DataFrame) -> DataFrame:
    """Stock per option code of each public product."""
    return api_products.where(F.col("status") == "Public").select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.explode_outer("productOptions").alias("opt"),
    ).select(
        "product_id", "product_name", F.col("opt.id").alias("option_id"), "opt.code",
        F.col("opt.stockOnHand").alias("stock_on_hand"),
        F.col("opt.stockAvailable").alias("stock_available"),
    )


def kit_component_lines(api_boms: DataFrame) -> DataFrame:
    """One row per component of each saved kit document."""
    return api_boms.select(
        F.col("product.id").alias("kit_id"), F.col("product.code").alias("kit_code"),
        F.col("product.name").alias("kit_name"),
        F.explode("product.components").alias("c"),
    ).select(
        "kit_id", "kit_code", "kit_name", F.col("c.id").alias("component_id"),
        F.col("c.code").alias("component_code"), F.col("c.name").alias("component_name"),
        "c.qty",
    )


def _whole_records(text: str) -> tuple[str, str]:
    """The complete records of a damaged JSON array, as an array, and the text after them."""
    decoder = json.JSONDecoder()
    start = end = text.find("[") + 1
    while True:
        at = end
        while at < len(text) and text[at] in ", \t\r\n":
            at += 1
        try:
            end = decoder.raw_decode(text, at)[1]
        except ValueError:
            return f"[{text[start:end]}]", text[at:]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files, texts, whole = (column.to_pylist() for column in batch.columns)
        parts = [(text, None) if good else _whole_records(text) for text, good in zip(texts, whole)]
        records, cut_off = zip(*parts) if parts else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(files, pa.string()), pa.array(records, pa.string()), pa.array(cut_off, pa.string())],
            ["file", "records", "cut_off"])


def _saved_pages(spark: SparkSession, path: str) -> DataFrame:
    """One row per saved page: ``file``, its whole ``records`` as a JSON array, and what a damaged page ends with."""
    ship_package(spark)
    texts = spark.read.text(path, wholetext=True)
    return texts.select(
        F.col("_metadata.file_path").alias("file"), "value", F.try_parse_json("value").isNotNull().alias("whole"),
    ).mapInArrow(_repaired, "file string, records string, cut_off string")


def read_api_pages(spark: SparkSession, path: str, schema: T.StructType, where: Column | None = None,
                   keep_unreadable: bool = False) -> DataFrame:
    """Saved API responses (each file a JSON array of records) as one table.

    ``schema`` is declared, so nested line items keep their types and no
    inference pass reads the files twice.  ``where`` is the filter the API
    request would have applied; write it null-safe when saved records may
    lack the filtered field, since such records passed the API's filter.

    A page that was cut off gives the records before the cut; :func:`cut_off_records`
    tells what is missing.  A value of another type than declared becomes null, and
    ``keep_unreadable`` adds a column ``unreadable`` with these fields and their text
    (fields within lists are not compared).
    """
    pages, typed = _saved_pages(spark, path), F.from_json("records", T.ArrayType(schema))
    if keep_unreadable:
        texts = F.from_json("records", T.ArrayType(T.MapType(T.StringType(), T.StringType())))
        df = pages.select(F.explode(F.arrays_zip(typed.alias("typed"), texts.alias("texts"))).alias("record")).select(
            "record.typed.*",
            unreadable_values(schema, lambda n: F.col("record.texts")[n], lambda n: F.col(f"record.typed.{n}")).alias(UNREADABLE))
    else:
        df = pages.select(F.inline(typed))
    return df.where(where) if where is not None else df


def cut_off_records(spark: SparkSession, path: str, key: str = "id") -> DataFrame:
    """One row per page that was cut off within a record: ``record`` (its ``key``, if that was saved),
    ``page_no`` (of the records before it, else from the file's name) and ``text``, what is left of it."""
    page = F.coalesce(F.get_json_object("records", "$[0].page_no"), F.regexp_extract("file", r"page\D*(\d+)", 1))
    found = F.regexp_extract("cut_off", rf'"{key}"\s*:\s*"?([^",}}]+)', 1)
    return _saved_pages(spark, path).where(F.length("cut_off") > 0).select(
        F.nullif(found, F.lit("")).alias("record"), page.try_cast("int").alias("page_no"), F.col("cut_off").alias("text"))
