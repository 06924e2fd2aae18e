"""Declared schemas of the retailer's inputs.

Columns are always bound by name.  The schemas are used to read exports in
text formats, to type streaming sources and to check ingested files.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PRODUCT_EXPORT = _schema(
    ("code", S), ("product_name", S), ("style_code", S), ("brand", S), ("supplier", S),
    ("stock_control", S), ("supplier_code", S), ("supplier_stock1", S), ("stock_status_out", S),
    ("retail_nzd_incl", D), ("wholesale_nzd_excl", D), ("cost_nzd_excl", D),
    ("average_landed_cost", D), ("special_price", D), ("rebate_calc", D), ("scan_value", D),
    ("special_start_date", TS), ("special_days", I), ("scan_end_date1", TS),
    ("stock_avail", D), ("soh", D), ("incoming_stock", D), ("name_promo", S),
    ("stock_status_custom", S), ("custom_badge", S), ("option1", S), ("description", S),
    ("description_promo", S), ("price_spy_name", S), ("rm_url", S),
)

SALES_LINES = _schema(
    ("order_ref", S), ("created_date", TS), ("branch", S), ("freight_description", S),
    ("item_code", S), ("item_name", S), ("item_qty", D), ("item_qty_moved", D),
    ("item_price", D), ("item_total_discount", D),
)

PURCHASE_LINES = _schema(
    ("order_ref", S), ("item_code", S), ("item_name", S), ("created_date", TS),
    ("fully_received", TS), ("item_qty", D), ("item_qty_moved", D),
)

ORDER_LIST = _schema(
    ("ref", S), ("cin7_status", S), ("created", TS), ("stage", S), ("total_incl", D),
    ("inv_no", S), ("invoice", S), ("paid", S), ("company", S), ("customer", S),
    ("dispatched", S), ("items", S), ("sales_creator", S), ("internal_comments", S),
)

SALES_ORDER_LINE = _schema(
    ("id", L), ("transactionId", L), ("code", S), ("name", S), ("option1", S),
    ("option2", S), ("option3", S), ("qty", D), ("qtyShipped", D), ("holdingQty", D),
    ("lineComments", S),
)

API_SALES_ORDERS = _schema(
    ("id", L), ("reference", S), ("status", S), ("stage", S), ("firstName", S),
    ("lastName", S), ("company", S), ("internalComments", S), ("createdDate", TS),
    ("estimatedDeliveryDate", TS), ("dispatchedDate", TS), ("branchId", L),
    ("distributionBranchId", L), ("lineItems", T.ArrayType(SALES_ORDER_LINE)),
    ("page_no", I), ("fetched_at", TS),
)

API_PURCHASE_ORDERS = _schema(
    ("id", L), ("reference", S), ("status", S), ("stage", S), ("estimatedArrivalDate", TS),
    ("fullyReceivedDate", TS),
    ("lineItems", T.ArrayType(_schema(("code", S), ("name", S), ("qty", D)))),
    ("page_no", I), ("fetched_at", TS),
)

SUPPLIER_FEED_ROWS = _schema(
    ("feed", I), ("stock_code", S), ("description", S), ("brand", S), ("quantity", S),
    ("line_no", L),
)

REF_LOOKUPS = _schema(("lookup", S), ("key", S), ("value", S))

API_PRODUCTS = _schema(
    ("id", L), ("name", S), ("status", S),
    ("productOptions", T.ArrayType(_schema(
        ("id", L), ("productId", L), ("code", S), ("stockOnHand", D), ("stockAvailable", D),
    ))),
    ("page_no", I),
)

API_STOCK = _schema(("code", S), ("productname", S), ("branchId", L), ("branchName", S), ("available", D))

API_BOMS = _schema(
    ("product", _schema(
        ("id", L), ("code", S), ("name", S),
        ("components", T.ArrayType(_schema(("id", L), ("productId", L), ("code", S), ("name", S), ("qty", D)))),
    )),
    ("page_no", I),
)

WEB_PAGES = _schema(
    ("page_id", L), ("kind", S), ("site", S), ("page_no", I), ("url", S), ("fetched_at", TS), ("html", S),
)

SECOND_RIVAL_WATCH = _schema(("code", S), ("url", S))

# Declared schema of each dataset, by dataset name.
EXPORTS = {
    "product_export": PRODUCT_EXPORT,
    "sales_lines": SALES_LINES,
    "purchase_lines": PURCHASE_LINES,
    "order_list": ORDER_LIST,
    "api_sales_orders": API_SALES_ORDERS,
    "api_purchase_orders": API_PURCHASE_ORDERS,
    "supplier_feed_rows": SUPPLIER_FEED_ROWS,
    "ref_lookups": REF_LOOKUPS,
    "api_products": API_PRODUCTS,
    "api_stock": API_STOCK,
    "api_boms": API_BOMS,
    "web_pages": WEB_PAGES,
    "second_rival_pages": WEB_PAGES,
    "second_rival_watch": SECOND_RIVAL_WATCH,
}
