"""Supplier stock feeds and the web stock messages they drive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import BRAND_NAME_CHARS, SKU_KEY_CHARS, clean_key, parse_number, parse_plus_quantity
from storelens.operators.relational import changed_rows
from storelens.policy import DEFAULT_POLICY, Policy
from storelens.sources.lookups import brand_template, feed_brands, feed_suppliers, sheet

FEED_COLUMNS = (
    "line_no", "feed", "supplier", "stock_code", "description", "brand", "quantity", "in_stock", "message",
)


def supplier_feed_normalised(supplier_feed_rows: DataFrame, ref_lookups: DataFrame,
                             policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Six supplier layouts mapped to one: quantity, in-stock flag and message.

    Feeds state stock as a signed number, as text such as ``10+``, or as the
    word ``AVAILABLE``.  A feed with a brand list keeps only those brands.
    """
    feed = F.col("feed")
    text = F.col("quantity")
    quantity = (
        F.when(feed.isin(*policy.numeric_quantity_feeds), parse_number(text))
        .when(feed.isin(*policy.plus_quantity_feeds), parse_plus_quantity(text))
    )
    rows = (
        supplier_feed_rows.join(feed_brands(ref_lookups), "feed", "left")
        .where(F.col("kept_brands").isNull() | F.coalesce(F.array_contains("kept_brands", F.col("brand")), F.lit(False)))
        .join(feed_suppliers(ref_lookups), "feed", "left")
        .withColumn("quantity_text", text)
        .withColumn("quantity", quantity)
    )
    in_stock = F.coalesce(
        F.when(feed.isin(*policy.word_quantity_feeds), F.col("quantity_text") == policy.available_word)
        .otherwise(F.col("quantity") > 0),
        F.lit(False),
    )
    return rows.withColumn("in_stock", in_stock).withColumn(
        "message", F.when(F.col("in_stock"), F.lit(policy.in_stock_message)).otherwise(F.lit(policy.enquire_message))
    ).select(*FEED_COLUMNS)


def supplier_stock(product_export: DataFrame, supplier_feed_rows: DataFrame, ref_lookups: DataFrame,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Products of the feed suppliers, each matched to its own supplier's feed.

    The match is on ``(supplier, cleaned code)``, so one supplier's codes can
    never pick up another supplier's stock.  Unmatched products get an empty
    new message.
    """
    suppliers = sheet(ref_lookups, "supplier_feed").select(F.col("value").alias("supplier")).distinct()
    products = product_export.join(suppliers, "supplier", "left_semi").select(
        "code", "supplier", "supplier_code", F.col("stock_status_out").alias("old_message"),
        clean_key("supplier_code", SKU_KEY_CHARS).alias("key"),
    )
    feed = supplier_feed_normalised(supplier_feed_rows, ref_lookups, policy).select(
        F.col("supplier").alias("feed_supplier"), clean_key("stock_code", SKU_KEY_CHARS).alias("feed_key"),
        "line_no", "quantity", "in_stock", "message",
    )
    joined = products.join(
        feed,
        (products["supplier"] == feed["feed_supplier"]) & (products["key"] == feed["feed_key"]),
        "left",
    )
    return joined.select(
        "code", "supplier", "supplier_code", "line_no", "quantity", "in_stock", "old_message",
        F.coalesce(F.col("message"), F.lit("")).alias("new_message"),
    )


def stock_message_updates(product_export: DataFrame, supplier_feed_rows: DataFrame, ref_lookups: DataFrame,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Products whose web stock message must change."""
    stock = supplier_stock(product_export, supplier_feed_rows, ref_lookups, policy)
    return changed_rows(stock, "old_message", "new_message", null_as="").select(
        "code", "supplier", "old_message", "new_message"
    ).distinct()


def feed_availability(product_export: DataFrame, supplier_feed_rows: DataFrame, ref_lookups: DataFrame,
                      policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per product code: matched to a feed, in stock there, largest quantity."""
    stock = supplier_stock(product_export, supplier_feed_rows, ref_lookups, policy).where(
        F.col("line_no").isNotNull()
    )
    return stock.groupBy("code").agg(
        F.bool_or("in_stock").alias("supplier_in_stock"),
        F.max("quantity").alias("feed_quantity"),
        F.max(F.when(F.col("in_stock"), F.col("quantity"))).alias("in_stock_quantity"),
    )


def brand_stock_report(ref_lookups: DataFrame, product_export: DataFrame, brand: str = "gortrilo") -> DataFrame:
    """A distributor's SKU template filled with our incoming stock and SOH.

    The SKU is matched exactly to our supplier code among the brand's
    products.  A SKU that matches several products fails the job, since the
    distributor would receive one arbitrary row.
    """
    products = product_export.where(clean_key("brand", BRAND_NAME_CHARS) == F.lit(brand)).groupBy(
        F.col("supplier_code").alias("sku")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce(F.col("incoming_stock"), F.lit(0.0))).alias("incoming_qty"),
        F.sum(F.coalesce(F.col("soh"), F.lit(0.0))).alias("soh"),
    )
    template = brand_template(ref_lookups)
    joined = template.join(products, "sku", "left")
    fail = F.raise_error(F.concat(F.lit("SKU matches several catalog rows: "), F.col("sku")))
    # Checked in a filter: Spark drops a check in a column that nobody reads.
    checked = joined.where(F.when(F.col("n") > 1, fail.cast("boolean")).otherwise(True))
    return checked.select("sku", "product_name", "incoming_qty", "soh")
