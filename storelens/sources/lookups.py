"""The small lookup sheets, kept together in one ``(lookup, key, value)`` table.

The sheets do not grow with the business data, so their joins are left to
Spark's size-checked broadcast (adaptive execution turns a join into a
broadcast only when the measured side is below the threshold).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import BRAND_KEY_CHARS, clean_key


def sheet(ref_lookups: DataFrame, name: str, keep_repeats: bool = False) -> DataFrame:
    """Rows of one sheet as ``(key, value)``.

    Sheets are typed by hand and a row is sometimes entered twice; a repeated
    row says nothing new, so it counts once unless ``keep_repeats`` (a
    template whose repeated rows must each be reported).
    """
    rows = ref_lookups.where(F.col("lookup") == name).select("key", "value")
    return rows if keep_repeats else rows.distinct()


def stock_turn_by_brand(ref_lookups: DataFrame) -> DataFrame:
    """Target months of stock per cleaned brand key.

    The sheet is typed by hand: brands vary in case and blanks, and the file
    starts with a byte-order mark.  Keys are cleaned before use; two entries
    that clean to the same key with different months fail the job, because
    either number could be the intended one.
    """
    rows = sheet(ref_lookups, "stock_turn").select(
        clean_key("key", BRAND_KEY_CHARS).alias("brand_key"),
        F.col("value").try_cast("int").alias("stock_turn"),
    )
    grouped = rows.groupBy("brand_key").agg(
        F.min("stock_turn").alias("lo"),
        F.max("stock_turn").alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.count("stock_turn").alias("n_set"),
    )
    conflict = (F.col("lo") != F.col("hi")) | ((F.col("n_set") > 0) & (F.col("n_set") < F.col("n")))
    fail = F.raise_error(F.concat(F.lit("conflicting stock turn for brand key "), F.coalesce("brand_key", F.lit("NULL"))))
    # Checked in a filter: Spark drops a check in a column that nobody reads.
    checked = grouped.where(F.when(conflict, fail.cast("boolean")).otherwise(True))
    return checked.select("brand_key", F.col("lo").cast("int").alias("stock_turn"))


def supplier_types(ref_lookups: DataFrame) -> DataFrame:
    """Supplier name (exact) to ``Local`` or ``Overseas``."""
    return (
        sheet(ref_lookups, "supplier_type")
        .groupBy(F.col("key").alias("supplier"))
        .agg(F.min("value").alias("supplier_type"))
    )


def branch_names(ref_lookups: DataFrame) -> DataFrame:
    """Branch id (as text) to branch name; names may hold newlines."""
    return sheet(ref_lookups, "branch").select(
        F.col("key").alias("branch_key"), F.col("value").alias("branch_name")
    )


def keys_of(ref_lookups: DataFrame, name: str, alias: str) -> DataFrame:
    """Distinct keys of a one-column sheet (wholesalers, listing exclusions)."""
    return sheet(ref_lookups, name).select(F.col("key").alias(alias)).distinct()


def feed_suppliers(ref_lookups: DataFrame) -> DataFrame:
    """Supplier name of each stock feed number."""
    return sheet(ref_lookups, "supplier_feed").select(
        F.col("key").try_cast("int").alias("feed"), F.col("value").alias("supplier")
    )


def feed_brands(ref_lookups: DataFrame) -> DataFrame:
    """Brands kept from each feed that restricts its brands, as one array."""
    return (
        sheet(ref_lookups, "feed_brand")
        .groupBy(F.col("key").try_cast("int").alias("feed"))
        .agg(F.collect_set("value").alias("kept_brands"))
    )


def brand_template(ref_lookups: DataFrame) -> DataFrame:
    """A distributor's SKU list; SKUs may repeat and repeats are kept."""
    return sheet(ref_lookups, "brand_template", keep_repeats=True).select(
        F.col("key").alias("sku"), F.col("value").alias("product_name")
    )


def watch_list(ref_lookups: DataFrame) -> DataFrame:
    """Product codes watched on a rival's product page."""
    return sheet(ref_lookups, "watch_list").select(
        F.col("key").alias("code"), F.col("value").alias("url")
    )
