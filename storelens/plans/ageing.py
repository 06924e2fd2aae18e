"""How long the stock on hand has been lying there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import as_of_literal, whole_days
from storelens.policy import DEFAULT_AS_OF

# Highest age in days of each band, youngest first.
AGE_BANDS = (("qty_90", 90), ("qty_180", 180), ("qty_365", 365), ("qty_older", None))


def stock_ageing(product_export: DataFrame, purchase_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Stock on hand per product by the age of the receipts that brought it.

    Stock leaves first in, first out, so what is left came with the newest receipts.
    Receipts are summed per item and day of age first: the window that walks back
    through them holds at most one row a day for an item, however often it was received.
    """
    zero = F.lit(0.0)
    receipts = purchase_lines.where(
        (F.col("fully_received") <= as_of_literal(as_of)) & (F.col("item_qty_moved") > 0)
    ).groupBy(F.col("item_code").alias("code"), whole_days("fully_received", as_of_literal(as_of)).alias("age")).agg(
        F.sum("item_qty_moved").alias("received")
    )
    products = product_export.where(F.col("soh") > 0).select("code", "product_name", "brand", "soh", "cost_nzd_excl")
    newest_first = Window.partitionBy("code").orderBy("age")
    younger = F.sum("received").over(newest_first) - F.col("received")
    left = receipts.join(products.select("code", "soh"), "code").withColumn(
        "left", F.greatest(F.least(F.col("received"), F.col("soh") - younger), zero)
    ).where(F.col("left") > 0)
    sums, above = [], -1
    for name, highest in AGE_BANDS:
        in_band = F.col("age") > above if highest is None else F.col("age").between(above + 1, highest)
        sums.append(F.sum(F.when(in_band, F.col("left")).otherwise(zero)).alias(name))
        above = highest
    aged = left.groupBy("code").agg(*sums, F.max("age").alias("oldest_days"))
    bands = [name for name, _ in AGE_BANDS]
    known = sum((F.col(b) for b in bands), zero)
    return products.join(aged, "code", "left").fillna(0.0, bands).withColumn(
        "qty_unknown", F.greatest(F.col("soh") - known, zero)
    ).select(
        "code", "product_name", "brand", "soh", *bands, "qty_unknown", "oldest_days",
        (F.coalesce(F.col("cost_nzd_excl"), zero) * (F.col("qty_365") + F.col("qty_older") + F.col("qty_unknown")))
        .alias("aged_value"),
    )
