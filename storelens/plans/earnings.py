"""What sales really earned: margins after discounts, and the effect of specials."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import BRAND_KEY_CHARS, MICROS_PER_DAY, as_of_literal, clean_key
from storelens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy


def line_revenue() -> Column:
    """What a sales line took, tax included; a return gives its discount back."""
    zero = F.lit(0.0)
    discount = F.coalesce(F.col("item_total_discount"), zero)
    signed = F.when(F.col("item_qty") < 0, -discount).otherwise(discount)
    return F.coalesce(F.col("item_price"), zero) * F.coalesce(F.col("item_qty"), zero) - signed


def realised_margin(sales_lines: DataFrame, product_export: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Margin earned per month and brand, after discounts, returns and tax.

    Lines are summed per month and item before they meet the catalog, so the best
    seller joins as one row a month.  Lines without a price count only as units, and
    items without a landed cost stay out of cost and margin.
    """
    zero = F.lit(0.0)
    priced = F.col("item_price").isNotNull()
    items = sales_lines.groupBy(F.trunc("created_date", "month").alias("month"), "item_code").agg(
        F.sum("item_qty").alias("units"),
        F.sum(F.when(priced, line_revenue() / F.lit(policy.tax_rate)).otherwise(zero)).alias("revenue"),
        F.sum(F.when(priced, F.col("item_qty")).otherwise(zero)).alias("priced_units"),
    )
    products = product_export.select(
        F.col("code").alias("item_code"), clean_key("brand", BRAND_KEY_CHARS).alias("brand_key"), "average_landed_cost"
    )
    costed = F.col("average_landed_cost") > 0
    brands = items.join(products, "item_code", "left").groupBy("month", "brand_key").agg(
        F.coalesce(F.sum("units"), zero).alias("units"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(costed, F.col("revenue")).otherwise(zero)).alias("costed_revenue"),
        F.sum(F.when(costed, F.col("average_landed_cost") * F.col("priced_units")).otherwise(zero)).alias("cost"),
    )
    margin = F.when(F.col("costed_revenue") > 0, F.lit(1.0) - F.try_divide("cost", "costed_revenue"))
    return brands.withColumn("margin", margin)


def promotion_effect(product_export: DataFrame, sales_lines: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Sales during each product's special against the equally long time before it.

    A special that still runs is measured up to ``as_of``.  The first day that any special
    needs is looked up first, so older sales are not read.
    """
    start, end = F.col("special_start_date"), F.col("special_end")
    planned = start + F.make_dt_interval(F.col("special_days"))
    specials = product_export.where((start < as_of_literal(as_of)) & (F.col("special_days") > 0)).select(
        "code", "product_name", "brand", "special_start_date",
        F.least(planned, as_of_literal(as_of)).alias("special_end"),
    ).withColumn("before_start", start - (end - start))
    earliest = specials.agg(F.min("before_start")).first()[0] or as_of
    needed = (F.col("created_date") >= as_of_literal(earliest)) & (F.col("created_date") < as_of_literal(as_of))
    sold = sales_lines.where(needed).select(
        F.col("item_code").alias("code"), "created_date", F.col("item_qty").alias("units"), line_revenue().alias("revenue")
    )
    during, zero = F.col("created_date") >= start, F.lit(0.0)
    sums = sold.join(specials.select("code", "special_start_date", "special_end", "before_start"), "code").where(
        (F.col("created_date") >= F.col("before_start")) & (F.col("created_date") < end)
    ).groupBy("code").agg(*[
        F.sum(F.when(side, F.col(what)).otherwise(zero)).alias(f"{what}_{name}")
        for what in ("units", "revenue") for name, side in (("before", ~during), ("during", during))
    ])

    def total(name: str) -> Column:
        return F.coalesce(F.col(name), zero)

    def uplift(what: str) -> Column:
        before = total(f"{what}_before")
        return F.try_divide(total(f"{what}_during"), F.when(before > 0, before)) - F.lit(1.0)

    days = F.timestamp_diff("MICROSECOND", start, end) / F.lit(MICROS_PER_DAY)
    return specials.join(sums, "code", "left").select(
        "code", "product_name", "brand", days.alias("days"),
        total("units_before").alias("units_before"), total("units_during").alias("units_during"),
        uplift("units").alias("units_uplift"),
        total("revenue_before").alias("revenue_before"), total("revenue_during").alias("revenue_during"),
        uplift("revenue").alias("revenue_uplift"),
    )
