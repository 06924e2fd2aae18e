"""Stock balancing between the satellite store and the main store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import days_before, excludes_words, not_equal_keep_null
from storelens.operators.relational import pivot_sum
from storelens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy

TRANSFER_COLUMNS = (
    "code", "product_name", "brand", "sat_available", "main_available", "sat_sales_90",
    "main_sales_90", "keep", "send",
)


def is_satellite_sale(policy: Policy = DEFAULT_POLICY):
    """A line is the satellite's when collected there or sold by its branch."""
    return F.coalesce(
        (F.col("freight_description") == policy.satellite_freight_text)
        | (F.col("branch") == policy.satellite_branch_name),
        F.lit(False),
    )


def branch_sales_lines(sales_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The last 90 days of sales lines with an item code."""
    return sales_lines.where(
        F.col("item_code").isNotNull() & (F.col("created_date") > days_before(as_of, 90))
    )


def branch_sales(sales_lines: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                 policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """90-day quantity per item sold by the satellite and by the main store."""
    return store_totals(branch_sales_lines(sales_lines, as_of), is_satellite_sale(policy))


def store_totals(lines: DataFrame, satellite: Column) -> DataFrame:
    """Quantity per item where ``satellite`` holds and where it doesn't."""
    zero = F.lit(0.0)
    return lines.groupBy("item_code").agg(
        F.sum(F.when(satellite, F.col("item_qty")).otherwise(zero)).alias("sat_sales_90"),
        F.sum(F.when(~satellite, F.col("item_qty")).otherwise(zero)).alias("main_sales_90"),
    )


def branch_availability(api_stock: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Positive availability per code at branches 1-5, one column per branch.

    Rows saved twice count once.  The branch columns are conditional sums,
    not a pivot, so no extra job is needed to discover the branch values.
    """
    stock = api_stock.where(
        (F.col("branchId") < policy.store_branch_limit) & (F.col("available") > 0)
    ).distinct()
    branches = range(1, policy.store_branch_limit)
    agg = pivot_sum(stock, "code", "branchId", list(branches), "available", "avail_")
    return agg.select(
        "code", *[f"avail_{b}" for b in branches],
        F.col(f"avail_{policy.satellite_branch_id}").alias("sat_available"),
        F.col(f"avail_{policy.main_branch_id}").alias("main_available"),
    )


def transfer_candidates(product_export: DataFrame, sales_lines: DataFrame, api_stock: DataFrame,
                        as_of: dt.datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stocked products with both stores' availability and 90-day sales."""
    products = product_export.where(
        (F.col("stock_avail") > 1)
        & not_equal_keep_null("brand", policy.packaging_brand)
        & excludes_words("product_name", policy.excluded_name_words)
    ).select("code", "product_name", "brand")
    avail = branch_availability(api_stock, policy).select("code", "sat_available", "main_available")
    sales = branch_sales(sales_lines, as_of, policy).withColumnRenamed("item_code", "code")
    zero = F.lit(0.0)
    return products.join(avail, "code", "left").join(sales, "code", "left").select(
        "code", "product_name", "brand",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("sat_available", "main_available", "sat_sales_90", "main_sales_90")],
    )


def _quarter(c: str, policy: Policy):
    return F.rint(F.col(c) * F.lit(policy.satellite_keep_share) + F.lit(policy.satellite_keep_bias))


def transfer_to_main(product_export: DataFrame, sales_lines: DataFrame, api_stock: DataFrame,
                     as_of: dt.datetime = DEFAULT_AS_OF, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock held only at the satellite: keep about a quarter, send the rest."""
    df = transfer_candidates(product_export, sales_lines, api_stock, as_of, policy).where(
        (F.col("sat_available") > 1) & (F.col("main_available") == 0)
    )
    keep = _quarter("sat_available", policy)
    return df.withColumn("keep", keep).withColumn("send", F.col("sat_available") - F.col("keep")).select(
        *TRANSFER_COLUMNS
    )


def transfer_to_satellite(product_export: DataFrame, sales_lines: DataFrame, api_stock: DataFrame,
                          exclusions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                          policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Stock held only at the main store: send about a quarter to the satellite.

    Codes on the exclusion sheet are never sent.
    """
    df = transfer_candidates(product_export, sales_lines, api_stock, as_of, policy).where(
        (F.col("sat_available") == 0) & (F.col("main_available") > 1)
    ).join(exclusions.select("code"), "code", "left_anti")
    send = _quarter("main_available", policy)
    return df.withColumn("send", send).withColumn("keep", F.col("main_available") - F.col("send")).select(
        *TRANSFER_COLUMNS
    )


def transfer_report(product_export: DataFrame, sales_lines: DataFrame, api_stock: DataFrame,
                    exclusions: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Both transfer directions in one table, tagged by ``direction``.

    The candidates are built once and each row takes the one direction its
    stock calls for; the two conditions exclude each other.
    """
    cands = transfer_candidates(product_export, sales_lines, api_stock, as_of, policy)
    sat, main = F.col("sat_available"), F.col("main_available")
    excluded = exclusions.select("code").distinct().withColumn("excluded", F.lit(True))
    df = cands.join(excluded, "code", "left").withColumn(
        "direction",
        F.when((sat > 1) & (main == 0), F.lit("to_main"))
        .when((sat == 0) & (main > 1) & F.col("excluded").isNull(), F.lit("to_satellite")),
    ).where(F.col("direction").isNotNull())
    keep_sat = _quarter("sat_available", policy)
    send_sat = _quarter("main_available", policy)
    to_main = F.col("direction") == "to_main"
    df = df.withColumn("keep", F.when(to_main, keep_sat).otherwise(main - send_sat)).withColumn(
        "send", F.when(to_main, sat - keep_sat).otherwise(send_sat)
    )
    return df.select("direction", *TRANSFER_COLUMNS)


TRANSFER_ORDER = ("direction", "brand", "product_name", "code")
