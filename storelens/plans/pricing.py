"""Promotions, replacement cost and the shared priced catalog.

Every pricing report starts from :func:`priced_catalog`, so the rules for
specials, supplier scans, rebates and margins exist once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import as_of_literal, round_even, whole_days
from storelens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy

def _zero(c: str):
    return F.coalesce(F.col(c), F.lit(0.0))


def _ends_in(end, as_of):
    return (whole_days(as_of_literal(as_of), end) + 1).cast("int")


def with_promotion_status(catalog: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Adds special_end, ends_in, special_current, scan_ends_in, scan_current.

    A special ends ``special_days`` after it starts and is current while at
    least part of a day is left.  Its start is not checked, so a special that
    starts after ``as_of`` already counts; the scan follows the same rule on
    its own end date.
    """
    end = F.timestamp_add("DAY", F.col("special_days"), F.col("special_start_date"))
    return (
        catalog.withColumn("special_end", end.cast("timestamp_ntz"))
        .withColumn("ends_in", _ends_in(F.col("special_end"), as_of))
        .withColumn("special_current", F.coalesce(F.col("ends_in") > 0, F.lit(False)))
        .withColumn("scan_ends_in", _ends_in(F.col("scan_end_date1"), as_of))
        .withColumn("scan_current", F.coalesce(F.col("scan_ends_in") > 0, F.lit(False)))
    )


def promotion_status(product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return with_promotion_status(product_export, as_of).select(
        "code", "special_end", "ends_in", "special_current", "scan_ends_in", "scan_current"
    )


def _rebate():
    return F.coalesce(F.when(F.col("rebate_calc") != 0, F.col("rebate_calc")), F.lit(1.0))


def _replacement_cost():
    base = _zero("cost_nzd_excl") * _rebate()
    return F.when(F.col("scan_current"), base - _zero("scan_value")).otherwise(base)


def replacement_cost(product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Cost times rebate, less the supplier scan while it is current."""
    return with_promotion_status(product_export, as_of).select(
        "code", _rebate().alias("rebate"), _replacement_cost().alias("replacement_cost")
    )


def _margin(cost, price, policy: Policy):
    """``1 - cost / (price / tax)``; ``NULL`` when the price is 0."""
    return F.lit(1.0) - F.try_divide(cost, F.when(price != 0, price) / F.lit(policy.tax_rate))


def with_prices(product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The catalog with unrounded price columns added, all export columns kept."""
    rrp = _zero("retail_nzd_incl")
    special = _zero("special_price")
    df = with_promotion_status(product_export, as_of)
    return (
        df.withColumn("replacement_cost_raw", _replacement_cost())
        .withColumn("special_price_now_raw", F.when(F.col("special_current"), special).otherwise(F.lit(0.0)))
        .withColumn("current_price_raw", F.when(F.col("special_current"), special).otherwise(rrp))
        .withColumn("rrp_raw", rrp)
        .withColumn("stock_value_raw", _zero("cost_nzd_excl") * _zero("soh"))
    )


def with_rounded_prices(product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """The catalog rows with the priced columns added, rounded to cents.

    The prices are a row-level projection of the catalog, so reports that
    need them beside other catalog columns take them from here instead of
    joining the catalog to itself.  Each rounded column is computed from
    unrounded inputs, so rounding never feeds another figure.
    """
    df = with_prices(product_export, as_of, policy)
    rc = F.col("replacement_cost_raw")
    return df.withColumns({
        "rrp_rounded": round_even("rrp_raw"),
        "special_price_now": round_even("special_price_now_raw"),
        "current_price": round_even("current_price_raw"),
        "replacement_cost": round_even(rc),
        "rrp_margin": round_even(_margin(rc, F.col("rrp_raw"), policy)),
        "special_margin": round_even(_margin(rc, F.col("special_price_now_raw"), policy)),
        "current_margin": round_even(_margin(rc, F.col("current_price_raw"), policy)),
        "stock_value": round_even("stock_value_raw"),
    })


def priced_catalog(product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Current price, replacement cost, margins and stock value, rounded to cents."""
    return with_rounded_prices(product_export, as_of, policy).select(
        "code", "brand", "product_name", F.col("rrp_rounded").alias("retail_nzd_incl"), "special_price_now",
        "current_price", "replacement_cost", "rrp_margin", "special_margin", "current_margin", "stock_value",
        "ends_in", "special_current", "scan_current",
    )


def daily_product_check(product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every product with its promotion state and advertised margin, unrounded."""
    df = with_prices(product_export, as_of, policy)
    advertised = F.when(F.col("special_current"), F.col("special_price")).otherwise(F.col("retail_nzd_incl"))
    return df.select(
        "code", "product_name", "brand",
        F.when(F.col("special_current"), F.lit("Current Special")).otherwise(F.lit("No Special")).alias("special_state"),
        "ends_in",
        F.when(F.col("scan_current"), F.lit("Current Scan")).otherwise(F.lit("No Scan")).alias("scan_state"),
        F.col("replacement_cost_raw").alias("replacement_cost"),
        F.col("current_price_raw").alias("current_price"),
        _margin(F.col("replacement_cost_raw"), advertised, policy).alias("advertised_margin"),
        "soh", "stock_avail", "incoming_stock", "custom_badge", "stock_status_custom", "name_promo",
    )


def wholesale_price_list(product_export: DataFrame) -> DataFrame:
    """Products sold wholesale, with the brand lower-cased for sorting."""
    return product_export.where(F.col("wholesale_nzd_excl") > 0).select(
        F.lower("brand").alias("brand"), "code", "product_name", "retail_nzd_incl",
        "wholesale_nzd_excl", "soh",
    )


def clearance_columns(policy: Policy = DEFAULT_POLICY) -> dict:
    """The three clearance tiers as columns over catalog rows.

    ``h`` is the headroom between RRP and the taxed landed cost; the first two
    tiers keep a share of it above the taxed cost, the third sells at taxed
    cost plus a small uplift.
    """
    tax = F.lit(policy.tax_rate)
    h = _zero("retail_nzd_incl") - tax * _zero("average_landed_cost")
    taxed_cost = tax * _zero("cost_nzd_excl")
    s1, s2 = policy.clearance_shares
    return {
        "t1": round_even(F.lit(s1) * h + taxed_cost),
        "t2": round_even(F.lit(s2) * h + taxed_cost),
        "t3": round_even(taxed_cost * F.lit(policy.clearance_cost_uplift)),
    }


def clearance_prices(product_export: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Three clearance tiers per product between RRP and cost."""
    return product_export.select("code", *[c.alias(n) for n, c in clearance_columns(policy).items()])
