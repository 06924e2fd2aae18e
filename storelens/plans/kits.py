"""Kit (bundle) pricing from the prices of the kit's components."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import as_of_date, round_even
from storelens.plans.pricing import priced_catalog, with_rounded_prices
from storelens.policy import DEFAULT_AS_OF, DEFAULT_POLICY, Policy
from storelens.sources.api import kit_component_lines, product_option_stock

KIT_COMPONENT_COLUMNS = (
    "component_id", "kit_code", "kit_name", "component_code", "qty", "active", "comp_cost",
    "comp_rrp", "comp_price", "comp_ends_in", "comp_on_special", "comp_name_promo",
    "comp_description_promo", "kit_rrp", "kit_on_special", "kit_special_price_now",
)


def kit_components(api_boms: DataFrame, product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                   policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Components of catalog kits, priced from the catalog and scaled by quantity.

    A component missing from the catalog stays, marked inactive, with null
    prices; pricing reports leave it out of the sums.
    """
    priced = priced_catalog(product_export, as_of, policy)
    comp = with_rounded_prices(product_export, as_of, policy).select(
        F.col("code").alias("component_code"),
        F.lit(True).alias("active"),
        F.col("replacement_cost").alias("c_cost"),
        F.col("rrp_rounded").alias("c_rrp"),
        F.col("current_price").alias("c_price"),
        "ends_in", F.col("special_current").alias("c_special"),
        F.col("name_promo").alias("comp_name_promo"),
        F.col("description_promo").alias("comp_description_promo"),
    )
    kit = priced.select(
        F.col("code").alias("kit_code"), F.col("retail_nzd_incl").alias("kit_rrp"),
        F.col("special_current").alias("kit_on_special"),
        F.col("special_price_now").alias("kit_special_price_now"),
    )
    lines = kit_component_lines(api_boms).join(kit, "kit_code", "inner").join(comp, "component_code", "left")
    qty = F.col("qty")
    clamped = F.greatest(F.coalesce(F.col("ends_in"), F.lit(0)), F.lit(0))
    days_left = F.when(F.col("active"), F.when(clamped == 0, F.lit(policy.kit_no_special_days)).otherwise(clamped))
    return lines.select(
        "component_id", "kit_code", "kit_name", "component_code", "component_name", "qty",
        F.coalesce(F.col("active"), F.lit(False)).alias("active"),
        (F.col("c_cost") * qty).alias("comp_cost"),
        (F.col("c_rrp") * qty).alias("comp_rrp"),
        (F.col("c_price") * qty).alias("comp_price"),
        days_left.cast("int").alias("comp_ends_in"),
        F.coalesce(F.col("c_special"), F.lit(False)).alias("comp_on_special"),
        "comp_name_promo", "comp_description_promo", "kit_rrp", "kit_on_special", "kit_special_price_now",
    )


def inactive_components_from(components: DataFrame) -> DataFrame:
    """Inactive rows of priced kit components (component code not in the catalog)."""
    return components.where(~F.col("active")).select(
        "component_id", "kit_code", "kit_name", "component_code", "component_name", "qty",
    )


def kit_inactive_components(api_boms: DataFrame, product_export: DataFrame) -> DataFrame:
    """Components of catalog kits whose code is not in the catalog."""
    kits = product_export.select(F.col("code").alias("kit_code"))
    codes = product_export.select(F.col("code").alias("component_code"))
    lines = kit_component_lines(api_boms).join(kits, "kit_code", "left_semi")
    return lines.join(codes, "component_code", "left_anti").select(
        "component_id", "kit_code", "kit_name", "component_code", "component_name", "qty",
    )


def _usable(components: DataFrame, skip_kits: Sequence[str]) -> DataFrame:
    if skip_kits:
        components = components.where(~F.col("kit_code").isin(*skip_kits))
    return components


def kit_promo_check(api_boms: DataFrame, product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                    skip_kits: Sequence[str] = (), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct promotions of each kit's active components beside the kit's own."""
    return kit_promo_check_from(kit_components(api_boms, product_export, as_of, policy), product_export, skip_kits)


def kit_promo_check_from(components: DataFrame, product_export: DataFrame, skip_kits: Sequence[str] = ()) -> DataFrame:
    comps = _usable(components, skip_kits).where(
        F.col("active") & F.col("comp_name_promo").isNotNull() & (F.col("comp_name_promo") != "")
    )
    kit_promo = product_export.select(F.col("code").alias("kit_code"), F.col("name_promo").alias("kit_name_promo"))
    return (
        comps.select("kit_code", "kit_name", "comp_name_promo", "comp_description_promo")
        .distinct()
        .join(kit_promo, "kit_code", "left")
    )


def kit_totals(api_boms: DataFrame, product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
               skip_kits: Sequence[str] = (), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per kit: sums over its active components, and the special flags."""
    return kit_totals_from(kit_components(api_boms, product_export, as_of, policy), as_of, skip_kits, policy)


def kit_totals_from(components: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, skip_kits: Sequence[str] = (),
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    comps = _usable(components, skip_kits)
    active = F.col("active")
    agg = comps.groupBy("kit_code").agg(
        F.min("kit_name").alias("kit_name"),
        F.min("kit_rrp").alias("kit_rrp"),
        F.bool_or("kit_on_special").alias("kit_on_special"),
        F.min("kit_special_price_now").alias("kit_special_price_now"),
        F.sum(F.when(active, 1).otherwise(0)).alias("n_active"),
        F.bool_or(active & F.col("comp_on_special")).alias("any_special"),
        F.bool_or(~active).alias("has_inactive_component"),
        _exact_sum_when("comp_cost", active).alias("sum_cost"),
        _exact_sum_when("comp_rrp", active).alias("sum_rrp"),
        _exact_sum_when("comp_price", active).alias("sum_price"),
        F.min(F.when(active, F.col("comp_ends_in"))).alias("special_days"),
    )
    factor = F.lit(policy.kit_price_factor)
    new_rrp = round_even(factor * F.col("sum_rrp"), 0)
    new_special = round_even(factor * F.col("sum_price"), 0)

    def kit_margin(price):
        return round_even(F.lit(1.0) - F.try_divide(F.col("sum_cost") * F.lit(policy.tax_rate), F.when(price != 0, price)))

    return (
        agg.where(F.col("n_active") > 0)
        .withColumn("new_rrp", new_rrp)
        .withColumn("rrp_change", F.col("new_rrp") - F.col("kit_rrp"))
        .withColumn("margin", kit_margin(F.col("new_rrp")))
        .withColumn("new_special", new_special)
        .withColumn("special_margin", kit_margin(F.col("new_special")))
        .withColumn("special_start", as_of_date(as_of))
    )


def _exact_sum_when(c: str, cond):
    """Money summed as decimals so the total does not depend on row order."""
    return F.sum(F.when(cond, F.col(c)).cast("decimal(24,6)")).cast("double")


def kit_regular_pricing(api_boms: DataFrame, product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        skip_kits: Sequence[str] = (), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """New regular price for kits with no active component on special."""
    return regular_pricing_from(kit_totals(api_boms, product_export, as_of, skip_kits, policy))


def regular_pricing_from(t: DataFrame) -> DataFrame:
    return t.where(~F.col("any_special")).select(
        "kit_code", "kit_name", "kit_rrp", "sum_cost", "sum_rrp", "new_rrp", "rrp_change", "margin",
        "kit_on_special", "kit_special_price_now", "has_inactive_component",
    )


def kit_special_pricing(api_boms: DataFrame, product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                        skip_kits: Sequence[str] = (), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Regular and special prices for kits with a component on special.

    The kit special starts on ``as_of`` and lasts as long as the shortest
    component special.
    """
    return special_pricing_from(kit_totals(api_boms, product_export, as_of, skip_kits, policy))


def special_pricing_from(t: DataFrame) -> DataFrame:
    return t.where(F.col("any_special")).select(
        "kit_code", "kit_name", "kit_rrp", "sum_cost", "sum_rrp", "sum_price", "new_rrp", "rrp_change",
        "margin", "new_special", "special_margin", "special_start",
        F.col("special_days").cast("int").alias("special_days"), "has_inactive_component",
    )


def kit_pricing_report(api_boms: DataFrame, product_export: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF,
                       skip_kits: Sequence[str] = (), policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Every priced kit, tagged ``regular`` or ``special``."""
    return pricing_report_from(kit_totals(api_boms, product_export, as_of, skip_kits, policy))


def pricing_report_from(t: DataFrame) -> DataFrame:
    pricing = F.when(F.col("any_special"), F.lit("special")).otherwise(F.lit("regular"))
    return t.select(
        "kit_code", pricing.alias("pricing"), "new_rrp", "rrp_change", "margin", "has_inactive_component",
    )


def kit_buildable_stock(api_boms: DataFrame, product_export: DataFrame, api_products: DataFrame) -> DataFrame:
    """How many of each catalog kit can be assembled from component stock.

    A component's stock is its available stock over the public products'
    option codes (negative counts as none; unknown codes have none).  A kit
    can be built as many times as its scarcest component allows; the
    component setting that limit is named (ties go to the smaller code).
    ``overstated`` flags kits whose own listed availability is above what
    their parts allow, so they are not sold as in stock while a part is out.
    """
    stock = product_option_stock(api_products).where(F.col("code").isNotNull()).groupBy(
        F.col("code").alias("component_code")
    ).agg(F.sum("stock_available").alias("available"))
    kits_in_catalog = product_export.select(F.col("code").alias("kit_code"), F.col("stock_avail").alias("kit_stock_avail"))
    lines = kit_component_lines(api_boms).join(kits_in_catalog, "kit_code", "inner").where(F.col("qty") > 0)
    per_component = lines.join(stock, "component_code", "left").withColumn(
        "builds",
        F.floor(F.greatest(F.coalesce(F.col("available"), F.lit(0.0)), F.lit(0.0)) / F.col("qty")).cast("bigint"),
    )
    agg = per_component.groupBy("kit_code").agg(
        F.min("kit_name").alias("kit_name"),
        F.count(F.lit(1)).alias("components"),
        F.min(F.struct("builds", F.coalesce(F.col("component_code"), F.lit("")).alias("code"))).alias("limit"),
        F.min("kit_stock_avail").alias("kit_stock_avail"),
    )
    return agg.select(
        "kit_code", "kit_name", "components",
        F.col("limit.builds").alias("buildable"),
        F.nullif(F.col("limit.code"), F.lit("")).alias("limiting_component"),
        "kit_stock_avail",
        F.coalesce(F.col("kit_stock_avail") > F.col("limit.builds"), F.lit(False)).alias("overstated"),
    )
