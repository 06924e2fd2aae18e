"""Catalog upkeep for the listing team."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import excludes_words
from storelens.operators.relational import filter_values
from storelens.policy import DEFAULT_POLICY, Policy
from storelens.sources.lookups import keys_of


def described_products(product_export: DataFrame) -> DataFrame:
    """Products that already have a web description (empty text counts)."""
    return product_export.where(F.col("description").isNotNull()).select(
        "code", "product_name", "brand", "description"
    )


def listing_backlog(product_export: DataFrame, ref_lookups: DataFrame,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Products without a description, stocked ones first.

    Priority 1 has stock on hand, 2 has stock on the way, 3 has neither.
    Packaging, demo/rental/misc names and codes on the exclusion sheet are
    not listed.
    """
    excluded = keys_of(ref_lookups, "listing_exclusion", "code")
    soh = F.coalesce(F.col("soh"), F.lit(0.0))
    incoming = F.coalesce(F.col("incoming_stock"), F.lit(0.0))
    priority = F.when(soh > 0, 1).when((soh < 1) & (incoming > 0), 2).otherwise(3)
    confirm = F.lit(policy.confirm_text)
    undescribed = filter_values(product_export, "brand", [policy.packaging_brand], exclude=True)
    return (
        undescribed.where(
            F.col("description").isNull() & excludes_words("product_name", policy.excluded_name_words)
        )
        .join(excluded, "code", "left_anti")
        .select(
            priority.cast("int").alias("priority"), "brand", "code", "product_name", "soh",
            "incoming_stock", confirm.alias("confirm_description"), confirm.alias("confirm_images"),
        )
    )
