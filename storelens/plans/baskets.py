"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.policy import DEFAULT_POLICY, Policy
from storelens.session import checkpoint_root


def bought_together(sales_lines: DataFrame, api_boms: DataFrame, min_orders: int = 5,
                    policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Pairs of products in at least ``min_orders`` common orders, with their lift.

    Only products that are in enough orders themselves are paired.  The
    ``min_orders - 1`` largest orders are never expanded into pairs: a pair that is in
    enough orders is also in one of the others, so it is found there, and its common
    orders among the largest are added from a short list kept for each product.
    """
    checkpoint_root(sales_lines.sparkSession)
    code = F.col("item_code")
    lines = sales_lines.where(
        (F.col("item_qty") > 0) & F.col("order_ref").isNotNull() & (F.lower(F.trim(code)) != policy.misc_code)
    ).select("order_ref", code.alias("item")).distinct().checkpoint()
    n_orders = lines.select(F.count_distinct("order_ref").cast("double")).scalar()
    largest = lines.groupBy("order_ref").agg(F.count("*").alias("size")).orderBy(
        F.desc("size"), "order_ref"
    ).limit(min_orders - 1).select("order_ref", F.lit(True).alias("is_large"))
    marked = lines.join(largest, "order_ref", "left").checkpoint()
    items = marked.groupBy("item").agg(
        F.count("*").alias("orders"), F.collect_list(F.when(F.col("is_large"), F.col("order_ref"))).alias("large")
    ).where(F.col("orders") >= min_orders).checkpoint()
    paired = marked.where(F.col("is_large").isNull()).join(items.select("item"), "item", "left_semi").select("order_ref", "item")
    a, b = paired.withColumnRenamed("item", "item_a"), paired.withColumnRenamed("item", "item_b")
    pairs = a.join(b, "order_ref").where(F.col("item_a") < F.col("item_b")).groupBy("item_a", "item_b").agg(
        F.count("*").alias("found")
    )
    for side in ("a", "b"):
        pairs = pairs.join(
            items.select(F.col("item").alias(f"item_{side}"), F.col("orders").alias(f"orders_{side}"),
                         F.col("large").alias(f"large_{side}")), f"item_{side}",
        )
    together = pairs.withColumn("orders", F.col("found") + F.size(F.array_intersect("large_a", "large_b"))).where(
        F.col("orders") >= min_orders
    )
    return together.join(kit_pairs(api_boms), ["item_a", "item_b"], "left").select(
        "item_a", "item_b", "orders", "orders_a", "orders_b",
        (F.col("orders") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        F.coalesce("in_kit", F.lit(False)).alias("in_kit"),
    )


def kit_pairs(api_boms: DataFrame) -> DataFrame:
    """Pairs of different component codes that one saved kit lists."""
    codes = api_boms.select(F.array_distinct("product.components.code").alias("codes"))
    return codes.select("codes", F.explode("codes").alias("item_a")).select(
        "item_a", F.explode("codes").alias("item_b")
    ).where(F.col("item_a") < F.col("item_b")).distinct().withColumn("in_kit", F.lit(True))
