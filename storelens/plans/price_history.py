"""How rivals' prices moved, from every saved version of their product pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.sources.files import write_partitioned
from storelens.sources.pages import saved_prices


def price_periods(prices: DataFrame) -> DataFrame:
    """Runs of saved versions of a page with the same price, and the change from the run before.

    ``prices`` has ``site``, ``url``, ``fetched_at``, ``page_id`` and ``price``.  Versions are
    ordered by when they were saved.  ``change`` is null for a page's first period and
    after a price of 0.
    """
    page = Window.partitionBy("site", "url")
    saved = page.orderBy("fetched_at", "page_id")
    moved = F.coalesce((F.col("price") != F.lag("price").over(saved)).cast("int"), F.lit(1))
    periods = (
        prices.withColumn("_moved", moved).withColumn("period_no", F.sum("_moved").over(saved).cast("int"))
        .groupBy("site", "url", "period_no").agg(
            F.first("price").alias("price"), F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
            F.count(F.lit(1)).alias("versions"))
    )
    return periods.withColumn("previous_price", F.lag("price").over(page.orderBy("period_no"))).withColumn(
        "change", F.try_divide("price", "previous_price") - 1)


def rival_price_history(pages: Sequence[DataFrame], out_root: str) -> DataFrame:
    """Adds the prices on newly saved pages to the stored ones and returns all periods.

    Prices are stored under ``rival_prices`` by the day on which their page was saved, so
    a day's pages are parsed once, a rerun replaces that day, and later days extend the
    history.
    """
    path = f"{out_root.rstrip('/')}/rival_prices"
    prices = saved_prices(pages[0])
    for more in pages[1:]:
        prices = prices.unionByName(saved_prices(more))
    write_partitioned(prices.withColumn("saved_day", F.to_date("fetched_at")), path, ["saved_day"])
    return price_periods(pages[0].sparkSession.read.schema(prices.schema).parquet(path))
