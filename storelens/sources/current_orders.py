"""The current-orders table: saved API pages merged by order id.

Orders are spread over buckets by a hash of their id.  A merge reads only the
buckets its pages touch, adds the new pages, keeps one row per order id (latest
fetch, then highest page), and writes a new version of just those buckets.  A merge
therefore costs in proportion to the buckets it touches, not to the whole table.

Each bucket has two folders (``<path>/bucket=B/side=0`` and ``side=1``) that its
versions take in turn: the new version replaces the one before the last, and the
last one stays whole until the new one is complete.  A bucket is one file, or
several if it is large, so the number of files follows the size of the table and not
the number of merges.

Orders that became dispatched are kept as tombstones, so an older page
merged later cannot bring them back, and they are hidden from readers.
Merging the same pages twice gives the same rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.sources.api import latest_saved_orders
from storelens.sources.files import try_read, write_partitioned

CURRENT_ORDER_COLUMNS = (
    "id", "reference", "status", "stage", "firstName", "lastName", "company", "internalComments",
    "createdDate", "estimatedDeliveryDate", "branchId", "distributionBranchId", "lineItems", "fetched_at",
)

DEFAULT_BUCKETS = 16


def bucket_of(id_col, buckets: int):
    return F.pmod(F.xxhash64(id_col), F.lit(buckets)).cast("int")


def _latest_sides(stored: DataFrame) -> dict[int, tuple[int, int]]:
    """The version and side that count for each bucket."""
    latest = stored.groupBy("bucket").agg(F.max(F.struct("version", "side")).alias("last"))
    return {r["bucket"]: (r["last"]["version"], r["last"]["side"]) for r in latest.collect()}


def _side(latest: dict[int, tuple[int, int]]) -> Column:
    """The side that holds the latest version of the row's bucket; 0 for a new bucket."""
    return F.col("bucket").isin([b for b, (_, side) in latest.items() if side]).cast("int")


def _latest_of(stored: DataFrame, latest: dict[int, tuple[int, int]], buckets: Iterable[int]) -> DataFrame:
    return stored.where(F.col("bucket").isin(list(buckets)) & (F.col("side") == _side(latest))).drop("version", "side")


def merge_open_orders(pages: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Merges saved order pages into the table at ``path``; returns the new table.

    ``buckets`` must stay the same for all merges into a table.
    """
    spark = pages.sparkSession
    stored = try_read(spark, path)
    latest = {} if stored is None else _latest_sides(stored)
    merged = latest_saved_orders(pages)
    if latest:
        touched = [r["bucket"] for r in pages.select(bucket_of(F.col("id"), buckets).alias("bucket")).distinct().collect()]
        current = _latest_of(stored, latest, touched).drop("bucket")
        merged = latest_saved_orders(current.unionByName(merged.select(*current.columns)))
    version = max((v for v, _ in latest.values()), default=0) + 1
    merged = merged.withColumn("bucket", bucket_of(F.col("id"), buckets)).withColumn("version", F.lit(version))
    write_partitioned(merged.withColumn("side", F.lit(1) - _side(latest)), path, ["bucket", "side"])
    return current_orders(spark, path)


def current_orders(spark: SparkSession, path: str) -> DataFrame:
    """The open orders of the latest version of every bucket, without dispatched tombstones."""
    stored = try_read(spark, path)
    if stored is None:
        raise FileNotFoundError(f"no current-orders table at {path}")
    latest = _latest_sides(stored)
    return _latest_of(stored, latest, latest).where(F.col("dispatchedDate").isNull()).select(*CURRENT_ORDER_COLUMNS)
