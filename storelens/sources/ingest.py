"""Loading the daily exports into typed history tables.

Each ingest splits its input into valid rows and a quarantine with a reason,
and writes both partitioned by date with dynamic partition overwrite: a rerun
of the same export rewrites exactly the partitions it touches.  A day whose lines
are all quarantined in a corrected export keeps no old valid lines.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.plans.orders import ORDER_LIST_COLUMNS, typed_order_list
from storelens.sources.files import try_read, write_day, write_partitioned
from storelens.sources.schemas import ORDER_LIST, PRODUCT_EXPORT, PURCHASE_LINES, SALES_LINES

DEFAULT_SNAPSHOT_DATE = dt.date(2026, 7, 1)


def _bind(df: DataFrame, schema) -> DataFrame:
    """Columns picked by name and cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def split_product_export(product_export: DataFrame, snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE):
    """(valid rows, quarantined rows) of one day's product export.

    A code that occurs on several rows makes all of them invalid: none of
    them can be trusted to be the product.  The repeat count is an aggregate
    joined back, so a heavily repeated code is counted map-side.
    """
    df = _bind(product_export, PRODUCT_EXPORT).withColumn("snapshot_date", F.lit(snapshot_date))
    counts = df.groupBy("code").agg(F.count(F.lit(1)).alias("_copies"))
    df = df.join(counts, "code", "left")
    reason = F.when(_blank("code"), F.lit("blank code")).when(F.col("_copies") > 1, F.lit("repeated code"))
    df = df.withColumn("reason", reason).drop("_copies")
    cols = [f.name for f in PRODUCT_EXPORT.fields] + ["snapshot_date"]
    return df.where(F.col("reason").isNull()).select(*cols), df.where(F.col("reason").isNotNull()).select(*cols, "reason")


def ingest_product_export(product_export: DataFrame, out_root: str,
                          snapshot_date: dt.date = DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """Writes the typed catalog snapshot and its quarantine for one date."""
    valid, bad = split_product_export(product_export, snapshot_date)
    spark = product_export.sparkSession
    root = out_root.rstrip("/")
    write_day(valid, f"{root}/catalog", "snapshot_date", snapshot_date)
    write_day(bad, f"{root}/catalog_quarantine", "snapshot_date", snapshot_date)
    return spark.read.parquet(f"{root}/catalog").where(F.col("snapshot_date") == F.lit(snapshot_date))


def split_lines(lines: DataFrame, schema, day_column: str, source: str):
    """(valid lines with their day, quarantined lines) of a line export."""
    df = _bind(lines, schema).withColumn(day_column, F.to_date(source))
    bad = df.where(_blank("item_code")).withColumn("reason", F.lit("blank item code"))
    return df.where(~_blank("item_code")), bad


def ingest_sales_lines(sales_lines: DataFrame, out_root: str) -> DataFrame:
    """Sales lines into a history table partitioned by sale date.

    Rows are not deduplicated: a line exported twice is counted twice by the
    reports.  Back-dated and late lines land in their own dates.
    """
    valid, bad = split_lines(sales_lines, SALES_LINES, "sale_date", "created_date")
    return _write_lines(valid, bad, out_root, "sales_lines", "sale_date")


def ingest_purchase_lines(purchase_lines: DataFrame, out_root: str) -> DataFrame:
    """Purchase lines into a history table partitioned by creation date."""
    valid, bad = split_lines(purchase_lines, PURCHASE_LINES, "created_day", "created_date")
    valid = valid.withColumn("received", F.col("fully_received").isNotNull())
    return _write_lines(valid, bad, out_root, "purchase_lines", "created_day")


def _replace_days(rows: DataFrame, rest: DataFrame, path: str, day: str) -> None:
    """Replaces the table at ``path`` for every day of an export, also for days whose lines are all in ``rest``."""
    held, emptied = try_read(rows.sparkSession, path), []
    if held is not None:
        # Days only, so few values whatever the number of lines.
        gone = rest.select(day).distinct().join(rows.select(day).distinct(), day, "left_anti")
        emptied = [r[day] for r in gone.join(held.select(day).distinct(), day, "left_semi").collect()]
    write_partitioned(rows, path, [day])
    for value in emptied:
        write_day(rows.limit(0), path, day, value)


def _write_lines(valid: DataFrame, bad: DataFrame, out_root: str, name: str, day: str) -> DataFrame:
    spark = valid.sparkSession
    root = out_root.rstrip("/")
    _replace_days(valid, bad, f"{root}/{name}", day)
    _replace_days(bad, valid, f"{root}/{name}_quarantine", day)
    # The rows returned are the rows of the partitions this export touched.
    days = valid.select(day).distinct()
    return spark.read.parquet(f"{root}/{name}").join(days, day, "left_semi").select(*valid.columns)


def ingest_order_list(order_list: DataFrame, out_root: str) -> DataFrame:
    """Order headers with typed status, paid percentage and dispatch time."""
    df = typed_order_list(_bind(order_list, ORDER_LIST)).withColumn("created_day", F.to_date("created"))
    spark = order_list.sparkSession
    root = out_root.rstrip("/")
    valid = df.where(~_blank("ref"))
    bad = df.where(_blank("ref")).withColumn("reason", F.lit("blank ref"))
    _replace_days(valid, bad, f"{root}/order_list", "created_day")
    _replace_days(bad, valid, f"{root}/order_list_quarantine", "created_day")
    days = valid.select("created_day").distinct()
    return spark.read.parquet(f"{root}/order_list").join(days, "created_day", "left_semi").select(*ORDER_LIST_COLUMNS)
