"""Loading a day's folder of raw files into typed tables.

Exports arrive as ``<dataset>-dd-mm-YYYY.csv`` and saved API pages as JSON files in
``<dataset>-dd-mm-YYYY.json``, each file an array of records.  The typed tables are
written as ``<dataset>/snapshot_date=<date>`` and serve every report through
:func:`loaded_tables`.  Damaged input does not stop a day's load: see
:func:`quarantined_input`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.sources.api import cut_off_records, read_api_pages
from storelens.sources.files import UNREADABLE, UNREADABLE_TYPE, read_snapshot, snapshot_path, write_day
from storelens.sources.schemas import EXPORTS
from storelens.sources.tables import Tables

CSV_EXPORTS = ("product_export", "sales_lines", "purchase_lines", "order_list")
API_PAGES = ("api_products", "api_sales_orders", "api_purchase_orders", "api_stock", "api_boms")
API_KEYS = {"api_stock": "code"}  # the field that names a record, where it is not "id"
QUARANTINE = "input_quarantine"


def load_daily_files(spark: SparkSession, input_root: str, output_root: str, snapshot_date: dt.date,
                     datasets: Sequence[str] = CSV_EXPORTS + API_PAGES) -> DataFrame:
    """Loads the files of ``snapshot_date``; returns rows and filled values per table.

    All files are opened before the first table is written, so a missing export fails
    the job and leaves the tables of that date as they were.  A rerun replaces only
    that date, each table when all its rows are written.

    Damaged files are loaded as far as they can be read.  What could not be read is
    listed in :func:`quarantined_input`.
    """
    frames, cut = {}, []
    for name in datasets:
        if name in CSV_EXPORTS:
            frames[name] = read_snapshot(spark, input_root, name, snapshot_date, EXPORTS[name], keep_unreadable=True)
        else:
            path = snapshot_path(input_root, name, snapshot_date, "json")
            frames[name] = read_api_pages(spark, path, EXPORTS[name], keep_unreadable=True)
            cut.append(_quarantine_rows(name, cut_off_records(spark, path, API_KEYS.get(name, "id")), reason="the page ends within this record"))
    root, values = output_root.rstrip("/"), []
    for name, df in frames.items():
        write_day(df, f"{root}/{name}", "snapshot_date", snapshot_date)
        values.append(_unreadable_rows(spark, name, f"{root}/{name}/snapshot_date={snapshot_date.isoformat()}"))
    write_day(reduce(DataFrame.unionByName, values + cut), f"{root}/{QUARANTINE}", "snapshot_date", snapshot_date)
    loaded = loaded_tables(spark, output_root, snapshot_date, datasets)
    return reduce(DataFrame.unionByName, [_summary(name, loaded.get(name)) for name in frames])


def _quarantine_rows(dataset: str, df: DataFrame, reason: str) -> DataFrame:
    """The quarantine's columns; those that ``df`` lacks are null."""
    given = [F.col(c) if c in df.columns else F.lit(None) for c in ("record", "page_no", "field", "value")]
    record, page_no, field, value = given
    return df.select(
        F.lit(dataset).alias("dataset"), record.cast("string").alias("record"), page_no.cast("int").alias("page_no"),
        field.cast("string").alias("field"), value.cast("string").alias("value"), F.lit(reason).alias("reason"))


def _unreadable_rows(spark: SparkSession, dataset: str, path: str) -> DataFrame:
    """The unreadable values that were kept beside the rows of a loaded table."""
    schema = EXPORTS[dataset]
    kept = spark.read.schema(T.StructType([*schema.fields, T.StructField(UNREADABLE, UNREADABLE_TYPE)])).parquet(path)
    record = F.col("product.id") if dataset == "api_boms" else F.col(schema.fields[0].name)
    page_no = F.col("page_no") if "page_no" in schema.names else F.lit(None)
    rows = kept.where(F.col(UNREADABLE).isNotNull()).select(record.alias("record"), page_no.alias("page_no"), F.inline(UNREADABLE))
    return _quarantine_rows(dataset, rows, reason="the value has another type than the column")


def quarantined_input(spark: SparkSession, output_root: str, snapshot_date: dt.date) -> DataFrame:
    """What could not be read on one date: ``dataset``, ``record`` (its code or id), ``page_no``,
    ``field`` and ``value`` (null for a record that was cut off) and ``reason``."""
    return spark.read.parquet(f"{output_root.rstrip('/')}/{QUARANTINE}/snapshot_date={snapshot_date.isoformat()}")


def loaded_tables(spark: SparkSession, output_root: str, snapshot_date: dt.date,
                  datasets: Sequence[str] = CSV_EXPORTS + API_PAGES) -> Tables:
    """The tables loaded for one date, ready for any report."""
    return Tables.from_frames(spark, {
        name: spark.read.schema(EXPORTS[name]).parquet(
            f"{output_root.rstrip('/')}/{name}/snapshot_date={snapshot_date.isoformat()}"
        )
        for name in datasets
    })


def _summary(name: str, df: DataFrame) -> DataFrame:
    filled = sum((F.count(c) for c in df.columns[1:]), F.count(df.columns[0]))
    return df.agg(F.count("*").alias("rows"), filled.alias("filled")).select(F.lit(name).alias("dataset"), "rows", "filled")
