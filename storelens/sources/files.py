"""Reading exports and writing dated reports.

Reports are written into ``<root>/<name>/report_date=<date>``: a rerun replaces
that date only, and an empty report leaves an empty file.  New files are written
aside and take the place of the old ones when all rows are computed, so a failed
rerun leaves the earlier report as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storelens.operators.relational import sort_columns


#: What could not be read in a row, field by field.
UNREADABLE = "unreadable"
UNREADABLE_TYPE = T.ArrayType(T.StructType([T.StructField("field", T.StringType()), T.StructField("value", T.StringType())]))


def unreadable_values(schema: T.StructType, text: Callable[[str], Column], typed: Callable[[str], Column]) -> Column:
    """The fields of a row whose text has no value of the declared type; null if there are none.

    Blank text counts as missing, not as unreadable.
    """
    fields = [f for f in schema.fields if not isinstance(f.dataType, T.StringType | T.ArrayType | T.StructType)]
    if not fields:
        return F.lit(None).cast(UNREADABLE_TYPE)
    found = F.array_compact(F.array(*(
        F.when(typed(f.name).isNull() & (F.trim(text(f.name)) != ""), F.struct(F.lit(f.name).alias("field"), text(f.name).alias("value")))
        for f in fields
    )))
    return F.when(F.size(found) > 0, found).cast(UNREADABLE_TYPE)


def read_export(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                keep_unreadable: bool = False) -> DataFrame:
    """Reads an export and binds its columns by name to ``schema``.

    Text exports are read with a header, all columns as text, then each
    declared column is picked by its header name and cast with ``try_cast``;
    Spark's CSV reader would otherwise bind a schema by position.
    Descriptions may hold quoted newlines, so CSV is read multi-line.  An unquoted
    empty field is null and a quoted one is empty text; Spark keeps them apart only if
    its stand-in for null is not itself the empty text.

    Text that has no value of its column's type, such as ``1,200`` for a number, becomes
    null; ``keep_unreadable`` adds a column ``unreadable`` with these fields and their text.
    """
    if fmt == "csv":
        raw = (
            spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("encoding", "UTF-8").option("nullValue", "\u0000").csv(path)
        )
        renamed = raw.toDF(*[c.lstrip("\ufeff") for c in raw.columns])
        text = lambda name: F.col(f"`{name}`") if name in renamed.columns else F.lit(None).cast("string")
        cols = [text(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields]
        if keep_unreadable:
            typed = lambda name: text(name).try_cast(schema[name].dataType)
            cols.append(unreadable_values(schema, text, typed).alias(UNREADABLE))
        return renamed.select(*cols)
    raw = spark.read.format(fmt).load(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"export {path} lacks columns {missing}")
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                      balance: bool = True) -> None:
    """Writes ``df`` replacing only the partitions it contains.

    ``balance`` asks adaptive execution to rebalance rows by the partition
    columns first, so each partition is written by few tasks and a large
    day is split instead of landing on one task.
    """
    if balance:
        df = df.hint("rebalance", *partition_by)
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).format(fmt).option("header", True).save(path)
    )


def write_report(df: DataFrame, root: str, name: str, report_date: dt.date, order: Sequence[str] = (),
                 fmt: str = "parquet") -> str:
    """Writes a dated report, replacing only ``report_date``; returns its folder."""
    path = f"{root.rstrip('/')}/{name}"
    write_day(df.orderBy(*sort_columns(order)) if order else df, path, "report_date", report_date, fmt)
    return path


def write_day(df: DataFrame, path: str, column: str, day: dt.date, fmt: str = "parquet") -> None:
    """Writes ``df`` as the whole partition ``column=day``, also if it has no rows.

    Spark writes the rows aside and swaps the partition's folder when all are written,
    so the old rows stay readable if ``df`` fails.  Such a write leaves the partition
    alone if there are no rows; then an empty file replaces it.
    """
    written = Observation()
    rows = df.drop(column).observe(written, F.count(F.lit(1)).alias("rows")).withColumn(column, F.lit(day))
    write_partitioned(rows, path, [column], fmt, balance=False)
    if not written.get["rows"]:
        empty = df.sparkSession.createDataFrame([], df.drop(column).schema)
        empty.write.mode("overwrite").format(fmt).option("header", True).save(f"{path}/{column}={day.isoformat()}")


def read_report(spark: SparkSession, root: str, name: str, report_date: dt.date) -> DataFrame:
    """One date of a written report (Parquet), without the date column."""
    path = f"{root.rstrip('/')}/{name}/report_date={report_date.isoformat()}"
    return spark.read.parquet(path)


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet dataset, or ``None`` when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e) or "does not exist" in str(e):
            return None
        raise


def snapshot_path(root: str, dataset: str, day: dt.date, extension: str = "csv") -> str:
    """The day's export file, named ``<dataset>-dd-mm-YYYY.<extension>``."""
    return f"{root.rstrip('/')}/{dataset}-{day.strftime('%d-%m-%Y')}.{extension}"


def read_snapshot(spark: SparkSession, root: str, dataset: str, day: dt.date, schema: T.StructType,
                  fmt: str = "csv", keep_unreadable: bool = False) -> DataFrame:
    """Reads the export of ``dataset`` taken on ``day``, bound by column name."""
    return read_export(spark, snapshot_path(root, dataset, day, fmt), schema, fmt, keep_unreadable)
