"""Run array functions over the texts of a table, and number rows without gaps.

The text operators are functions of an Arrow array of texts. The helpers here
run them where the rows are (no shuffle), in blocks of bounded size, so a task
holds one Arrow batch and the arrays of one block at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storelens.llm.words import text_blocks
from storelens.session import checkpoint_root, ship_package

Measure = Callable[[pa.Array, pa.RecordBatch], Sequence[np.ndarray | pa.Array | list]]


def measure(docs: DataFrame, keep: Sequence[str], schema: str, fn: Measure, text: str = "text") -> DataFrame:
    """One row per document: the ``keep`` columns, then what ``fn`` returns for its text.

    ``fn`` gets a block of texts and the ``keep`` columns of the same rows, and
    returns one array for each column of ``schema``. Other columns of ``docs``
    are not read, so their names do not matter.
    """
    ship_package(docs.sparkSession)
    narrow = docs.select(*keep, F.col(text).cast("string").alias("_text"))
    added = StructType.fromDDL(schema)
    out = StructType([*(narrow.schema[name] for name in keep), *added])
    names = [field.name for field in out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(len(keep))
            for first, end in text_blocks(texts):
                rows = batch.slice(first, end - first)
                results = [x if isinstance(x, pa.Array) else pa.array(x) for x in fn(rows.column(len(keep)), rows)]
                yield pa.RecordBatch.from_arrays([*rows.columns[: len(keep)], *results], names)

    return narrow.mapInArrow(run, out)


def gather(docs: DataFrame, keep: Sequence[str], schema: str,
           fn: Callable[[Iterator[tuple[pa.Array, pa.RecordBatch]]], Iterator[pa.RecordBatch]],
           text: str = "text") -> DataFrame:
    """What ``fn`` returns for all text blocks of a partition, for instance counts summed within it."""
    ship_package(docs.sparkSession)
    narrow = docs.select(*keep, F.col(text).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def blocks() -> Iterator[tuple[pa.Array, pa.RecordBatch]]:
            for batch in batches:
                for first, end in text_blocks(batch.column(len(keep))):
                    rows = batch.slice(first, end - first)
                    yield rows.column(len(keep)), rows

        yield from fn(blocks())

    return narrow.mapInArrow(run, schema)


def keep_where(docs: DataFrame, test: Callable[[pa.Array], np.ndarray], text: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text passes ``test``."""
    ship_package(docs.sparkSession)
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            passed = [np.asarray(test(texts.slice(a, b - a)), bool) for a, b in text_blocks(texts)]
            if passed:
                yield batch.filter(pa.array(np.concatenate(passed)))

    return docs.mapInArrow(run, docs.schema)


def saved(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared checkpoint folder."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def numbered(rows: DataFrame, group: str, order: Sequence[str], into: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``into``.

    ``rows`` must come straight from ``saved``: rows are counted per group and
    stored partition, and a row's number is its place within that part plus the
    sizes of the parts before. No task sorts more of a group than one partition
    holds, however large the group.
    """
    placed = rows.withColumn("_part", F.spark_partition_id())
    parts = placed.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"),
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
    )
    place = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        placed.withColumn("_place", place)
        .join(parts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(into, F.col("_before") + F.col("_place") - 1)
        .select(*rows.columns, into)
    )
