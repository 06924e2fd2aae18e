"""Small relational building blocks shared by the reports."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the first by ``order``.

    Written as an aggregate (``min_by``) rather than a ranked window, so a
    key holding many rows is reduced map-side instead of in one task.
    """
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*others), F.struct(*order)).alias("_first")
    )
    return picked.select(*keys, "_first.*")


def dense_number(df: DataFrame, order: Sequence[Column], start: int, name: str) -> DataFrame:
    """Numbers the distinct rows of a small frame from ``start`` in ``order``.

    The window has no partition, so use it only on frames with a bounded
    number of rows (one per supplier, say).
    """
    return df.withColumn(name, F.lit(start) + F.dense_rank().over(Window.orderBy(*order)) - 1)


def sort_columns(spec: Sequence[str]) -> list[Column]:
    """Sort keys from names; a leading ``-`` sorts descending.  Nulls go last."""
    return [F.desc_nulls_last(s[1:]) if s.startswith("-") else F.asc_nulls_last(s) for s in spec]


def fill_defaults(df: DataFrame, defaults: dict, placeholders: dict | None = None) -> DataFrame:
    """Fills nulls with defaults; ``placeholders`` first turn a stand-in value
    (such as a rebate of 0) into null so it takes the default too."""
    placeholders = placeholders or {}
    out = {}
    for c, v in defaults.items():
        col = F.col(c)
        if c in placeholders:
            col = F.when(col != F.lit(placeholders[c]), col)
        out[c] = F.coalesce(col, F.lit(v))
    return df.withColumns(out)


def split_missing(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """(rows with all ``cols`` present, rows lacking any of them)."""
    present = F.lit(True)
    for c in cols:
        present = present & F.col(c).isNotNull()
    return df.where(present), df.where(~present)


def filter_values(df: DataFrame, col: str, values: Iterable, exclude: bool = False) -> DataFrame:
    """Keeps rows whose value is listed, or with ``exclude`` drops them.

    Excluding keeps rows whose value is null, as a list of exclusions does
    not name them.
    """
    listed = F.col(col).isin(*list(values))
    return df.where(~F.coalesce(listed, F.lit(False)) if exclude else listed)


def changed_rows(df: DataFrame, old: str, new: str, null_as: str | None = None) -> DataFrame:
    """Rows where two columns differ; ``null_as`` compares a null as that value."""
    a, b = F.col(old), F.col(new)
    if null_as is not None:
        a, b = F.coalesce(a, F.lit(null_as)), F.coalesce(b, F.lit(null_as))
    return df.where(~a.eqNullSafe(b))


def join_on_clean_key(left: DataFrame, right: DataFrame, left_key: Column, right_key: Column,
                      how: str = "left") -> DataFrame:
    """Joins on cleaned keys (see ``functions.clean_key``); null keys never match."""
    lk, rk = "_left_key", "_right_key"
    joined = left.withColumn(lk, left_key).join(right.withColumn(rk, right_key), F.col(lk) == F.col(rk), how)
    return joined.drop(lk, rk)


def sum_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Grouped sums, combined map-side; null keys dropped, an all-null sum is 0."""
    grouped = df
    for k in keys:
        grouped = grouped.where(F.col(k).isNotNull())
    return grouped.groupBy(*keys).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in cols])


def pivot_sum(df: DataFrame, key: str, col: str, values: Sequence, measure: str, prefix: str) -> DataFrame:
    """One zero-filled sum column per listed value of ``col``.

    Conditional sums over known values need no job to discover the values
    and give fixed columns even when a value has no rows.
    """
    zero = F.lit(0.0)
    return df.groupBy(key).agg(
        *[F.sum(F.when(F.col(col) == v, F.col(measure)).otherwise(zero)).alias(f"{prefix}{v}") for v in values]
    )


def latest_per_key(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    Rows that tie on ``order`` must be identical copies.  Written as a
    ``max_by`` aggregate, so copies are combined inside each map task before
    the shuffle: a key saved very many times (a third of all rows, say) sends
    at most one row per task across the network.  Spark runs it as a
    sort-based aggregate because the rows are wide.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_v")).select(key, "_v.*")
