"""Access to the input datasets of one data folder.

A :class:`Tables` object maps a dataset name to a lazily read DataFrame.  It
is built from a folder of Parquet files (``<root>/<name>.parquet``) or from
DataFrames the caller already has, so the reports never name a path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.schemas import EXPORTS

DATASETS = (
    "product_export",
    "sales_lines",
    "order_list",
    "purchase_lines",
    "api_sales_orders",
    "api_purchase_orders",
    "api_products",
    "api_stock",
    "api_boms",
    "supplier_feed_rows",
    "web_pages",
    "second_rival_pages",
    "second_rival_watch",
    "ref_lookups",
)


class Tables:
    """Named input DataFrames, read on first use."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root=root)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        return cls(spark, frames=frames)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"no folder given for dataset {name!r}")
        return f"{self.root}/{name}.parquet"

    def get(self, name: str) -> DataFrame:
        """The dataset, read with its declared schema.

        Declaring the schema binds columns by name and spares Spark a job
        to infer the schema from file footers on every read.
        """
        if name not in self._frames:
            reader = self.spark.read
            if name in EXPORTS:
                reader = reader.schema(EXPORTS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in DATASETS:
            raise AttributeError(name)
        return self.get(name)

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """A copy in which some datasets are replaced."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self.spark, root=self.root, frames=merged)
