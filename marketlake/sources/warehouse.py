"""A layered table store on plain Parquet folders.

Each layer (raw, clean, star, features, ...) is a folder under one root;
each table is a Parquet folder replaced whole, except the history tables,
which only ever receive appends. Tables and models learnt from the sources are
kept per version of the sources, so new landings never meet an old model.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


VERSIONED_LAYERS = ("features", "models", "scores")


class Warehouse:
    """Named tables in layers under a root folder shared by the cluster."""

    def __init__(self, spark: SparkSession, root: str, version: str = "current"):
        self.spark = spark
        self.root = root
        self.version = version

    def path(self, layer: str, name: str) -> str:
        if layer in VERSIONED_LAYERS:
            layer = os.path.join(layer, self.version)
        return os.path.join(self.root, layer, name)

    def exists(self, layer: str, name: str) -> bool:
        """True when the table has been written completely (Spark's success marker)."""
        jvm = self.spark.sparkContext._jvm
        jpath = jvm.org.apache.hadoop.fs.Path(os.path.join(self.path(layer, name), "_SUCCESS"))
        fs = jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(jpath))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace the table whole and return a scan of what was written.

        Reading back cuts the lineage, so later steps start from the stored
        table instead of recomputing its plan. A rerun on the same input
        writes the same rows.
        """
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name))
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Append rows, creating the table on first use; earlier rows are never touched."""
        df.write.mode("append").parquet(self.path(layer, name))
        return self.read(layer, name)

    def read_or_empty(self, layer: str, name: str, schema) -> DataFrame:
        try:
            return self.read(layer, name)
        except AnalysisException:
            return self.spark.createDataFrame([], schema)


def missing_sources(spark: SparkSession, paths: dict[str, str]) -> list[str]:
    """Names whose path does not exist (checked on the cluster's file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for name, p in paths.items():
        jpath = jvm.org.apache.hadoop.fs.Path(p)
        if not jpath.getFileSystem(conf).exists(jpath):
            missing.append(name)
    return missing


def empty_counts_error(counts: dict[str, int]) -> str | None:
    empty = sorted(n for n, c in counts.items() if c == 0)
    return f"empty source tables: {', '.join(empty)}" if empty else None

