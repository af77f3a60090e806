"""The marketplace landing sources and how to read them."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The nine landing sources, in load order, with the id column that must be
# present for a row to be usable downstream (None: the source has no key).
LANDING_TABLES = {
    "shop_orders": "order_id",
    "buyers": "customer_id",
    "merchants": "seller_id",
    "products": "product_id",
    "category_names": "product_category_name",
    "order_lines": "order_id",
    "order_payments": "order_id",
    "order_reviews": "order_id",
    "geo_points": None,
}

INGEST_TS = "landed_at"
SOURCE_FILE = "source_file"


def landing_path(base: str, name: str, kind: str = "parquet") -> str:
    """Location of one landing table under ``base``: a file or a folder of files of this kind."""
    return os.path.join(base, f"{name}.{kind}")


def read_landing(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Scan one landing table; Parquet keeps the scan column-pruned and filter-pushed."""
    return spark.read.parquet(landing_path(base, name))


class LandingTables(Mapping):
    """The landing tables by name; each is opened on first use only."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base, self._open = spark, base, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in LANDING_TABLES:
            raise KeyError(name)
        if name not in self._open:
            self._open[name] = read_landing(self.spark, self.base, name)
        return self._open[name]

    def __iter__(self):
        return iter(LANDING_TABLES)

    def __len__(self) -> int:
        return len(LANDING_TABLES)


def read_all_landing(spark: SparkSession, base: str) -> LandingTables:
    """All nine landing tables, keyed by name, opened lazily."""
    return LandingTables(spark, base)


def csv_scan_raw(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV as all-string columns, every value as it was delivered.

    Quoted fields may hold commas, line breaks and doubled quotes; blanks and
    CR LF inside a field stay, and an empty field is NULL. A record with
    too few or too many fields fails the read. Since a line break
    may lie inside a field, one file is read by one task: large feeds should
    arrive as several files in a folder, all with the same line ends.
    """
    # named, since a detected line end would also replace the CR LF inside fields
    header = spark.read.option("lineSep", "\n").text(path).first()
    line_end = "\r\n" if header and header[0].endswith("\r") else "\n"
    return (spark.read.option("lineSep", line_end).option("header", True).option("inferSchema", False)
            .option("mode", "FAILFAST").option("multiLine", True).option("escape", '"').csv(path))


def with_lineage(df: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Stamp each row with the time of its first load and the path of its file."""
    return df.select("*", F.lit(loaded_at).cast("timestamp").alias("_ingest_ts"),
                     F.col("_metadata.file_path").alias("_source_file"))
