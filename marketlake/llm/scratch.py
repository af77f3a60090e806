"""Tables that an operator writes between its steps, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.session import work_dir


class Scratch:
    """A fresh folder for one run; tables in it survive the loss of executors and cut the lineage."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = work_dir(spark, f"{purpose}-{uuid.uuid4().hex}")
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table under this run's folder and return a scan of it."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove tables that this run wrote and nothing reads any more."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            if name in self._made:
                path = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(conf).delete(path, True)
                self._made.discard(name)
