"""Tables written between the steps of one operator run.

They cut the lineage, survive lost executors and are read by later steps
without repeating earlier ones.  They live in a new folder below
``spark.checkpoint.dir``, which all executors share.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quire.session import store_path


class Scratch:
    """Named tables of one run.  Only tables written by this object are ever removed."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = store_path(spark, "scratch", f"{purpose}-{uuid.uuid4().hex}")
        self._made: set[str] = set()

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return it as read back."""
        path = f"{self.root}/{name}"
        self._made.add(name)
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, name: str) -> None:
        """Remove a table that no later step reads."""
        if name in self._made:
            self._made.discard(name)
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
