"""Keyed Parquet stores written one batch at a time.

Parquet has no MERGE, so each store keeps immutable batches::

    <root>/data/store_batch=<n>/      rows written by batch n
    <root>/commits/store_batch=<n>/   the keys batch n (re)wrote, written last

Replaying batch ``n`` overwrites both folders, so a retried or restarted
batch is idempotent.  Readers take, for every key, the rows of its latest
committed batch: rewriting a document replaces all of its earlier rows at
once, and a batch that failed before its commit is invisible.

Clustered stores hash-partition each batch on its full sort order, not on
the key alone, so a key holding a third of the batch is still split over
many tasks (and no sampling pass recomputes the input); files are sorted,
so a reader of one key skips other row groups by their statistics.  Stores
whose rows already arrive grouped (one row per key, or a document's rows
made by one task) are only sorted within partitions, without a shuffle.
"""

from __future__ import annotations

import os
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Partition column of the batch folders; distinct from any stored column
# (manifests carry their own ``batch_id``).
BATCH = "store_batch"


def new_batch() -> int:
    """A batch id later than those of all earlier runs: microseconds since 1970."""
    return time.time_ns() // 1000


def _schema(ddl: str | StructType) -> StructType:
    return ddl if isinstance(ddl, StructType) else StructType.fromDDL(ddl)


class BatchStore:
    """A keyed store of Parquet batches under ``root``."""

    def __init__(self, root: str, schema: str | StructType, key: str = "uri", order: list[str] | None = None,
                 cluster: bool = True):
        self.root = root
        self.schema = _schema(schema)
        self.key = key
        self.order = order or [key]
        self.cluster = cluster

    @property
    def data_path(self) -> str:
        return os.path.join(self.root, "data")

    @property
    def commits_path(self) -> str:
        return os.path.join(self.root, "commits")

    def write(self, rows: DataFrame, keys: DataFrame | None, batch_id: int, partitions: int | None = None) -> None:
        """Write ``rows`` as batch ``batch_id`` and commit every key in ``keys``.

        ``keys`` lists every key the batch processed, including keys that
        produced no rows, so their older rows disappear from reads.  None
        stands for the keys of ``rows``, read back from what was written.
        """
        cols = [f.name for f in self.schema.fields]
        data = rows.select(*cols)
        if self.cluster:
            n = partitions or rows.sparkSession.sparkContext.defaultParallelism
            data = data.repartition(n, *self.order)
        (
            data.sortWithinPartitions(*self.order)
            .write.mode("overwrite")
            .parquet(os.path.join(self.data_path, f"{BATCH}={batch_id}"))
        )
        if keys is None:
            keys = self.read_batch(rows.sparkSession, batch_id)
        (
            keys.select(self.key)
            .distinct()
            .write.mode("overwrite")
            .parquet(os.path.join(self.commits_path, f"{BATCH}={batch_id}"))
        )

    def latest(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """``(key, store_batch)`` of each key's latest committed batch
        (only batches below ``before`` when given)."""
        key_type = self.schema[self.key].dataType.simpleString()
        commits = (
            spark.read.schema(f"{self.key} {key_type}, {BATCH} bigint")
            .option("basePath", self.commits_path)
            .parquet(self.commits_path)
        )
        if before is not None:
            commits = commits.filter(F.col(BATCH) < before)
        return commits.groupBy(self.key).agg(F.max(BATCH).alias(BATCH))

    def last_batch(self, spark: SparkSession) -> int:
        """The latest committed batch id, or 0 before any commit."""
        try:
            return self.latest(spark).agg(F.max(BATCH)).first()[0] or 0
        except AnalysisException:
            return 0

    def only_batch(self, spark: SparkSession) -> int | None:
        """The batch that wrote every row, if no other one was committed: ``read_batch`` is then all of the store."""
        try:
            first, last = self.latest(spark).agg(F.min(BATCH), F.max(BATCH)).first()
        except AnalysisException:
            return None
        # An earlier batch whose keys were all written again has no rows that count.
        return last if first == last else None

    def read_batch(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that one batch wrote.  They stay readable whatever later runs do."""
        try:
            data = spark.read.schema(self.schema).parquet(os.path.join(self.data_path, f"{BATCH}={batch_id}"))
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        return data.select(*[f.name for f in self.schema.fields])

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """Rows of every key's latest committed batch (empty before any
        commit); with ``before``, the state as it was before that batch."""
        schema = StructType(self.schema.fields + _schema(f"{BATCH} bigint").fields)
        try:
            latest = self.latest(spark, before)
            data = spark.read.schema(schema).option("basePath", self.data_path).parquet(self.data_path)
        except AnalysisException:
            return spark.createDataFrame([], self.schema)
        rows = data.join(latest, [self.key, BATCH], "left_semi")
        return rows.select(*[f.name for f in self.schema.fields])
