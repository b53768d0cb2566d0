"""Session settings and the shared store location."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every quire job expects: UTC timestamps, adaptive execution with
# skew splitting, and Arrow for the few Python decoders.  Batches for Python are
# limited by size: 10,000 files, Spark's limit by number, can be any size.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def apply_recommended_conf(spark: SparkSession) -> SparkSession:
    """Set the runtime settings quire relies on (idempotent)."""
    for key, value in RECOMMENDED_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    quire writes its stores (chunks, manifests, assets, ledger snapshots,
    stream checkpoints) below this folder unless a caller passes a path.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder all executors share"
        )
    return root


def store_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint root, for job outputs."""
    return os.path.join(checkpoint_root(spark), "quire", *parts)
