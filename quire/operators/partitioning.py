"""Partitioning helpers: spreading Python work, skew-safe joins, dense ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Replicas of the small side in a salted join; the big side is spread over
# this many sub-keys, so one hot key is split over as many tasks.
DEFAULT_SALTS = 16


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` over the cluster when it arrives in fewer
    partitions than there are cores (a small table stored as one file).

    Large inputs already arrive split by the file scan, so nothing moves.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


def salted_join(
    big: DataFrame,
    small: DataFrame,
    on: list[str],
    how: str = "inner",
    spread_by: Column | None = None,
    salts: int = DEFAULT_SALTS,
) -> DataFrame:
    """Equi-join a large table to a per-key table whose keys may be hot.

    ``big`` rows get a salt from ``spread_by`` (a column varying within a
    key, such as a row number); ``small`` rows are replicated once per salt.
    A key holding a third of ``big`` is then joined by ``salts`` tasks
    instead of one.  ``small`` grows by ``salts`` times, so it must be
    per-key metadata, not data.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    salt_src = spread_by if spread_by is not None else F.rand(17)
    b = big.withColumn("__salt", F.pmod(F.xxhash64(salt_src), F.lit(salts)).cast("int"))
    s = small.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return b.join(s, on=[*on, "__salt"], how=how).drop("__salt")


def dense_index(df: DataFrame, order: list[str], start: Column | int = 0, name: str = "idx") -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order`` without a global window.

    Rows are range-partitioned and sorted by ``order``; each partition counts
    its rows, a running sum over the (few) partition counts gives offsets,
    and each row adds its position within its partition.  Work and memory per
    task stay bounded however many rows there are.  ``order`` must be unique.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    local = ordered.withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    local = local.withColumn("__pos", F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33))
    # Partition ids depend on how adaptive execution coalesces the range
    # partitions, which may differ between two reads of one plan; fixing them
    # once keeps the counts and the rows in agreement.
    local = local.checkpoint(eager=True)
    counts = local.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__pid",
        (F.sum("__n").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1))).alias("__off"),
    ).fillna(0, subset=["__off"])
    start_col = start if isinstance(start, Column) else F.lit(start)
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = local.join(F.broadcast(offsets), "__pid").withColumn(
        name, (start_col + F.col("__off") + F.col("__pos")).cast("bigint")
    )
    return out.drop("__pid", "__mid", "__pos", "__off")
