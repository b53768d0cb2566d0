"""Distributed numbering and salted joins agree with their plain definitions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.operators.partitioning import dense_index, salted_join


def test_dense_index_equals_row_number_whatever_the_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    for parts in (1, 3, 17):
        got = dense_index(df.repartition(parts), ["k"], start=10, name="n")
        want = df.select("k", "v", (F.row_number().over(Window.orderBy("k")) + 9).cast("bigint").alias("n"))
        assert got.count() == 5000
        assert sorted(got.select("k", "v", "n").collect()) == sorted(want.collect())


def test_salted_join_matches_plain_join_with_a_hot_key(spark):
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        "id",
    )
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("k7", 3), ("absent", 4)], "key string, tag int")
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = salted_join(big, small, ["key"], how=how, spread_by=F.col("id"))
        want = big.join(small, ["key"], how)
        assert sorted(got.collect()) == sorted(want.select(*got.columns).collect()), how
