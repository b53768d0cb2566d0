import math

from pyspark.sql import functions as F

from quire.llm import mixing


def test_sources_reach_their_weights(spark):
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") < 24_000, "a").when(F.col("id") < 29_000, "b").alias("source")
    )
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 1.0), ("x", 5.0), ("y", None)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights, rows=40_000)
    found = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    for source, expected in (("a", 10_000), ("b", 20_000), (None, 10_000)):
        assert abs(found[source] - expected) < 5 * math.sqrt(expected)
    copies = mixed.filter("source = 'b'").groupBy("doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last"))
    assert copies.filter("n != last").count() == 0
    counts = {r["n"]: r["count"] for r in copies.groupBy("n").count().collect()}
    for n in range(1, 9):  # five thousand documents at a rate of four
        expected = 5_000 * math.exp(-4) * 4**n / math.factorial(n)
        assert abs(counts[n] - expected) < 5 * math.sqrt(expected)
    assert mixed.exceptAll(mixing.mix_sources(docs, weights, rows=40_000)).isEmpty()


def test_cumulative_probabilities_reach_one(spark):
    rates = [0.0001, 0.5, 3.0, 250.0, 600.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", mixing._cumulative(F.col("rate")).alias("p"))
    for row in rows.collect():
        assert abs(row["p"][-1] - 1) < 1e-9
        assert abs(row["p"][1] - math.exp(-row["rate"]) * (1 + row["rate"])) < 1e-12


def test_odd_rows(texts, text_rows):
    mixed = mixing.mix_sources(texts)
    assert mixed.columns == [*texts.columns, "copy"]
    assert {r["doc_id"] for r in mixed.collect()} <= {r[0] for r in text_rows}
    assert mixing.mix_sources(texts.limit(0)).count() == 0
    assert mixing.mix_sources(texts, mixing.power_weights(texts).filter("false")).count() == 0


def test_columns_named_like_intermediate_ones_are_kept(texts):
    named = texts.selectExpr("*", "'a' AS source_key", "'b' AS upto", "'c' AS count", "'d' AS place", "'e' AS n", "'f' AS weight")
    mixed = mixing.mix_sources(named)
    assert mixed.columns == [*named.columns, "copy"]
    assert mixed.drop(*named.columns[-6:]).exceptAll(mixing.mix_sources(texts)).isEmpty()
    assert {tuple(r)[-7:-1] for r in mixed.collect()} == {tuple("abcdef")}
