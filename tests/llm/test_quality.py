import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from quire.llm import quality
from quire.sources.tables import read_table


def test_held_out_labels_are_predicted(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    trained = labels.filter("doc_id % 3 != 0")
    graded = quality.grade_documents(docs, trained).join(labels.filter("doc_id % 3 = 0"), "doc_id")
    rows = graded.select("quality", "grade.keep").collect()
    assert len(rows) > 80
    right = np.mean([r["keep"] == bool(r["quality"]) for r in rows])
    clean = np.mean([r["keep"] for r in rows if r["quality"]])
    assert right > 0.95 and clean > 0.97


def test_odd_rows(spark, texts, text_rows):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (3, None), (None, 1), (99, 0)], "doc_id long, quality int")
    graded = quality.grade_documents(texts, labels)
    assert graded.columns == ["doc_id", "text", "source", "lang", "score", "grade"]
    rows = graded.select("doc_id", "grade.*").collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(r[0] for r in text_rows)
    assert not any(r["keep"] for r in rows if r["doc_id"] in (20, 21, 22))
    assert all(0 <= r["quality"] <= 1 for r in rows)
    none = quality.grade_documents(texts, labels.filter("doc_id < 0"))
    assert none.filter("grade.evidence != 0 and trim(text) != ''").count() <= 1
    assert quality.grade_documents(texts.limit(0), labels).count() == 0


def test_sparse_sites_are_drawn_to_the_rest(spark):
    rows = [("big", "a", 900.0, 1000), ("bad", "a", 100.0, 1000), ("tiny", "a", 0.0, 1), ("big", "b", 0.0, 2)]
    found = quality.site_counts(spark.createDataFrame(rows, "site string, section string, good double, n long"))
    found = found.withColumn("site_good", quality.site_posterior(F.col("counts"), F.lit(0.0)))
    share = {(r["site"], r["section"]): r["site_good"] for r in found.collect()}
    assert share["big", "a"] > 0.85 and share["bad", "a"] < 0.15
    assert 0.3 < share["tiny", "a"] < 0.55 and 0.3 < share["big", "b"] < share["big", "a"]


def test_grades_equal_those_worked_out_row_by_row(texts, text_rows, spark):
    labels = spark.createDataFrame([(k, k % 2) for k in range(12)], "doc_id long, quality int")
    # Columns named like intermediate ones are kept.
    docs = texts.withColumn("counts", F.lit("c")).withColumn("site_key", F.lit("k")).withColumn("evidence", F.lit("e"))
    graded = quality.grade_documents(docs, labels)
    assert graded.columns == [c for c in docs.columns if c != "grade"] + ["grade"]
    rows = graded.collect()
    assert {(r["counts"], r["site_key"], r["evidence"]) for r in rows} == {("c", "k", "e")}

    # Both kinds of labels are equally frequent, so a document's own chance comes from its evidence alone.
    own = [1 / (1 + math.exp(-r["grade"]["evidence"])) for r in rows]
    sites, sections = defaultdict(list), defaultdict(list)
    for k, r in enumerate(rows):
        sites[r["source"]].append(k)
        sections[r["source"], r["lang"]].append(k)

    def pull(groups):
        share = min(max(sum(own) / len(own), 0.01), 0.99)
        apart = sum(len(g) * (sum(own[k] for k in g) / len(g) - share) ** 2 for g in groups) / len(own)
        within = share * (1 - share)
        return share, min(max(within / max(apart - within * len(groups) / len(own), 1e-6) - 1, 10), 10_000)

    share, site_pull = pull(sites.values())
    _, section_pull = pull(sections.values())
    for k, r in enumerate(rows):
        others = [own[j] for j in sites[r["source"]] if j != k]
        near = [own[j] for j in sections[r["source"], r["lang"]] if j != k]
        parent = (sum(others) + site_pull * share) / (len(others) + site_pull)
        good = min(max((sum(near) + section_pull * parent) / (len(near) + section_pull), 0.05), 0.99)
        odds = math.exp(r["grade"]["evidence"]) * good / (1 - good)
        assert math.isclose(r["grade"]["site_good"], good, rel_tol=1e-9)
        assert math.isclose(r["grade"]["quality"], odds / (1 + odds), rel_tol=1e-9, abs_tol=1e-12)
