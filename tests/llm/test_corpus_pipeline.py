import corpus_pipeline
import pytest

from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder of tables with a made-up benchmark of one item."""
    root = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(1, prose(90, 30))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return str(root)


def left(stage, spark, folder, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    return sorted(map(tuple, found.collect()), key=str)


def test_leaks_without_an_id_or_with_a_shared_one(spark, folder):
    leak, clean = f"{prose(1, 50)} {prose(90, 30)} {prose(2, 50)}", prose(3, 100)
    rows = [(None, leak), (None, clean), (7, leak), (7, clean)]
    assert left(corpus_pipeline.drop_benchmark_leaks, spark, folder, rows) == [(7, clean), (None, clean)]


def test_one_row_of_each_group_stays(spark, folder):
    a, b, c, d = (prose(k, 200) for k in range(4))
    rows = [(None, a), (5, a), (2, a), (5, b), (5, c), (None, c), (None, d), (None, d), (2, a)]
    assert left(corpus_pipeline.keep_one_of_each, spark, folder, rows) == sorted([(2, a), (5, b), (5, c), (None, d)], key=str)


def test_rows_without_an_id_are_mixed_one_by_one(spark, folder):
    rows = [(None, prose(k, 20)) for k in range(60)]
    docs = spark.createDataFrame([(*r, "s") for r in rows], "doc_id long, text string, source string")
    kept = {r["text"] for r in corpus_pipeline.mix(spark, docs, folder).collect()}
    assert 0 < len(kept) < 60
