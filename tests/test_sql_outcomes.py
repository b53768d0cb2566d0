"""Outcomes of SQL requests per workbook and day."""

from pyspark.sql import functions as F
from quire.sources.store import BatchStore


def test_a_store_of_one_batch_is_read_without_its_commits(spark, tmp_path):
    store = BatchStore(str(tmp_path), "uri string, n int")
    assert store.only_batch(spark) is None
    for batch_id, rows, only in [(3, [("a", 1)], 3), (4, [("b", 2)], None), (5, [("a", 3), ("b", 4)], 5)]:
        written = spark.createDataFrame(rows, "uri string, n int")
        store.write(written, written, batch_id)
        assert store.only_batch(spark) == only
    assert sorted(map(tuple, store.read_batch(spark, 5).collect())) == sorted(map(tuple, store.read(spark).collect()))
