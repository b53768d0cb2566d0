"""Large and awkward inputs, made up for the tests, that must neither fail nor crawl."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from quire.functions.text import is_blank, py_strip
from quire.operators.manifest import ingest_outcomes
from quire.operators.splitters import split_by_size, split_sections
from quire.sources.store import BatchStore, new_batch


def test_long_section_and_long_white_space(spark):
    start = time.monotonic()
    text = "some words of a paragraph\n\n" * 400_000
    sections = split_sections(text)
    assert len(sections) == 1 and len(split_by_size(sections[0][1])) > 10_000
    rows = spark.createDataFrame([("a" + " " * 1_000_000 + "b ",), (" \t \n",), ("",), (None,)], "t string")
    found = rows.select(F.length(py_strip(F.col("t"))).alias("n"), is_blank(F.col("t")).alias("blank")).collect()
    assert [tuple(r) for r in found] == [(1_000_002, False), (0, True), (0, True), (None, None)]
    assert time.monotonic() - start < 60


def test_partial_rerun_keeps_other_keys_and_earlier_results(spark, tmp_path):
    store = BatchStore(str(tmp_path / "store"), "uri string, n int")
    first, second = new_batch(), new_batch() + 1
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "uri string, n int")
    store.write(rows, rows.select("uri"), first)
    earlier = store.read_batch(spark, first)
    again = spark.createDataFrame([("a", 2)], "uri string, n int")
    store.write(again, again.select("uri"), second)
    assert sorted(map(tuple, store.read(spark).collect())) == [("a", 2), ("b", 1)]
    assert sorted(map(tuple, earlier.collect())) == [("a", 1), ("b", 1)]


def test_status_without_its_field_is_no_success(spark):
    rows = [("u", "d", 1, '{"reason": "x"}', None)]
    sidecars = spark.createDataFrame(rows, "uri string, doc_name string, batch_id long, status_json string, metadata_json string")
    sidecars = sidecars.withColumn("written_at", F.current_timestamp())
    assert ingest_outcomes(sidecars).first()["succeeded"] is False


def test_python_gets_many_files_in_batches_of_bounded_size(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    files = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).cast("binary").alias("content"))
    found = [r.size for r in files.mapInArrow(sizes, "size long").collect()]
    assert sum(found) >= 40 << 20
    assert max(found) < 12 << 20
