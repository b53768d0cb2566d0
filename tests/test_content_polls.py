"""Two polls of small folders; all files are made up for the tests."""

import datetime as dt
import os

import pytest

from quire.sources.outputs import Outputs
from quire.sources.tables import SCHEMAS
from quire.streaming import folder

DAY = dt.datetime(2024, 5, 1)
LATER = DAY + dt.timedelta(days=7)


def files(spark, *found):
    rows = [(f"file:///in/{name}", name, len(data), time, data) for name, data, time in found]
    return spark.createDataFrame(rows, SCHEMAS["inbox"])


@pytest.fixture(scope="module")
def polls(spark):
    first = files(
        spark, ("b.txt", b"same", DAY), ("a.txt", b"same", DAY), ("a.md", b"same", DAY), ("c.txt", b"old", DAY),
        ("d.txt", b"old", DAY), ("e.txt", b"", DAY), ("f.docx", b"PK broken", DAY), ("g.txt", b"gone", DAY),
    )
    second = files(
        spark, ("a.txt", b"same", LATER), ("0.txt", b"same", LATER), ("c.txt", b"new", LATER), ("d.txt", b"old", DAY),
        ("f2.docx", b"PK broken", LATER), ("h.txt", b"new", LATER),
    )
    return first, second


@pytest.fixture(scope="module")
def allowed(spark):
    types = ["text/plain", "text/markdown", "application/vnd.openxmlformats-officedocument.wordprocessingml.document"]
    return spark.createDataFrame([(t, "text") for t in types], SCHEMAS["mime_allow"])


def test_texts_to_embed_and_to_drop(spark, polls, allowed, tmp_path):
    first, second = polls
    assert folder.poll(spark, first, allowed, str(tmp_path)) == 1
    extra = files(spark, ("d.txt", b"newer", LATER))
    assert folder.poll(spark, second.filter("file_name != 'd.txt'").union(extra), allowed, str(tmp_path)) == 2
    chunks = Outputs(f"{tmp_path}/outputs").chunks
    found = {(r.text, r.change, r.n_chunks) for r in folder.changed_texts(chunks, spark, 2).collect()}
    assert found == {("new", "embed", 2), ("newer", "embed", 1), ("old", "drop", 2)}
    assert folder.changed_texts(chunks, spark, 3).isEmpty()
