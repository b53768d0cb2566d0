"""Streaming jobs equal their batch counterparts, and restarts or replays
of the same records add nothing."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quire.functions.uri import canonical_uri
from quire.sources.store import BatchStore

H = dt.datetime(2024, 1, 2, 10, 0, 0)


def write_arrivals(folder: str, name: str, rows: list[tuple]) -> None:
    os.makedirs(folder, exist_ok=True)
    table = pa.table(
        {
            "poll_id": pa.array([r[0] for r in rows], pa.int64()),
            "uri": pa.array([r[1] for r in rows], pa.string()),
            "seen_at": pa.array([r[2] for r in rows], pa.timestamp("us")),
        }
    )
    pq.write_table(table, os.path.join(folder, name))


FIRST = [
    (1, "file:///srv/inbox/a.md", H),
    (1, "file:///srv/inbox/a.md", H),  # delivered twice
    (1, "file:///srv/inbox/b c.md", H + dt.timedelta(minutes=5)),  # unencoded
    (2, "file:///srv/inbox/b%20c.md", H + dt.timedelta(minutes=5)),
    (2, "file:///srv/inbox/missing.md", None),
]
SECOND = [
    (3, "file:///srv/inbox/a.md", H + dt.timedelta(hours=2)),
    (9, "file:///srv/inbox/late.md", H + dt.timedelta(minutes=30)),  # late for the first hour
    (2, "file:///srv/inbox/missing.md", None),  # replay
]


def batch_distinct(spark, rows):
    df = spark.createDataFrame(rows, "poll_id bigint, uri string, seen_at timestamp")
    return df.select(canonical_uri(F.col("uri")).alias("uri"), "poll_id", "seen_at").distinct()


def test_batch_store_replay_overwrites_and_keys_without_rows_vanish(spark, tmp_path):
    store = BatchStore(str(tmp_path / "store"), "uri string, v int", order=["uri", "v"])
    rows = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "uri string, v int")
    store.write(rows, rows.select("uri"), 1)
    redo = spark.createDataFrame([("a", 9)], "uri string, v int")
    store.write(redo, spark.createDataFrame([("a",), ("b",)], "uri string"), 2)
    assert sorted(map(tuple, store.read(spark).collect())) == [("a", 9)]
    store.write(redo, spark.createDataFrame([("a",), ("b",)], "uri string"), 2)  # replayed batch
    assert sorted(map(tuple, store.read(spark).collect())) == [("a", 9)]
    assert sorted(map(tuple, store.read(spark, before=2).collect())) == [("a", 1), ("a", 2), ("b", 3)]
