"""Streaming ingestion ends where the ledger rules and the batch pipeline say.

The expected ledger is built in plain Python from the starting ledger, the
arrival records and each file's status from one batch ingestion.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quire.functions.uri import canonical_uri
from quire.plans.ingest import ingest_batch
from quire.sources.tables import read_table
from quire.streaming.ingest import ingest_stream


def expected_ledger(spark, root):
    start = {r.uri: r for r in read_table(spark, root, "ledger").collect()}
    arrivals = read_table(spark, root, "arrivals").select(canonical_uri(F.col("uri")).alias("uri"), "poll_id")
    first_poll = {r.uri: r.p for r in arrivals.groupBy("uri").agg(F.min("poll_id").alias("p")).collect()}
    batch = {r.uri: r.status for r in ingest_batch(spark, root).collect()}
    next_id = max((r.id for r in start.values()), default=0) + 1
    ids = {u: r.id for u, r in start.items()}
    for uri in sorted((u for u in first_poll if u not in start), key=lambda u: (first_poll[u], u)):
        ids[uri] = next_id
        next_id += 1
    want = {}
    for uri in set(start) | set(first_poll):
        row = start.get(uri)
        if row is not None and row.status == "processing":
            want[uri] = (ids[uri], "processing", row.error)
        elif row is not None and row.status in ("success", "failed") and uri not in first_poll:
            want[uri] = (ids[uri], row.status, row.error)
        elif batch.get(uri) == "ok":
            want[uri] = (ids[uri], "success", None)
        else:
            want[uri] = (ids[uri], "failed", "non-empty")
    return want


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_stream_matches_rules_and_batch_outcomes(spark, request, tmp_path, sample):
    root = request.getfixturevalue(sample)
    if not os.path.exists(os.path.join(root, "arrivals.parquet")):
        pytest.skip("no arrival records in this sample")
    got_df = ingest_stream(
        spark, root, read_table(spark, root, "inbox"), read_table(spark, root, "ledger"),
        read_table(spark, root, "mime_allow"), pattern="arrivals.parquet", root=str(tmp_path / "stream"),
    )
    got = {r.uri: (r.id, r.status, r.error) for r in got_df.collect()}
    want = expected_ledger(spark, root)
    assert set(got) == set(want)
    for uri, (wid, wstatus, werror) in want.items():
        gid, gstatus, gerror = got[uri]
        assert (gid, gstatus) == (wid, wstatus), uri
        if werror == "non-empty":
            assert gerror, uri
        else:
            assert gerror == werror, uri
    # A restart from the checkpoint changes nothing.
    again = ingest_stream(
        spark, root, read_table(spark, root, "inbox"), read_table(spark, root, "ledger"),
        read_table(spark, root, "mime_allow"), pattern="arrivals.parquet", root=str(tmp_path / "stream"),
    )
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got_df.collect()))
