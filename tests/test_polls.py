"""Polling a folder and replaying failures, over a few files made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quire.plans.replay import replay
from quire.sources.outputs import Outputs
from quire.sources.tables import SCHEMAS
from quire.streaming.folder import arrival_log, poll, seen_files, watch_folder

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture()
def mime_allow(spark):
    return spark.createDataFrame([("text/plain", "text"), ("text/markdown", "text"), ("application/pdf", "pdf")],
                                 SCHEMAS["mime_allow"])


def listing(spark, *files):
    return spark.createDataFrame(
        [(f"file:///in/{name}", name, len(data), DAY + dt.timedelta(days=day), bytearray(data)) for name, data, day in files],
        SCHEMAS["inbox"],
    )


def outcomes(spark, base):
    return {r.uri.rpartition("/")[2]: (r.status, r.reason, r.n_chunks) for r in seen_files(base).read(spark).collect()}


def test_polls_ingest_only_new_and_redropped_files(spark, tmp_path, mime_allow):
    base = str(tmp_path / "watch")
    first = listing(spark, ("kept.txt", b"one", 2), ("older.txt", b"two", 2), ("gone.txt", b"three", 2), ("bad.pdf", b"x", 2))
    assert poll(spark, first, mime_allow, base) == 1
    assert outcomes(spark, base) == {
        "kept.txt": ("ok", None, 1), "older.txt": ("ok", None, 1), "gone.txt": ("ok", None, 1),
        "bad.pdf": ("failed", "pdf_conversion_failed", 0),
    }
    assert poll(spark, first, mime_allow, base) == 0

    # Other bytes with the same time are not noticed; an older time is.
    second = listing(spark, ("kept.txt", b" ", 2), ("older.txt", b" ", 1), ("new.png", b"y", 3))
    assert poll(spark, second, mime_allow, base) == 2
    assert outcomes(spark, base) == {
        "kept.txt": ("ok", None, 1), "older.txt": ("needs_intervention", "no_content_extracted", 0),
        "gone.txt": ("ok", None, 1), "bad.pdf": ("failed", "pdf_conversion_failed", 0),
        "new.png": ("failed", "unsupported_mime_type", 0),
    }
    chunks = Outputs(os.path.join(base, "outputs")).chunks.read(spark)
    assert sorted(r.text for r in chunks.collect()) == ["one", "three"]
    arrivals = arrival_log(base).read_batch(spark, 2)
    assert sorted((r.poll_id, r.uri) for r in arrivals.collect()) == [(2, "file:///in/new.png"), (2, "file:///in/older.txt")]


def test_watching_a_real_folder_reads_hidden_and_empty_files(spark, tmp_path, mime_allow):
    folder, base = tmp_path / "in", str(tmp_path / "watch")
    (folder / "sub").mkdir(parents=True)
    for name, text in {"a b.txt": "text", ".hidden.md": "# h\nbody", "empty.txt": "", "sub/inner.txt": "inner"}.items():
        (folder / name).write_text(text)
    watch_folder(spark, str(folder), mime_allow, base, every_seconds=0, polls=2)
    assert outcomes(spark, base) == {
        "a%20b.txt": ("ok", None, 1), ".hidden.md": ("ok", None, 1), "empty.txt": ("needs_intervention", "no_content_extracted", 0),
    }
    assert seen_files(base).last_batch(spark) == 1


def test_replay_ends_every_failed_and_stranded_row(spark, tmp_path, mime_allow):
    now, hour = DAY + dt.timedelta(days=9), dt.timedelta(hours=1)
    ledger = spark.createDataFrame([
        (1, "file:///in/a.txt", "failed", DAY, DAY, DAY, "old"),
        (2, "file:///in/b.pdf", "processing", DAY, now - hour, None, None),
        (3, "file:///in/c.txt", "processing", DAY, None, None, None),
        (4, "file:///in/d.txt", "processing", DAY, now - hour / 2, None, None),
        (5, "file:///in/e.txt", "success", DAY, DAY, DAY, None),
        (6, "file:///in/f.txt", "pending", DAY, None, None, None),
    ], SCHEMAS["ledger"])
    archive = listing(spark, ("a.txt", b"fine", 0), ("b.pdf", b"x", 0), ("d.txt", b"d", 0), ("e.txt", b"e", 0))
    rows, after = replay(spark, ledger, archive, mime_allow, Outputs(str(tmp_path / "out")), now)
    assert sorted(map(tuple, rows.collect())) == [
        (1, "file:///in/a.txt", "failed", "success", None),
        (2, "file:///in/b.pdf", "processing", "failed", "pdf_conversion_failed"),
        (3, "file:///in/c.txt", "processing", "failed", "not_archived"),
    ]
    got = {r.id: (r.status, bool(r.error)) for r in after.collect()}
    assert got == {1: ("success", False), 2: ("failed", True), 3: ("failed", True), 4: ("processing", False),
                   5: ("success", False), 6: ("pending", False)}
