"""Continuous ingestion driven by the arrival stream.

Each micro-batch is one or more polls.  In order it (1) merges the batch's
arrivals into the ledger (new URIs numbered by first poll, then uri), (2)
claims every pending row, (3) ingests exactly the claimed files with the
batch pipeline (assets, chunks, tables, statuses), (4) closes the claimed
rows from the statuses just written, and (5) commits the changed ledger
rows last.  Ledger, outputs and stream checkpoint live below one folder.

A replayed micro-batch reads the ledger as it was before that batch and
overwrites its own outputs, so a restart loses and repeats nothing.  Input
files are never deleted here; ``clearable_inputs`` lists those that finished
and whose bytes are archived, for the caller to clear when asked.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import ledger as L
from quire.operators import manifest as M
from quire.plans.ingest import route_inbox, run_batch
from quire.session import store_path
from quire.sources.outputs import Outputs
from quire.sources.store import BatchStore
from quire.sources.tables import SCHEMAS, read_table
from quire.streaming.arrivals import read_arrivals, run, source_tag

MISSING_FILE_ERROR = "file is not in the inbox"


def ledger_store(base: str) -> BatchStore:
    return BatchStore(os.path.join(base, "ledger"), SCHEMAS["ledger"], key="uri", order=["id"])


def ingest_stream(spark: SparkSession, folder: str, inbox: DataFrame, ledger: DataFrame, mime_allow: DataFrame,
                  pattern: str = "arrivals*.parquet", root: str | None = None, max_files_per_trigger: int | None = None,
                  clock: dt.datetime | None = None) -> DataFrame:
    """Run the arrival stream to the end of its input; return ``(id, uri, status, error)``."""
    base = root or store_path(spark, "ingest_stream", source_tag(folder, pattern))
    store = ledger_store(base)
    outputs = Outputs(os.path.join(base, "outputs"))
    if store.read(spark).limit(1).count() == 0:
        start = ledger.select(*L.LEDGER_COLUMNS)
        store.write(start, start.select("uri"), 0)

    def step(batch: DataFrame, epoch: int) -> None:
        batch_id = epoch + 1
        now = clock or dt.datetime.now(dt.timezone.utc)
        arrivals = batch.persist()
        try:
            current = store.read(spark, before=batch_id)
            merged = L.merge_arrivals(current, arrivals, now, order=["first_poll", "uri"])
            claimed = L.claim_pending(merged, now).checkpoint(eager=True)
            todo = claimed.filter("claimed").select("uri")
            files = route_inbox(inbox.join(todo, "uri", "left_semi"), mime_allow)
            run_batch(spark, files, outputs, batch_id).count()
            # Only this batch counts: a file that is gone must not pass on an earlier status.
            written = outputs.manifest.read_batch(spark, batch_id)
            closed = L.close_rows(
                claimed, M.ingest_outcomes(written), F.col("claimed"), now, missing_error=MISSING_FILE_ERROR
            )
            touched = arrivals.select("uri").distinct().unionByName(todo).distinct()
            changed = closed.join(touched, "uri", "left_semi")
            store.write(changed, touched, batch_id)
        finally:
            arrivals.unpersist()

    q = (
        read_arrivals(spark, folder, pattern, max_files_per_trigger)
        .writeStream.option("checkpointLocation", os.path.join(base, "checkpoint"))
        .foreachBatch(step)
        .trigger(availableNow=True)
        .start()
    )
    run(q)
    return store.read(spark).select("id", "uri", "status", "error")


def clearable_inputs(spark: SparkSession, base: str) -> DataFrame:
    """Inputs of a streaming ingestion under ``base`` that finished and were
    archived, so the caller may clear them from the inbox."""
    return L.clearable_inputs(ledger_store(base).read(spark), Outputs(os.path.join(base, "outputs")).assets.read(spark))


def ingest_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """``ingest_stream`` over the arrival records stored with the tables."""
    return ingest_stream(
        spark, root, read_table(spark, root, "inbox"), read_table(spark, root, "ledger"),
        read_table(spark, root, "mime_allow"), pattern="arrivals.parquet",
    )
