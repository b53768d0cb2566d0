"""Polling a folder: ingest what is new or was dropped again.

A file is due when no earlier poll saw it, or when its modification time
differs from the one last seen, later or earlier.  Each poll first ingests
the due files, then records their arrivals, and last remembers them with
their outcomes.  A poll that stopped before the end is remembered nowhere,
so the next one has the same number, finds the same files due and overwrites
what was written.  Files that disappear keep their results, and no file is
ever removed here.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans.ingest import route_inbox, run_batch
from quire.session import store_path
from quire.sources.folder import read_files, scan_inbox
from quire.sources.outputs import Outputs
from quire.sources.store import BatchStore
from quire.sources.tables import SCHEMAS, read_table

SEEN = "uri string, modified_at timestamp, status string, reason string, n_tables int, n_chunks int"


def seen_files(base: str) -> BatchStore:
    """What polls below ``base`` remember: every file's last ingested version and its outcome."""
    return BatchStore(os.path.join(base, "seen"), SEEN)


def arrival_log(base: str) -> BatchStore:
    """One arrival record per file and poll that ingested it."""
    return BatchStore(os.path.join(base, "arrivals"), SCHEMAS["arrivals"])


def poll(spark: SparkSession, files: DataFrame, mime_allow: DataFrame, base: str,
         load: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Ingest the due ones of ``files``; return the poll's number, or 0 if nothing was due.

    ``files`` lists uri, file_name, length and modified_at.  It holds
    ``content`` as well, or ``load`` adds it to the files that are due.
    """
    seen = seen_files(base)
    known = seen.read(spark).select("uri", F.col("modified_at").alias("last"), F.lit(True).alias("known"))
    due = (
        files.select("uri", "modified_at").join(known, "uri", "left")
        .filter(F.col("known").isNull() | ~F.col("modified_at").eqNullSafe(F.col("last")))
        .select("uri").checkpoint(eager=True)
    )
    if due.isEmpty():
        return 0
    number = seen.last_batch(spark) + 1
    todo = files.join(due, "uri", "left_semi")
    outputs = Outputs(os.path.join(base, "outputs"))
    ended = run_batch(spark, route_inbox(load(todo) if load else todo, mime_allow), outputs, number)
    # The archived copy tells which version was ingested, should a file change meanwhile.
    versions = outputs.assets.read_batch(spark, number).select("uri", "modified_at")
    arrivals = versions.select(F.lit(number).cast("bigint").alias("poll_id"), "uri", F.current_timestamp().alias("seen_at"))
    arrival_log(base).write(arrivals, None, number)
    seen.write(ended.join(versions, "uri"), None, number)
    return number


def watch_folder(spark: SparkSession, folder: str, mime_allow: DataFrame, base: str, every_seconds: float = 60,
                 polls: int | None = None) -> None:
    """Poll ``folder`` without end, or ``polls`` times, keeping all results below ``base``."""
    done = 0
    while True:
        started = time.monotonic()
        poll(spark, scan_inbox(spark, folder, with_path=True), mime_allow, base, load=read_files)
        done += 1
        if done == polls:
            return
        time.sleep(max(0.0, started + every_seconds - time.monotonic()))


def watch_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Two polls of the inbox, a week apart: how every file changed and where it stands after both."""
    base = store_path(spark, "watch_folder", uuid.uuid4().hex)
    before, after = read_table(spark, root, "inbox"), read_table(spark, root, "inbox_later")
    for files in (before, after):
        poll(spark, files, read_table(spark, root, "mime_allow"), base)
    old = before.select("uri", F.col("modified_at").alias("old_time"), F.lit(True).alias("was"))
    new = after.select("uri", F.col("modified_at").alias("new_time"), F.lit(True).alias("still"))
    change = (
        F.when(F.col("was").isNull(), "new").when(F.col("still").isNull(), "removed")
        .when(~F.col("old_time").eqNullSafe(F.col("new_time")), "redropped").otherwise("unchanged")
    )
    return old.join(new, "uri", "full").select("uri", change.alias("change")).join(
        seen_files(base).read(spark).drop("modified_at"), "uri", "left")


def changed_texts(chunks: BatchStore, spark: SparkSession, batch_id: int) -> DataFrame:
    """Chunk texts that are stored only since a batch (``embed``) or only before it (``drop``).

    ``n_chunks`` counts the chunks with that text.  Both states are counted in
    one aggregation, so a text that very many chunks share is combined in every
    task first.
    """
    before, after = chunks.read(spark, before=batch_id), chunks.read(spark, before=batch_id + 1)
    states = before.select("text", F.lit(1).alias("old"), F.lit(0).alias("new")).unionByName(
        after.select("text", F.lit(0).alias("old"), F.lit(1).alias("new")))
    counted = states.groupBy("text").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    return counted.filter("old = 0 or new = 0").select(
        "text", F.when(F.col("old") == 0, "embed").otherwise("drop").alias("change"), (F.col("old") + F.col("new")).alias("n_chunks")
    )


def embedding_changes(spark: SparkSession, root: str) -> DataFrame:
    """After two polls of the inbox, a week apart: texts that need an embedding, and those that no longer do."""
    base, allowed = store_path(spark, "embedding_changes", uuid.uuid4().hex), read_table(spark, root, "mime_allow")
    poll(spark, read_table(spark, root, "inbox"), allowed, base)
    # A poll without work stores nothing, and so changes nothing.
    number = poll(spark, read_table(spark, root, "inbox_later"), allowed, base)
    return changed_texts(Outputs(os.path.join(base, "outputs")).chunks, spark, number)
