"""Second attempts at documents whose ingestion failed or never ended."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import ledger as L
from quire.operators import manifest as M
from quire.operators.partitioning import spread
from quire.plans.ingest import route_inbox, run_batch
from quire.plans.ledger import ARCHIVE_CLOCK, commit_snapshot
from quire.session import store_path
from quire.sources.outputs import Outputs
from quire.sources.store import new_batch
from quire.sources.tables import read_table

NOT_ARCHIVED = "not_archived"


def replay(spark: SparkSession, ledger: DataFrame, archive: DataFrame, mime_allow: DataFrame, outputs: Outputs,
           now: dt.datetime, threshold_seconds: int = 3600) -> tuple[DataFrame, DataFrame]:
    """Ingest again what failed or has been processing for too long.

    ``archive`` holds the raw files (uri, file_name, length, modified_at,
    content).  Returns one row per ledger row that was picked, ``(id, uri,
    old_status, status, reason)``, and the whole ledger after the replay.
    Every picked row ends as success or failed; a file missing from the
    archive fails as ``not_archived``.
    """
    pick = F.coalesce((F.col("status") == "failed") | L.is_stuck(now, threshold_seconds), F.lit(False))
    marked = ledger.select(*L.LEDGER_COLUMNS, pick.alias("picked"))
    picked = marked.filter("picked").select("id", "uri", F.col("status").alias("old_status"))
    batch_id = new_batch()
    files = route_inbox(archive.join(picked.select("uri"), "uri", "left_semi"), mime_allow)
    results = run_batch(spark, files, outputs, batch_id).select(
        "uri", F.col("status").alias("ended"), F.col("reason").alias("why")).checkpoint(eager=True)

    success = F.coalesce(F.col("ended") == "ok", F.lit(False))
    rows = picked.join(results, "uri", "left").select(
        "id", "uri", "old_status",
        F.when(success, "success").otherwise("failed").alias("status"),
        F.when(F.col("ended").isNull(), NOT_ARCHIVED).when(~success, F.col("why")).alias("reason"),
    )
    restarted = marked.withColumn("started_at", F.when(F.col("picked"), L.clock(now)).otherwise(F.col("started_at")))
    outcomes = M.ingest_outcomes(outputs.manifest.read_batch(spark, batch_id))
    return rows, L.close_rows(restarted, outcomes, F.col("picked"), now, missing_error=NOT_ARCHIVED)


def replay_failures(spark: SparkSession, root: str, now: dt.datetime = ARCHIVE_CLOCK,
                    threshold_seconds: int = 3600) -> DataFrame:
    """Replay the ledger's failures from the stored files and commit the new ledger."""
    rows, ledger = replay(
        spark, read_table(spark, root, "ledger"), spread(read_table(spark, root, "inbox"), "uri"),
        read_table(spark, root, "mime_allow"), Outputs(store_path(spark, "replay_failures")), now, threshold_seconds,
    )
    commit_snapshot(spark, ledger, "replay_failures")
    return rows
