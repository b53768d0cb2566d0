"""Triage jobs over the inbox table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.operators import triage as T
from quire.operators.status import status_records
from quire.session import store_path
from quire.sources.outputs import Outputs
from quire.sources.store import new_batch
from quire.sources.tables import read_table


# Reference SQL (DuckDB) for byte-identical inbox files.
DUPLICATE_CONTENT_SQL = """
WITH h AS (SELECT uri, sha256(content) AS content_sha256 FROM inbox WHERE octet_length(content) > 0),
     g AS (SELECT content_sha256, count(*)::BIGINT AS group_size, min(uri) AS canonical_uri
           FROM h GROUP BY content_sha256 HAVING count(*) >= 2)
SELECT h.uri, h.content_sha256, g.group_size, g.canonical_uri, h.uri = g.canonical_uri AS is_canonical
FROM h JOIN g USING (content_sha256)
"""

def _inbox(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "inbox")


def triaged(spark: SparkSession, root: str) -> DataFrame:
    return T.triage(_inbox(spark, root), read_table(spark, root, "mime_allow"))


def detect_mime(spark: SparkSession, root: str) -> DataFrame:
    return T.detect_mime(_inbox(spark, root).select("uri", "file_name", "content")).select(
        "uri", "mime_type", "from_content"
    )


def route_documents(spark: SparkSession, root: str) -> DataFrame:
    return triaged(spark, root).select("uri", "mime_type", "route")


def archive(spark: SparkSession, files: DataFrame, outputs: Outputs, batch_id: int) -> None:
    """Keep raw copies of ``files`` (uri, file_name, modified_at, content, and the type and route if known)."""
    unknown = {f.name: F.lit(None).cast(f.dataType) for f in outputs.assets.schema if f.name not in files.columns}
    outputs.assets.write(files.withColumns(unknown) if unknown else files, None, batch_id)


def _quarantine(spark: SparkSession, root: str, quarantined: DataFrame, outputs: Outputs, batch_id: int) -> None:
    """Archive the raw bytes of unsupported files and write their failed statuses."""
    files = _inbox(spark, root).select("uri", "file_name", "modified_at", "content")
    # Routing again costs less than a shuffle of the file bytes to join them.
    routed = T.route_documents(T.detect_mime(files), read_table(spark, root, "mime_allow"))
    archive(spark, routed.filter("route = 'unsupported'"), outputs, batch_id)
    records = status_records(
        quarantined.withColumn("failed_sheets", F.lit(None).cast("array<string>")), batch_id=batch_id
    )
    outputs.manifest.write(records, records.select("uri"), batch_id)


def triage_inbox(spark: SparkSession, root: str) -> DataFrame:
    """Triage every inbox file; quarantined files get their raw bytes archived
    and a failed status written before anything else happens to them."""
    outputs, batch_id = Outputs(store_path(spark, "triage_inbox")), new_batch()
    # The triaged rows carry no file bytes, so materialising them is cheap.
    t = triaged(spark, root).checkpoint(eager=True)
    _quarantine(spark, root, T.quarantine_unsupported(t), outputs, batch_id)
    return t


def quarantine_unsupported(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every file of an unsupported type: archive its bytes, record its failed status."""
    outputs, batch_id = Outputs(store_path(spark, "quarantine_unsupported")), new_batch()
    quarantined = T.quarantine_unsupported(triaged(spark, root)).checkpoint(eager=True)
    _quarantine(spark, root, quarantined, outputs, batch_id)
    return quarantined


def mime_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    return T.mime_mismatch_report(_inbox(spark, root))


def route_volume(spark: SparkSession, root: str) -> DataFrame:
    return T.route_volume(triaged(spark, root))


def duplicate_content_files(spark: SparkSession, root: str) -> DataFrame:
    return T.duplicate_content_files(_inbox(spark, root))


def archive_assets(spark: SparkSession, root: str) -> DataFrame:
    """Raw copy of every inbox file, written before conversion and read back.

    The archive keeps what earlier runs stored of other files.
    """
    outputs, batch_id = Outputs(store_path(spark, "archive_assets")), new_batch()
    files = _inbox(spark, root).select("uri", "file_name", "modified_at", "content")
    archive(spark, files, outputs, batch_id)
    return outputs.assets.read_batch(spark, batch_id).select("uri", "file_name", "modified_at", "content")
