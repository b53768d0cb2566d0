"""Jobs over the work ledger, the arrival records and the status sidecars.

Jobs over archived tables use a fixed clock (the end of the archive's time
window) so that reruns give the same rows; pass ``now`` for live runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quire.functions.uri import CANONICAL_URI_SQL
from quire.operators import ledger as L
from quire.operators import manifest as M
from quire.session import store_path
from quire.sources.store import BatchStore, new_batch
from quire.sources.tables import read_table

ARCHIVE_CLOCK = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)

# Reference SQL (DuckDB, tables registered as views under their names) that
# states what some of these jobs return; the tests compare the jobs with it.
STATUS_COUNTS_SQL = """
SELECT status, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM ledger)::DOUBLE AS share
FROM ledger GROUP BY status
"""

LEDGER_LISTING_SQL = """
SELECT (row_number() OVER (ORDER BY id) - 1)::BIGINT AS pos,
       id, uri, status, enqueued_at, started_at, finished_at, error
FROM ledger
"""

STUCK_PROCESSING_SQL = """
SELECT id, uri, started_at,
       ((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(started_at)) // 1000000)::BIGINT AS stuck_seconds
FROM ledger
WHERE status = 'processing'
  AND (started_at IS NULL
       OR epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(started_at) >= 3600000000)
"""

REDROP_COUNTS_SQL = f"""
WITH a AS (
  SELECT DISTINCT {CANONICAL_URI_SQL.format(col="uri")} AS uri, poll_id, seen_at FROM arrivals
)
SELECT uri, count(*)::BIGINT AS n_arrivals, min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(*) > 1 AS redropped
FROM a GROUP BY uri
"""

LOAD_PER_POLL_SQL = f"""
WITH a AS (SELECT poll_id, {CANONICAL_URI_SQL.format(col="uri")} AS uri FROM arrivals),
     busy AS (SELECT DISTINCT uri FROM ledger WHERE status = 'processing')
SELECT poll_id, count(*)::BIGINT AS n_records, count(DISTINCT uri)::BIGINT AS n_files,
       count(DISTINCT CASE WHEN uri NOT IN (SELECT uri FROM busy) THEN uri END)::BIGINT AS n_to_ingest
FROM a GROUP BY poll_id
"""


# Each document's latest status record (copies of a row count once) with
# its status text when that is valid JSON; the start of several queries below.
_LATEST_RECORDS = """
latest AS (
  SELECT DISTINCT s.uri, s.doc_name, s.batch_id, s.status_json
  FROM sidecars s
  WHERE s.batch_id = (SELECT max(t.batch_id) FROM sidecars t WHERE t.uri = s.uri)
),
st AS (
  SELECT uri, doc_name, CASE WHEN json_valid(status_json) THEN status_json END AS j FROM latest
)"""

# Outcome of each document: succeeded, and '<reason>: <detail>' on failure.
_OUTCOMES = _LATEST_RECORDS + """,
outcomes AS (
  SELECT uri,
         coalesce(json_extract_string(j, '$.status') = 'ok', false) AS succeeded,
         CASE WHEN j IS NULL THEN 'no status was written'
              WHEN json_extract_string(j, '$.status') = 'ok' THEN NULL
              WHEN json_type(j, '$.detail') = 'VARCHAR' AND json_extract_string(j, '$.detail') <> ''
                THEN coalesce(json_extract_string(j, '$.reason'), json_extract_string(j, '$.status'))
                     || ': ' || json_extract_string(j, '$.detail')
              ELSE coalesce(json_extract_string(j, '$.reason'), json_extract_string(j, '$.status')) END AS error
  FROM st
)"""

INGEST_OUTCOMES_SQL = "WITH " + _OUTCOMES + "\nSELECT uri, succeeded, error FROM outcomes\n"

_ARCHIVE_NOW = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"

CLAIM_PENDING_SQL = f"""
SELECT id, uri, CASE WHEN status = 'pending' THEN 'processing' ELSE status END AS status, enqueued_at,
       CASE WHEN status = 'pending' THEN {_ARCHIVE_NOW} ELSE started_at END AS started_at,
       finished_at, error, status = 'pending' AS claimed
FROM ledger
"""

APPLY_OUTCOMES_SQL = "WITH " + _OUTCOMES + f"""
SELECT l.id, l.uri,
       CASE WHEN l.status = 'processing' AND o.uri IS NOT NULL
            THEN CASE WHEN o.succeeded THEN 'success' ELSE 'failed' END ELSE l.status END AS status,
       l.enqueued_at, l.started_at,
       CASE WHEN l.status = 'processing' AND o.uri IS NOT NULL THEN {_ARCHIVE_NOW} ELSE l.finished_at END
         AS finished_at,
       CASE WHEN l.status = 'processing' AND o.uri IS NOT NULL
            THEN CASE WHEN o.succeeded THEN NULL ELSE coalesce(nullif(o.error, ''), 'unknown error') END
            ELSE l.error END AS error
FROM ledger l LEFT JOIN outcomes o USING (uri)
"""

_MERGED = f"""
arrived AS (SELECT DISTINCT {CANONICAL_URI_SQL.format(col="uri")} AS uri FROM arrivals),
merged AS (
  SELECT l.id, l.uri,
         CASE WHEN a.uri IS NOT NULL AND l.status IN ('success', 'failed') THEN 'pending' ELSE l.status END AS status,
         CASE WHEN a.uri IS NOT NULL AND l.status IN ('success', 'failed') THEN {_ARCHIVE_NOW} ELSE l.enqueued_at END
           AS enqueued_at,
         CASE WHEN a.uri IS NOT NULL AND l.status IN ('success', 'failed') THEN NULL ELSE l.started_at END AS started_at,
         CASE WHEN a.uri IS NOT NULL AND l.status IN ('success', 'failed') THEN NULL ELSE l.finished_at END
           AS finished_at,
         CASE WHEN a.uri IS NOT NULL AND l.status IN ('success', 'failed') THEN NULL ELSE l.error END AS error
  FROM ledger l LEFT JOIN arrived a USING (uri)
  UNION ALL
  SELECT (SELECT coalesce(max(id), 0) FROM ledger) + row_number() OVER (ORDER BY a.uri) AS id, a.uri,
         'pending', {_ARCHIVE_NOW}, NULL, NULL, NULL
  FROM arrived a WHERE a.uri NOT IN (SELECT uri FROM ledger)
)"""

MERGE_ARRIVALS_SQL = "WITH " + _MERGED + "\nSELECT * FROM merged\n"

ADVANCE_LEDGER_SQL = "WITH " + _OUTCOMES + "," + _MERGED + f"""
SELECT m.id, m.uri,
       CASE WHEN m.status = 'pending'
            THEN CASE WHEN coalesce(o.succeeded, false) THEN 'success' ELSE 'failed' END ELSE m.status END AS status,
       m.enqueued_at,
       CASE WHEN m.status = 'pending' THEN {_ARCHIVE_NOW} ELSE m.started_at END AS started_at,
       CASE WHEN m.status = 'pending' THEN {_ARCHIVE_NOW} ELSE m.finished_at END AS finished_at,
       CASE WHEN m.status = 'pending'
            THEN CASE WHEN o.uri IS NULL THEN 'no status was written'
                      WHEN o.succeeded THEN NULL
                      ELSE coalesce(nullif(o.error, ''), 'unknown error') END
            ELSE m.error END AS error
FROM merged m LEFT JOIN outcomes o USING (uri)
"""

LIST_DOCUMENTS_SQL = "WITH " + _LATEST_RECORDS + """
SELECT (row_number() OVER (ORDER BY doc_name, uri) - 1)::BIGINT AS pos, uri, doc_name AS name,
       CASE WHEN j IS NULL THEN 'in_progress' ELSE json_extract_string(j, '$.status') END AS status
FROM st
"""

FAILURE_REASONS_SQL = "WITH " + _LATEST_RECORDS + """
SELECT CASE WHEN j IS NULL THEN 'in_progress' ELSE json_extract_string(j, '$.status') END AS state,
       CASE WHEN j IS NULL THEN NULL ELSE json_extract_string(j, '$.reason') END AS reason,
       count(*)::BIGINT AS n_documents
FROM st GROUP BY ALL
"""

REINGEST_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT uri, batch_id, written_at, status_json FROM sidecars),
     b AS (SELECT uri, batch_id, written_at,
                  CASE WHEN json_valid(status_json) THEN json_extract_string(status_json, '$.status')
                       ELSE 'in_progress' END AS state
           FROM r)
SELECT uri, count(DISTINCT batch_id)::BIGINT AS n_batches, min(written_at) AS first_written,
       max(written_at) AS last_written, list(state ORDER BY batch_id) AS states,
       count(DISTINCT state) >= 2 AS changed
FROM b GROUP BY uri
"""

LEDGER_DRIFT_SQL = "WITH " + _OUTCOMES + """
SELECT l.id, l.uri, l.status AS ledger_status, o.succeeded, o.error AS outcome_error
FROM ledger l JOIN outcomes o USING (uri)
WHERE (l.status = 'success' AND NOT o.succeeded) OR (l.status = 'failed' AND o.succeeded)
"""

# Latest record of each document with both JSON texts, when valid.
LATEST_RECORDS_SQL = """
latest AS (
  SELECT DISTINCT s.uri, s.doc_name, s.batch_id, s.status_json, s.metadata_json
  FROM sidecars s
  WHERE s.batch_id = (SELECT max(t.batch_id) FROM sidecars t WHERE t.uri = s.uri)
),
lm AS (
  SELECT uri, doc_name, batch_id, status_json, metadata_json,
         CASE WHEN json_valid(status_json) THEN status_json END AS j,
         CASE WHEN json_valid(metadata_json) THEN metadata_json END AS m
  FROM latest
)"""

REBUILD_MANIFEST_SQL = "WITH " + LATEST_RECORDS_SQL + """
SELECT uri, doc_name, batch_id,
       CASE WHEN j IS NULL THEN 'in_progress' ELSE json_extract_string(j, '$.status') END AS state,
       json_extract_string(j, '$.status') AS status,
       json_extract_string(j, '$.reason') AS reason,
       json_extract_string(j, '$.detail') AS detail,
       CASE WHEN json_type(j, '$.failed_sheets') = 'ARRAY'
            THEN json_extract_string(j, '$.failed_sheets[*]') END AS failed_sheets,
       json_extract_string(m, '$.title') AS title,
       json_extract_string(m, '$.kind') AS kind,
       CASE WHEN json_type(m, '$.tables') = 'ARRAY' THEN json_array_length(m, '$.tables')::INT END AS n_tables
FROM lm
"""

METADATA_CATALOG_SQL = "WITH " + LATEST_RECORDS_SQL + """,
tables AS (
  SELECT uri, unnest(json_extract(m, '$.tables[*]')) AS tbl FROM lm WHERE json_type(m, '$.tables') = 'ARRAY'),
cols AS (
  SELECT uri, tbl, unnest(range(json_array_length(tbl, '$.columns')::BIGINT)) AS i
  FROM tables WHERE json_type(tbl, '$.columns') = 'ARRAY')
SELECT uri, json_extract_string(tbl, '$.table_name') AS table_name, json_extract_string(tbl, '$.title') AS title,
       json_extract(tbl, '$.row_count')::BIGINT AS row_count, i::INT AS col_pos,
       json_extract_string(tbl, '$.columns[' || i || '].name') AS name,
       json_extract_string(tbl, '$.columns[' || i || '].original_name') AS original_name,
       json_extract_string(tbl, '$.columns[' || i || '].type') AS type,
       json_extract(tbl, '$.columns[' || i || '].null_count')::BIGINT AS null_count
FROM cols
"""

DOCUMENT_DETAILS_SQL = "WITH " + LATEST_RECORDS_SQL + """
SELECT uri, doc_name AS name, status_json, metadata_json,
       coalesce(json_extract_string(j, '$.status') = 'ok', false)
         AND coalesce(json_extract_string(m, '$.kind'), '') <> 'queryable_dataset' AS has_chunks,
       CASE WHEN json_type(m, '$.tables') = 'ARRAY'
            THEN list_sort(json_extract_string(m, '$.tables[*].table_name')) ELSE [] END AS table_names
FROM lm
"""


BATCH_THROUGHPUT_SQL = """
WITH r AS (
  SELECT *, min(written_at) OVER w AS first_written, max(written_at) OVER w AS last_written,
         row_number() OVER (w ORDER BY written_at DESC NULLS LAST, status_json DESC NULLS LAST,
                              metadata_json DESC NULLS LAST) AS rn
  FROM sidecars WINDOW w AS (PARTITION BY batch_id, uri)),
d AS (SELECT batch_id, uri, first_written, last_written, status_json, metadata_json FROM r WHERE rn = 1),
j AS (
  SELECT *, CASE WHEN json_valid(status_json) AND json_type(status_json) = 'OBJECT'
                 THEN json_extract_string(status_json, '$.status') ELSE 'in_progress' END AS state,
            CASE WHEN json_valid(metadata_json) AND json_type(metadata_json) = 'OBJECT' THEN metadata_json END AS m
  FROM d),
sizes AS (
  SELECT uri, length FROM (
    SELECT uri, length, row_number() OVER (PARTITION BY uri ORDER BY modified_at DESC NULLS LAST,
                                                           length DESC NULLS LAST) AS rn
    FROM inbox) WHERE rn = 1)
SELECT j.batch_id, min(first_written) AS first_written, max(last_written) AS last_written,
       count(*)::BIGINT AS n_documents,
       count(*) FILTER (WHERE state = 'ok')::BIGINT AS n_ok,
       count(*) FILTER (WHERE state = 'needs_intervention')::BIGINT AS n_needs_intervention,
       count(*) FILTER (WHERE state = 'failed')::BIGINT AS n_failed,
       count(*) FILTER (WHERE state = 'in_progress')::BIGINT AS n_in_progress,
       count(*) FILTER (WHERE json_extract_string(m, '$.kind') = 'queryable_dataset')::BIGINT AS n_workbooks,
       sum(CASE WHEN json_type(m, '$.tables') = 'ARRAY' THEN json_array_length(m, '$.tables') ELSE 0 END)::BIGINT
         AS n_tables,
       sum(CASE WHEN json_type(m, '$.tables') = 'ARRAY'
                THEN coalesce(list_sum(json_extract(m, '$.tables[*].row_count')::BIGINT[]), 0) ELSE 0 END)::BIGINT
         AS n_table_rows,
       sum(json_extract(m, '$.num_pages')::BIGINT)::BIGINT AS n_pages,
       count(s.uri)::BIGINT AS n_listed,
       sum(s.length)::BIGINT AS n_bytes
FROM j LEFT JOIN sizes s USING (uri)
GROUP BY j.batch_id
"""


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def merge_arrivals(spark: SparkSession, root: str, now: dt.datetime = ARCHIVE_CLOCK) -> DataFrame:
    merged = L.merge_arrivals(_t(spark, root, "ledger"), _t(spark, root, "arrivals"), now)
    return commit_snapshot(spark, merged, "merge_arrivals")


def claim_pending(spark: SparkSession, root: str, now: dt.datetime = ARCHIVE_CLOCK) -> DataFrame:
    return L.claim_pending(_t(spark, root, "ledger"), now)


def apply_outcomes(spark: SparkSession, root: str, now: dt.datetime = ARCHIVE_CLOCK) -> DataFrame:
    return L.apply_outcomes(_t(spark, root, "ledger"), M.ingest_outcomes(_t(spark, root, "sidecars")), now)


def advance_ledger(spark: SparkSession, root: str, now: dt.datetime = ARCHIVE_CLOCK) -> DataFrame:
    led = _t(spark, root, "ledger")
    out = M.ingest_outcomes(_t(spark, root, "sidecars"))
    advanced = L.advance(led, _t(spark, root, "arrivals"), out, now)
    return commit_snapshot(spark, advanced, "advance_ledger")


def commit_snapshot(spark: SparkSession, ledger: DataFrame, name: str) -> DataFrame:
    """Write a ledger snapshot as one commit and read it back; earlier snapshots stay readable."""
    batch_id = new_batch()
    store = BatchStore(store_path(spark, name, "ledger"), ", ".join(
        ["id bigint", "uri string", "status string", "enqueued_at timestamp", "started_at timestamp",
         "finished_at timestamp", "error string"]), key="uri", order=["id"])
    ledger = ledger.persist()
    try:
        store.write(ledger, ledger.select("uri"), batch_id)
    finally:
        ledger.unpersist()
    return store.read_batch(spark, batch_id)


def list_ledger(spark: SparkSession, root: str, status: str | None = None, item_id: int | None = None) -> DataFrame:
    return L.list_ledger(_t(spark, root, "ledger"), status, item_id)


def ledger_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.status_counts(_t(spark, root, "ledger"))


def stuck_processing(spark: SparkSession, root: str, now: dt.datetime = ARCHIVE_CLOCK, threshold_seconds: int = 3600) -> DataFrame:
    return L.stuck_processing(_t(spark, root, "ledger"), now, threshold_seconds)


def queue_latency(spark: SparkSession, root: str) -> DataFrame:
    return L.queue_latency(_t(spark, root, "ledger"))


def redrop_counts(spark: SparkSession, root: str) -> DataFrame:
    return L.redrop_counts(_t(spark, root, "arrivals"))


def ingest_load_per_poll(spark: SparkSession, root: str) -> DataFrame:
    return L.ingest_load_per_poll(_t(spark, root, "arrivals"), _t(spark, root, "ledger"))


def ingest_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return M.ingest_outcomes(_t(spark, root, "sidecars"))


def rebuild_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Latest record per document, stored with explicit nulls and read back."""
    manifest = M.rebuild_manifest(_t(spark, root, "sidecars"))
    store = BatchStore(store_path(spark, "rebuild_manifest"), manifest.schema, key="uri")
    manifest, batch_id = manifest.persist(), new_batch()
    try:
        store.write(manifest, manifest.select("uri"), batch_id)
    finally:
        manifest.unpersist()
    return store.read_batch(spark, batch_id)


def list_documents(spark: SparkSession, root: str) -> DataFrame:
    return M.list_documents(_t(spark, root, "sidecars"))


def document_details(spark: SparkSession, root: str) -> DataFrame:
    return M.document_details(_t(spark, root, "sidecars"))


def failure_reasons(spark: SparkSession, root: str) -> DataFrame:
    return M.failure_reasons(_t(spark, root, "sidecars"))


def metadata_catalog(spark: SparkSession, root: str) -> DataFrame:
    return M.metadata_catalog(_t(spark, root, "sidecars"))


def reingest_history(spark: SparkSession, root: str) -> DataFrame:
    return M.reingest_history(_t(spark, root, "sidecars"))


def ledger_sidecar_drift(spark: SparkSession, root: str) -> DataFrame:
    return M.ledger_sidecar_drift(_t(spark, root, "ledger"), _t(spark, root, "sidecars"))


def batch_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Work done by each ingestion batch, for sizing clusters from the manifest."""
    files = _t(spark, root, "inbox").select("uri", "length", "modified_at")
    return M.batch_throughput(_t(spark, root, "sidecars"), files)
