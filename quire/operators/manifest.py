"""Status and metadata records ("sidecars") and what is derived from them.

Each ingestion batch writes, per document, a status JSON and a metadata JSON.
A document's current record is the one from its largest ``batch_id``; a
replayed batch repeats whole rows, so copies collapse.  A missing or
unparsable status means the document is still in progress (a crash before
the status was written).

All reductions are grouped aggregations with ``max_by`` (map-side combined),
so a document re-ingested thousands of times costs one partial aggregate
per task, not one group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.partitioning import dense_index

STATUS_SCHEMA = (
    "status string, reason string, detail string, mime_type string, detected_from string, "
    "failed_sheets array<string>"
)
PROFILE_SCHEMA = (
    "name string, original_name string, type string, null_count bigint, "
    "min_long bigint, max_long bigint, min_double double, max_double double, avg double, "
    "min string, max string, distinct_count bigint, top_values array<struct<value string, count bigint>>"
)
TABLE_SCHEMA = f"table_name string, title string, row_count bigint, columns array<struct<{PROFILE_SCHEMA}>>"
METADATA_SCHEMA = (
    "title string, mime_type string, origin_filename string, converter string, num_pages int, "
    f"kind string, background string, tables array<struct<{TABLE_SCHEMA}>>"
)
IN_PROGRESS = "in_progress"
NO_STATUS_ERROR = "no status was written"
KIND_DATASET = "queryable_dataset"


def is_json_object(text: Column) -> Column:
    """True when the whole text is one JSON object.

    The JSON functions stop reading after the first value.  Inside an array
    and inside an object, text after it shows: as another element, or as an
    error.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    closed = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}"))).isNotNull()
    return F.json_object_keys(text).isNotNull() & F.coalesce(alone, F.lit(False)) & closed


def latest_records(sidecars: DataFrame) -> DataFrame:
    """One row per ``uri``: the record of its largest ``batch_id``."""
    rec = F.struct("doc_name", "batch_id", "written_at", "status_json", "metadata_json")
    return (
        sidecars.groupBy("uri")
        .agg(F.max_by(rec, "batch_id").alias("r"))
        .select("uri", "r.*")
    )


def with_status(records: DataFrame) -> DataFrame:
    """Add ``status`` (parsed struct, null when missing or unparsable) and ``state``."""
    valid = is_json_object(F.col("status_json"))
    parsed = F.when(valid, F.from_json("status_json", STATUS_SCHEMA))
    return records.withColumn("st", parsed).withColumn(
        "state", F.when(valid, F.col("st.status")).otherwise(F.lit(IN_PROGRESS))
    )


def with_metadata(records: DataFrame) -> DataFrame:
    valid = is_json_object(F.col("metadata_json"))
    return records.withColumn("md", F.when(valid, F.from_json("metadata_json", METADATA_SCHEMA)))


def outcome_columns(st: Column, valid: Column, detail: Column) -> tuple[Column, Column]:
    """``(succeeded, error)`` from a parsed status and its detail text."""
    reason = F.coalesce(st["reason"], st["status"])
    error = F.when((detail.isNotNull()) & (detail != ""), F.concat(reason, F.lit(": "), detail)).otherwise(reason)
    succeeded = F.coalesce(valid & (st["status"] == "ok"), F.lit(False))
    err = F.when(~valid, F.lit(NO_STATUS_ERROR)).when(succeeded, F.lit(None).cast("string")).otherwise(error)
    return succeeded, err


def ingest_outcomes(sidecars: DataFrame) -> DataFrame:
    """``(uri, succeeded, error)`` from each document's latest status."""
    recs = with_status(latest_records(sidecars))
    # A detail that is a number, list or object is not a message.
    kind = F.schema_of_variant(F.from_json("status_json", "detail variant")["detail"])
    detail = F.when(F.col("st").isNotNull(), F.when(kind == "STRING", F.col("st.detail")))
    succeeded, error = outcome_columns(F.col("st"), F.col("st").isNotNull(), detail)
    return recs.select("uri", succeeded.alias("succeeded"), error.alias("error"))


def rebuild_manifest(sidecars: DataFrame) -> DataFrame:
    """Latest record per document, flattened."""
    recs = with_metadata(with_status(latest_records(sidecars)))
    return recs.select(
        "uri", "doc_name", "batch_id", "state",
        F.col("st.status").alias("status"),
        F.col("st.reason").alias("reason"),
        F.col("st.detail").alias("detail"),
        F.col("st.failed_sheets").alias("failed_sheets"),
        F.col("md.title").alias("title"),
        F.col("md.kind").alias("kind"),
        F.size("md.tables").alias("n_tables"),
    ).withColumn("n_tables", F.when(F.col("n_tables") >= 0, F.col("n_tables")))


def list_documents(sidecars: DataFrame) -> DataFrame:
    """``(pos, uri, name, status)`` sorted by name then uri."""
    recs = with_status(latest_records(sidecars)).select(
        "uri", F.col("doc_name").alias("name"), F.col("state").alias("status")
    )
    return dense_index(recs, ["name", "uri"], name="pos").select("pos", "uri", "name", "status")


def document_details(sidecars: DataFrame) -> DataFrame:
    recs = with_metadata(with_status(latest_records(sidecars)))
    names = F.transform(F.coalesce(F.col("md.tables"), F.array()), lambda t: t["table_name"])
    return recs.select(
        "uri",
        F.col("doc_name").alias("name"),
        "status_json",
        "metadata_json",
        ((F.col("state") == "ok") & ~F.coalesce(F.col("md.kind") == KIND_DATASET, F.lit(False))).alias("has_chunks"),
        F.array_sort(names).alias("table_names"),
    )


def failure_reasons(sidecars: DataFrame) -> DataFrame:
    recs = with_status(latest_records(sidecars))
    return recs.groupBy(F.col("state"), F.col("st.reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("n_documents")
    )


def metadata_catalog(sidecars: DataFrame) -> DataFrame:
    """One row per column entry of each table of the latest workbook metadata."""
    recs = with_metadata(latest_records(sidecars)).filter(F.col("md.tables").isNotNull())
    tables = recs.select("uri", F.explode("md.tables").alias("t"))
    return tables.select(
        "uri", F.col("t.table_name").alias("table_name"), F.col("t.title").alias("title"),
        F.col("t.row_count").alias("row_count"), F.posexplode("t.columns").alias("col_pos", "c"),
    ).select(
        "uri", "table_name", "title", "row_count", F.col("col_pos").cast("int"),
        F.col("c.name").alias("name"), F.col("c.original_name").alias("original_name"),
        F.col("c.type").alias("type"), F.col("c.null_count").alias("null_count"),
    )


def reingest_history(sidecars: DataFrame) -> DataFrame:
    """Per document: batches, first and last write, and state per batch."""
    per_batch = with_status(
        sidecars.groupBy("uri", "batch_id").agg(
            F.min("written_at").alias("written_at"), F.max_by("status_json", "written_at").alias("status_json")
        )
    )
    return (
        per_batch.groupBy("uri")
        .agg(
            F.count(F.lit(1)).alias("n_batches"),
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
            F.sort_array(F.collect_list(F.struct("batch_id", "state"))).getField("state").alias("states"),
        )
        .withColumn("changed", F.size(F.array_distinct("states")) > 1)
    )


def ledger_sidecar_drift(ledger: DataFrame, sidecars: DataFrame) -> DataFrame:
    out = ingest_outcomes(sidecars)
    j = ledger.select("id", "uri", "status").join(out, "uri")
    drift = ((F.col("status") == "success") & ~F.col("succeeded")) | ((F.col("status") == "failed") & F.col("succeeded"))
    return j.filter(drift).select(
        "id", "uri", F.col("status").alias("ledger_status"), "succeeded", F.col("error").alias("outcome_error")
    )


def batch_throughput(sidecars: DataFrame, files: DataFrame) -> DataFrame:
    """Per ingestion batch: documents and their outcomes, listed bytes,
    workbook tables and table rows, pages, and the span of writes.

    Records are reduced per (batch, document) first: a replayed batch repeats
    whole rows, so copies collapse, and a document counts once per batch.
    Sizes come from each file's latest listing in ``files``.  The size table
    has one row per file and grows with the inbox, so it is not replicated
    for salting: a document re-ingested in many batches makes one hot
    partition of the size join, which adaptive execution splits (skew join,
    see ``quire.session``).  The per-batch totals are combinable aggregates.
    """
    per_doc = (
        sidecars.groupBy("batch_id", "uri")
        .agg(
            F.min("written_at").alias("first_written"),
            F.max("written_at").alias("last_written"),
            F.max(F.struct("written_at", "status_json", "metadata_json")).alias("r"),
        )
        .select("batch_id", "uri", "first_written", "last_written", "r.status_json", "r.metadata_json")
    )
    per_doc = with_metadata(with_status(per_doc))
    sizes = files.groupBy("uri").agg(F.max(F.struct("modified_at", "length")).getField("length").alias("length"))
    sized = per_doc.join(sizes.withColumn("listed", F.lit(True)), "uri", "left")
    tables = F.coalesce(F.col("md.tables"), F.array())
    state = F.col("state")
    return sized.groupBy("batch_id").agg(
        F.min("first_written").alias("first_written"),
        F.max("last_written").alias("last_written"),
        F.count(F.lit(1)).alias("n_documents"),
        F.count_if(state == "ok").alias("n_ok"),
        F.count_if(state == "needs_intervention").alias("n_needs_intervention"),
        F.count_if(state == "failed").alias("n_failed"),
        F.count_if(state == IN_PROGRESS).alias("n_in_progress"),
        F.count_if(F.col("md.kind") == KIND_DATASET).alias("n_workbooks"),
        F.sum(F.size(tables)).cast("bigint").alias("n_tables"),
        F.sum(F.aggregate(tables, F.lit(0).cast("bigint"), lambda acc, t: acc + F.coalesce(t["row_count"], F.lit(0)))).alias("n_table_rows"),
        F.sum(F.col("md.num_pages").cast("bigint")).alias("n_pages"),
        F.count_if(F.coalesce(F.col("listed"), F.lit(False))).alias("n_listed"),
        F.sum("length").alias("n_bytes"),
    )
