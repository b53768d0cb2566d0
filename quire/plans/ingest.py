"""Ingestion jobs over the inbox: conversion, chunking, workbooks, statuses.

A batch writes, for every file it touches, its raw bytes (first), its
chunks, its recovered tables and its status and metadata, all keyed by uri
in ``Outputs`` stores; a later batch for the same uri replaces everything.
Decoded results are checkpointed before they branch, so no file is decoded
twice in one job.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.uri import uri_file_name
from quire.operators import chunking
from quire.operators import convert as C
from quire.operators import tables as X
from quire.operators import triage as T
from quire.operators.partitioning import spread
from quire.operators.status import status_records
from quire.plans.workbooks import workbook_records
from quire.session import store_path
from quire.sources.catalog import register_tables
from quire.sources.outputs import Outputs
from quire.sources.store import new_batch
from quire.sources.tables import read_table


def route_inbox(inbox: DataFrame, mime_allow: DataFrame) -> DataFrame:
    """Inbox files with their bytes, detected type, route and stem."""
    files = inbox.select("uri", "file_name", "length", "modified_at", "content")
    routed = T.route_documents(T.detect_mime(files), mime_allow)
    return routed.withColumn("doc_name", C.doc_name_of(F.col("file_name")))


def routed_files(spark: SparkSession, root: str) -> DataFrame:
    """Every inbox file with its bytes, detected type, route and stem."""
    return route_inbox(spread(read_table(spark, root, "inbox"), "uri"), read_table(spark, root, "mime_allow"))


def _converted(files: DataFrame, detect_charsets: bool = False) -> DataFrame:
    """Convert prose files; keeps route, mime_type, doc_name and file_name."""
    return C.text_status(C.convert(files, ["route", "mime_type", "doc_name", "file_name"], detect_charsets))


def prose_files(spark: SparkSession, root: str) -> DataFrame:
    return routed_files(spark, root).filter(F.col("route").isin("pdf", "text"))


def converted(spark: SparkSession, root: str) -> DataFrame:
    return _converted(prose_files(spark, root))


def convert_text(spark: SparkSession, root: str) -> DataFrame:
    files = prose_files(spark, root).filter((F.col("route") == "text") & F.col("mime_type").isin(*C.TEXT_TYPES))
    return _converted(files).select("uri", "markdown", "error")


def convert_html(spark: SparkSession, root: str) -> DataFrame:
    files = routed_files(spark, root).filter(F.col("mime_type").isin(*C.HTML_TYPES))
    return _converted(files).select("uri", "title", "markdown", "error")


def convert_csv(spark: SparkSession, root: str) -> DataFrame:
    files = routed_files(spark, root).filter(F.col("mime_type").isin(*C.CSV_TYPES))
    return _converted(files).select("uri", "n_records", "markdown", "error")


def convert_office(spark: SparkSession, root: str) -> DataFrame:
    files = prose_files(spark, root).filter((F.col("route") == "text") & F.col("mime_type").isin(*C.OFFICE_TYPES))
    return _converted(files).select("uri", "markdown", "n_blocks", "error")


def convert_pdf(spark: SparkSession, root: str) -> DataFrame:
    files = prose_files(spark, root).filter(F.col("route") == "pdf")
    return _converted(files).select("uri", "num_pages", "n_lines", "markdown", "error")


def read_office_pdfs(spark: SparkSession, root: str) -> DataFrame:
    """The text of every page of the office PDFs, so that passages can be cited by page."""
    return C.pdf_pages(spread(read_table(spark, root, "office_pdfs").select("uri", "content"), "uri"))


def text_status(spark: SparkSession, root: str) -> DataFrame:
    return converted(spark, root).select("uri", "route", "status", "reason", "detail")


def _metadata(conv: DataFrame) -> Column:
    return F.struct(
        C.document_title(F.col("route"), F.col("title"), F.col("doc_name")).alias("title"),
        "mime_type",
        F.col("file_name").alias("origin_filename"),
        "converter",
        F.when(F.col("route") == "pdf", F.col("num_pages")).alias("num_pages"),
    )


def document_metadata(spark: SparkSession, root: str) -> DataFrame:
    conv = converted(spark, root).filter(F.col("status") != "failed")
    return conv.select("uri", _metadata(conv).alias("m")).select(
        "uri", "m.title", "m.mime_type", "m.origin_filename", "m.converter", "m.num_pages"
    )


# ----------------------------------------------------------------- workbooks --


def decoded_workbooks(spark: SparkSession, root: str) -> DataFrame:
    files = routed_files(spark, root).filter(F.col("route") == "xlsx")
    return C.decode_workbooks(files)


def list_sheets(spark: SparkSession, root: str) -> DataFrame:
    return C.sheets_of(decoded_workbooks(spark, root))


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    return C.cells_of(decoded_workbooks(spark, root))


def _inbox_recovery(spark: SparkSession, root: str) -> tuple[DataFrame, X.Recovery]:
    decoded = decoded_workbooks(spark, root).checkpoint(eager=True)
    sheets = C.sheets_of(decoded)
    return sheets, X.Recovery(sheets, C.cells_of(decoded))


def workbook_status(spark: SparkSession, root: str) -> DataFrame:
    sheets, rec = _inbox_recovery(spark, root)
    return X.grade_workbooks(sheets, rec.outcomes).select("uri", "status", "reason", "detail", "failed_sheets")


def _workbook_metadata(records: DataFrame, files: DataFrame) -> DataFrame:
    """Workbook metadata struct per uri (title is the stem)."""
    return records.join(files.select("uri", "file_name"), "uri", "left").select(
        "uri",
        F.struct(
            "title", "mime_type", F.col("file_name").alias("origin_filename"), "kind", "background",
            F.transform("tables", lambda t: F.struct(
                t["table_name"].alias("table_name"), t["title"].alias("title"), t["row_count"].alias("row_count"),
                t["columns"].alias("columns"),
            )).alias("tables"),
        ).alias("metadata"),
    )


# Cells that one task sorts for the store, about.
CELLS_AT_ONCE = 1_000_000


def _publish(rec: X.Recovery, titles: DataFrame, outputs: Outputs, uris: DataFrame, batch_id: int) -> None:
    """Write typed cells and column definitions of every loaded table."""
    cells = rec.recovered().select("uri", "table_name", "row", "col_idx", "v_long", "v_double", "v_string")
    size = rec.outcomes.filter("loaded").agg(F.sum(F.col("n_rows") * F.col("width"))).first()[0] or 0
    parts = max(cells.sparkSession.sparkContext.defaultParallelism, ceil(size / CELLS_AT_ONCE))
    outputs.tables.write(cells, uris, batch_id, partitions=parts)
    cols = rec.loaded_columns.join(titles.select("uri", "sheet_idx", "title"), X.SHEET_KEY, "left").select(
        "uri", "table_name", "title", "col_idx", "name", "original_name", "type"
    )
    outputs.columns.write(cols, uris, batch_id)


def _archive_workbooks(spark: SparkSession, sheets: DataFrame, rec: X.Recovery, files: DataFrame | None,
                       outputs: Outputs, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Publish tables; return the graded workbooks and their manifest records."""
    graded = X.grade_workbooks(sheets, rec.outcomes).checkpoint(eager=True)
    titles = X.sheet_titles(rec.sheets, rec.cells)
    uris = graded.select("uri")
    _publish(rec, titles, outputs, uris, batch_id)
    records = workbook_records(rec)
    name_src = files if files is not None else graded.select(
        "uri", uri_file_name(F.col("uri")).alias("file_name"))
    meta = _workbook_metadata(records, name_src)
    status = graded.join(name_src.select("uri", "file_name"), "uri", "left").join(meta, "uri", "left").select(
        "uri", C.doc_name_of(F.col("file_name")).alias("doc_name"), "status", "reason", "detail",
        F.lit(None).cast("string").alias("mime_type"), F.lit(None).cast("string").alias("detected_from"),
        F.when(F.col("reason").isin("no_data_tables_found", "some_sheets_failed"), F.col("failed_sheets")).alias("failed_sheets"),
        "metadata",
    )
    return graded, status_records(status, batch_id, metadata=F.col("metadata"))


def ingest_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Recover, profile, publish and grade every workbook of the archive."""
    outputs, batch_id = Outputs(store_path(spark, "ingest_workbooks")), new_batch()
    sheets = read_table(spark, root, "workbook_sheets").dropDuplicates(["uri", "sheet_idx", "sheet", "error"])
    cells = read_table(spark, root, "sheet_cells")
    rec = X.Recovery(sheets, cells)
    graded, manifest = _archive_workbooks(spark, sheets, rec, None, outputs, batch_id)
    outputs.manifest.write(manifest, graded.select("uri"), batch_id)
    return graded.select(
        "uri", "status", "reason", "tables",
        F.coalesce("failed_sheets", F.array().cast("array<string>")).alias("failed_sheets"), "n_rows",
    )


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    """Publish every recovered archive table in the catalog and report what was published."""
    outputs = Outputs(store_path(spark, "publish_tables"))
    return publish_workbooks(spark, read_table(spark, root, "workbook_sheets"), read_table(spark, root, "sheet_cells"), outputs)


def publish_workbooks(spark: SparkSession, sheets: DataFrame, cells: DataFrame, outputs: Outputs) -> DataFrame:
    """Recover the tables of decoded workbooks and publish them; a workbook's earlier tables are replaced.

    Each table is then a view in its workbook's database of the catalog, with
    its title and raw headers as comments (see ``quire.sources.catalog``).
    """
    batch_id = new_batch()
    sheets = sheets.dropDuplicates(["uri", "sheet_idx", "sheet", "error"])
    rec = X.Recovery(sheets, cells)
    workbooks = sheets.select("uri").distinct()
    _publish(rec, X.sheet_titles(rec.sheets, rec.cells), outputs, workbooks, batch_id)
    register_tables(spark, outputs, workbooks, batch_id)
    return published_tables(spark, outputs, batch_id)


def published_tables(spark: SparkSession, outputs: Outputs, batch_id: int) -> DataFrame:
    """One row per table that a batch published, read back from the stores."""
    cols = outputs.columns.read_batch(spark, batch_id)
    per_table = cols.groupBy("uri", "table_name").agg(
        F.first("title").alias("table_comment"),
        F.sort_array(F.collect_list(F.struct("col_idx", "name", "original_name"))).alias("c"),
    )
    rows = outputs.tables.read_batch(spark, batch_id).groupBy("uri", "table_name").agg(F.count_distinct("row").alias("n_rows"))
    return per_table.join(rows, ["uri", "table_name"], "left").select(
        "uri", "table_name", "table_comment", F.col("c.name").alias("column_names"),
        F.col("c.original_name").alias("column_comments"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
    )


# -------------------------------------------------------------------- prose --


def _ingest_prose(spark: SparkSession, files: DataFrame, outputs: Outputs, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Convert, chunk and grade prose files; write chunks; return the manifest
    records (status and metadata) and one outcome row per file."""
    conv = _converted(files, detect_charsets=True).checkpoint(eager=True)
    ok = conv.filter(F.col("status") != "failed").select("uri", "markdown")
    chunks = chunking.chunk_documents(spread(ok, "uri")).checkpoint(eager=True)
    outputs.chunks.write(chunks, conv.select("uri"), batch_id)
    n_chunks = chunks.groupBy("uri").agg(F.count(F.lit(1)).cast("int").alias("n_chunks"))
    status = conv.select(
        "uri", "doc_name", "status", "reason", "detail",
        F.lit(None).cast("string").alias("mime_type"), F.lit(None).cast("string").alias("detected_from"),
        F.lit(None).cast("array<string>").alias("failed_sheets"),
        _metadata(conv).alias("metadata"),
    )
    manifest = status_records(status, batch_id, metadata=F.col("metadata"))
    return manifest, conv.join(n_chunks, "uri", "left").select(
        "uri", "route", "doc_name", "mime_type", "status", "reason", "detail",
        F.when(F.col("status") != "failed", C.document_title(F.col("route"), F.col("title"), F.col("doc_name"))).alias("title"),
        F.when(F.col("route") == "pdf", F.col("num_pages")).alias("num_pages"),
        F.coalesce("n_chunks", F.lit(0)).alias("n_chunks"),
    )


def ingest_prose(spark: SparkSession, root: str) -> DataFrame:
    outputs, batch_id = Outputs(store_path(spark, "ingest_prose")), new_batch()
    manifest, res = _ingest_prose(spark, prose_files(spark, root), outputs, batch_id)
    outputs.manifest.write(manifest, res.select("uri"), batch_id)
    return res.select("uri", "route", "status", "reason", "title", "num_pages", "n_chunks")


# -------------------------------------------------------------------- batch --


def run_batch(spark: SparkSession, files: DataFrame, outputs: Outputs, batch_id: int) -> DataFrame:
    """Ingest routed ``files`` as one batch; one outcome row per file.

    Order: raw bytes are archived first, with their types and routes, and
    everything after reads the archived copies, so types are detected once;
    then prose is converted and chunked, workbooks are decoded, recovered and
    published, unsupported files are quarantined; every file gets exactly one
    status in the manifest.
    """
    outputs.assets.write(files, None, batch_id)
    archived = outputs.assets.read_batch(spark, batch_id).withColumn("doc_name", C.doc_name_of(F.col("file_name")))
    routes, files = archived.drop("content", "modified_at"), spread(archived, "uri")

    prose_manifest, prose = _ingest_prose(spark, files.filter(F.col("route").isin("pdf", "text")), outputs, batch_id)

    wb_files = files.filter(F.col("route") == "xlsx")
    decoded = C.decode_workbooks(wb_files).checkpoint(eager=True)
    sheets = C.sheets_of(decoded)
    rec = X.Recovery(sheets, C.cells_of(decoded))
    graded, wb_manifest = _archive_workbooks(spark, sheets, rec, routes.select("uri", "file_name"), outputs, batch_id)

    unsupported = routes.filter(F.col("route") == "unsupported")
    q = unsupported.select(
        "uri", "doc_name", F.lit("failed").alias("status"), F.lit("unsupported_mime_type").alias("reason"),
        T.unsupported_detail(F.col("mime_type")).alias("detail"), "mime_type",
        T.detected_from(F.col("from_content")).alias("detected_from"),
        F.lit(None).cast("array<string>").alias("failed_sheets"),
    )
    manifest = prose_manifest.unionByName(wb_manifest).unionByName(status_records(q, batch_id))
    outputs.manifest.write(manifest, routes.select("uri"), batch_id)

    outcome = (
        prose.select("uri", "status", "reason", "n_chunks", F.lit(0).alias("n_tables"))
        .unionByName(graded.select("uri", "status", "reason", F.lit(0).alias("n_chunks"), F.size("tables").alias("n_tables")))
        .unionByName(q.select("uri", "status", "reason", F.lit(0).alias("n_chunks"), F.lit(0).alias("n_tables")))
    )
    return routes.join(outcome, "uri", "left").select(
        "uri", "doc_name", "mime_type", "from_content", "route", "status", "reason",
        (F.col("status") == "ok").alias("succeeded"),
        F.col("n_chunks").cast("int"), F.col("n_tables").cast("int"),
    )


def ingest_batch(spark: SparkSession, root: str) -> DataFrame:
    outputs, batch_id = Outputs(store_path(spark, "ingest_batch")), new_batch()
    return run_batch(spark, routed_files(spark, root), outputs, batch_id).checkpoint(eager=True)


def write_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the inbox, then reload the manifest with a fixed schema."""
    outputs, batch_id = Outputs(store_path(spark, "write_manifest")), new_batch()
    run_batch(spark, routed_files(spark, root), outputs, batch_id).count()
    rows = outputs.manifest.read_batch(spark, batch_id)
    st = F.from_json("status_json", "status string, reason string, detail string, mime_type string, "
                                    "detected_from string, failed_sheets array<string>")
    return rows.select("uri", "doc_name", st.alias("s"), F.col("metadata_json").isNotNull().alias("has_metadata")).select(
        "uri", "doc_name", "s.status", "s.reason", "s.detail", "s.mime_type", "s.detected_from", "s.failed_sheets",
        "has_metadata",
    )
