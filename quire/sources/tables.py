"""Readers for the service's tables, with fixed schemas.

Every job names the columns it needs first, so the parquet scan reads only
those (``ReadSchema``) and filters reach the scan (``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Schemas of the stored tables, as DDL.
SCHEMAS = {
    "inbox": "uri string, file_name string, length bigint, modified_at timestamp, content binary",
    "inbox_later": "uri string, file_name string, length bigint, modified_at timestamp, content binary",
    "workbook_sheets": "uri string, sheet_idx int, sheet string, error string",
    "sheet_cells": "uri string, sheet_idx int, sheet string, row_idx bigint, col_idx int, value string",
    "arrivals": "poll_id bigint, uri string, seen_at timestamp",
    "ledger": (
        "id bigint, uri string, status string, enqueued_at timestamp, started_at timestamp, "
        "finished_at timestamp, error string"
    ),
    "sidecars": (
        "uri string, doc_name string, batch_id bigint, written_at timestamp, "
        "status_json string, metadata_json string"
    ),
    "chunk_store": "uri string, batch_id bigint, index int, headings array<string>, text string",
    "sql_requests": "request_id bigint, uri string, sql string, asked_at timestamp",
    "questions": "question_id bigint, question string, asked_at timestamp",
    "office_pdfs": "uri string, file_name string, content binary",
    "report_cells": "uri string, sheet_idx int, sheet string, row_idx bigint, col_idx int, value string",
    "mime_allow": "mime_type string, family string",
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
