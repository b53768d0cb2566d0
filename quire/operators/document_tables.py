"""Typed tables from CSV files and HTML pages, by the rules for workbook sheets.

A task reads one document and emits its cells in small batches; from there on
a document's grids are the sheets of a workbook, and one plan recovers all.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.convert import CSV_TYPES, HTML_TYPES, decode_text
from quire.operators.tables import Recovery
from quire.sources.formats import grids

GRID_CELLS = "uri string, sheet_idx int, sheet string, row_idx bigint, col_idx int, value string"
_ARROW = pa.schema([
    ("uri", pa.string()), ("sheet_idx", pa.int32()), ("sheet", pa.string()), ("row_idx", pa.int64()),
    ("col_idx", pa.int32()), ("value", pa.string()),
])
# Cells, and characters in them, after which a batch is sent on.
_OUT_ROWS = 10_000
_OUT_CHARS = 4_000_000


def _cells_of(uri: str, mime_type: str, text: str) -> Iterator[tuple]:
    """Non-empty cells of all grids of a document, after a row that only names the document."""
    yield uri, None, None, None, None, None
    try:
        found = [grids.csv_rows(text)] if mime_type in CSV_TYPES else grids.html_tables(text)
    except AssertionError:  # the parser's answer to a malformed declaration
        return
    for k, rows in enumerate(found):
        for i, row in enumerate(rows):
            for j, value in enumerate(row):
                if value:
                    yield uri, k, str(k + 1), i, j, value


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, chars = [], 0
    for batch in batches:
        for document in zip(*(batch.column(name) for name in ("uri", "mime_type", "text"))):
            for cell in _cells_of(*(value.as_py() for value in document)):
                out.append(cell)
                chars += len(cell[-1] or "")
                if len(out) >= _OUT_ROWS or chars >= _OUT_CHARS:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), _ARROW.types)), schema=_ARROW)
                    out, chars = [], 0
    if out:
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*out), _ARROW.types)), schema=_ARROW)


def document_tables(files: DataFrame) -> tuple[DataFrame, Recovery]:
    """The ``uri`` of each CSV file or HTML page of ``files (uri, mime_type, content)``, and their tables' recovery.

    Tables are called ``table_1``, ``table_2`` and so on by their place in the
    document, counting those from which nothing can be recovered.  Documents
    without tables, empty ones and those without content give none.
    """
    text = F.coalesce(decode_text(F.col("content")), F.lit(""))
    documents = files.filter(F.col("mime_type").isin(*CSV_TYPES, *HTML_TYPES)).select("uri", "mime_type", text.alias("text"))
    read = documents.mapInArrow(_read, GRID_CELLS).checkpoint()
    cells = read.filter("row_idx is not null")
    sheets = cells.select("uri", "sheet_idx", "sheet").distinct().withColumn("error", F.lit(None).cast("string"))
    return read.filter("row_idx is null").select("uri"), Recovery(sheets, cells, prefix="table_")
