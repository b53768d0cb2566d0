"""Conversion of routed files to Markdown, and decoding of workbooks to cells.

Plain text, Markdown and email are decoded on the JVM (UTF-8 without a byte
order mark, else ISO-8859-1, or a detected character set if asked for).  HTML, CSV, word-processing and PDF files go
through one ``mapInArrow`` pass that dispatches on the detected type; a file
that fails to decode becomes a row with an error message, so one bad file
never stops the others.  Workbooks decode to long-form cells plus one marker
row per sheet, so empty sheets survive.
"""

from __future__ import annotations

import traceback
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import is_blank
from quire.functions.uri import stem
from quire.operators import triage as T
from quire.sources.formats import charset, csvtable, html, office, pdf, sheets

CONVERTED_SCHEMA = (
    "uri string, markdown string, title string, num_pages int, n_lines int, n_blocks int, "
    "n_records int, converter string, error string"
)
_CONVERTED_ARROW = pa.schema(
    [
        ("uri", pa.string()), ("markdown", pa.string()), ("title", pa.string()), ("num_pages", pa.int32()),
        ("n_lines", pa.int32()), ("n_blocks", pa.int32()), ("n_records", pa.int32()),
        ("converter", pa.string()), ("error", pa.string()),
    ]
)
DECODED_SCHEMA = "uri string, sheet_idx int, sheet string, row_idx bigint, col_idx int, value string, error string"
_DECODED_ARROW = pa.schema(
    [
        ("uri", pa.string()), ("sheet_idx", pa.int32()), ("sheet", pa.string()), ("row_idx", pa.int64()),
        ("col_idx", pa.int32()), ("value", pa.string()), ("error", pa.string()),
    ]
)

TEXT_TYPES = ("text/plain", "text/markdown", "message/rfc822")
HTML_TYPES = ("text/html",)
CSV_TYPES = ("text/csv",)
OFFICE_TYPES = (T.DOCX, T.ODT, T.DOC)
# A converted batch leaves the task at this many rows or characters.
_OUT_ROWS = 2048
_OUT_CHARS = 1 << 26

# Converter names recorded in document metadata.
CONVERTER_TEXT = "text"
CONVERTER_HTML = "html"
CONVERTER_CSV = "csv-table"
CONVERTER_OFFICE = "office-xml"
CONVERTER_PDF = "pdf-text"


def _text(data: bytes, detect: bool) -> str:
    if detect:
        return charset.decode_detected(data)[0]
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return data.decode("latin-1")
    return text[1:] if text.startswith("\ufeff") else text


def _error(exc: BaseException) -> str:
    msg = "".join(traceback.format_exception_only(type(exc), exc)).strip()
    return msg or type(exc).__name__


def _convert_one(mime: str, data: bytes, detect: bool = False) -> dict:
    row = {"markdown": None, "title": None, "num_pages": None, "n_lines": None, "n_blocks": None,
           "n_records": None, "converter": None, "error": None}
    try:
        if mime == T.PDF:
            row["converter"] = CONVERTER_PDF
            n_pages, pages, title = pdf.read_pdf(data)
            row.update(markdown="\n\n".join("\n".join(lines) for lines in pages), num_pages=n_pages,
                       n_lines=sum(len(lines) for lines in pages), title=title)
        elif mime in TEXT_TYPES:
            row.update(converter=CONVERTER_TEXT, markdown=_text(data, detect))
        elif mime in HTML_TYPES:
            row["converter"] = CONVERTER_HTML
            title, md = html.read_html(_text(data, detect))
            row.update(markdown=md, title=title)
        elif mime in CSV_TYPES:
            row["converter"] = CONVERTER_CSV
            md, n = csvtable.read_csv(_text(data, detect))
            row.update(markdown=md, n_records=n)
        elif mime in OFFICE_TYPES:
            row["converter"] = CONVERTER_OFFICE
            if mime == T.DOC and not data.startswith(b"PK"):
                raise ValueError("legacy binary Word documents cannot be converted")
            md, n = office.read_document(data)
            row.update(markdown=md, n_blocks=n)
        else:
            raise ValueError(f"no converter for {mime}")
    except Exception as exc:
        row.update(markdown=None, num_pages=None, n_lines=None, n_blocks=None, n_records=None, error=_error(exc))
    return row


def _converter(keep: list[str], detect: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task function that converts files and passes on their ``keep`` columns."""
    schema = pa.schema([*_CONVERTED_ARROW, *((c, pa.string()) for c in keep)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, chars = [], 0
        for batch in batches:
            facts = batch.select(list(dict.fromkeys(["uri", "mime_type", *keep]))).to_pylist()
            for file, content in zip(facts, batch.column("content")):
                row = file | _convert_one(file["mime_type"], content.as_py() or b"", detect)
                out.append(row)
                chars += len(row["markdown"] or "")
                if len(out) >= _OUT_ROWS or chars >= _OUT_CHARS:
                    yield pa.RecordBatch.from_pylist(out, schema=schema)
                    out, chars = [], 0
        if out:
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    return run


PAGES_SCHEMA = "uri string, page int, num_pages int, text string, error string"
_PAGES_ARROW = pa.schema(
    [("uri", pa.string()), ("page", pa.int32()), ("num_pages", pa.int32()), ("text", pa.string()), ("error", pa.string())]
)


def _pages_of(uri: str, data: bytes | None) -> list[tuple]:
    try:
        n_pages, pages, _ = pdf.read_pdf(data or b"")
    except Exception as exc:
        return [(uri, None, None, None, _error(exc))]
    return [(uri, k, n_pages, "\n".join(lines), None) for k, lines in enumerate(pages, start=1)]


def _pages_fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri, data in zip(batch.column("uri").to_pylist(), batch.column("content")):
            columns = zip(*_pages_of(uri, data.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PAGES_ARROW)], schema=_PAGES_ARROW)


def pdf_pages(files: DataFrame) -> DataFrame:
    """``(uri, content)`` of PDFs -> one row per page, or one error row for an unreadable file."""
    return files.select("uri", "content").mapInArrow(_pages_fn, PAGES_SCHEMA)


def decode_text(content: Column) -> Column:
    """UTF-8 without a leading byte-order mark; ISO-8859-1 when not UTF-8."""
    as_utf8 = content.cast("string")
    return F.when(F.is_valid_utf8(as_utf8), F.regexp_replace(as_utf8, r"^\x{FEFF}", "")).otherwise(
        F.decode(content, "ISO-8859-1")
    )


def convert(files: DataFrame, keep: list[str] | None = None, detect_charsets: bool = False) -> DataFrame:
    """``(uri, mime_type, content)`` of prose files -> ``CONVERTED_SCHEMA`` rows.

    Text columns of ``files`` named in ``keep`` come along, so that converted
    text never has to be joined with them.  Text that is not UTF-8 is read as
    ISO-8859-1, or in its detected character set with ``detect_charsets``.
    """
    keep = keep or []
    on_jvm = F.col("mime_type").isin(*TEXT_TYPES)
    if detect_charsets:
        text = F.coalesce("content", F.lit(b"")).cast("string")
        on_jvm = on_jvm & F.is_valid_utf8(text) & ~F.contains(text, F.lit("\0"))
    plain = files.filter(on_jvm).select(
        "uri",
        decode_text(F.col("content")).alias("markdown"),
        F.lit(None).cast("string").alias("title"),
        F.lit(None).cast("int").alias("num_pages"),
        F.lit(None).cast("int").alias("n_lines"),
        F.lit(None).cast("int").alias("n_blocks"),
        F.lit(None).cast("int").alias("n_records"),
        F.lit(CONVERTER_TEXT).alias("converter"),
        F.lit(None).cast("string").alias("error"),
        *keep,
    )
    rich = files.filter(~on_jvm).select(
        *dict.fromkeys(["uri", "mime_type", "content", *keep]))
    schema = ", ".join([CONVERTED_SCHEMA, *(f"{c} string" for c in keep)])
    return plain.unionByName(rich.mapInArrow(_converter(keep, detect_charsets), schema))


def text_status(converted: DataFrame) -> DataFrame:
    """Add ``status``, ``reason``, ``detail`` to converted rows carrying ``route``."""
    failed = F.col("error").isNotNull()
    reason = (
        F.when(failed, F.when(F.col("route") == "pdf", F.lit("pdf_conversion_failed")).otherwise(F.lit("text_conversion_failed")))
        .when(is_blank(F.col("markdown")), F.lit("no_content_extracted"))
    )
    status = F.when(failed, F.lit("failed")).when(reason.isNotNull(), F.lit("needs_intervention")).otherwise(F.lit("ok"))
    return converted.withColumns({"status": status, "reason": reason, "detail": F.when(failed, F.col("error"))})


def document_title(route: Column, title: Column, doc_name: Column) -> Column:
    """A PDF is titled by its stem; others by the title their conversion
    found, unless it is null or empty."""
    found = F.trim(title)
    return F.when(route == "pdf", doc_name).when(found.isNull() | (found == ""), doc_name).otherwise(found)


# ---------------------------------------------------------------- workbooks --


def _decode_fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = _DECODED_ARROW.names
    out: dict[str, list] = {n: [] for n in names}

    def add(uri, sheet_idx, sheet, row, col, value, error):
        for k, v in zip(names, (uri, sheet_idx, sheet, row, col, value, error)):
            out[k].append(v)

    for batch in batches:
        for uri, data in zip(batch.column("uri").to_pylist(), batch.column("content").to_pylist()):
            try:
                for idx, name, r, c, v in sheets.iter_workbook(data or b""):
                    add(uri, idx, name, r, c, v, None)
                    if len(out["uri"]) >= _OUT_ROWS:
                        yield pa.RecordBatch.from_pydict(out, schema=_DECODED_ARROW)
                        out = {n: [] for n in names}
            except Exception as exc:
                # Rows already emitted for this workbook are dropped downstream
                # (``sheets_of``, ``cells_of``) because of this error row.
                add(uri, None, None, None, None, None, _error(exc))
            if len(out["uri"]) >= _OUT_ROWS:
                yield pa.RecordBatch.from_pydict(out, schema=_DECODED_ARROW)
                out = {n: [] for n in names}
    if out["uri"]:
        yield pa.RecordBatch.from_pydict(out, schema=_DECODED_ARROW)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """``(uri, content)`` of workbooks -> sheet markers, cells and error rows.

    A sheet marker has a null ``row_idx``; an unreadable workbook gives one
    row with null ``sheet_idx`` and an ``error``.
    """
    return files.select("uri", "content").mapInArrow(_decode_fn, DECODED_SCHEMA)


def _failed(decoded: DataFrame) -> DataFrame:
    """URIs of workbooks that failed to decode (one row each)."""
    return decoded.filter(F.col("error").isNotNull()).select("uri")


def sheets_of(decoded: DataFrame) -> DataFrame:
    """``(uri, sheet_idx, sheet, error)``: one row per sheet or per unreadable workbook.

    A workbook that failed part-way keeps only its error row.
    """
    markers = decoded.filter(F.col("row_idx").isNull())
    good = markers.filter(F.col("error").isNull()).join(_failed(decoded), "uri", "left_anti")
    return good.unionByName(markers.filter(F.col("error").isNotNull())).select("uri", "sheet_idx", "sheet", "error")


def cells_of(decoded: DataFrame) -> DataFrame:
    """Non-empty cells of the workbooks that decoded completely."""
    cells = decoded.filter(F.col("row_idx").isNotNull()).join(_failed(decoded), "uri", "left_anti")
    return cells.select("uri", "sheet_idx", "sheet", "row_idx", "col_idx", "value")


def doc_name_of(file_name: Column) -> Column:
    return stem(file_name)
