"""Heading-aware chunking of Markdown documents.

Input is a DataFrame of ``(uri, markdown)``.  The per-document fold in
``splitters`` runs inside ``mapInArrow`` on the partition that already holds
the document, so chunking is narrow: no shuffle, one pass, Arrow batches.
Everything after the fold (heading index, length statistics, storage) is
ordinary Spark aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import is_blank
from quire.operators import splitters

SECTION_SCHEMA = "uri string, section_idx int, h1 string, h2 string, h3 string, h4 string, text string"
PIECE_SCHEMA = "uri string, section_idx int, piece_idx int, text string"
CHUNK_SCHEMA = "uri string, index int, headings array<string>, text string"

_SECTION_ARROW = pa.schema(
    [("uri", pa.string()), ("section_idx", pa.int32())]
    + [(f"h{i}", pa.string()) for i in range(1, 5)]
    + [("text", pa.string())]
)
_PIECE_ARROW = pa.schema(
    [("uri", pa.string()), ("section_idx", pa.int32()), ("piece_idx", pa.int32()), ("text", pa.string())]
)
_CHUNK_ARROW = pa.schema(
    [("uri", pa.string()), ("index", pa.int32()), ("headings", pa.list_(pa.string())), ("text", pa.string())]
)

# Output rows per Arrow batch; keeps memory flat when one input batch holds
# many long documents.
_OUT_ROWS = 4096


def _emit(columns: dict[str, list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns, schema=schema)


def _sections_fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = _SECTION_ARROW.names
    out: dict[str, list] = {n: [] for n in names}
    for batch in batches:
        for uri, markdown in zip(batch.column("uri").to_pylist(), batch.column("markdown").to_pylist()):
            if markdown is None:
                continue
            for idx, (path, text) in enumerate(splitters.split_sections(markdown)):
                out["uri"].append(uri)
                out["section_idx"].append(idx)
                for level in range(4):
                    out[f"h{level + 1}"].append(path[level])
                out["text"].append(text)
                if len(out["uri"]) >= _OUT_ROWS:
                    yield _emit(out, _SECTION_ARROW)
                    out = {n: [] for n in names}
    if out["uri"]:
        yield _emit(out, _SECTION_ARROW)


def _pieces_fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = _PIECE_ARROW.names
    out: dict[str, list] = {n: [] for n in names}
    for batch in batches:
        cols = [batch.column(c).to_pylist() for c in ("uri", "section_idx", "text")]
        for uri, section_idx, text in zip(*cols):
            if text is None:
                continue
            for idx, piece in enumerate(splitters.split_by_size(text)):
                out["uri"].append(uri)
                out["section_idx"].append(section_idx)
                out["piece_idx"].append(idx)
                out["text"].append(piece)
                if len(out["uri"]) >= _OUT_ROWS:
                    yield _emit(out, _PIECE_ARROW)
                    out = {n: [] for n in names}
    if out["uri"]:
        yield _emit(out, _PIECE_ARROW)


def _chunks_fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = _CHUNK_ARROW.names
    out: dict[str, list] = {n: [] for n in names}
    for batch in batches:
        for uri, markdown in zip(batch.column("uri").to_pylist(), batch.column("markdown").to_pylist()):
            if markdown is None:
                continue
            index = 0
            for _section, _piece, path, text in splitters.chunk_markdown(markdown):
                out["uri"].append(uri)
                out["index"].append(index)
                out["headings"].append([h for h in path if h is not None])
                out["text"].append(text)
                index += 1
                if len(out["uri"]) >= _OUT_ROWS:
                    yield _emit(out, _CHUNK_ARROW)
                    out = {n: [] for n in names}
    if out["uri"]:
        yield _emit(out, _CHUNK_ARROW)


def split_sections(markdown: DataFrame) -> DataFrame:
    """``(uri, markdown)`` -> one row per section with its heading path."""
    return markdown.select("uri", "markdown").mapInArrow(_sections_fn, SECTION_SCHEMA)


def split_by_size(sections: DataFrame) -> DataFrame:
    """``(uri, section_idx, text)`` -> pieces of at most 1,000 characters."""
    return sections.select("uri", "section_idx", "text").mapInArrow(_pieces_fn, PIECE_SCHEMA)


def chunk_documents(markdown: DataFrame) -> DataFrame:
    """``(uri, markdown)`` -> ``(uri, index, headings, text)``.

    Sections are size-split alone, so overlap never crosses a section;
    ``index`` runs from 0 across the document; unset heading levels are
    omitted from ``headings`` (a bare '#' sets its level to '', which is kept).
    """
    return markdown.select("uri", "markdown").mapInArrow(_chunks_fn, CHUNK_SCHEMA)


def decoded_markdown(files: DataFrame) -> DataFrame:
    """``(uri, content)`` of UTF-8 files -> ``(uri, markdown)`` without a leading BOM.

    Files whose bytes are not valid UTF-8 are left out.
    """
    text = F.col("content").cast("string")
    return files.filter(F.is_valid_utf8(text)).select(
        "uri", F.regexp_replace(text, r"^\x{FEFF}", "").alias("markdown")
    )


def markdown_files(inbox: DataFrame) -> DataFrame:
    """Inbox files named ``*.md`` (any case) with valid UTF-8 content, as Markdown."""
    md = inbox.select("uri", "file_name", "content").filter(F.lower("file_name").endswith(".md"))
    return decoded_markdown(md)


def heading_index(chunks: DataFrame) -> DataFrame:
    """One row per (uri, heading path): first chunk, chunk count, characters."""
    return chunks.groupBy("uri", "headings").agg(
        F.min("index").alias("first_index"),
        F.count(F.lit(1)).alias("n_chunks"),
        F.sum(F.char_length("text")).cast("bigint").alias("n_chars"),
    )


def chunk_length_quantiles(chunks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, extremes and approximate median and 90th percentile of
    chunk length per heading depth (relative rank error ``1/accuracy``)."""
    length = F.char_length("text")
    return (
        chunks.select(F.size("headings").alias("depth"), length.alias("len"))
        .groupBy("depth")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("len").alias("min_len"),
            F.max("len").alias("max_len"),
            F.percentile_approx("len", [0.5, 0.9], accuracy).alias("q"),
        )
        .select(
            F.col("depth").cast("int"),
            "n",
            F.col("min_len").cast("int"),
            F.col("max_len").cast("int"),
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def has_text(markdown: Column) -> Column:
    """True when Markdown holds anything but whitespace."""
    return ~is_blank(markdown)
