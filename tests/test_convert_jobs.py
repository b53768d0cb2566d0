"""Conversion jobs over the sample inboxes agree with plain Python decoding."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from quire.plans import ingest
from quire.sources.tables import read_table


def contents(spark, root, uris) -> dict[str, bytes]:
    inbox = read_table(spark, root, "inbox").select("uri", "content")
    wanted = spark.createDataFrame([(u,) for u in uris] or [("",)], "uri string")
    return {r.uri: bytes(r.content) for r in inbox.join(wanted, "uri", "left_semi").collect()}


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_convert_text_decodes_like_python(spark, request, sample):
    root = request.getfixturevalue(sample)
    rows = ingest.convert_text(spark, root).collect()
    data = contents(spark, root, [r.uri for r in rows])
    for r in rows:
        raw = data[r.uri]
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
        assert r.markdown == (text[1:] if text.startswith("\ufeff") else text), r.uri
        assert r.error is None


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_convert_csv_one_line_per_record(spark, request, sample):
    root = request.getfixturevalue(sample)
    rows = ingest.convert_csv(spark, root).collect()
    data = contents(spark, root, [r.uri for r in rows])
    for r in rows:
        raw = data[r.uri]
        try:
            text = raw.decode("utf-8")
        except UnicodeDecodeError:
            text = raw.decode("latin-1")
        records = list(csv.reader(io.StringIO(text.lstrip("\ufeff"), newline="")))
        assert r.error is None
        assert r.n_records == max(len(records) - 1, 0), r.uri
        if records:
            assert len(r.markdown.split("\n")) == len(records) + 1, r.uri


@pytest.mark.parametrize("sample", ["small", "odd"])
def test_convert_pdf_counts_pages_and_lines(spark, request, sample):
    root = request.getfixturevalue(sample)
    for r in ingest.convert_pdf(spark, root).collect():
        if r.error is None:
            assert r.num_pages >= 1
            lines = [ln for page in r.markdown.split("\n\n") for ln in page.split("\n")] if r.markdown else []
            assert r.n_lines >= len([ln for ln in lines if ln])
        else:
            assert r.markdown is None and r.num_pages is None and r.n_lines is None and r.error


def test_convert_office_errors_are_rows(spark, small):
    rows = ingest.convert_office(spark, small).collect()
    for r in rows:
        assert (r.error is None) == (r.markdown is not None)
        if r.error is None:
            lines = [ln for ln in r.markdown.split("\n") if ln.strip()]
            assert r.n_blocks == len(lines)
