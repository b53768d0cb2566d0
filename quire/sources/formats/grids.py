"""The cells of CSV files and of the tables in HTML pages, row by row."""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

from quire.sources.formats.html import BREAKS, HIDDEN, RAW, close_title

# The first line that is not blank, with any line breaks inside its quotes.
_FIRST_RECORD = re.compile(r'\s*+((?:[^"\r\n]++|"[^"]*+"?)*+)')
_QUOTED = re.compile(r'"[^"]*+"?')
_WS = re.compile(r"\s+")


def delimiter(text: str) -> str:
    """',' or ';', whichever the first record has more of outside quotes; ',' on a tie."""
    first = _QUOTED.sub("", _FIRST_RECORD.match(text)[1])
    return ";" if first.count(";") > first.count(",") else ","


def csv_rows(text: str) -> Iterator[list[str]]:
    """Records with RFC 4180 quoting, fields as they are; a blank line is a record without fields."""
    csv.field_size_limit(sys.maxsize)  # fields of any length are data
    return csv.reader(io.StringIO(text, newline=""), delimiter=delimiter(text))


class _Tables(HTMLParser):
    """Every table of a page, in the order in which they start.

    A row or cell that is not closed ends where the next one begins.  A table
    within a cell is one of its own, and no part of that cell's text.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.tables: list[list[list[str]]] = []
        self.rows: list[list[list[str]]] = []  # of each open table
        self.cells: list[list[str] | None] = []  # the texts of each open table's open cell
        self.in_row: list[bool] = []
        self.hidden: list[tuple[str, int, int]] = []  # open hidden elements, tables and texts before them
        self.raw = False

    def _end_cell(self) -> None:
        if self.cells and self.cells[-1] is not None:
            self.rows[-1][-1].append(_WS.sub(" ", "".join(self.cells[-1])).strip())
            self.cells[-1] = None

    def _end_row(self) -> None:
        self._end_cell()
        if self.in_row:
            self.in_row[-1] = False

    def _end_table(self) -> None:
        self._end_row()
        for stack in (self.rows, self.cells, self.in_row):
            stack.pop()

    def _add(self, text: str) -> None:
        if self.cells and self.cells[-1] is not None:
            self.cells[-1].append(text)

    def handle_starttag(self, tag, attrs):
        if tag in RAW:
            self.raw = True
        elif tag in HIDDEN:
            self.hidden.append((tag, len(self.tables), len(self.cells[-1] or ()) if self.cells else 0))
        elif tag == "table":
            self._add(" ")
            self.tables.append([])
            self.rows.append(self.tables[-1])
            self.cells.append(None)
            self.in_row.append(False)
        elif tag in BREAKS:
            self._add(" ")
        elif self.rows and tag in ("tr", "thead", "tbody", "tfoot", "caption"):
            self._end_row()
            if tag == "tr":
                self.rows[-1].append([])
                self.in_row[-1] = True
        elif self.rows and tag in ("td", "th"):
            self._end_cell()
            if not self.in_row[-1]:
                self.rows[-1].append([])
                self.in_row[-1] = True
            self.cells[-1] = []

    def handle_endtag(self, tag):
        if tag in RAW:
            self.raw = False
        elif tag in HIDDEN:
            if self.hidden and self.hidden[-1][0] == tag:
                _, n_tables, n_texts = self.hidden.pop()
                del self.tables[n_tables:]
                if self.cells and self.cells[-1] is not None:
                    del self.cells[-1][n_texts:]
        elif tag in BREAKS:
            self._add(" ")
        elif self.rows and tag == "table":
            self._end_table()
        elif self.rows and tag in ("tr", "thead", "tbody", "tfoot"):
            self._end_row()
        elif tag in ("td", "th"):
            self._end_cell()

    def handle_data(self, data):
        if not self.raw:
            self._add(data)


def html_tables(text: str) -> list[list[list[str]]]:
    """The rows of each table of a page: visible text, with single spaces; spans are ignored."""
    page = _Tables()
    page.feed(close_title(text))
    page.close()
    while page.rows:
        page._end_table()
    return page.tables
