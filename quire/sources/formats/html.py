"""Markdown and title of HTML pages.

Headings become '#' lines of plain text, also inside tables; paragraphs, list
items ('- ' or '1. ', indented by depth) and table rows become blocks of their
own, with links and emphasis in Markdown.  Empty table cells keep their place.
Script and style contents never appear.  Unclosed tags lose no text: a heading
ends at the next block, and ``noscript`` or ``template`` hide their contents
only where they are closed.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_BLOCKS = {"p", "div", "blockquote", "pre", "section", "article", "header", "footer", "main", "aside", "nav",
           "body", "dl", "dt", "dd", "figure", "figcaption", "form", "hr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_EMPHASIS = {"b": "**", "strong": "**", "i": "*", "em": "*"}
RAW = {"script", "style"}
HIDDEN = {"noscript", "template"}
# Elements around which a cell's text has white space.
BREAKS = _BLOCKS | _HEADINGS | {"br", "li", "ul", "ol"}
_WS = re.compile(r"\s+")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)


class _Markdown(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[str] = []
        self.title: list[str] | None = None
        self.in_title = False
        self.raw = False
        self.text: list[str] = []  # of the block being read
        self.marks: list[tuple[str, int, str]] = []  # open links and emphasis: tag, place in text, closing mark
        self.heading = 0
        self.lists: list[int | None] = []  # next number of each open list, None without numbers
        self.bullet = ""
        self.rows: list[list[str]] = []
        self.row: list[str] | None = None
        self.in_cell = False
        self.hidden: list[tuple[str, int, list, list]] = []  # what there was before each hidden element

    # Blocks

    def _take_text(self) -> str:
        text = _WS.sub(" ", "".join(self.text)).strip()
        self.text, self.marks = [], []
        return text

    def _end_block(self) -> None:
        """Finish the block being read; inside a table cell, text goes on."""
        if self.heading:
            level, text = self.heading, self._take_text()
            self.heading = 0
            if text:
                self._end_table()
                self.blocks.append("#" * level + " " + text)
        elif self.in_cell:
            self.text.append(" ")
        elif text := self._take_text():
            self._end_table()
            self.blocks.append(self.bullet + text)
            self.bullet = ""

    def _end_cell(self) -> None:
        self._end_block()
        if self.in_cell:
            self.row.append(self._take_text().replace("|", "\\|"))
            self.in_cell = False

    def _end_row(self) -> None:
        self._end_cell()
        if self.row:
            self.rows.append(self.row)
        self.row = None

    def _end_table(self) -> None:
        """Write the rows read so far as one table."""
        rows = self.rows + ([self.row] if self.row else [])
        self.rows, self.row = [], None if self.row is None else []
        if any(map(any, rows)):
            width = max(map(len, rows))
            lines = ["| " + " | ".join(row + [""] * (width - len(row))) + " |" for row in rows]
            self.blocks.append("\n".join([lines[0], "| " + " | ".join(["---"] * width) + " |", *lines[1:]]))

    # Tags

    def handle_starttag(self, tag, attrs):
        if tag == "title" and self.title is None:
            self.title, self.in_title = [], True
        elif tag in RAW:
            self.raw = True
        elif tag in HIDDEN:
            self.hidden.append((tag, len(self.blocks), list(self.text), list(self.marks)))
        elif tag in _HEADINGS:
            self._end_block()
            if self.in_cell and (before := self._take_text()):
                self.row.append(before.replace("|", "\\|"))
            self.heading = int(tag[1])
        elif tag in _EMPHASIS:
            self._open(tag, _EMPHASIS[tag])
        elif tag == "a":
            href = _WS.sub("%20", (dict(attrs).get("href") or "").strip())
            if href:
                self._open(tag, f"]({href})")
        elif tag == "br":
            self.text.append(" ")
            if not (self.heading or self.in_cell or self.marks):
                self._end_block()
        elif tag in ("ul", "ol"):
            self._end_block()
            self.lists.append(1 if tag == "ol" else None)
        elif tag == "li":
            self._end_block()
            number = self.lists[-1] if self.lists else None
            self.bullet = "" if self.in_cell else "  " * (len(self.lists) - 1) + ("- " if number is None else f"{number}. ")
            if number is not None:
                self.lists[-1] += 1
        elif tag in ("td", "th"):
            self._end_cell()
            self.row, self.in_cell = self.row or [], True
        elif tag == "tr":
            self._end_row()
        elif tag == "table":
            self._end_row()
            self._end_table()
        elif tag in _BLOCKS and not (self.heading and not "".join(self.text).strip()):
            self._end_block()

    def handle_endtag(self, tag):
        if tag == "title":
            self.in_title = False
        elif tag in RAW:
            self.raw = False
        elif tag in HIDDEN:
            if self.hidden and self.hidden[-1][0] == tag:
                _, n_blocks, self.text, self.marks = self.hidden.pop()
                del self.blocks[n_blocks:]
        elif tag in _EMPHASIS or tag == "a":
            self._close(tag)
        elif tag in ("td", "th"):
            self._end_cell()
        elif tag == "tr":
            self._end_row()
        elif tag == "table":
            self._end_row()
            self._end_table()
        elif tag in _HEADINGS or tag == "li" or tag in ("ul", "ol"):
            self._end_block()
            if tag in ("li", "ul", "ol"):
                self.bullet = ""
            if tag in ("ul", "ol") and self.lists:
                self.lists.pop()
        elif tag in _BLOCKS and not self.heading:
            self._end_block()

    # Links and emphasis

    def _open(self, tag: str, closing: str) -> None:
        if not self.heading:
            self.marks.append((tag, len(self.text), closing))
            self.text.append("")

    def _close(self, tag: str) -> None:
        """Mark the text since the tag was opened, without the space around it."""
        if not self.marks or self.marks[-1][0] != tag:
            return
        _, start, closing = self.marks.pop()
        if start + 1 >= len(self.text) or not (self.text[start + 1].strip() and self.text[-1].strip()):
            return
        first, opening = self.text[start + 1], "[" if tag == "a" else closing
        self.text[start] = (" " if first[0].isspace() else "") + opening
        self.text[start + 1] = first.lstrip()
        last = self.text[-1]
        self.text[-1] = last.rstrip()
        self.text.append(closing + (" " if last[-1].isspace() else ""))

    def handle_data(self, data):
        if self.in_title:
            self.title.append(data)
        elif not self.raw:
            self.text.append(data)


def close_title(text: str) -> str:
    """The page with an unclosed title ending at the next tag, instead of swallowing the page."""
    opened = _TITLE.search(text)
    if not opened or "</title" in text[opened.end():].lower():
        return text
    end = text.find("<", opened.end())
    return text[:end] + "</title>" + text[end:] if end >= 0 else text + "</title>"


def read_html(text: str) -> tuple[str | None, str]:
    """``(title, markdown)`` of an HTML page."""
    page = _Markdown()
    page.feed(close_title(text))
    page.close()
    page._end_row()
    page._end_table()
    return None if page.title is None else "".join(page.title).strip(), "\n\n".join(page.blocks)
