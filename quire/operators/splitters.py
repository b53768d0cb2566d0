"""Per-document text splitting rules, used inside Arrow-batched Spark tasks.

Both rules are sequential within one document (fence state depends on which
marker opened it; each chunk's start depends on where the previous one
ended), so they run as a fold over one document's text in the task that
already holds it.  No shuffle is needed: a document is the unit of work.

Sections
    Lines are split on '\\n', stripped, and cleared of non-printable
    characters (tabs included).  A line starting '~~~', or '```' that does not
    recur on the line, opens a fence that a line starting with the same marker
    closes; fenced lines, even blank ones, are content.  Outside fences one to
    four '#' followed by a space or the end of the line is a heading: it sets
    its level and clears deeper levels.  A blank line or a heading ends a
    paragraph; paragraph lines join with '\\n'.  Consecutive paragraphs under
    the same heading path form one section, joined by '  \\n'.

Pieces
    Text is cut at the first separator present among '\\n\\n', '\\n', ' ' and
    single characters, each separator kept at the start of the following
    piece.  A piece of ``size`` or more is cut again with the later separators
    and ends the current run of shorter pieces.  Each run is packed greedily
    into windows of at most ``size`` characters; after emitting a window,
    leading pieces are dropped until at most ``overlap`` characters remain and
    the next piece fits.  Chunks are stripped; empty ones are dropped.
"""

from __future__ import annotations

from collections import deque
from itertools import groupby

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
SEPARATORS = ("\n\n", "\n", " ", "")
HEADING_LEVELS = 4


def _printable(line: str) -> str:
    stripped = line.strip()
    if stripped.isprintable():
        return stripped
    return "".join(ch for ch in stripped if ch.isprintable())


def _heading(line: str) -> tuple[int, str] | None:
    """(level, text) when the line is a heading of level 1 to 4."""
    n = 0
    while n < len(line) and line[n] == "#":
        n += 1
    if n == 0 or n > HEADING_LEVELS:
        return None
    if len(line) == n:
        return n, ""
    if line[n] != " ":
        return None
    return n, line[n:].strip()


def split_sections(markdown: str) -> list[tuple[tuple[str | None, ...], str]]:
    """Sections of a Markdown text as ``((h1, h2, h3, h4), text)``."""
    levels: list[str | None] = [None] * HEADING_LEVELS
    paragraphs: list[tuple[tuple[str | None, ...], str]] = []
    current: list[str] = []
    current_path: tuple[str | None, ...] = tuple(levels)
    fence = ""

    def flush() -> None:
        if current:
            paragraphs.append((current_path, "\n".join(current)))
            current.clear()

    for raw in markdown.split("\n"):
        line = _printable(raw)
        if not fence:
            if line.startswith("```") and line.count("```") == 1:
                fence = "```"
            elif line.startswith("~~~"):
                fence = "~~~"
        elif line.startswith(fence):
            fence = ""
        if fence:
            current.append(line)
            continue
        heading = _heading(line)
        if heading is not None:
            level, text = heading
            levels[level - 1] = text
            for deeper in range(level, HEADING_LEVELS):
                levels[deeper] = None
            flush()
        elif line:
            current.append(line)
        else:
            flush()
        current_path = tuple(levels)
    flush()

    return [
        (path, "  \n".join(text for _, text in same))
        for path, same in groupby(paragraphs, key=lambda paragraph: paragraph[0])
    ]


def _split_keep_start(text: str, separator: str) -> list[str]:
    if separator == "":
        return list(text)
    parts = text.split(separator)
    pieces = [parts[0]] + [separator + p for p in parts[1:]]
    return [p for p in pieces if p != ""]


def _pack(pieces: list[str], size: int, overlap: int) -> list[str]:
    """Greedy windows over a run of short pieces, overlapping by at most ``overlap``."""
    chunks: list[str] = []
    window: deque[str] = deque()
    total = 0
    for piece in pieces:
        n = len(piece)
        if total + n > size:
            if window:
                text = "".join(window).strip()
                if text:
                    chunks.append(text)
                while total > overlap or (total + n > size and total > 0):
                    total -= len(window.popleft())
        window.append(piece)
        total += n
    text = "".join(window).strip()
    if text:
        chunks.append(text)
    return chunks


def split_by_size(
    text: str,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    separators: tuple[str, ...] = SEPARATORS,
) -> list[str]:
    """Pieces of at most ``size`` code points overlapping by at most ``overlap``."""
    separator = separators[-1]
    later: tuple[str, ...] = ()
    for i, sep in enumerate(separators):
        if sep == "":
            separator = sep
            break
        if sep in text:
            separator = sep
            later = separators[i + 1:]
            break
    out: list[str] = []
    run: list[str] = []
    for piece in _split_keep_start(text, separator):
        if len(piece) < size:
            run.append(piece)
            continue
        if run:
            out.extend(_pack(run, size, overlap))
            run = []
        if later:
            out.extend(split_by_size(piece, size, overlap, later))
        else:
            out.append(piece)
    if run:
        out.extend(_pack(run, size, overlap))
    return out


def chunk_markdown(markdown: str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP):
    """Yield ``(section_idx, piece_idx, (h1..h4), text)`` for one document."""
    for section_idx, (path, text) in enumerate(split_sections(markdown)):
        for piece_idx, piece in enumerate(split_by_size(text, size, overlap)):
            yield section_idx, piece_idx, path, piece

