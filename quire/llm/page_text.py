"""The main text of web pages, found by the density of text among their tags."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.texts import map_batches

# Elements that never hold an article's text.
NEVER_TEXT = frozenset(
    "aside audio button canvas datalist dialog embed footer form head iframe input menu meter nav noscript object "
    "option progress script select style svg template textarea title video".split()
)
# Words in class, id and role attributes that mark the rest of a page.
AROUND_TEXT = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer header login "
    "masthead menu modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted related "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Those of them that never name the text of an article, however long it is.
NEVER_ARTICLE = frozenset(
    "ad ads advert adverts advertisement breadcrumb breadcrumbs consent cookie cookies login newsletter notice notices "
    "pager pagination popup promo signup sponsor sponsored subscribe".split()
)
# Words that may follow such a word in a name without changing what it is about.
LAYOUT = frozenset(
    "area articles bar block body bottom box btn button buttons container content grid group inner item items left link "
    "links list news outer panel posts right row section stories top wrap wrapper".split()
)
COMMENTS = frozenset("comment comments disqus replies reply respond".split())
# Elements that stand on lines of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CORE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What is left of the density of an element that is named like surroundings.
NAMED_SHARE = 0.1
# Start tags that end an open element of these kinds before them.
_ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
    "th": {"td", "th"}, "option": {"option"},
}
_SCOPES = frozenset("table ul ol dl select body article main section div".split())
_NAME_WORDS = re.compile(r"[A-Za-z][a-z]*|[A-Z]+")


def _around(attrs: list[tuple[str, str | None]]) -> frozenset[str]:
    """The words by which an element's names mark surroundings.

    A name is about its last word that is not one of layout: ``cookie-bar`` is
    about cookies, ``related-work`` is about work.  ``maybe`` stands for words
    that a name is not about, ``comments`` for all words for comments and
    ``hidden`` for the attribute.
    """
    found = set()
    for name in " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).split():
        words = [w.lower() for w in _NAME_WORDS.findall(name)]
        about = [w for w in words if w not in LAYOUT][-1:]
        found.update(AROUND_TEXT.intersection(about))
        if not AROUND_TEXT.isdisjoint(words[:-1]):
            found.add("maybe")
        if not COMMENTS.isdisjoint(words):
            found.add("comments")
    if any(k == "hidden" for k, _ in attrs):
        found.add("hidden")
    return frozenset(found)


class _Page(HTMLParser):
    """A page's elements in the order in which they start, with their own texts.

    Element ``k`` has a parent ``parent[k] < k``, so sums over subtrees need
    one pass from the last element to the first.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.around, self.linked = ["body"], [-1], [frozenset()], [False]
        self.pieces: list[tuple[int, str | None]] = []
        self._open = [0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self._close_paragraph()
        for k in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[k]]
            if name in _ENDS.get(tag, ()):
                self._close(k)
            elif name in _SCOPES:
                break
        node = len(self.tags)
        self.tags.append(tag)
        self.parent.append(self._open[-1])
        self.around.append(_around(attrs) if attrs else frozenset())
        self.linked.append(tag == "a" or self.linked[self._open[-1]])
        if tag in BLOCKS:
            self.pieces.append((node, None))
        elif tag in ("br", "td", "th"):
            self.pieces.append((node, " "))
        if tag not in VOID:
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[k]]
            if name == tag:
                self._close(k)
                return
            if name in _SCOPES and tag not in _SCOPES:
                return

    def handle_data(self, data: str) -> None:
        self.pieces.append((self._open[-1], data))

    def _close(self, k: int) -> None:
        """Close the open element at depth ``k`` and all within it."""
        for node in reversed(self._open[k:]):
            if self.tags[node] in BLOCKS:
                self.pieces.append((self.parent[node], None))
        del self._open[k:]

    def _close_paragraph(self) -> None:
        for k in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[k]]
            if name == "p":
                return self._close(k)
            if name in BLOCKS:
                return None


def _dropped(page: _Page) -> tuple[list[bool], list[bool]]:
    """Which elements belong to the surroundings, and which others are named as if they did.

    Names count for nothing where an element holds a heading of the first level
    or the article: page containers are often named after what they hold
    besides it.  Else an element goes if it is mostly links, or if its name is
    about surroundings and the article is elsewhere, or it has less than half
    of the article's text; notices, adverts and the like go at any length if
    other text is left.  A word by which several elements with most of the
    page's text are named says nothing on that page.  Readers' comments go if
    there is other text; single comments may be articles too, and save nothing.
    """
    size = len(page.tags)
    core = [2 if t == "h1" or t == "main" else int(t == "article" and not a) for t, a in zip(page.tags, page.around)]
    never = [t in NEVER_TEXT for t in page.tags]
    for k in range(1, size):
        never[k] = never[k] or never[page.parent[k]]
    plain, links = [0] * size, [0] * size
    for node, piece in page.pieces:
        if piece and not never[node]:
            (links if page.linked[node] else plain)[node] += len(piece.strip())
    for k in range(size - 1, 0, -1):
        up = page.parent[k]
        plain[up] += plain[k]
        links[up] += links[k]
        if page.tags[k] not in NEVER_TEXT:
            core[up] = max(core[up], core[k])

    above, uses = [frozenset()] * size, {}
    for k in range(1, size):
        above[k] = above[page.parent[k]]
        if page.around[k] and core[k] < 1 + ("comments" in page.around[k]):
            for word in page.around[k] - above[k]:
                n, chars = uses.get(word, (0, 0))
                uses[word] = n + 1, chars + plain[k]
            above[k] |= page.around[k]
    usual = {w for w, (n, chars) in uses.items() if n > 1 and 2 * chars > plain[0]} - {"comments", "hidden", "maybe"}
    besides = plain[0] - uses.get("comments", (0, 0))[1]

    marked = [t in CORE and not a and not n for t, a, n in zip(page.tags, page.around, never)]
    elsewhere = any(marked)
    drop, named, article = [False] * size, [False] * size, [0] * size
    for k in range(1, size):
        up, words = page.parent[k], page.around[k] - usual
        drop[k], named[k] = drop[up] or never[k], named[up]
        article[k] = k if marked[k] else article[up]
        if drop[k] or not (words or page.tags[k] == "header") or core[k] >= 1 + ("comments" in words):
            continue
        about = page.tags[k] not in HEADINGS and (page.tags[k] == "header" or not words <= {"comments", "hidden", "maybe"})
        rest = plain[article[k]] - plain[k]
        outside = elsewhere and not article[k]
        unread = "hidden" in words or ("comments" in words and besides > 0)
        surrounds = about and (outside or plain[k] < rest or (rest > 0 and not words.isdisjoint(NEVER_ARTICLE)))
        drop[k] = unread or surrounds or links[k] > plain[k]
        named[k] = named[k] or (about and 2 * plain[k] < plain[0])
    return drop, named


def _density(chars: int, tags: int, link_chars: int, link_tags: int, body_share: float) -> float:
    """Characters per tag, lowered by the share of links."""
    clear = chars / max(link_chars, 1) * max(tags, 1) / max(link_tags, 1)
    linked = chars / max(chars - link_chars, 1) * link_chars + body_share * chars
    return chars / max(tags, 1) * math.log(math.e + clear) / math.log(math.e + linked)


def _dense_runs(page: _Page, drop: list[bool], within: set[int], dense: Callable[..., bool]) -> set[int]:
    """The pieces of texts that stand between the blocks of the elements ``within``, where they are dense enough.

    Such a text includes the links and marked words in it.
    """
    found, run = set(), []
    for at, (node, piece) in enumerate([*page.pieces, (0, None)]):
        if piece is not None:
            if not drop[node]:
                run.append(at)
            continue
        if run:
            holder = page.pieces[run[0]][0]
            while holder and page.tags[holder] not in BLOCKS:
                holder = page.parent[holder]
            if holder in within:
                sizes = [(page.pieces[k][0], len(page.pieces[k][1].strip())) for k in run]
                tags = {node for node, _ in sizes} - within
                linked = [(node, n) for node, n in sizes if page.linked[node]]
                if dense(holder, sum(n for _, n in sizes), len(tags), sum(n for _, n in linked), len({k for k, _ in linked})):
                    found.update(run)
        run = []
    return found


def _main_parts(page: _Page, drop: list[bool], named: list[bool]) -> tuple[list[int], set[int]]:
    """The elements that hold the main text, and its pieces outside of them.

    Each element's density is its characters per tag, lowered by the share of
    links in it and by a name that marks surroundings; each element's sum is
    that of its children's densities, its own text counting as a child.  The
    largest sum marks the centre of the article.  The least density on the way
    from there up to the body is the threshold: every other element or bare
    text beside that way is part of the article if it reaches it.
    """
    size = len(page.tags)
    own, chars, tags, link_chars, link_tags = [0] * size, [0] * size, [0] * size, [0] * size, [0] * size
    for node, piece in page.pieces:
        if piece and not drop[node]:
            own[node] += len(piece.strip())
    total, end = [0.0] * size, list(range(1, size + 1))
    density = [0.0] * size
    for k in range(size - 1, -1, -1):
        if drop[k]:
            end[page.parent[k]] = max(end[page.parent[k]], end[k])
            continue
        chars[k] += own[k]
        if page.tags[k] == "a":
            link_chars[k], link_tags[k] = chars[k], tags[k] + 1
        if k:
            up = page.parent[k]
            chars[up] += chars[k]
            tags[up] += tags[k] + 1
            link_chars[up] += link_chars[k]
            link_tags[up] += link_tags[k]
            end[up] = max(end[up], end[k])
    if not chars[0]:
        return [], set()
    body_share = link_chars[0] / chars[0]
    for k in range(size - 1, -1, -1):
        if drop[k] or not chars[k]:
            continue
        weight = NAMED_SHARE if named[k] else 1.0
        density[k] = weight * _density(chars[k], tags[k], link_chars[k], link_tags[k], body_share)
        linked = page.linked[k]
        total[k] += weight * _density(own[k], 0, own[k] * linked, int(linked), body_share)
        if k:
            total[page.parent[k]] += density[k]
    centre = max(range(size), key=lambda k: (total[k], -k))
    path = [centre]
    while path[-1]:
        path.append(page.parent[path[-1]])
    whole = [k for k in path if page.tags[k] in CORE]
    if whole:  # the author has marked the article: all of it counts
        return [whole[-1]], set()
    threshold = min(density[k] for k in path)
    parts, k = [], 1
    while k < size:
        if drop[k] or density[k] < threshold or not chars[k]:
            k = end[k] if drop[k] or page.parent[k] not in path else k + 1
        elif k in path and k != centre:
            k += 1
        else:
            parts.append(k)
            k = end[k]
    if not centre:
        return [0], set()

    def dense(holder: int, *sizes: int) -> bool:
        return sizes[0] > 0 and (NAMED_SHARE if named[holder] else 1.0) * _density(*sizes, body_share) >= threshold

    return parts, _dense_runs(page, drop, set(path[1:]), dense)


def main_text(html: str | None) -> str:
    """The article of a page as text: blocks in page order, parted by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    readers' comments are left out; everything else within the article stays.
    Character references are decoded and white space within a block becomes
    one space.  Null and pages without text give an empty string.
    """
    if not html:
        return ""
    page = _Page()
    page.feed(html)
    page.close()
    drop, named = _dropped(page)
    parts, bare = _main_parts(page, drop, named)
    inside = bytearray(len(page.tags))
    for k in parts:
        inside[k] = 1
    for k in range(1, len(page.tags)):
        inside[k] = (inside[k] or inside[page.parent[k]]) and not drop[k]
    blocks: list[list[str]] = [[]]
    for at, (node, piece) in enumerate(page.pieces):
        if piece is None:
            blocks.append([])
        elif inside[node] or at in bare:
            blocks[-1].append(piece)
    lines = (" ".join("".join(block).split()) for block in blocks if block)
    return "\n\n".join(line for line in lines if line)


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages``.

    ``text`` is the page's main text and ``n_chars`` its number of characters.
    Null ids and addresses stay null, repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch["html"]]
            yield {
                "page_id": batch["page_id"], "url": batch["url"], "text": pa.array(texts, pa.string()),
                "n_chars": pa.array(map(len, texts), pa.int64()),
            }

    columns = pages.select(F.col("page_id").cast("bigint"), "url", F.col(html_col).alias("html"))
    return map_batches(columns, run, "page_id bigint, url string, text string, n_chars bigint")
