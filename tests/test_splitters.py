"""Heading-aware sectioning and size splitting, on hand-written Markdown."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from quire.operators import splitters as S


def test_headings_set_paths_and_clear_deeper_levels():
    md = "# A\nintro\n## B\nbody b\n### C\nbody c\n## D\nbody d\n"
    sections = S.split_sections(md)
    assert [(p, t) for p, t in sections] == [
        (("A", None, None, None), "intro"),
        (("A", "B", None, None), "body b"),
        (("A", "B", "C", None), "body c"),
        (("A", "D", None, None), "body d"),
    ]


def test_five_hashes_and_tags_are_text_not_headings():
    md = "# Top\n##### deep\n#tag line\n"
    assert S.split_sections(md) == [(("Top", None, None, None), "##### deep\n#tag line")]


def test_fenced_lines_are_content_even_blank_or_hashed():
    md = "# T\n```\n# not a heading\n\nstill code\n```\nafter\n~~~\n## nope\n~~~\n"
    [(path, text)] = S.split_sections(md)
    assert path == ("T", None, None, None)
    assert "# not a heading" in text and "## nope" in text
    assert "\n\n" in text  # the blank fenced line is kept


def test_paragraphs_under_one_path_join_with_two_spaces():
    md = "# H\np1 line1\np1 line2\n\np2\n"
    assert S.split_sections(md) == [(("H", None, None, None), "p1 line1\np1 line2  \np2")]


def test_crlf_tabs_and_bom_like_characters_are_cleared():
    md = "# Head\r\n\tindented\r\n"
    assert S.split_sections(md) == [(("Head", None, None, None), "indented")]


def test_short_text_is_one_chunk():
    assert S.split_by_size("hello world") == ["hello world"]


def test_long_word_is_cut_by_characters():
    chunks = S.split_by_size("x" * 2500)
    assert all(len(c) <= S.CHUNK_SIZE for c in chunks)
    assert "".join(chunks).count("x") >= 2500


def test_paragraphs_overlap_at_most_the_overlap():
    paras = [f"para {i} " + "word " * 60 for i in range(12)]
    text = "\n\n".join(p.strip() for p in paras)
    chunks = S.split_by_size(text)
    assert len(chunks) > 1
    for a, b in zip(chunks, chunks[1:]):
        assert len(a) <= S.CHUNK_SIZE and len(b) <= S.CHUNK_SIZE
        shared = max((k for k in range(1, min(len(a), len(b)) + 1) if a.endswith(b[:k])), default=0)
        assert shared <= S.CHUNK_OVERLAP


words = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=0, max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.one_of(words, st.just("\n"), st.just("\n\n"), st.just(" ")), max_size=200))
def test_chunks_always_fit_and_are_stripped(parts):
    text = "".join(parts)
    for chunk in S.split_by_size(text):
        assert 0 < len(chunk) <= S.CHUNK_SIZE
        assert chunk == chunk.strip()


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(alphabet="ab #\n`~", max_size=30), max_size=60))
def test_chunk_indexes_have_no_gaps(lines):
    chunks = list(S.chunk_markdown("\n".join(lines)))
    by_section: dict[int, list[int]] = {}
    for section_idx, piece_idx, _path, text in chunks:
        assert 0 < len(text) <= S.CHUNK_SIZE
        by_section.setdefault(section_idx, []).append(piece_idx)
    for pieces in by_section.values():
        assert pieces == list(range(len(pieces)))
