"""Small tables, invented for the tests, that several of them share."""

from __future__ import annotations

import random

import pytest

WORDS = "river stone cloud paper winter garden yellow seven engine market window letter copper island silver bridge".split()


def prose(seed: int, n: int) -> str:
    """Invented text of ``n`` words."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def text_rows():
    """Documents with odd rows: null, empty, blank and long texts, copies, a repeated row, non-ASCII letters."""
    base = [(k, prose(k, 30 + 5 * k), f"s{k % 3}", "en") for k in range(12)]
    near = prose(3, 4000)
    return base + [
        (20, None, None, None),
        (21, "", "s1", "en"),
        (22, " \t\n ", "s1", None),
        (23, "One", "s2", "en"),
        (24, "ÉTÉ Straße x y  ſecret İ Σ", "s2", "fr"),
        (25, base[4][1], "s0", "en"),
        (26, base[4][1].upper(), "s0", "en"),
        (27, base[4][1], "s0", "en"),
        (27, base[4][1], "s0", "en"),
        (30, near, "s1", "en"),
        (31, near.replace(" ", "\n", 9) + " tail", "s1", "en"),
    ]


@pytest.fixture(scope="session")
def texts(spark, text_rows):
    """The same as a table, with extra columns named like results."""
    rows = [(*r, "extra", 7) for r in text_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score string, grade int")
