import random

import numpy as np
from tokenizers import Tokenizer

from quire.llm import jobs, packing
from tests.llm.conftest import prose


def lengths_of(counts, window):
    """Every sequence's length, and the tokens of all rests that are in one, by walking through the plan."""
    plan, n = packing.plan_sequences(counts, window)
    filled, tokens = {}, set()
    for length, low, high, start, taken, sequence, at, item, many in plan.tolist():
        for k in range(item, item + high - low):
            place = sequence + k // many, at + k % many * taken
            filled.setdefault(place[0], []).append((place[1], taken))
            for token in range(start, start + taken):
                key = length, low + k - item, token
                assert key not in tokens
                tokens.add(key)
    assert set(filled) == set(range(n))
    sizes = []
    for parts in filled.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(t for _, t in parts[:k]) for k in range(len(parts))]
        sizes.append(sum(t for _, t in parts))
    assert len(tokens) == sum(n * c for n, c in enumerate(counts))
    return sizes


def test_plans_place_every_token_once_with_little_padding():
    pick = random.Random(1)
    for window in (64, 100, 256):
        for _ in range(8):
            counts = [0] + [pick.choice([0, 0, 1, 2, 30]) for _ in range(window - 1)]
            sizes = lengths_of(counts, window)
            assert max(sizes) <= window
            assert all(s & (s - 1) == 0 or window - s <= window // 256 for s in sizes)
    assert lengths_of([0] * 64, 64) == []
    assert sorted(lengths_of([0, 5] + [0] * 62, 64)) == [1, 4]


def test_plans_do_not_grow_with_the_documents():
    counts = [0, *np.random.default_rng(1).integers(0, 10**12, 2047).tolist()]
    plan, n = packing.plan_sequences(counts)
    total = sum(n * c for n, c in enumerate(counts))
    assert len(plan) < 50_000 and n * 2048 < total * 1.001


def test_least_squares_stay_positive():
    a, b = np.array([[1.0, 1, 0], [0, 1, 1], [1, 0, 0]]), np.array([4.0, 1, 5])
    x = packing.non_negative_least_squares(a, b)
    assert (x >= 0).all()
    grid = np.linspace(0, 6, 25)
    best = min(np.linalg.norm(a @ np.array([i, j, k]) - b) for i in grid for j in grid for k in grid)
    assert np.linalg.norm(a @ x - b) <= best + 1e-9


def test_pieces_give_back_the_documents(spark, texts, text_rows):
    long = (50, prose(9, 3_000))
    docs = texts.select("doc_id", "text").union(spark.createDataFrame([long, (None, "no id")], "doc_id long, text string"))
    rows = packing.pack_documents(docs, jobs.tokenizer_path()).collect()
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    expected = sorted(
        (str(i), [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for i, t in [(r[0], r[1]) for r in text_rows] + [long, (None, "no id")]
    )
    sequences, documents = {}, {}
    for r in rows:
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert len(ids) == r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents.setdefault(str(r["doc_id"]), []).append((r["start"], ids))
    for parts in sequences.values():
        parts.sort()
        assert [at for at, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 2048
    # Rows that share an id are equal here, so their pieces may be told apart by counting.
    for key in {k for k, _ in expected}:
        copies = [ids for k, ids in expected if k == key]
        tokens = sorted((start + n, t) for start, ids in documents[key] for n, t in enumerate(ids))
        assert tokens == sorted((n, t) for ids in copies for n, t in enumerate(ids))


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, jobs.tokenizer_path()).count() == 0
