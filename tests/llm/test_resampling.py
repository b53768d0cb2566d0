import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

from quire.llm import resampling


def runs(text):
    """Words and buckets of a text, in the plainest way."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
    grams = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return words, [crc32(g.encode()) % 10_000 for g in grams]


def expected(docs, target):
    s = Counter(b for _, text in docs for b in runs(text)[1])
    t = Counter(b for text in target for b in runs(text)[1])
    gain = lambda b: math.floor(
        1000 * math.log((t[b] + 1.0) * (s.total() + 10_000.0) / ((s[b] + 1.0) * (t.total() + 10_000.0)))
    )
    rows = []
    for doc, text in docs:
        words, buckets = runs(text)
        weight = sum(map(gain, buckets))
        h = int(sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc, len(buckets), weight, score, len(words) >= 20))
    drawn = sorted((r for r in rows if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    ranked = {id(r): k for k, r in enumerate(drawn[: len(drawn) * 5 // 100], 1)}
    return sorted((str(r[0]), *r[1:4], ranked.get(id(r), 0)) for r in rows)


def test_draws_equal_brute_force(spark, texts, text_rows, monkeypatch):
    monkeypatch.setattr(resampling, "PART_BYTES", 100)  # so that texts are cut into parts
    more = [(100 + k, f"{text_rows[k % 12][1]} river {k}") for k in range(60)] + [(None, text_rows[5][1])]
    docs = [(r[0], r[1]) for r in text_rows] + more
    table = texts.select("doc_id", "text", "score").union(
        spark.createDataFrame([(*r, "x") for r in more], "doc_id long, text string, score string")
    )
    target = [text_rows[3][1], "Only here: straße ÉTÉ, one-two", None, ""]
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted((str(r[0]), r[1], r[2], r[3], r[4] or 0) for r in found) == expected(docs, target)
    assert any(r["rank"] for r in found)


def test_empty_tables(spark, texts, text_rows):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.resample(none, texts).count() == 0
    found = resampling.resample(texts, none).collect()
    assert sorted((str(r[0]), r[1], r[2], r[3], r[4] or 0) for r in found) == expected([(r[0], r[1]) for r in text_rows], [])
