import random
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from quire.llm import simhash
from quire.llm.components import connected_components
from quire.llm.scratch import Scratch


def plain_fingerprint(text):
    """The definition, shingle by shingle and bit by bit."""
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate(
        {c: " " for c in (9, 10, 11, 12, 13)}).split(" ") if w]
    shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
    values = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(v >> b & 1 for v in values) * 2 > len(values))


def plain_components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_documents_get_fingerprint_and_smallest_reachable_id(texts, text_rows):
    prints = [plain_fingerprint(r[1]) for r in text_rows]
    rows = range(len(text_rows))
    links = [(a, b) for a, b in combinations(rows, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    groups = plain_components(rows, links)
    members = {}
    for row, group in groups.items():
        members.setdefault(group, []).append(text_rows[row][0])
    expected = sorted((text_rows[r][0], f"{prints[r]:016x}", min(members[groups[r]])) for r in rows)
    found = simhash.near_duplicates(texts)
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert found.columns == ["doc_id", "fingerprint", "component_id"]


def near_and_far(count):
    """Made-up fingerprints: chains of small changes, and unrelated values."""
    pick, values = random.Random(5), {0}
    while len(values) < count:
        start = pick.choice(sorted(values)[:50]) if pick.random() < 0.8 else pick.getrandbits(64)
        for _ in range(pick.randrange(1, 5)):
            start ^= 1 << pick.randrange(64)
        values.add(start)
    return sorted(values)


def test_links_join_exactly_what_is_within_three_bits(spark):
    values = near_and_far(260)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    expected = plain_components(signed, [
        (signed[a], signed[b]) for a, b in combinations(range(len(values)), 2)
        if (values[a] ^ values[b]).bit_count() <= 3
    ])
    prints = spark.createDataFrame([(v,) for v in signed], "bits long")
    for group_rows in (4096, 3):  # by comparing, and by joins alone where groups are large
        scratch = Scratch(spark, "test")
        links = simhash.near_links(prints, scratch, group_rows)
        found = {r["node"]: r["component"] for r in connected_components(links, scratch).collect()}
        assert {v: found.get(v, v) for v in signed} == expected


def test_long_chain_is_one_component(spark):
    scratch = Scratch(spark, "test")
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_components(edges.union(edges), scratch).collect()
    assert sorted(r["node"] for r in found) == list(range(201)) and {r["component"] for r in found} == {0}


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
