"""Find benchmark items inside training documents.

Windows of an item's length slide over each document and get a SimHash
fingerprint.  An index over eight blocks of the items' fingerprints returns
every item of that length within ``RADIUS`` bits of a window, and the exact
similarity of their weighted word shingles decides.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.texts import body, map_batches, plain_words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Windows this similar to an item are within so many bits of it but for about
# one case in a hundred thousand.
RADIUS = 23
# Items held by a task at once; longer benchmarks take more passes over the documents.
ITEMS_PER_PASS = 20_000

_BLOCKS = 8
# The block values within RADIUS // 8 bits of a given one, as patterns of changed bits.
_NEAR = [sum(1 << b for b in bits) for n in range(RADIUS // _BLOCKS + 1) for bits in combinations(range(8), n)]
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: list[bytes]) -> Counter:
    """Word shingles and their weights, the number of times each occurs; fewer words make one shingle."""
    if len(words) <= SHINGLE_WORDS:
        return Counter([b" ".join(words)] if words else [])
    return Counter(b" ".join(words[k : k + SHINGLE_WORDS]) for k in range(len(words) - SHINGLE_WORDS + 1))


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: common weight over joint weight."""
    common = (a & b).total()
    return common / (a.total() + b.total() - common) if common else 0.0


def _print(weights: Counter) -> int:
    """64-bit SimHash of weighted shingles."""
    hashes = np.array([xxhash.xxh64_intdigest(s) for s in weights], dtype=np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    votes = np.fromiter(weights.values(), np.int64, len(weights)) @ bits
    return int(np.packbits(votes * 2 > weights.total()).view(np.uint64)[0])


def _rolling(words: list[bytes], size: int) -> np.ndarray:
    """A 64-bit number for each run of ``size`` words; equal runs have equal numbers."""
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    runs = np.zeros(max(len(codes) - size + 1, 0), dtype=np.uint64)
    for k in range(size):
        runs = runs * _FACTOR + codes[k : k + len(runs)]
    return runs


@dataclass
class ItemIndex:
    """The items of one pass, indexed by their lengths and the blocks of their fingerprints."""

    ids: list = field(default_factory=list)
    weights: list[Counter] = field(default_factory=list)
    prints: list[int] = field(default_factory=list)
    lengths: list[int] = field(default_factory=list)
    blocks: dict[tuple[int, int, int], list[int]] = field(default_factory=dict)
    runs: dict[int, np.ndarray] = field(default_factory=dict)
    places: dict[tuple[int, int], list[tuple[int, int]]] = field(default_factory=dict)

    @staticmethod
    def build(items: list[tuple]) -> ItemIndex:
        index = ItemIndex()
        for item_id, text in items:
            words = plain_words(text)
            if not words:
                continue
            n = len(index.ids)
            index.ids.append(item_id)
            index.weights.append(shingles(words))
            index.prints.append(_print(index.weights[-1]))
            index.lengths.append(len(words))
            for block, value in enumerate(index.prints[-1].to_bytes(8, "little")):
                for change in _NEAR:
                    index.blocks.setdefault((len(words), block, value ^ change), []).append(n)
            size = min(len(words), SHINGLE_WORDS)
            for at, run in enumerate(_rolling(words, size).tolist()):
                index.places.setdefault((size, run), []).append((n, at))
        for size in {size for size, _ in index.places}:
            index.runs[size] = np.array(sorted(run for s, run in index.places if s == size), dtype=np.uint64)
        return index

    def near(self, length: int, fingerprint: int) -> set[int]:
        """All items of ``length`` words within RADIUS bits.  Some block of theirs differs in RADIUS // 8 bits at most."""
        found = set()
        for block, value in enumerate(fingerprint.to_bytes(8, "little")):
            found.update(self.blocks.get((length, block, value), ()))
        return {n for n in found if (self.prints[n] ^ fingerprint).bit_count() <= RADIUS}

    def find(self, text: bytes) -> Iterator[tuple[int, int, float]]:
        """``(item, first word, similarity)`` of the best window of each item found.

        A window without any shingle of the items has similarity 0 with all
        of them, so only the others are fingerprinted.
        """
        words = plain_words(text)
        starts: dict[int, set[int]] = {}
        for size, known in self.runs.items():
            runs = _rolling(words, size)
            at = np.minimum(np.searchsorted(known, runs), len(known) - 1)
            for place in np.flatnonzero(known[at] == runs).tolist():
                for n, inside in self.places[size, int(runs[place])]:
                    starts.setdefault(n, set()).add(max(place - inside, 0))
        windows = set()
        for n, found in starts.items():
            # Where words were added or left out, the best window may start between two such places.
            last = None
            for start in sorted(found):
                near = last is not None and start - last <= self.lengths[n]
                windows.update((k, self.lengths[n]) for k in range(last + 1 if near else start, start + 1))
                last = start
        best: dict[int, tuple[float, int]] = {}
        for start, length in windows:
            weights = shingles(words[start : start + length])
            for n in self.near(length, _print(weights)):
                alike = similarity(weights, self.weights[n])
                if alike >= SIMILARITY:
                    best[n] = max(best.get(n, (0.0, 0)), (alike, -start))
        for n, (alike, start) in best.items():
            yield n, -start, alike


def contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """``(doc_id, item_id, first_word, similarity)`` for every benchmark item found in a document.

    Words are runs of letters and digits in lower case, so changed case and
    punctuation hide nothing.  An item is found where a window of its length
    has a weighted five-word shingle similarity of 0.8 or more with it; the
    best window is given; of equal ones the first in which words stand where
    the item has them.

    Null and wordless texts hold and match nothing.  Repeated items are found
    once each, repeated documents row by row.  Empty tables give no rows.
    """
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), body("text").alias("body"))
    passes = -(-items.count() // items_per_pass)
    found = None
    for k in range(passes):
        part = items if passes == 1 else items.filter(F.pmod(F.xxhash64("item_id", "body"), F.lit(passes)) == k)
        index = docs.sparkSession.sparkContext.broadcast(
            ItemIndex.build([(r["item_id"], bytes(r["body"])) for r in part.collect()])
        )

        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[dict]:
            for batch in batches:
                rows = [
                    (doc, index.value.ids[n], start, alike)
                    for doc, text in zip(batch["doc_id"].to_pylist(), batch["body"])
                    for n, start, alike in index.value.find(text.as_py())
                ]
                if rows:
                    yield dict(zip(("doc_id", "item_id", "first_word", "similarity"), zip(*rows)))

        texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), body(text_col).alias("body"))
        hits = map_batches(texts, run, "doc_id bigint, item_id bigint, first_word bigint, similarity double")
        found = hits if found is None else found.union(hits)
    if found is None:
        return docs.sparkSession.createDataFrame([], "doc_id bigint, item_id bigint, first_word bigint, similarity double")
    return found
