"""Near-duplicate documents by SimHash fingerprints and ring-wise segment filtering."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.scratch import Scratch
from quire.llm.texts import body, map_batches, spaced_words

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints of one candidate group that one task compares; larger groups
# are linked by joins instead.
GROUP_ROWS = 4096

_SEGMENTS, _SEGMENT_BITS = 4, 16
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, repeats included.

    A bit is set when more than half of the shingles' XXH64 values (seed 42)
    have it.  A text of fewer words is one shingle; one without words gives 0.
    """
    tokens = spaced_words(text)
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxhash.xxh64_intdigest(b" ".join(tokens), 42)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[words - 1 :].tolist())], dtype=">u8"
    )
    by_byte = hashes.view(np.uint8).reshape(-1, 8)
    if len(hashes) < 200:
        ones = np.unpackbits(by_byte, axis=1).sum(axis=0, dtype=np.int64)
    else:
        ones = np.concatenate([np.bincount(by_byte[:, k], minlength=256) @ _BYTE_BITS for k in range(8)])
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, bits)`` of every row; ``bits`` is the fingerprint as a signed long.  A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch["body"]], dtype=np.uint64)
            yield {"doc_id": batch["doc_id"], "bits": pa.array(found.view(np.int64))}

    ids = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), body(text_col).alias("body"))
    return map_batches(ids, run, "doc_id bigint, bits bigint")


def _segment(bits: Column, k: int) -> Column:
    return F.shiftrightunsigned(bits, _SEGMENT_BITS * (k % _SEGMENTS)).bitwiseAND(0xFFFF)


def _ring_keys(bits: Column) -> Column:
    """Eight keys of a fingerprint; any two within three bits share one.

    Four segments lie on a ring.  If all of them differ in three bits
    together, some segment starts a chain whose running totals stay within
    3/4, 6/4 and 9/4 bits: that
    one is equal, and the next one differs in one bit at
    most, so one half of that is equal too.  A key is the place and value of
    those 24 equal bits.
    """
    keys = []
    for k in range(_SEGMENTS):
        for half in range(2):
            part = F.shiftrightunsigned(_segment(bits, k + 1), 8 * half).bitwiseAND(0xFF)
            value = F.shiftleft(_segment(bits, k), 8).bitwiseOR(part)
            keys.append(F.shiftleft(F.lit(2 * k + half).cast("bigint"), 24).bitwiseOR(value))
    return F.array(*keys)


def _fixed_mask(place: int) -> int:
    """The fingerprint bits that a key of this place holds."""
    k, half = divmod(place, 2)
    return 0xFFFF << (_SEGMENT_BITS * k) | 0xFF << (_SEGMENT_BITS * ((k + 1) % _SEGMENTS) + 8 * half)


def _within(values: np.ndarray, place: int, max_bits: int) -> np.ndarray:
    """For each value, the index of the smallest one that it is linked to, directly or through others."""
    label, start = np.arange(len(values)), place // 2
    while True:
        new = label.copy()
        for at in range(0, len(values), 256):
            differ = values[at : at + 256, None] ^ values[None, :]
            near = np.ones(differ.shape, dtype=bool)
            running = np.zeros(differ.shape, dtype=np.uint8)
            for n in range(1, _SEGMENTS):  # chains that leave their share of the budget go before the full check
                shift = np.uint64(_SEGMENT_BITS * ((start + n - 1) % _SEGMENTS))
                running += np.bitwise_count((differ >> shift) & np.uint64(0xFFFF))
                near &= running <= n * max_bits // _SEGMENTS
            near &= np.bitwise_count(differ) <= max_bits
            np.fill_diagonal(near[:, at:], True)
            new[at : at + 256] = np.where(near, label[None, :], len(values)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_links(prints: DataFrame, scratch: Scratch, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within three bits of each other.

    ``prints`` holds one row ``bits`` for every distinct fingerprint.
    Chains of fingerprints come out connected, without a row for every pair.
    """
    keyed = prints.select("bits", F.explode(_ring_keys(F.col("bits"))).alias("key"))
    sizes = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    sizes = scratch.table(sizes, "group-sizes")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            a, b = [], []
            for key, group in zip(batch["key"].to_pylist(), batch["members"]):
                bits = np.sort(group.values.to_numpy())
                smallest = _within(bits.view(np.uint64), key >> 24, MAX_BITS)
                linked = smallest != np.arange(len(bits))
                a.append(bits[linked])
                b.append(bits[smallest[linked]])
            if a:
                yield {"a": pa.array(np.concatenate(a)), "b": pa.array(np.concatenate(b))}

    groups = (
        keyed.join(sizes.filter(F.col("n") <= group_rows), "key", "left_semi")
        .groupBy("key")
        .agg(F.collect_list("bits").alias("members"))
    )
    links = map_batches(groups, compare, "a bigint, b bigint")
    large = sizes.filter(F.col("n") > group_rows)
    if large.isEmpty():
        return links
    return links.union(_links_by_detour(keyed.join(large, "key", "left_semi")))


def _links_by_detour(keyed: DataFrame) -> DataFrame:
    """Links within large groups, in work that grows with their rows, not their pairs.

    Two fingerprints within three bits have a value between them, one bit
    from the one and two from the other.  All fingerprints within one bit of
    a value are within two of each other, so linking everything near the
    value to the smallest of them joins exactly what belongs together.
    """

    def steps(most: int) -> Column:
        by_place = []
        for place in range(2 * _SEGMENTS):
            free = [1 << i for i in range(64) if not _fixed_mask(place) >> i & 1]
            masks = [0, *free]
            if most == 2:
                masks += [x | y for i, x in enumerate(free) for y in free[:i]]
            by_place.append(F.array(*[F.lit(int(np.uint64(m).astype(np.int64))) for m in masks]))
        return F.element_at(F.array(*by_place), (F.shiftright("key", 24) + 1).cast("int"))

    def around(most: int) -> DataFrame:
        moved = keyed.select("key", "bits", F.explode(steps(most)).alias("step"))
        return moved.select("key", "bits", F.col("bits").bitwiseXOR(F.col("step")).alias("via"))

    hubs = around(1).groupBy("key", "via").agg(F.min("bits").alias("hub"))
    return around(2).join(hubs, ["key", "via"]).filter("bits != hub").select(
        F.col("bits").alias("a"), F.col("hub").alias("b")
    ).distinct()


def near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_rows: int = GROUP_ROWS,
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Documents whose fingerprints differ in three bits or fewer are linked;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Exact copies share a fingerprint and are
    compared once.  Null texts count as empty; texts without words have
    fingerprint zero and link like others.  Rows that repeat an id are kept
    and linked by their own texts; a component of null ids only is null; an
    empty table gives an empty result.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    marked = scratch.table(fingerprints(docs, words, id_col, text_col), "fingerprints")
    distinct = scratch.table(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct")
    links = near_links(distinct.select("bits"), scratch, group_rows)
    groups = connected_components(links, scratch).withColumnRenamed("node", "bits")
    grouped = distinct.join(groups, "bits").select("bits", "component", "first")
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    linked = grouped.join(smallest, "component").select("bits", "component_id")
    alone = distinct.join(groups, "bits", "left_anti").select("bits", F.col("first").alias("component_id"))
    return marked.join(linked.union(alone), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
