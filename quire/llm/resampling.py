"""Draw the documents that are most like a target collection, by importance weights.

A document's weight says how much likelier its words are under the target's
distribution than under that of all documents.  Adding Gumbel noise to the
weights and taking the highest scores draws without replacement in proportion
to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.scratch import Scratch
from quire.llm.texts import body, map_batches
from quire.operators.partitioning import dense_index

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 5
SEED = 42
# A word is a run of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Longer texts are cut into words in parts, at spaces.
PART_BYTES = 1 << 20


def _kind(buckets: int) -> str:
    """How bucket numbers are stored."""
    return "<u4" if buckets > 1 << 16 else "<u2"


def _parts(text: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


class RunBuckets:
    """The buckets of all runs of one to three consecutive words of a text.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo the
    number of buckets.
    """

    def __init__(self, buckets: int):
        from tokenizers import PreTokenizedString, Regex, pre_tokenizers

        self._buckets = buckets
        self._text = PreTokenizedString
        self._words = pre_tokenizers.Split(Regex(WORD), "removed", invert=True)

    def __call__(self, text: bytes) -> tuple[int, np.ndarray]:
        """``(number of words, buckets)`` of a text in UTF-8."""
        found, before, n = [], [], 0
        for part in _parts(text.lower()):
            split = self._text(part.decode())
            self._words.pre_tokenize(split)
            offsets = [place for _, place, _ in split.get_splits("original", "byte")]
            n += len(offsets)
            words = before + [part[start:end] for start, end in offsets]
            # The checksum of a longer run goes on from that of the run without its last word.
            spaced = [b" " + word for word in words]
            one = list(map(crc32, words))
            two = list(map(crc32, spaced[1:], one))
            three = list(map(crc32, spaced[2:], two))
            old = len(before)
            found += [one[old:], two[max(old - 1, 0) :], three[max(old - 2, 0) :]]
            before = words[-2:]
        runs = [np.array(sums, dtype=np.int64) for sums in found]
        return n, np.concatenate([np.zeros(0, np.int64), *runs]) % self._buckets


def run_buckets(texts: DataFrame, columns: str, text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """``n_words`` and ``buckets`` (little-endian) of every text, beside some columns.

    Bucket numbers have two bytes each, if these suffice.  ``columns`` is a
    schema of the columns to keep.  A null text has no words.
    """
    kept = [c.split()[0] for c in columns.split(",") if c]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        find = RunBuckets(buckets)
        for batch in batches:
            sizes, packed, at, held = [], [], 0, 0
            for k in range(len(batch)):
                n, found = find(batch["body"][k].as_py())
                sizes.append(n)
                packed.append(found.astype(_kind(buckets)).tobytes())
                held += len(packed[-1])
                if held > 32 << 20 or k == len(batch) - 1:
                    yield {**{c: batch[c][at : k + 1] for c in kept}, "n_words": sizes, "buckets": packed}
                    sizes, packed, at, held = [], [], k + 1, 0

    rows = texts.select(*kept, body(text_col).alias("body"))
    return map_batches(rows, run, ", ".join([*([columns] if columns else []), "n_words bigint, buckets binary"]))


def bucket_counts(found: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for one in batch["buckets"]:
                total += np.bincount(np.frombuffer(one.as_py(), _kind(buckets)), minlength=buckets)
        some = np.flatnonzero(total)
        yield {"bucket": some, "n": total[some]}

    counts = np.zeros(buckets, dtype=np.int64)
    rows = map_batches(found.select("buckets"), run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():  # one short row per bucket
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much likelier it is in the target, rounded down."""
    size = float(len(target))
    all_target, all_source = float(target.sum()) + size, float(source.sum()) + size
    ratios = ((t + 1.0) * all_source / ((s + 1.0) * all_target) for t, s in zip(target.tolist(), source.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], dtype=np.int64)


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """Weigh every row of ``docs (doc_id, text)`` by its likeness to ``target (text)``, and draw some.

    Returns ``doc_id``, ``n_features`` (runs of one to three words),
    ``weight``, ``score`` (the weight with noise that depends on the id and
    the seed alone) and ``rank``.  Of the documents with at least
    ``min_words`` words, ``percent`` percent are drawn: those with the highest
    scores have ranks from 1, smaller ids first among equals.  Others have a
    null rank.

    A null or empty text has weight 0 and is never drawn.  Repeated rows get a
    rank each.  A null id counts as an empty one in the noise and comes first
    among equals.  An empty target weighs all runs by their rarity in ``docs``.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    found = scratch.table(
        run_buckets(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), "doc_id bigint", buckets=buckets),
        "runs",
    )
    gain = gains(bucket_counts(run_buckets(target, "", buckets=buckets), buckets), bucket_counts(found, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            runs = [np.frombuffer(one.as_py(), _kind(buckets)) for one in batch["buckets"]]
            yield {
                "doc_id": batch["doc_id"],
                "n_words": batch["n_words"],
                "n_features": [len(r) for r in runs],
                "weight": [int(gain[r].sum()) for r in runs],
            }

    weighed = map_batches(found, weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(drawn)))
    scored = scratch.table(weighed.withColumn("score", F.col("weight") + noise).withColumn("down", -F.col("score")), "scores")
    long, short = scored.filter(F.col("n_words") >= min_words), scored.filter(F.col("n_words") < min_words)
    ordered = dense_index(long, ["down", "doc_id"], start=1, name="rank")
    last = F.lit(long.count() * percent // 100)
    columns = ["doc_id", "n_features", "weight", "score"]
    return ordered.select(*columns, F.when(F.col("rank") <= last, F.col("rank")).cast("bigint").alias("rank")).union(
        short.select(*columns, F.lit(None).cast("bigint"))
    )
