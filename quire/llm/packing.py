"""Pack tokenised documents into training sequences of one length, with next to no padding.

Documents longer than a sequence are cut into whole sequences and a rest.
How the rests fill sequences is decided on their histogram alone, which is no
larger for a thousand documents than for a trillion: combinations of a few
lengths that fill a sequence are enumerated, non-negative least squares says
how often to repeat each, and what is left over is packed greedily.  Each task
then looks up where its own documents go.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.scratch import Scratch
from quire.llm.texts import body, map_batches
from quire.llm.token_files import END_ID, id_type, read_array, storage, write_array
from quire.llm.word_encoder import close_texts, shared_encoder, text_groups

WINDOW = 2048
# Combinations hold at most so many documents, whose lengths are told apart in steps of 1/64 of a sequence.
DEPTH = 4
STEPS = 64
# Gaps up to this share of a sequence are padded; a document is cut to close a larger one.
PADDED_SHARE = 1 / 256
# Pieces go back to Spark in groups of about this many bytes.
OUTPUT_BYTES = 16 << 20
PIECE_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")


def combinations(total: int, depth: int, most: int | None = None) -> Iterator[tuple[int, ...]]:
    """All descending tuples of at most ``depth`` positive integers with a sum of ``total``."""
    most = min(total, most or total)
    if total == 0:
        yield ()
    elif depth:
        for first in range(most, 0, -1):
            if first * depth < total:
                break
            for rest in combinations(total - first, depth - 1, first):
                yield (first, *rest)


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """The ``x >= 0`` with the smallest ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[active] = 0
        if gain.max(initial=0) <= tolerance:
            break
        active[gain.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            low = active & (best <= tolerance)
            if not low.any():
                x = best
                break
            # Go towards the unbounded solution until the first amount reaches zero, and drop that one.
            step = np.min(x[low] / np.maximum(x[low] - best[low], 1e-300))
            x = x + step * (best - x)
            active &= x > tolerance
            x[~active] = 0
            if not active.any():
                break
    return x


class _Rests:
    """Rests of documents by length, as runs of equally long ones, and the sequences made of them."""

    def __init__(self, counts: list[int], window: int):
        self.window, self.padding = window, int(window * PADDED_SHARE)
        self.counts = np.array([0, *counts[1:], 0], dtype=np.int64)  # by length, up to the window
        self.total = int(self.counts @ np.arange(window + 1))
        # Runs (length in its document, first token, from, to): the documents numbered from..to of that length.
        self.runs = {n: [(n, 0, 0, int(c))] for n, c in enumerate(self.counts.tolist()) if c}
        self.sequences = 0
        self.placed: list[tuple[int, ...]] = []

    def longest(self, most: int, used: dict[int, int], least: int = 1) -> int:
        """The greatest length from ``least`` to ``most`` of which there are more than ``used``; else 0."""
        for n in (np.flatnonzero(self.counts[least : most + 1]) + least)[::-1].tolist():
            if self.counts[n] > used.get(n, 0):
                return n
        return 0

    def _take(self, length: int, n: int) -> Iterator[tuple[int, int, int, int]]:
        self.counts[length] -= n
        runs = self.runs[length]
        while n:
            source, start, low, high = runs.pop()
            if high - low > n:
                runs.append((source, start, low + n, high))
                high = low + n
            n -= high - low
            yield source, start, low, high

    def place(self, parts: list[tuple[int, int, int]], times: int) -> None:
        """Make ``times`` sequences, each of ``parts`` (length, tokens taken, how many of them)."""
        at = 0
        for length, taken, many in parts:
            item = 0
            for source, start, low, high in list(self._take(length, times * many)):
                self.placed.append((source, low, high, start, taken, self.sequences, at, item, many))
                item += high - low
                if taken < length:
                    self.runs.setdefault(length - taken, []).append((source, start + taken, low, high))
                    self.counts[length - taken] += high - low
            at += taken * many
        self.sequences += times
        self.total -= at * times

    def times(self, used: dict[int, int]) -> int:
        """How often a sequence that uses so many of each length can be made."""
        return min(int(self.counts[n]) // many for n, many in used.items())

    def repeat(self, steps: tuple[int, ...], times: int, step: int) -> None:
        """Make up to ``times`` sequences of lengths in the given steps, the last length as exact as there is."""
        while times > 0:
            used, parts, gap = {}, [], self.window
            for k in steps:
                last = len(parts) == len(steps) - 1
                length = self.longest(gap if last else k * step, used, (k - 1) * step + 1)
                if not length:
                    return
                used[length] = used.get(length, 0) + 1
                parts.append((length, length, 1))
                gap -= length
            if gap > self.padding:
                return
            n = min(times, self.times(used))
            self.place(parts, n)
            times -= n

    def fill(self, size: int, padding: int) -> None:
        """Make sequences of ``size`` tokens from the longest rests that fit, as often as these last.

        A gap of more than ``padding`` tokens is closed by cutting a longer rest.
        """
        used, parts, gap = {}, [], size
        while gap and (length := self.longest(gap, used)):
            many = min(gap // length, int(self.counts[length]) - used.get(length, 0))
            used[length] = used.get(length, 0) + many
            parts.append((length, length, many))
            gap -= length * many
        if gap > padding and (length := self.longest(self.window, used)):
            used[length] = used.get(length, 0) + 1
            parts.append((length, gap, 1))
        self.place(parts, self.times(used))


def plan_sequences(counts: list[int], window: int = WINDOW) -> tuple[np.ndarray, int]:
    """Where the rests of all documents go, and how many sequences they make.

    ``counts[n]`` is the number of rests of ``n`` tokens, ``n`` below
    ``window``.  Each row of the plan is ``(length, from, to, start, taken,
    sequence, offset, item, many)``: of the rests of that length, those
    numbered ``from`` to ``to`` give ``taken`` tokens from ``start`` on.  They
    are the items ``item``, ``item + 1``, ... of a run of which ``many``
    follow each other in every sequence, from ``sequence`` and ``offset`` on.
    """
    rests = _Rests(counts, window)
    step = -(-window // STEPS)
    mixes = list(combinations(window // step, DEPTH))
    in_step = np.add.reduceat(rests.counts[1:], np.arange(0, window, step)).astype(float)
    if in_step.any():
        # Long documents are the hard ones to place, so they weigh more.
        weight = np.arange(1, len(in_step) + 1) / len(in_step)
        parts = np.array([np.bincount(mix, minlength=len(in_step) + 1)[1:] for mix in mixes], dtype=float).T
        scale = in_step.max()
        repeats = non_negative_least_squares(parts * weight[:, None], in_step / scale * weight) * scale
        for k in np.argsort(-repeats).tolist():
            rests.repeat(mixes[k], int(repeats[k]), step)
    while rests.total >= window:
        rests.fill(window, rests.padding)
    # Sequences of a power of two need no padding, so the end is cut into such.
    while rests.total:
        rests.fill(1 << (rests.total.bit_length() - 1), 0)
    return np.array(rests.placed, dtype=np.int64).reshape(-1, 9), rests.sequences


class _Places:
    """The plan by length, for looking up single documents."""

    def __init__(self, plan: np.ndarray):
        self._by_length = {}
        for length, rows in groupby(sorted(map(tuple, plan.tolist())), key=lambda row: row[0]):
            rows = list(rows)
            bounds = sorted({row[1] for row in rows})
            found: list[list[tuple[int, ...]]] = [[] for _ in bounds]
            for row in rows:
                k = bisect_right(bounds, row[1]) - 1
                while k < len(bounds) and bounds[k] < row[2]:
                    found[k].append(row)
                    k += 1
            self._by_length[length] = bounds, found

    def __call__(self, length: int, number: int) -> Iterator[tuple[int, int, int, int]]:
        """``(start, taken, sequence, offset)`` of each piece of the rest with that length and number."""
        bounds, found = self._by_length[length]
        for _, low, high, start, taken, sequence, at, item, many in found[bisect_right(bounds, number) - 1]:
            if number < high:
                k = item + number - low
                yield start, taken, sequence + k // many, at + k % many * taken


def _encoded(docs: DataFrame, tokenizer: str, by_word: bool, end_id: int, window: int) -> DataFrame:
    """The ids of every document, its shard (the task that encoded it), and what came before it in its shard:
    ``number`` rests of the same length and ``whole`` whole sequences."""
    kind = id_type(tokenizer, end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode, shard = shared_encoder(tokenizer, by_word), TaskContext.get().partitionId()
        seen, whole = [0] * window, 0
        for batch in batches:
            at = 0
            for texts in text_groups(batch["body"]):
                ids, sizes = close_texts(*encode(texts), end_id)
                data, width, end = ids.astype(kind).tobytes(), np.dtype(kind).itemsize, 0
                numbers, wholes, tokens = [], [], []
                for size in sizes.tolist():
                    numbers.append(seen[size % window])
                    wholes.append(whole)
                    tokens.append(data[width * end : width * (end + size)])
                    seen[size % window] += 1
                    whole += size // window
                    end += size
                yield {
                    "doc_id": batch["doc_id"][at : at + len(texts)],
                    "shard": np.full(len(texts), shard),
                    "size": sizes,
                    "number": numbers,
                    "whole": wholes,
                    "tokens": tokens,
                }
                at += len(texts)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), body("text").alias("body"))
    schema = "doc_id bigint, shard bigint, size bigint, number bigint, whole bigint, tokens binary"
    return map_batches(rows, run, schema, encodes=True)


def _number_shards(held: DataFrame, folder: str, window: int) -> None:
    """Write for each shard how many rests of each length, and whole sequences (as length 0), earlier shards hold.

    These are files of one fixed size, so that a task reads those of its own
    shards only and no document moves.
    """
    store, path = storage(folder)
    store.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for shard, firsts in zip(*(c.to_pylist() for c in batch.columns)):
                array = np.zeros(window, dtype="<i8")
                for first in firsts:
                    array[first["rest"]] = first["n"]
                write_array(folder, str(shard), array)
            yield {"shard": batch["shard"]}

    before = Window.partitionBy("rest").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = held.withColumn("n", F.coalesce(F.sum("n").over(before), F.lit(0)))
    firsts = firsts.groupBy("shard").agg(F.collect_list(F.struct("rest", "n")).alias("firsts"))
    map_batches(firsts, run, "shard bigint").count()


def pack_documents(
    docs: DataFrame, tokenizer: str, window: int = WINDOW, by_word: bool = True, end_id: int = END_ID
) -> DataFrame:
    """Pack the texts of ``docs (doc_id, text)`` into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a tokenizer file that all executors have;
    ``by_word`` says that it ignores case and white space, which allows
    encoding by words.  ``end_id`` closes each document.  Returns one row per
    piece of a document: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (tokens of the
    sequence before it) and ``tokens``, its ids as little-endian unsigned
    32-bit integers.

    Padding is left only in sequences that lack less than 1/256 of the window.
    The last few sequences have powers of two as their lengths.  A null text
    counts as empty and gives the end id alone; repeated rows and null ids are
    packed like all others; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    encoded = scratch.table(_encoded(docs, tokenizer, by_word, end_id, window), "encoded")
    rests = encoded.filter(F.col("size") % window > 0).groupBy("shard", (F.col("size") % window).alias("rest"))
    wholes = encoded.groupBy("shard", F.lit(0).cast("bigint").alias("rest"))
    held = rests.agg(F.count(F.lit(1)).alias("n")).union(wholes.agg(F.sum(F.expr(f"size div {window}"))))
    held = scratch.table(held, "held")
    counts = {r["rest"]: r["n"] for r in held.groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    plan, packed = plan_sequences([counts.get(n, 0) for n in range(window)], window)
    folder, kind = f"{scratch.root}/numbers", id_type(tokenizer, end_id)
    _number_shards(held, folder, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        places, current, firsts = _Places(plan), None, []
        for batch in batches:
            out, pieces, held = [], [], 0
            columns = [batch[c].to_pylist() for c in ("doc_id", "shard", "size", "number", "whole")]
            for k, (doc, shard, size, number, before) in enumerate(zip(*columns)):
                if shard != current:
                    current, firsts = shard, read_array(folder, str(shard), "<i8").tolist()
                whole, rest = divmod(size, window)
                first = packed + firsts[0] + before
                found = [(n * window, window, first + n, 0) for n in range(whole)]
                if rest:
                    found += [(whole * window + start, *p) for start, *p in places(rest, firsts[rest] + number)]
                tokens = np.frombuffer(batch["tokens"][k].as_py(), kind).astype("<u4").tobytes()
                for start, taken, sequence, offset in found:
                    out.append((doc, start, taken, size, sequence, offset))
                    pieces.append(tokens[4 * start : 4 * (start + taken)])
                held += len(tokens)
                if held > OUTPUT_BYTES or k == len(batch) - 1:
                    yield {c: pa.array(v, pa.int64()) for c, v in zip(PIECE_COLUMNS, zip(*out))} | {"tokens": pieces}
                    out, pieces, held = [], [], 0

    return map_batches(encoded, run, ", ".join([*(f"{c} bigint" for c in PIECE_COLUMNS), "tokens binary"]))
