"""A hashed maximum-entropy language model, trained and applied over the whole corpus.

The probability of a word is that of its class after the words before it,
times that of the word within its class after the same words.  Classes are
bands of equal training mass by frequency, so that the most frequent words have
classes of their own.  Within a class a word is found by the digits of its
hash, one after the other, until it is alone.  The class and every digit are a
softmax over eight outcomes, so all chances add up to one without a sum over the
vocabulary.  Each has the same hashed features: the previous word, the previous
two, and the one before the previous alone.  Without any of them, a word has
its share of the counts.  Only within the class of words seen once, and of
unknown ones, are all equally likely: none of them was seen to come again.

Texts become integers once: blocks of documents are written with a word list
each, and counts over the corpus are joined to the word lists, not to texts.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.scratch import Scratch
from quire.llm.texts import body, map_batches, spaced_words

# Outcomes of each choice: classes first, then digits of the word's hash.
CLASSES = 8
DIGIT_BITS = 3
DIGITS = 5
HASHES = 65521
KINDS = 3
# Hashed values of each kind of feature: one for so many training tokens, within what every task can hold.
TOKENS_PER_FEATURE = 1024
FEATURE_BITS = (15, 19)
# Added to every feature's expected class counts, against rare features.
SMOOTHING = 8.0
# Bytes of text whose documents share a word list.
BLOCK_BYTES = 12 << 20
# Tokens whose choices are in memory at once.
SLICE = 1 << 16
TILE = 1 << 12
# Frequencies are told apart to within a sixteenth of a doubling.
BAND = 16


def held_out(doc_id: Column) -> Column:
    """True for the seventh of the documents that the model must not learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 7 == 2


def _places() -> defaultdict[bytes, int]:
    """Numbers words as they are looked up, after the end of a document."""
    return defaultdict(count(1).__next__, {b"": 0})


def _encode(docs: DataFrame) -> DataFrame:
    """Documents as places in their block's word list, and the word lists.

    Document rows have ``ids``; word rows have ``word``, its place ``at`` and
    the count ``n`` in training documents.  The end of a document is the empty
    word, at place 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        block, size, places, rows = TaskContext.get().partitionId() << 32, 0, _places(), []

        def flush() -> Iterator[dict]:
            total = np.zeros(len(places), dtype=np.int64)
            for _, held, ids in rows:
                if not held:
                    np.add.at(total, ids, 1)
            for at in range(0, len(rows), 500):
                part = rows[at : at + 500]
                n, none = len(part), [None] * len(part)
                yield {
                    "block": [block] * n, "doc_id": pa.array([r[0] for r in part], pa.int64()),
                    "held_out": [r[1] for r in part], "ids": [r[2].tobytes() for r in part],
                    "at": pa.array(none, pa.int64()), "word": pa.array(none, pa.binary()), "n": pa.array(none, pa.int64()),
                }
            words = list(places)
            for at in range(0, len(words), 100_000):
                part = words[at : at + 100_000]
                n = len(part)
                yield {
                    "block": [block] * n, "doc_id": pa.nulls(n, pa.int64()), "held_out": pa.nulls(n, pa.bool_()),
                    "ids": pa.nulls(n, pa.binary()), "at": np.arange(at, at + n), "word": part, "n": total[at : at + n],
                }

        for batch in batches:
            for doc, held, text in zip(batch["doc_id"].to_pylist(), batch["held_out"].to_pylist(), batch["body"]):
                text = text.as_py()
                words = spaced_words(text)
                words.append(b"")
                ids = np.fromiter(map(places.__getitem__, words), np.int32, len(words))
                rows.append((doc, held, ids))
                size += len(text)
                if size >= BLOCK_BYTES:
                    yield from flush()
                    block, size, places, rows = block + 1, 0, _places(), []
        if rows:
            yield from flush()

    schema = "block bigint, doc_id bigint, held_out boolean, ids binary, at bigint, word binary, n bigint"
    return map_batches(docs, run, schema)


def _classes(bands: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Class of each frequency band, and each class's training tokens and words.

    ``bands`` lists ``(band, tokens, words)``.  Bands are taken from the most
    frequent words down, and a class closes when it has its part of what is
    left.  Words seen once are the last class, together with unknown ones: how
    often the former occur is how often the latter must be expected.
    """
    of_band = np.full(64 * BAND, CLASSES - 2)
    of_band[0] = CLASSES - 1
    tokens, words = np.zeros(CLASSES), np.zeros(CLASSES)
    left, current = float(sum(t for band, t, _ in bands if band)), 0
    for band, n, w in sorted(bands, reverse=True):
        if band:
            of_band[band] = current
        tokens[of_band[band]] += n
        words[of_band[band]] += w
        if band and tokens[current] >= left / (CLASSES - 1 - current) and current < CLASSES - 2:
            left -= tokens[current]
            current += 1
    return of_band, tokens, words


def _tree(tokens: np.ndarray, mass: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log chance of each outcome of each choice without context, and which choices are open.

    The first choice is the class.  Then come those of the first digit in each
    class, of the second after each first one, and so on.  ``mass`` is what
    the words of each class and hash weigh; where only one outcome has words,
    there is nothing to choose.
    """
    levels = [(tokens + 1)[None]]
    for digit in range(DIGITS):
        after = mass.reshape(CLASSES, -1, CLASSES, CLASSES**digit).sum(axis=1)
        levels.append(after.transpose(0, 2, 1).reshape(-1, CLASSES))
    weights = np.concatenate(levels)
    share = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1e-300)
    logs = np.where(share > 0, np.log(np.maximum(share, 1e-300)), -1e4)
    return logs.astype(np.float32), np.count_nonzero(share, axis=1) > 1


def _contexts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hashed words before each token of consecutive documents, one row per kind."""
    end = np.uint32(0)
    one = np.concatenate([[end], hashes[:-1]]).astype(np.uint32)
    one[starts] = end
    two = np.concatenate([[end], one[:-1]]).astype(np.uint32)
    two[starts] = end
    both = (one * np.uint32(0x9E3779B1)) ^ (two * np.uint32(0x85EBCA6B))
    both = (both ^ (both >> np.uint32(15))) * np.uint32(0xC2B2AE35)
    return np.stack([one * np.uint32(0x27D4EB2F), both, two * np.uint32(0x165667B1)])


def _choices(
    classes: np.ndarray, hashes: np.ndarray, contexts: np.ndarray, opened: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(token, choice, outcome, features)`` of every open choice that leads to these tokens."""
    tokens, choices, outcomes = [np.arange(len(classes))], [np.zeros(len(classes), dtype=np.int64)], [classes]
    first, width = 1, 1
    for digit in range(DIGITS):
        choice = first + classes * width + (hashes & (width - 1))
        token = np.flatnonzero(opened[choice])
        tokens.append(token)
        choices.append(choice[token])
        outcomes.append((hashes[token] >> (DIGIT_BITS * digit)) & (CLASSES - 1))
        first, width = first + CLASSES * width, width * CLASSES
    token, choice = np.concatenate(tokens), np.concatenate(choices)
    mixed = contexts.take(token, axis=1) ^ (choice.astype(np.uint32) * np.uint32(0x9E3779B1))
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x85EBCA6B)
    return token, choice, np.concatenate(outcomes), (mixed >> np.uint32(32 - bits)).astype(np.int64)


def _slices(
    batch: pa.RecordBatch, opened: np.ndarray, bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(document numbers, choices, outcomes, features)`` of a batch's tokens, a bounded number at a time."""
    classes = [np.frombuffer(c, dtype=np.uint8) for c in batch["classes"].to_pylist()]
    hashes = [np.frombuffer(h, dtype=np.uint16) for h in batch["hashes"].to_pylist()]
    lengths = np.array([len(c) for c in classes], dtype=np.int64)
    if not len(lengths):
        return
    joined, hashed = np.concatenate(classes), np.concatenate(hashes)
    contexts = _contexts(hashed.astype(np.uint32), np.cumsum(lengths) - lengths)
    owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
    for at in range(0, len(joined), SLICE):
        part = slice(at, at + SLICE)
        token, *rest = _choices(
            joined[part].astype(np.int64), hashed[part].astype(np.int64), contexts[:, part], opened, bits
        )
        yield owner[part][token], *rest


def _scores(
    weights: np.ndarray, bias: np.ndarray, choices: np.ndarray, features: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Unnormalised log chances of all outcomes, for so few choices at a time that they stay in the processor's cache."""
    for at in range(0, len(choices), TILE):
        part = slice(at, at + TILE)
        scores = bias.take(choices[part], axis=0)
        for table, row in zip(weights, features[:, part]):
            scores += table.take(row, axis=0)
        yield part, scores


_ONES = np.ones(CLASSES, dtype=np.float32)


def _chances(weights: np.ndarray, bias: np.ndarray, choices: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Probabilities of all outcomes (rows) for each choice (columns)."""
    chances = np.empty((CLASSES, len(choices)))
    for part, scores in _scores(weights, bias, choices, features):
        np.exp(scores, out=scores)
        scores *= (1 / (scores @ _ONES))[:, None]
        chances[:, part] = scores.T
    return chances


def _log_chance(
    weights: np.ndarray, bias: np.ndarray, choices: np.ndarray, outcomes: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """log10 probability of the outcome of each choice."""
    logs = np.empty(len(choices))
    for part, scores in _scores(weights, bias, choices, features):
        own = scores[np.arange(len(scores)), outcomes[part]]
        np.exp(scores, out=scores)
        logs[part] = own - np.log(scores @ _ONES)
    return logs / math.log(10)


def _summed(encoded: DataFrame, weights: np.ndarray | None, bias: np.ndarray, opened: np.ndarray, bits: int) -> np.ndarray:
    """Counts of the outcomes after each feature that the model expects in training documents.

    Without ``weights`` the model knows no context yet, and the counts seen are returned as well, first.
    Tasks add up their own documents; the sums are added by part of the table,
    so what reaches one task or the driver has the size of the model.
    """
    shape = (1 if weights is not None else 2, KINDS, 1 << bits, CLASSES)
    parts = 128
    shared = encoded.sparkSession.sparkContext.broadcast((weights, bias, opened))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        weights, bias, opened = shared.value
        expected = np.zeros((KINDS, CLASSES, 1 << bits))
        if weights is None:
            seen, plain = np.zeros((KINDS, CLASSES << bits)), np.exp(bias)
            # Choices of a class and of a first digit are few, so they are counted and multiplied by their chances once.
            few = 1 + CLASSES
            often = np.zeros((KINDS, few << bits))
        for batch in batches:
            for _, choices, outcomes, features in _slices(batch, opened, bits):
                if weights is None:
                    for counts, row in zip(seen, features):
                        np.add.at(counts, row * CLASSES + outcomes, 1.0)
                    rest = np.count_nonzero(choices < few)  # they come first
                    for counts, row in zip(often, features):
                        np.add.at(counts, row[:rest] * few + choices[:rest], 1.0)
                    choices, features = choices[rest:], features[:, rest:]
                    chances = plain.take(choices, axis=0).T.astype(np.float64, order="C")
                else:
                    chances = _chances(weights, bias, choices, features)
                for counts, row in zip(expected, features):
                    for k, chance in enumerate(chances):
                        counts[k] += np.bincount(row, chance, minlength=1 << bits)
        table = expected.transpose(0, 2, 1).astype(np.float32).ravel()
        if weights is None:
            table += (often.reshape(-1, few) @ plain[:few]).astype(np.float32).ravel()
            table = np.concatenate([seen.astype(np.float32).ravel(), table])
        for k, part in enumerate(np.split(table, parts)):
            yield {"part": [k], "sums": [part.tobytes()]}

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(batch["part"].to_pylist(), batch["sums"].to_pylist()):
                sums = np.frombuffer(sums, dtype=np.float32).astype(np.float64)
                totals[part] = totals[part] + sums if part in totals else sums
        for part, sums in totals.items():
            yield {"part": [part], "sums": [sums.astype(np.float32).tobytes()]}

    training = encoded.filter("not held_out").select("classes", "hashes")
    training = training.coalesce(2 * encoded.sparkSession.sparkContext.defaultParallelism)
    sums = map_batches(training, add_up, "part bigint, sums binary").repartition(parts, "part")
    table = np.zeros((parts, math.prod(shape) // parts), dtype=np.float32)
    for row in map_batches(sums, add, "part bigint, sums binary").collect():
        table[row["part"]] = np.frombuffer(row["sums"], dtype=np.float32)
    shared.destroy()
    return table.reshape(shape)


def _train(encoded: DataFrame, bias: np.ndarray, opened: np.ndarray, bits: int) -> np.ndarray:
    """Feature weights, fitted to the training documents in two rounds.

    The first sets them by how much more often an outcome follows a feature
    than it would without context.  The second is a step along the gradient,
    the difference of seen and expected counts, scaled by the expected ones.
    Further steps fit the training documents better and all others worse.
    """
    seen, plain = _summed(encoded, None, bias, opened, bits)
    few = SMOOTHING * plain / np.maximum(plain.sum(axis=-1, keepdims=True), 1e-9) + 1e-6
    weights = 0.5 * np.log((seen + few) / (plain + few))
    weights[2] *= 0.5
    expected = _summed(encoded, weights, bias, opened, bits)[0]
    weights += np.clip((seen - expected) / (expected + SMOOTHING), -1, 1) / KINDS
    return np.clip(weights, -12, 12)  # sums of three stay within what exp() can hold


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probabilities of every row of ``docs`` under a model of six sevenths of them.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score``
    (log10 probability by single words, with one added to each count) and
    ``score`` (log10 probability by the model).

    A null text counts as empty and has the end alone.  Repeated rows are
    learned from and scored one by one.  With nothing to learn from, all
    classes are equally likely.
    """
    scratch = Scratch(docs.sparkSession, "language-model")
    rows = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), held_out(F.col(id_col)).alias("held_out"), body(text_col).alias("body")
    )
    coded = scratch.table(_encode(rows), "coded")

    # A word has one row for each block that holds it.
    same = Window.partitionBy("word")
    words = coded.filter("word is not null").select(
        "block", "at", (F.crc32("word") % HASHES).cast("int").alias("hash"), F.sum("n").over(same).alias("c"),
        (F.col("block") == F.min("block").over(same)).alias("first"),
    )
    words = scratch.table(words, "words")
    band = F.floor(F.log2(F.col("c")) * BAND).cast("int")
    bands = words.filter("first and c > 0").groupBy(band.alias("band")).agg(F.sum("c"), F.count(F.lit(1))).collect()
    bands = [tuple(r) for r in bands]
    of_band, tokens, sizes = _classes(bands)
    n, v = int(tokens.sum()), int(sizes.sum())

    # Only the last class has room for unknown words.
    spare = np.arange(CLASSES) == CLASSES - 1
    # Bands from the most frequent words down are in classes from the first up.
    lowest = [min((b for b, *_ in bands if b and of_band[b] <= k), default=len(of_band)) for k in range(CLASSES - 1)]
    chosen = sum(((band < edge).cast("int") for edge in lowest), F.lit(0))
    weighed = words.filter("first and c > 1").groupBy(chosen.alias("class"), (F.col("hash") % CLASSES**DIGITS).alias("hash")).agg(F.sum("c").alias("c")).toArrow()
    mass = np.zeros((CLASSES, CLASSES**DIGITS))
    mass[weighed["class"].to_numpy(), weighed["hash"].to_numpy()] = weighed["c"].to_numpy()
    bias, opened = _tree(tokens, mass)
    mass[-1] = tokens[-1] + sizes[-1] + 1
    same_hash = docs.sparkSession.sparkContext.broadcast(np.log10(np.maximum(mass, 1)))
    bits = int(np.clip(math.ceil(math.log2(n / TOKENS_PER_FEATURE + 1)), *FEATURE_BITS))

    texts = coded.filter("word is null").select("block", "doc_id", "held_out", "ids")

    def number(documents: pa.Table, listed: pa.Table) -> pa.Table:
        counts = np.zeros(len(listed), dtype=np.int64)
        hashes = np.zeros(len(listed), dtype=np.uint16)
        at = listed["at"].to_numpy()
        counts[at], hashes[at] = listed["c"].to_numpy(), listed["hash"].to_numpy()
        classes = of_band[np.floor(np.log2(np.maximum(counts, 1)) * BAND).astype(np.int64)].astype(np.uint8)
        classes[counts == 0] = CLASSES - 1
        logs = np.log10(counts + 1.0)
        in_class = np.log10(counts + spare[classes]) - same_hash.value[classes, hashes % CLASSES**DIGITS]
        ids = [np.frombuffer(i, dtype=np.int32) for i in documents["ids"].to_pylist()]
        return pa.table({
            "doc_id": documents["doc_id"], "held_out": documents["held_out"],
            "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
            "n_known": pa.array([int(np.count_nonzero(counts[i])) for i in ids], pa.int64()),
            "base_score": pa.array([float(logs[i].sum() - len(i) * math.log10(n + v + 1)) for i in ids], pa.float64()),
            "in_class": pa.array([float(in_class[i].sum()) for i in ids], pa.float64()),
            "classes": pa.array([classes[i].tobytes() for i in ids], pa.binary()),
            "hashes": pa.array([hashes[i].tobytes() for i in ids], pa.binary()),
        })

    numbered = texts.groupBy("block").cogroup(words.select("block", "at", "c", "hash").groupBy("block")).applyInArrow(
        number,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, in_class double, "
        "classes binary, hashes binary",
    )
    numbered = scratch.table(numbered, "numbered")
    scratch.remove("coded")
    scratch.remove("words")
    model = docs.sparkSession.sparkContext.broadcast((_train(numbered, bias, opened, bits), bias, opened))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        weights, bias, opened = model.value
        for batch in batches:
            total = np.zeros(batch.num_rows)
            for owner, *choices in _slices(batch, opened, bits):
                total += np.bincount(owner, _log_chance(weights, bias, *choices), minlength=len(total))
            yield {
                "doc_id": batch["doc_id"], "held_out": batch["held_out"], "n_tokens": batch["n_tokens"],
                "n_known": batch["n_known"], "train_tokens": np.full(len(total), n), "base_score": batch["base_score"],
                "score": total + batch["in_class"].to_numpy(),
            }

    return map_batches(
        numbered, score,
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, "
        "score double",
    )
