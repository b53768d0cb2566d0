"""Find credentials in texts: by fixed forms, and by how random a string looks."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.texts import map_batches

# Fixed forms, in the order in which spans at one place are listed.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGNED_LENGTH = 6
KINDS = ("assign", "access", "hex", "random")

# Strings that are judged by the models: long enough that letters cannot
# spell a run of words, and short of the lengths of card and phone numbers.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Fewer different characters than these make rulers and fillers, not keys.
DIFFERENT = 8
# Alphabets in which keys are usually written; samples of each join those found in texts.
ALPHABETS = (
    "0123456789abcdef",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
)
# Mean log-likelihood ratio for each character from which a string counts as random.
THRESHOLD = 1.0
# How common identifiers made of words are, against the words themselves.
IDENTIFIERS = 0.1

# Character classes of the models: every letter and digit by itself, other
# characters of keys together, and the border of a string.
_CODES = np.zeros(256, dtype=np.uint16)
_CODES[list(b"abcdefghijklmnopqrstuvwxyz")] = range(1, 27)
_CODES[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")] = range(27, 53)
_CODES[list(b"0123456789")] = range(53, 63)
_CODES[list(b"+/_=-")] = 63
_SIZE = 64


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every string in one of the fixed forms, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= ASSIGNED_LENGTH]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def _pairs(text: str) -> np.ndarray:
    """How often each character class follows each other one."""
    codes, counts = _CODES[np.frombuffer(f" {text} ".encode(), dtype=np.uint8)], np.zeros(_SIZE * _SIZE, dtype=np.int64)
    for at in range(0, len(codes) - 1, 1 << 20):  # in slices, for very long texts
        part = codes[at : at + (1 << 20) + 1]
        counts += np.bincount(part[:-1] * _SIZE + part[1:], minlength=_SIZE * _SIZE)
    return counts


def labelled_pairs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``(random, pair, n)``: character pairs of labelled samples.

    Strings in a fixed form are the samples of random ones, all other words
    of the same texts those of ordinary ones.  Every text counts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros((2, _SIZE * _SIZE), dtype=np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                plain, at = [], 0
                for start, kind, end in fixed_spans(text):
                    value = ASSIGNED.match(text, start)[2] if kind == 0 else text[start:end]
                    # Passwords that are words would blur the model of random strings.
                    if re.search(r"\d", value):
                        counts[1] += _pairs(value)
                    plain.append(text[at:start])
                    at = max(at, end)
                plain.append(text[at:])
                # Long strings with digits may be keys in a form of their own.
                counts[0] += _pairs(CANDIDATE.sub(lambda m: " " if re.search(r"\d", m[0]) else m[0], " ".join(plain)))
        label, pair = np.nonzero(counts)
        yield {"random": label == 1, "pair": pair, "n": counts[label, pair]}

    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = map_batches(texts, run, "random boolean, pair bigint, n bigint")
    return found.groupBy("random", "pair").agg(F.sum("n").alias("n"))


def _identifiers(words: np.ndarray) -> np.ndarray:
    """Character pairs that the same words have in identifiers: in capitals,
    joined by marks, or each with a capital letter and nothing between."""
    lower, upper = slice(1, 27), slice(27, 53)
    ends, starts = words[lower, 0], words[0, lower]
    table = np.zeros_like(words)
    table[upper, upper] = words[lower, lower]
    table[lower, 63], table[63, lower], table[upper, 63], table[63, upper] = ends, starts, ends, starts
    table[lower, upper] = np.outer(ends, starts) / max(starts.sum(), 1)
    table[upper, lower] = words[lower, lower] * ends.sum() / max(words[lower, lower].sum(), 1)
    return IDENTIFIERS * table


def train(pairs: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of random against ordinary for each character after each other one.

    ``pairs`` has at most one row per label and pair of classes; drawn strings
    in the usual alphabets of keys are added to the random samples.  Rare pairs
    lean on how often the second character occurs at all, and that on even
    chances, so missing samples make no pair impossible.
    """
    counts = np.zeros((2, _SIZE * _SIZE))
    for row in pairs.collect():
        counts[int(row["random"]), row["pair"]] = row["n"]
    counts[1] *= min(1.0, 100_000 / max(counts[1].sum(), 1))  # or one form of key would drown the others
    drawn = random.Random(11)
    for alphabet in ALPHABETS:
        counts[1] += _pairs(" ".join("".join(drawn.choices(alphabet, k=40)) for _ in range(2_500)))
    counts[0] += _identifiers(counts[0].reshape(_SIZE, _SIZE)).ravel()
    logs = []
    for table in counts.reshape(2, _SIZE, _SIZE):
        table = table[1:, 1:]
        single = (table.sum(axis=0) + 20 / len(table)) / (table.sum() + 20)
        logs.append(np.log((table + 20 * single) / (table.sum(axis=1, keepdims=True) + 20)))
    return logs[1] - logs[0]


def random_spans(text: str, ratios: np.ndarray, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Spans of strings that the model of random strings explains better, apart from those ``taken``."""
    found = []
    for m in CANDIDATE.finditer(text):
        if len(set(m[0])) < DIFFERENT or any(start < m.end() and m.start() < end for start, _, end in taken):
            continue
        codes = _CODES[np.frombuffer(m[0].encode(), dtype=np.uint8)] - 1
        if ratios[codes[:-1], codes[1:]].mean() >= THRESHOLD:
            found.append((m.start(), 3, m.end()))
    return found


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", samples: DataFrame | None = None) -> DataFrame:
    """``(doc_id, found)`` for every row of ``docs``: ``found`` lists ``(kind, start, end)``.

    Places are in characters, the end exclusive, in order of start and kind.
    ``samples`` are documents to train on, by default ``docs`` itself.  A null
    text counts as empty; repeated rows are scanned one by one; texts without
    any secret give an empty list.
    """
    ratios = train(labelled_pairs(docs if samples is None else samples, text_col))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                spans = fixed_spans(text)
                spans = sorted(spans + random_spans(text, ratios, spans))
                rows.append([{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans])
            yield {"doc_id": batch["doc_id"], "found": pa.array(rows, kind)}

    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return map_batches(texts, run, "doc_id bigint, found array<struct<kind: string, start: bigint, end: bigint>>")


def secret_digest(found: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the fixed forms' spans, and all spans as text."""
    of = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("found", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id", of("assign"), of("access"), of("hex"), of("random"),
        F.sha2(listed(fixed), 256).alias("base_sha256"), listed("found").alias("spans"),
    )
