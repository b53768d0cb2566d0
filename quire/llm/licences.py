"""Find licence notices in texts by the places of their rarest words."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.texts import body, map_batches, plain_words

# Phrases that count wherever their words stand in a row, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Wordings of licence texts and notices: label, wording, and the phrase that
# must stand in it word for word.
NOTICES = [
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("agpl", "gnu agpl", "gnu agpl"),
    ("apache", "apache license version 2 0", "apache license version"),
    ("apache", "apache license 2 0", "apache license 2"),
    ("apache", "apache 2 0 license", "apache 2 0 license"),
    ("artistic", "the artistic license 2 0", "artistic license 2"),
    ("boost", "boost software license version 1 0", "boost software license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("bsd", "bsd 2 clause license", "bsd 2 clause"),
    ("bsd", "bsd 3 clause license", "bsd 3 clause"),
    ("bsd", "2 clause bsd license", "2 clause bsd"),
    ("bsd", "3 clause bsd license", "3 clause bsd"),
    ("cc-by", "creative commons attribution 4 0 international license", "creative commons attribution"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", "attribution noncommercial"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    ("cc-by-nd", "creative commons attribution noderivatives 4 0 international license", "attribution noderivatives"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license", "attribution sharealike"),
    ("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0"),
    ("cddl", "common development and distribution license", "common development and distribution license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("gpl", "gnu gpl v3", "gnu gpl"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
     "is hereby granted", "with or without fee"),
    ("isc", "isc license", "isc license"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("lgpl", "gnu lgpl", "gnu lgpl"),
    ("mit", "mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free of charge"),
    ("mpl", "mozilla public license version 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "free and unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be "
     "held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
]
# First words of the names that follow "SPDX-License-Identifier:", and their labels.
IDENTIFIERS = {
    "agpl": "agpl", "apache": "apache", "artistic": "artistic", "bsd": "bsd", "bsl": "boost", "cc by": "cc-by",
    "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc by sa": "cc-by-sa", "cc0": "cc0", "cddl": "cddl", "epl": "epl",
    "gpl": "gpl", "isc": "isc", "lgpl": "lgpl", "mit": "mit", "mpl": "mpl", "unlicense": "unlicense", "zlib": "zlib",
}
# Rarest words of a wording that are looked up, and the share of them that must stand where it has them.
ANCHORS = 4
AGREEING = 0.5
# Share of a wording's word weight that must stand in its place.
MATCHED = 0.6
# Words by which a wording may have been lengthened or shortened around a word.
SLACK = 2


@dataclass
class Wording:
    """A wording, its mandatory phrase, which starts at word ``key_at``, and its rarest words with their places."""

    label: str
    words: list[bytes]
    key: list[bytes]
    exact: bool
    key_at: int
    anchors: list[tuple[bytes, int]]


@dataclass
class PhraseIndex:
    """Wordings, found by the places of their rarest words."""

    weight: dict[bytes, float]
    # The wordings by the rarest word of their mandatory phrases.
    led_by: dict[bytes, list[Wording]]
    anchors: set[bytes]

    @staticmethod
    def build(frequencies: dict[bytes, int], documents: int) -> PhraseIndex:
        """``frequencies`` says in how many of the documents each licence word stands."""
        texts = _wordings()
        weight = {
            w: math.log((documents + 1) / (frequencies.get(w, 0) + 1)) + 1e-3 for _, text, _, _ in texts for w in text
        }
        index = PhraseIndex(weight, {}, set())
        for label, words, key, exact in texts:
            key_at = next(k for k in range(len(words)) if words[k : k + len(key)] == key)
            rarest = sorted(range(len(words)), key=lambda k: (-weight[words[k]], k))
            # The mandatory phrase must be there whole, so its rarest word leads to every place of the wording.
            lead = next(k for k in rarest if key_at <= k < key_at + len(key))
            places = [lead, *(k for k in rarest if k != lead)][:ANCHORS]
            wording = Wording(label, words, key, exact, key_at, [(words[k], k) for k in places])
            index.led_by.setdefault(words[lead], []).append(wording)
            index.anchors.update(words[k] for k in places)
        return index

    def find(self, words: list[bytes]) -> Iterator[tuple[Wording, int, float]]:
        """``(wording, place of its mandatory phrase, matched share)`` of every wording found."""
        there = self.anchors.intersection(words)
        if self.led_by.keys().isdisjoint(there):
            return
        places: dict[bytes, list[int]] = {w: [] for w in there}
        for place, word in enumerate(words):
            if word in there:
                places[word].append(place)
        for lead in self.led_by.keys() & there:
            for wording in self.led_by[lead]:
                inside = wording.anchors[0][1]
                for place in places[lead]:
                    start = place - inside
                    at = start + wording.key_at
                    if at < 0 or not self._agree(places, start, wording) or words[at : at + len(wording.key)] != wording.key:
                        continue
                    share = 1.0 if wording.exact else self._share(words, start, wording.words)
                    if share >= MATCHED:
                        yield wording, at, share

    def _agree(self, places: dict[bytes, list[int]], start: int, wording: Wording) -> bool:
        """Whether enough of the rarest words stand where a wording that begins at ``start`` has them."""
        found = 0
        for word, inside in wording.anchors:
            at = places.get(word, [])
            k = bisect_left(at, start + inside - SLACK)
            found += k < len(at) and at[k] <= start + inside + SLACK
        return found >= AGREEING * len(wording.anchors)

    def _share(self, words: list[bytes], start: int, wording: list[bytes]) -> float:
        there = sum(
            self.weight[w]
            for k, w in enumerate(wording)
            if w in words[max(start + k - SLACK, 0) : max(start + k + SLACK + 1, 0)]
        )
        return there / sum(self.weight[w] for w in wording)


def _wordings() -> list[tuple[str, list[bytes], list[bytes], bool]]:
    """Label, words, mandatory phrase and whether the label counts among the fixed ones, of all wordings."""
    texts = [(label, phrase, phrase, True) for phrase, label in PHRASES.items()]
    texts += [(*notice, False) for notice in NOTICES]
    texts += [(label, f"spdx license identifier {n}", f"license identifier {n}", False) for n, label in IDENTIFIERS.items()]
    return [(label, text.encode().split(), key.encode().split(), exact) for label, text, key, exact in texts]


def _word_frequencies(texts: DataFrame) -> tuple[dict[bytes, int], int]:
    """How many documents hold each licence word, over all documents; one count per licence word reaches the driver."""
    vocabulary = {w for _, words, _, _ in _wordings() for w in words}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        found, rows = Counter(), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch["body"]:
                found.update(vocabulary.intersection(plain_words(text.as_py())))
        yield {"word": [b"", *found.keys()], "n": [rows, *found.values()]}

    counts = map_batches(texts.select("body"), run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    found = {bytes(r["word"]): r["n"] for r in counts.collect()}
    return found, found.pop(b"", 0)


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence wordings of every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (the least and greatest of them, null if
    none), ``base_labels``, ``labels`` (those of notices too), ``score`` (the
    best matched share of a wording, 0 if none) and ``notices``, an array of
    ``(label, word, share)`` for every wording found; ``word`` is the place of
    its mandatory phrase.

    A null text counts as empty; repeated rows are scanned one by one.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), body(text_col).alias("body"))
    index = PhraseIndex.build(*_word_frequencies(texts))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["body"]):
                words = plain_words(text.as_py())
                found = list(index.find(words))
                exact = [(at, wording.label) for wording, at, _ in found if wording.exact]
                places, base = [p for p, _ in exact], {label for _, label in exact}
                rows.append({
                    "doc_id": doc,
                    "n_words": len(words),
                    "n_base": len(places),
                    "first_word": min(places, default=None),
                    "last_word": max(places, default=None),
                    "base_labels": ",".join(sorted(base)),
                    "labels": ",".join(sorted({wording.label for wording, _, _ in found})),
                    "score": max((share for _, _, share in found), default=0.0),
                    "notices": [{"label": w.label, "word": at, "share": share} for w, at, share in found],
                })
            kind = pa.schema([
                ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                ("notices", pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))),
            ])
            table = pa.RecordBatch.from_pylist(rows, schema=kind)
            yield {name: table[name] for name in kind.names}

    return map_batches(
        texts, run,
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, notices array<struct<label: string, word: bigint, share: double>>",
    )
