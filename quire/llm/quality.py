"""Document quality: a classifier's evidence combined with what is known of its site."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.rows import free_names, join_small, whole_key
from quire.llm.scratch import Scratch
from quire.llm.texts import body, map_batches

# Labelled rows that the classifier is fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# A document is kept from this posterior probability of good quality on.
KEEP_FROM = 0.5
# Site posteriors stay within these, so that no site condemns or clears a
# document against clear evidence from its own text.
SITE_RANGE = (0.05, 0.99)

_UPPER = bytes(range(65, 91))
_LOWER = bytes(range(97, 123))
_DIGITS = bytes(range(48, 58))
_SPACE = b" \t\n\r\x0b\x0c"
_PROSE_MARKS = b".,;:'\"-?()"
_OTHER_MARKS = bytes(b for b in range(33, 127) if bytes([b]) not in (_UPPER + _LOWER + _DIGITS + _PROSE_MARKS))


def features(text: bytes) -> list[float]:
    """Shares of upper-case letters, digits and two kinds of marks, and how
    varied, long and evenly spread the words are.  All are 0 for an empty text."""
    size = len(text)
    if not size:
        return [0.0] * 9

    def share(kind: bytes) -> float:
        return (size - len(text.translate(None, kind))) / size

    words = text.lower().split()
    n = max(len(words), 1)
    lines = text.count(b"\n") + 1
    return [
        share(_UPPER) ** 0.5,
        share(_DIGITS) ** 0.5,
        share(_PROSE_MARKS) ** 0.5,
        share(_OTHER_MARKS) ** 0.5,
        share(_SPACE),
        len(set(words)) / n**0.85,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        np.log1p(size / n),
        np.log1p(n / lines),
    ]


@dataclass
class Classifier:
    """Logistic regression on standardised features and their squares."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        """Log-likelihood ratio of good against bad quality for each row of features."""
        return self._design(rows) @ self.weights - np.log(self.prior / (1 - self.prior))

    def _design(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.mean) / self.spread, -8, 8)
        return np.hstack([np.ones((len(z), 1)), z, z**2])

    @staticmethod
    def fit(rows: np.ndarray, good: np.ndarray, ridge: float = 1.0) -> Classifier:
        """Newton steps to the penalised maximum.  With one class only, the evidence is always 0."""
        size = rows.shape[1]
        if not len(good) or good.min() == good.max():
            return Classifier(np.zeros(size), np.ones(size), np.zeros(2 * size + 1), 0.5)
        model = Classifier(rows.mean(0), rows.std(0) + 1e-6, np.zeros(2 * size + 1), float(good.mean()))
        x = model._design(rows)
        penalty = ridge * np.eye(x.shape[1])
        penalty[0, 0] = 1e-6
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            slope = x.T @ (good - p) - penalty @ model.weights
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
            model.weights = model.weights + step
            if np.abs(step).max() < 1e-6:
                break
        return model


def _fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, rows: int) -> Classifier:
    known = labels.filter("quality is not null and doc_id is not null").groupBy("doc_id").agg(
        F.max("quality").cast("double").alias("good")
    )
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), body(text_col).alias("body"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield {"good": batch["good"], "x": [features(t.as_py()) for t in batch["body"]]}

    # At most ``rows`` ids go to every executor, so the texts stay where they are.
    found = map_batches(texts.join(F.broadcast(sample), "doc_id"), run, "good double, x array<double>").toArrow()
    x = np.array(found["x"].to_pylist(), dtype=float).reshape(-1, len(features(b"")))
    return Classifier.fit(x, found["good"].to_numpy())


def _shrunk(found: Column, n: Column, parent: Column, strength: Column) -> Column:
    """Mean of ``n`` values drawn towards ``parent`` as if by ``strength`` earlier ones."""
    return (found + strength * parent) / (n + strength)


def site_counts(sections: DataFrame) -> DataFrame:
    """One row per site section with all that its posterior needs, as a struct ``counts``.

    ``sections (site, section, good, n)`` holds each section's number of
    documents and the sum of their probabilities.  Shares are drawn towards
    their parents' with the pull of the Beta distribution whose variance equals
    the variance between sites (or sections), so sparse ones say little and
    like ones agree.
    """
    sites = sections.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))

    def pull(table: DataFrame, good: str, n: str) -> tuple[float, float]:
        row = table.agg(F.sum(good).alias("s"), F.sum(n).alias("n"), F.count(F.lit(1)).alias("k")).first()
        rows = max(row["n"] or 0, 1)
        mean = min(max((row["s"] or 0) / rows, 0.01), 0.99)
        apart = table.agg(F.sum(F.col(n) * F.pow(F.col(good) / F.col(n) - mean, 2)).alias("v")).first()["v"] or 0
        within = mean * (1 - mean)
        between = apart / rows - within * row["k"] / rows
        return mean, min(max(within / max(between, 1e-6) - 1, 10.0), 10_000.0)

    share, site_pull = pull(sites, "site_good", "site_n")
    _, section_pull = pull(sections, "good", "n")
    counts = F.struct(
        "good", "n", "site_good", "site_n",
        F.lit(share).alias("share"), F.lit(site_pull).alias("site_pull"), F.lit(section_pull).alias("section_pull"),
    )
    return sections.join(sites, "site").select("site", "section", counts.alias("counts"))


def site_posterior(counts: Column, own: Column) -> Column:
    """Expected quality of a document from the other documents of its site section.

    ``own`` is the document's own probability, which is left out: it is judged
    by its text already.  The section's share is drawn towards its site's, and
    that towards the share over all documents.
    """
    parent = _shrunk(counts["site_good"] - own, counts["site_n"] - 1, counts["share"], counts["site_pull"])
    good = _shrunk(counts["good"] - own, counts["n"] - 1, parent, counts["section_pull"])
    return F.greatest(F.lit(SITE_RANGE[0]), F.least(F.lit(SITE_RANGE[1]), good))


def grade_documents(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    site: str = "source",
    section: str = "lang",
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """The rows of ``docs`` with a struct column ``grade``.

    ``grade.evidence`` is the text classifier's log-likelihood ratio,
    ``grade.site_good`` the shrunk share of good ones among the other documents
    in the row's section of its site, ``grade.quality`` their combination by Bayes' rule,
    and ``grade.keep`` whether that reaches 0.5.  ``labels (doc_id, quality)``
    trains the classifier on at most ``training_rows`` rows; all documents
    count towards their sites.

    A text without words is not kept.  A null site or section is one of its
    own.  Repeated rows are graded one by one.  Without labels of both kinds
    only the sites speak.  A ``grade`` column of the input is replaced.
    """
    model = _fit(docs, labels, id_col, text_col, training_rows)

    @F.pandas_udf("double")
    def evidence_of(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype=float)
        found = np.clip(model.evidence(np.array([features(t) for t in texts])), -30, 30)
        found[[not t.strip() for t in texts]] = -30
        return pd.Series(found)

    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "grade"]
    site_key, section_key, found, counts = free_names(docs, "site_key", "section_key", "evidence", "counts")
    keys = [whole_key(site).alias(site_key), whole_key(section).alias(section_key)]
    scored = docs.select(*columns, *keys, evidence_of(body(text_col)).alias(found))

    prior = float(np.log(model.prior / (1 - model.prior)))
    evidence = F.col(found)
    chance = 1 / (1 + F.exp(-evidence - prior))
    sections = scored.groupBy(F.col(site_key).alias("site"), F.col(section_key).alias("section")).agg(
        F.sum(chance).alias("good"), F.count(F.lit(1)).alias("n")
    )
    sections = Scratch(docs.sparkSession, "quality").table(sections, "sections")
    sites = site_counts(sections).toDF(site_key, section_key, counts)

    site_good = site_posterior(F.col(counts), chance)
    quality = 1 / (1 + F.exp(-evidence - F.log(site_good / (1 - site_good))))
    grade = F.struct(
        evidence.alias("evidence"),
        site_good.alias("site_good"),
        quality.alias("quality"),
        (quality >= KEEP_FROM).alias("keep"),
    )
    graded = join_small(scored, sites, [site_key, section_key], spread_by=F.col(id_col))
    return graded.select(*columns, grade.alias("grade"))
