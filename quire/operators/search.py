"""Ranked full-text search over stored chunks (BM25)."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Saturation of repeated words, and weight of a chunk's length.
K1, B = 1.2, 0.75
BEST = 10
# Largest number of distinct question words that is broadcast.
MAX_BROADCAST_WORDS = 500_000
# Words of chunks, and questions, that one task ranks against each other at most.
WORDS_AT_ONCE = 4_000_000
QUESTIONS_AT_ONCE = 100_000


def words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def _ranker(best: int, mean: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A task function that finds the ``best`` of its chunks for each of its questions."""

    def rank(chunks: pa.Table, terms: pa.Table) -> pa.Table:
        # Chunks are sorted, so that among equal scores the first ones win.
        chunks = chunks.sort_by([("uri", "ascending"), ("index", "ascending")])
        listed = chunks["words"].combine_chunks()
        asked = terms.sort_by("query")
        vocabulary = pc.unique(asked["word"])
        length = pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False)
        word = pc.index_in(listed.flatten(), value_set=vocabulary)
        known = pc.is_valid(word)
        word = word.filter(known).to_numpy().astype("int64")
        chunk = pc.list_parent_indices(listed).filter(known).to_numpy()
        # Each word's chunks stand together, with the word's weight in them.
        place, f = np.unique(word * max(1, len(chunks)) + chunk, return_counts=True)
        word, chunk = np.divmod(place, max(1, len(chunks)))
        weight = (K1 + 1) * f / (f + K1 * (1 - B + B * length[chunk] / mean))
        first = np.searchsorted(word, np.arange(len(vocabulary) + 1))

        query, rarity = asked["query"].to_numpy(), asked["rarity"].to_numpy()
        term = pc.index_in(asked["word"], value_set=vocabulary).to_numpy()
        starts = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
        scores = np.zeros(len(chunks))
        queries, rows, values = [], [], []
        for start, end in zip(starts, [*starts[1:], len(query)]):
            for k in range(start, end):
                found = slice(first[term[k]], first[term[k] + 1])
                scores[chunk[found]] += rarity[k] * weight[found]
            hits = np.flatnonzero(scores)
            value = np.floor(scores[hits] * 1e6 + 0.5) / 1e6
            scores[hits] = 0
            if len(hits) > best:
                good = value >= np.partition(value, -best)[-best]
                hits, value = hits[good], value[good]
            top = np.argsort(-value, kind="stable")[:best]
            queries.append(np.full(len(top), query[start]))
            rows.append(hits[top])
            values.append(value[top])
        if not queries:
            queries, rows, values = [query], [np.zeros(0, "int64")], [scores[:0]]
        chosen = chunks.select(["uri", "index"]).take(pa.array(np.concatenate(rows)))
        return pa.table({
            "query": np.concatenate(queries), "uri": chosen["uri"], "index": chosen["index"], "score": np.concatenate(values),
        })

    return rank


def search(questions: DataFrame, chunks: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` chunks ``(uri, index, text)`` for every ``(question_id, question)``.

    Questions with the same words are searched once.  Chunks are dealt into
    parts, and only the best of each part leave its task: a frequent word is in
    so many chunks that all pairs of a question and a chunk would be many times
    the input.
    """
    asked = questions.select("question_id", F.sort_array(F.array_distinct(words(F.col("question")))).alias("asked"))
    asked = asked.filter(F.size("asked") > 0)
    queries = asked.select("asked").distinct().withColumn("query", F.monotonically_increasing_id()).checkpoint()
    terms = queries.select("query", F.explode("asked").alias("word"))
    wanted = terms.select("word").distinct()
    if wanted.count() <= MAX_BROADCAST_WORDS:
        wanted = F.broadcast(wanted)

    listed = chunks.select("uri", "index", words(F.col("text")).alias("words"))
    size = F.size("words")
    corpus = listed.agg(F.count(F.lit(1)).alias("n"), F.avg(size).alias("mean"), F.sum(size).alias("words")).first()
    holding = listed.select(F.explode(F.array_distinct("words")).alias("word")).join(wanted, "word", "left_semi")
    holding = holding.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    rarity = F.log(1 + (corpus.n - F.col("d") + 0.5) / (F.col("d") + 0.5))

    parts = max(2 * questions.sparkSession.sparkContext.defaultParallelism, ceil((corpus.words or 0) / WORDS_AT_ONCE))
    groups = ceil(queries.count() / QUESTIONS_AT_ONCE)
    weighted = terms.join(holding, "word").select(
        F.pmod(F.xxhash64("query"), F.lit(max(1, groups))).alias("group"), "query", "word", rarity.alias("rarity")
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = listed.withColumn("part", F.pmod(F.xxhash64("uri", "index"), F.lit(parts)).cast("int")).withColumn(
        "group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(max(1, groups) - 1).cast("bigint")))
    )
    found = dealt.groupBy("group", "part").cogroup(weighted.groupBy("group", "part")).applyInArrow(
        _ranker(best, corpus.mean or 1.0), "query bigint, uri string, index int, score double"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "uri", "index")
    top = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return asked.join(queries, "asked").join(top, "query").select("question_id", "rank", "uri", "index", "score")
