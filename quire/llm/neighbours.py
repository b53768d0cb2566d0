"""Approximate nearest neighbours by cosine, over a graph built by NN-descent.

The graph links every vector to similar ones.  It starts from blocks of
vectors on the same sides of random planes, and improves by the rule that a
neighbour's neighbour is likely to be a neighbour: every vector's neighbours
are compared with each other and pass on what they find.  A query walks the
graph greedily.  The walk and the graph use vectors rounded to one byte for
each component; what is returned is ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.scratch import Scratch
from quire.llm.texts import map_batches

# Neighbours kept for each vector, rounds of descent at most, and the share of
# links that must still change for another round.
DEGREE = 20
ROUNDS = 6
SETTLED = 0.01
# Block orders at the start, and vectors in a block.
ORDERS = 4
BLOCK = 128
PLANES = 24
# Candidates that a query keeps on its walk, and steps at most.
BEAM = 512
STEPS = 12


def _usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, vector)`` of rows whose vector has a direction and the usual length."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.filter("vec_id is not null and vector is not null").filter(finite)
    rows = rows.filter(F.exists("vector", lambda x: x != 0))
    size = rows.agg(F.mode(F.size("vector"))).first()[0]
    return rows.filter(F.size("vector") == F.lit(size))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _codes(column: pa.Array) -> np.ndarray:
    """Unit vectors from their one-byte form."""
    joined = b"".join(column.to_pylist())
    codes = np.frombuffer(joined, dtype=np.int8).reshape(len(column), -1).astype(np.float32)
    return codes / np.linalg.norm(codes, axis=1, keepdims=True)


def _coded(rows: DataFrame) -> DataFrame:
    """Adds the one-byte form and, for each block order, the sides of its random planes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _matrix(batch["vector"])
            x = x / np.abs(x).max(axis=1, keepdims=True)
            unit = x / np.linalg.norm(x, axis=1, keepdims=True)
            planes = np.random.default_rng(7).standard_normal((x.shape[1], ORDERS * PLANES))
            sides = (unit @ planes > 0).reshape(len(x), ORDERS, PLANES)
            places = sides @ (1 << np.arange(PLANES)[::-1])
            yield {
                "node": batch["node"],
                "code": [c.tobytes() for c in np.rint(x * 127).astype(np.int8)],
                "places": places.astype(np.int64).tolist(),
            }

    return map_batches(rows.select("node", "vector"), run, "node bigint, code binary, places array<bigint>")


def _best(links: DataFrame, by: str, size: int) -> DataFrame:
    """The ``size`` most similar links of each ``by``; pre-selected before the shuffle."""
    order = Window.partitionBy(by).orderBy(F.desc("near"), "a", "b")
    return links.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= size).drop("_n")


def _first_links(nodes: DataFrame, order: int) -> DataFrame:
    """Each vector's best neighbours within blocks of one order."""

    def compare(ids: np.ndarray, x: np.ndarray) -> dict:
        near = x @ x.T
        np.fill_diagonal(near, -2)
        size = min(DEGREE // 2, len(ids) - 1)
        best = np.argpartition(-near, size - 1, axis=1)[:, :size] if size else np.zeros((len(ids), 0), dtype=int)
        return {
            "a": np.repeat(ids, size), "b": ids[best.ravel()],
            "near": np.take_along_axis(near, best, axis=1).ravel().astype(np.float32),
        }

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        ids, x = np.zeros(0, dtype=np.int64), None
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = np.concatenate([ids, batch["node"].to_numpy()])
            x = _codes(batch["code"]) if x is None else np.concatenate([x, _codes(batch["code"])])
            while len(ids) >= 2 * BLOCK:
                yield compare(ids[:BLOCK], x[:BLOCK])
                ids, x = ids[BLOCK:], x[BLOCK:]
        if len(ids):
            yield compare(ids, x)

    place = F.col("places")[order]
    rows = nodes.select("node", "code", place.alias("place")).repartitionByRange("place", "node")
    rows = rows.sortWithinPartitions("place", "node").drop("place")
    return map_batches(rows, run, "a bigint, b bigint, near float")


def _descend(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """New links ``(a, b, near)`` between vectors that share a neighbour.

    ``links`` has a column ``fresh``; pairs compared in an earlier round are
    not compared again, and links no better than the worst that ``a`` has are
    not passed on.
    """
    back = _best(links, "b", DEGREE).select(F.col("b").alias("a"), F.col("a").alias("b"), "fresh")
    around = links.select("a", "b", "fresh").union(back).groupBy("a", "b").agg(F.max("fresh").alias("fresh"))
    worst = links.groupBy(F.col("a").alias("b")).agg(
        F.when(F.count(F.lit(1)) >= DEGREE, F.min("near")).otherwise(F.lit(-2.0)).cast("float").alias("worst")
    )
    known = nodes.select(F.col("node").alias("b"), "code").join(worst, "b", "left")
    member = F.struct("b", "fresh", F.coalesce("worst", F.lit(-2.0).cast("float")).alias("worst"), "code")
    groups = around.join(known, "b").groupBy("a").agg(F.collect_list(member).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if not batch.num_rows:
                continue
            members = batch["members"]
            bounds, flat = members.offsets.to_numpy() - members.offsets[0].as_py(), members.flatten()
            ids, x = flat.field("b").to_numpy(), _codes(flat.field("code"))
            fresh = flat.field("fresh").to_numpy(zero_copy_only=False)
            least = flat.field("worst").to_numpy()
            a, b, near = [], [], []
            for start, end in zip(bounds[:-1], bounds[1:]):
                part = slice(start, end)
                alike = x[part] @ x[part].T
                useful = (alike > least[part, None]) & (fresh[part, None] | fresh[None, part])
                np.fill_diagonal(useful, False)
                i, j = np.nonzero(useful)
                a.append(ids[part][i])
                b.append(ids[part][j])
                near.append(alike[i, j])
            yield {"a": np.concatenate(a), "b": np.concatenate(b), "near": np.concatenate(near)}

    return map_batches(groups, run, "a bigint, b bigint, near float")


def neighbour_graph(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """``(a, b, near)``: for each ``node`` its most similar ones found, as written in the last round."""
    links = _first_links(nodes, 0)
    for order in range(1, ORDERS):
        links = links.union(_first_links(nodes, order))
    links = _best(links.groupBy("a", "b").agg(F.max("near").alias("near")), "a", DEGREE)
    links = scratch.table(links.withColumn("fresh", F.lit(True)), "graph-0")
    total = links.count()
    for turn in range(1, ROUNDS + 1):
        found = _descend(nodes, links).withColumn("fresh", F.lit(True))
        merged = links.withColumn("fresh", F.lit(False)).union(found)
        merged = merged.groupBy("a", "b").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
        links = scratch.table(_best(merged, "a", DEGREE), f"graph-{turn}")
        scratch.remove(f"graph-{turn - 1}")
        if links.filter("fresh").count() <= SETTLED * total:
            break
    return links.select("a", "b", "near")


def _walk(nodes: DataFrame, graph: DataFrame, starts: DataFrame, scratch: Scratch) -> DataFrame:
    """``(a, b)``: for each start ``a``, the most similar nodes ``b`` that a greedy walk finds."""
    back = _best(graph, "b", DEGREE).select(F.col("b").alias("a"), F.col("a").alias("b"))
    steps = scratch.table(graph.select("a", "b").union(back).distinct().toDF("b", "to"), "steps")
    asked = nodes.join(starts, "node", "left_semi").select(F.col("node").alias("a"), F.col("code").alias("asked"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if batch.num_rows:
                near = np.einsum("ij,ij->i", _codes(batch["asked"]), _codes(batch["code"]))
                yield {"a": batch["a"], "b": batch["b"], "near": near}

    seen = starts.select(F.col("node").alias("a"), F.col("node").alias("b"), F.lit(1.0).cast("float").alias("near"))
    seen = scratch.table(seen.withColumn("done", F.lit(False)), "walk-0")
    for turn in range(1, STEPS + 1):
        ahead = seen.filter("not done").join(steps, "b").select("a", F.col("to").alias("b")).distinct()
        ahead = ahead.join(seen, ["a", "b"], "left_anti")
        pairs = ahead.join(nodes.select(F.col("node").alias("b"), "code"), "b").join(asked, "a")
        found = map_batches(pairs, run, "a bigint, b bigint, near float").withColumn("done", F.lit(False))
        seen = scratch.table(_best(seen.withColumn("done", F.lit(True)).union(found), "a", BEAM), f"walk-{turn}")
        scratch.remove(f"walk-{turn - 1}")
        if seen.filter("not done").isEmpty():
            break
    return seen.select("a", "b")


def search(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` are rows of it.
    ``score`` is the cosine of the original vectors in double precision; of
    equal scores the smaller ``vec_id`` comes first.  All others are returned
    where there are fewer than ``k``.

    Vectors that are null, zero, hold a null or non-finite component, or have
    another length than most take no part, and neither do null ids.  Equal
    vectors are one node of the graph, however many rows have them; their
    ``k + 1`` smallest ids can fill any answer.  A repeated id is one row.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    usable = scratch.table(_usable(vectors).dropDuplicates(["vec_id"]), "usable")
    asked = usable.join(queries.select(F.col("vec_id").cast("bigint")).distinct(), "vec_id", "left_semi")
    order = Window.partitionBy("vector").orderBy("vec_id")
    members = usable.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
    members = members.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("members"))
    distinct = scratch.table(members.select(F.col("members")[0].alias("node"), "vector", "members"), "distinct")
    nodes = scratch.table(_coded(distinct), "nodes")
    graph = neighbour_graph(nodes, scratch)

    nodes_asked = distinct.select("node", "vector").join(asked, "vector").select("node", F.col("vec_id").alias("query_id"))
    nodes_asked = scratch.table(nodes_asked, "asked")
    found = _walk(nodes, graph, nodes_asked.select("node").distinct(), scratch)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            if batch.num_rows:
                x, y = _matrix(batch["x"]), _matrix(batch["y"])
                x, y = (z / np.abs(z).max(axis=1, keepdims=True) for z in (x, y))
                size = np.sqrt(np.einsum("ij,ij->i", x, x) * np.einsum("ij,ij->i", y, y))
                yield {"a": batch["a"], "members": batch["members"], "score": np.einsum("ij,ij->i", x, y) / size}

    pairs = found.join(distinct.select(F.col("node").alias("a"), F.col("vector").alias("x")), "a")
    pairs = pairs.join(distinct.select(F.col("node").alias("b"), F.col("vector").alias("y"), "members"), "b")
    scored = map_batches(pairs.select("a", "x", "y", "members"), run, "a bigint, members array<bigint>, score double")
    ranked = Window.partitionBy("a").orderBy(F.desc("score"), "vec_id")
    nearest = scored.select("a", "score", F.explode("members").alias("vec_id"))
    nearest = nearest.withColumn("n", F.row_number().over(ranked)).filter(F.col("n") <= k + 1)
    answers = nearest.join(nodes_asked.withColumnRenamed("node", "a"), "a").filter("vec_id != query_id")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    answers = answers.withColumn("rank", F.row_number().over(final)).filter(F.col("rank") <= k)
    return answers.select("query_id", "rank", "vec_id", "score")
