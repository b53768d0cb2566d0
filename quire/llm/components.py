"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``(node, component)`` for every node of ``edges (a, b)``; the component
    is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours likewise.
    Each step is a grouped minimum and a join, so a node with very many
    neighbours is combined before the shuffle and split in the join; the
    number of rounds grows with the logarithm of the longest chain.  Loops
    and repeated edges change nothing; no edges give no rows.
    """
    links = edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()
    links = scratch.table(links, "links-0")
    state, turn = _state(links), 0
    while state[0]:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        larger = both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = scratch.table(larger.filter("a != b").distinct(), f"larger-{turn}")
        low = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(low, "a").filter("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        turn += 1
        after = scratch.table(smaller.union(low).distinct(), f"links-{turn}")
        scratch.remove(f"larger-{turn - 1}")
        scratch.remove(f"links-{turn - 1}")
        links, before = after, state
        state = _state(links)
        if state == before:
            break
    roots = links.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free digest, equal when no link has changed."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
