"""Joins that choose their way by the measured size of the smaller side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.partitioning import salted_join

# A side of at most this many short rows is copied to every executor.
SMALL_ROWS = 20_000
# Likewise for bare ids, at eight bytes each.
SMALL_IDS = 2_000_000


def whole_key(column: str) -> Column:
    """A column as a join key under which null is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), F.col(f"`{column}`").cast("string")), F.lit(""))


def free_names(rows: DataFrame, *names: str) -> list[str]:
    """The names, each lengthened until no column of ``rows`` has it."""
    taken, free = {c.lower() for c in rows.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free


def join_small(rows: DataFrame, facts: DataFrame, keys: list[str], spread_by: Column) -> DataFrame:
    """Inner join of ``rows`` to the facts of their keys, which are unique there.

    Few facts are broadcast; many are joined by salted keys, so that one key
    with a large part of all rows is spread over tasks.
    """
    if facts.count() <= SMALL_ROWS:
        return rows.join(F.broadcast(facts), keys)
    return salted_join(rows, facts, keys, spread_by=spread_by)


def without_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows whose id is not in ``ids``; rows with a null id stay."""
    ids = ids.select(F.col(ids.columns[0]).alias(id_col)).distinct()
    return rows.join(F.broadcast(ids) if ids.count() <= SMALL_IDS else ids, id_col, "left_anti")
