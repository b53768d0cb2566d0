"""Mix sources to target weights by repeating each document a random number of times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.rows import free_names, join_small, whole_key

# Sources weigh as their number of documents to this power: below 1, small
# sources are repeated and large ones thinned.
TEMPERATURE = 0.7
SEED = 17


def power_weights(docs: DataFrame, source_col: str = "source", power: float = TEMPERATURE) -> DataFrame:
    """``(source, weight)``: target weights that flatten the sources' sizes."""
    return docs.groupBy(F.col(source_col).alias("source")).agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def _uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _cumulative(rate: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... up to where they reach 1 in double precision."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    log_p = lambda acc, k: acc["log_p"] + F.log(rate) - F.log(k.cast("double"))
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("all"))
    step = lambda acc, k: F.struct(
        log_p(acc, k).alias("log_p"),
        (acc["sum"] + F.exp(log_p(acc, k))).alias("sum"),
        F.concat(acc["all"], F.array(acc["sum"] + F.exp(log_p(acc, k)))).alias("all"),
    )
    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda acc: acc["all"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    rows: int | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = SEED,
) -> DataFrame:
    """The rows of ``docs``, repeated so that sources have their target shares, in random order.

    ``weights (source, weight)`` are relative; ``power_weights`` by default.
    Each source's repetition rate is its share of ``rows`` (by default as many
    as come in) over its size, and each document's count is drawn from a
    Poisson distribution of that mean by a hash of its id and the seed, so a
    rerun gives the same mix.  ``copy`` numbers the repeats from 1.

    A null source is a source of its own.  A source without a weight, or with
    a weight that is null, zero or negative, gets no rows.  Repeated ids get
    equal counts, a null id counts like any other value.  A ``copy`` column of
    the input is replaced.
    """
    key, upto, count, place = free_names(docs, "source_key", "upto", "count", "place")
    sizes = docs.groupBy(whole_key(source_col).alias(key)).agg(F.count(F.lit(1)).alias("n"))
    weights = power_weights(docs, source_col) if weights is None else weights
    weights = weights.select(whole_key("source").alias(key), F.col("weight").cast("double").alias("weight"))
    rated = sizes.join(weights.filter("weight > 0"), key)
    size, total = rated.agg(F.sum("n"), F.sum("weight")).first()
    wanted = F.lit(float(size or 0) if rows is None else float(rows)) * F.col("weight") / F.lit(total or 1.0)
    rates = rated.select(key, _cumulative(wanted / F.col("n")).alias(upto))

    columns = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "copy"]
    keyed = docs.select(*columns, whole_key(source_col).alias(key))
    drawn = _uniform(F.lit(seed), F.col(id_col))
    counted = join_small(keyed, rates, [key], spread_by=F.col(id_col)).withColumn(
        count, F.size(F.filter(upto, lambda p: p <= drawn))
    )
    copies = counted.filter(F.col(count) > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col(count))))
    shuffled = F.xxhash64(F.lit(seed + 1), F.col(id_col), F.col("copy"))
    return (
        copies.select(*columns, "copy", shuffled.alias(place))
        .repartition(place)
        .sortWithinPartitions(place)
        .drop(place)
    )
