"""From raw documents to a tokenised training corpus, in five stages.

    run(spark, "/data/tables")

reads ``documents`` (with ``labels`` and ``benchmark``) from the folder.
Every stage is written before the next one reads it, so a lost executor or a
restart never repeats finished stages' work within a run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import jobs
from quire.llm.decontaminate import contaminated
from quire.llm.mixing import mix_sources
from quire.llm.quality import grade_documents
from quire.llm.rows import without_ids
from quire.llm.scratch import Scratch
from quire.llm.simhash import near_duplicates
from quire.llm.token_files import tokenize_documents
from quire.sources.tables import read_table


# A number of its own for each row: ids may be missing, or shared by different texts.
ROW = "_row"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the rows that stay."""
    graded = grade_documents(docs, read_table(spark, sf_dir, "labels"))
    columns = [c for c in docs.columns if c != ROW]
    return graded.filter("grade.keep").select(*_columns(columns), F.monotonically_increasing_id().alias(ROW))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: that with the smallest id.

    Rows without an id are kept only where no row of their group has one.
    Rows of different groups stay, also if they share an id.
    """
    rows, scratch = _numbered(spark, docs), Scratch(spark, "groups")
    groups = near_duplicates(rows, id_col=ROW).select(F.col("doc_id").alias(ROW), "component_id")
    groups = scratch.table(groups, "groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col(ROW))
    best = groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(F.min(order)[ROW].alias("best"))
    # A group is known by its first row, which goes where another one is better.
    better = scratch.table(best.filter("best != component_id"), "better")
    others = without_ids(groups.filter(f"{ROW} != component_id").select(ROW), better.select("best"), ROW)
    return without_ids(rows, others.union(better.select("component_id")), ROW).select(*_columns(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    rows = _numbered(spark, docs)
    leaks = contaminated(rows, read_table(spark, sf_dir, "benchmark"), id_col=ROW)
    leaks = Scratch(spark, "leaks").table(leaks, "leaks")
    return without_ids(rows, leaks.select("doc_id"), ROW).select(*_columns(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin sources to their target weights, and shuffle.

    Rows without an id are drawn by their texts, not all alike.
    """
    columns = [c for c in docs.columns if c != ROW]
    drawn_by = F.coalesce(F.col("doc_id"), F.xxhash64("text"))
    return mix_sources(docs.withColumn(ROW, drawn_by), id_col=ROW).select(*_columns(columns))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files; one row per document in them."""
    return tokenize_documents(docs, jobs.tokenizer_path())


def _columns(names: list[str]) -> list:
    return [F.col(f"`{c}`") for c in names]


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with row numbers, which are written so that every later read finds the same."""
    if ROW in docs.columns:
        return docs
    return Scratch(spark, "rows").table(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix),
    ("token files", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs, scratch = read_table(spark, sf_dir, "documents"), Scratch(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = scratch.table(stage(spark, docs, sf_dir), f"stage-{k}")
    return docs
