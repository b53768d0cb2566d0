"""Jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame.

They read ``documents``, ``labels``, ``benchmark``, ``pages`` and
``embeddings`` whole, with the settings meant for production.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (
    decontaminate, language_model, licences, mixing, neighbours, packing, page_text, quality, resampling, secrets,
    simhash, token_files,
)
from quire.sources.tables import read_table

# The tokenizer file used for training data, below the folder TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence wordings found in every document."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what they hold."""
    return token_files.tokenize_documents(read_table(spark, folder, "documents"), tokenizer_path())


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials found in every document, by place."""
    return secrets.secret_digest(secrets.find_secrets(read_table(spark, folder, "documents")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.search(vectors, vectors.filter("vec_id % 50 = 0"))


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model that has not seen a seventh of them."""
    return language_model.score_documents(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality grade of every document and whether it is worth keeping."""
    graded = quality.grade_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return graded.select("doc_id", "grade.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The documents mixed so that small sources weigh more, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Which piece of which document stands where in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).drop("tokens")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents drawn for being most like the benchmark's texts, and the weight of all others."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
