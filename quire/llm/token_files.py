"""Tokenised corpora as flat binary files that training jobs can memory-map.

A corpus is a folder of shards.  Shard ``k`` has three files:

    <k>.tokens    token ids of all its documents, unsigned, little-endian,
                  two bytes each if the vocabulary allows, else four
    <k>.documents the documents' ids as signed 64-bit integers
    <k>.offsets   for each document, its first token's place in the whole
                  corpus as an unsigned 64-bit integer, then the end of the last

Shards follow each other in document order.  ``load_shard`` maps them.
"""

from __future__ import annotations

import json
import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.scratch import Scratch
from quire.llm.texts import body, map_batches
from quire.llm.word_encoder import close_texts, shared_encoder, text_groups
from quire.session import store_path

END_ID = 1


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a URI or as an absolute path."""
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def write_array(folder: str, name: str, data: np.ndarray) -> None:
    """Write a file under another name first, so that repeated task attempts never leave half of one."""
    store, path = storage(folder)
    part = f"{path}/{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data.tobytes())
    store.move(part, f"{path}/{name}")


def read_array(folder: str, name: str, kind: str) -> np.ndarray:
    """The numbers of a file, memory-mapped where the file system is local."""
    store, path = storage(folder)
    if store.get_file_info(f"{path}/{name}").size == 0:
        return np.zeros(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
    with store.open_input_file(f"{path}/{name}") as source:
        return np.frombuffer(source.read_buffer(), dtype=kind)


def id_type(tokenizer: str, end_id: int) -> str:
    """The smallest type that holds all ids of a tokenizer."""
    from tokenizers import Tokenizer

    return "<u2" if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"


def load_shard(folder: str, shard: int, kind: str = "<u2") -> tuple[np.ndarray, np.ndarray]:
    """``(tokens, offsets)`` of a shard, memory-mapped where the file system is local."""
    return read_array(folder, f"{shard}.tokens", kind), read_array(folder, f"{shard}.offsets", "<u8")


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    by_word: bool = True,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise every text and write the corpus to a new ``folder`` in ascending id order.

    ``tokenizer`` is the path of a tokenizer file that all executors have;
    ``by_word`` says that it ignores case and white space, which allows
    encoding by words.  ``end_id`` closes each document.  Returns
    ``(shard, n_docs, n_tokens, start)``, one row per shard.

    A null text counts as empty and holds the end id alone.  A null id comes
    first and is written as the smallest 64-bit integer.  Rows that share an
    id follow each other, ordered by a hash of their texts.
    """
    kind = id_type(tokenizer, end_id)
    store, path = storage(folder)
    store.create_dir(path, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encode = shared_encoder(tokenizer, by_word)
        shard, ids, lengths = TaskContext.get().partitionId(), [], []
        target, path = storage(folder)
        part = f"{path}/{shard}.tokens.{uuid.uuid4().hex}"
        with target.open_output_stream(part) as out:
            for batch in batches:
                ids.append(batch["doc_id"].fill_null(-(1 << 63)).to_numpy())
                for texts in text_groups(batch["body"]):
                    tokens, sizes = close_texts(*encode(texts), end_id)
                    out.write(tokens.astype(kind).tobytes())
                    lengths.append(sizes)
        target.move(part, f"{path}/{shard}.tokens")
        write_array(folder, f"{shard}.documents", np.concatenate([np.zeros(0, "<i8"), *ids]))
        packed = np.concatenate([np.zeros(0, "<u8"), *lengths]).astype("<u8")
        yield {"shard": [shard], "n_docs": [len(packed)], "n_tokens": [int(packed.sum())], "lengths": [packed.tobytes()]}

    scratch = Scratch(docs.sparkSession, "tokens")
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), body(text_col).alias("body"))
    rows = rows.withColumn("tie", F.xxhash64("body"))
    ordered = rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    shards = scratch.table(
        map_batches(ordered, run, "shard bigint, n_docs bigint, n_tokens bigint, lengths binary", encodes=True), "shards"
    )

    # One short row per shard, so a single task may order them.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select(
        "shard", "n_docs", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for shard, start, lengths in zip(*(batch[c].to_pylist() for c in ("shard", "start", "lengths"))):
                ends = np.cumsum(np.frombuffer(lengths, "<u8"), dtype="<u8")
                write_array(folder, f"{shard}.offsets", np.concatenate([np.zeros(1, "<u8"), ends]) + np.uint64(start))
            yield {c: batch[c] for c in ("shard", "n_docs", "n_tokens", "start")}

    schema = "shard bigint, n_docs bigint, n_tokens bigint, start bigint"
    placed = shards.select("shard", "lengths").join(starts, "shard")
    written = scratch.table(map_batches(placed, place, schema), "placed")
    with store.open_output_stream(f"{path}/format.json") as out:
        out.write(json.dumps({"dtype": kind, "end_id": end_id, "shards": written.count()}).encode())
    return written


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of a written corpus, in file order within each shard:
    ``doc_id``, ``start`` (tokens before it), ``n_tokens``, and ``ids_crc32``, the
    CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    store, path = storage(folder)
    with store.open_input_file(f"{path}/format.json") as source:
        form = json.loads(source.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                tokens, offsets = load_shard(folder, shard, form["dtype"])
                ids = read_array(folder, f"{shard}.documents", "<i8")
                bounds = (offsets - offsets[0]).astype(np.int64).tolist()
                for at in range(0, len(ids), 10_000):
                    cut = range(at, min(at + 10_000, len(ids)))
                    yield {
                        "doc_id": pa.array(ids[at : cut.stop], mask=ids[at : cut.stop] == -(1 << 63)),
                        "start": offsets[at : cut.stop].astype(np.int64),
                        "n_tokens": np.diff(bounds[at : cut.stop + 1]),
                        "ids_crc32": [zlib.crc32(tokens[bounds[k] : bounds[k + 1]].astype("<u4")) for k in cut],
                    }

    shards = spark.range(0, form["shards"], 1, max(1, form["shards"]))
    return map_batches(shards, run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_documents(docs: DataFrame, tokenizer: str, folder: str | None = None, **columns: str) -> DataFrame:
    """Write a corpus and return what its files hold, one row per document.

    Without a ``folder`` it goes to a new one below ``spark.checkpoint.dir``.
    An empty table gives an empty corpus.
    """
    spark = docs.sparkSession
    folder = folder or store_path(spark, "corpora", uuid.uuid4().hex)
    write_tokens(docs, folder, tokenizer, **columns)
    return read_tokens(spark, folder)
