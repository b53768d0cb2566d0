import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from quire.llm import jobs, token_files


def test_files_hold_the_ids_of_every_text(spark, texts, text_rows, tmp_path):
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path())
    extra = [(40, "it's <|endoftext|> <|ENDOFTEXT|> áb, x'. can't!?\r\n\x0b7e3 naïve—so…"), (41, "A.B,c--d ''s \U0001f600!")]
    docs = texts.select("doc_id", "text").union(spark.createDataFrame(extra, "doc_id long, text string"))
    folder = str(tmp_path / "corpus")
    found = token_files.tokenize_documents(docs, jobs.tokenizer_path(), folder).orderBy("start").collect()
    start = 0
    rows = sorted([(r[0], r[1]) for r in text_rows] + extra, key=lambda r: r[0])
    assert [r["doc_id"] for r in found] == [r[0] for r in rows]
    for row, (_, text) in zip(found, rows):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        assert (row["start"], row["n_tokens"], row["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    shards = [f for f in os.listdir(folder) if f.endswith(".tokens")]
    assert sum(os.path.getsize(f"{folder}/{f}") for f in shards) == 2 * start
    tokens, offsets = token_files.load_shard(folder, 0)
    assert isinstance(tokens, np.memmap) and len(tokens) == offsets[-1] - offsets[0]


def test_empty_table_and_whole_texts(spark, texts):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_files.tokenize_documents(none, jobs.tokenizer_path()).count() == 0
    by_word = token_files.tokenize_documents(texts, jobs.tokenizer_path())
    whole = token_files.tokenize_documents(texts, jobs.tokenizer_path(), by_word=False)
    assert sorted(by_word.collect()) == sorted(whole.collect())
