import random

import pyarrow as pa
from tokenizers import Tokenizer

from quire.llm import jobs, word_encoder

# Made-up characters and parts of words at which a tokenizer may cut or not.
PARTS = [*"abcdeABZ'  \n\t.,!?-0123456789\0\x0b\x85 éÉİΣσς́ß中の\U0001f600 <|>_/\\\"()", "'s", "'ll", " <|endoftext|> ", "n't"]


def test_words_give_the_ids_of_whole_texts(monkeypatch):
    pick = random.Random(5)
    texts = ["".join(pick.choice(PARTS) for _ in range(pick.randrange(40))) for _ in range(5_000)]
    expected = [e.ids for e in Tokenizer.from_file(jobs.tokenizer_path()).encode_batch(texts, add_special_tokens=False)]
    monkeypatch.setattr(word_encoder, "CACHE_BYTES", 100_000)  # so that it forgets words on the way
    encode = word_encoder.WordEncoder(jobs.tokenizer_path())
    found = []
    for group in word_encoder.text_groups(pa.array([t.encode() for t in texts]), limit=2_000):
        ids, sizes = encode(group)
        ends = sizes.cumsum()
        found += [ids[end - size : end].tolist() for end, size in zip(ends, sizes)]
    assert found == expected


def test_groups_hold_every_text_once():
    texts = pa.array([b"a" * n for n in (0, 5, 100, 0, 1, 1, 0)])
    assert [len(g) for g in word_encoder.text_groups(texts, limit=6)] == [2, 1, 4]
    assert list(word_encoder.text_groups(texts[:0])) == []


def test_released_encoders_are_made_anew(monkeypatch):
    monkeypatch.setattr(word_encoder, "_encoders", {("path", True): "encoder"})
    assert word_encoder.shared_encoder("path") == "encoder"
    word_encoder.release_encoders()
    assert not word_encoder._encoders


def test_memory_is_given_back_after_each_group(monkeypatch):
    released = []

    class Pool:
        def release_unused(self):
            released.append(True)

    texts = pa.array([b"abcd"] * 5)
    monkeypatch.setattr(word_encoder.pa, "default_memory_pool", Pool)
    done = [(len(group), len(released)) for group in word_encoder.text_groups(texts, 8)]
    assert done == [(2, 0), (2, 1), (1, 2)] and len(released) == 3
