"""Fast encoding of many texts with a tokenizer that works word by word."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are encoded in groups of about this many bytes; longer texts go alone.
GROUP_BYTES = 4 << 20
# Memory that remembered words may take in a Python worker.
CACHE_BYTES = 192 << 20
# What a remembered word takes besides its own bytes, about.
_ENTRY_BYTES = 180
_WORDS_AT_ONCE = 20_000
# Between a letter and punctuation the tokenizer always cuts, so such words can share what is known of the letters.
_CLOSED_WORD = r"([a-zÀ-ÖØ-öø-ÿ])([!-&(-/:-@\[-`{-~]+)([ \t\r\n]|$)"


def text_groups(texts: pa.Array, limit: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """Slices of ``texts`` that hold about ``limit`` bytes each.

    What Arrow needed for one slice is given back before the next, or a Python
    worker would keep it beside what the next one takes.
    """
    sizes = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(sizes, before + limit, "right")))
        yield texts[at:end]
        pa.default_memory_pool().release_unused()
        at = end


def close_texts(ids: np.ndarray, sizes: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and sizes of encoded texts with ``end_id`` behind each text."""
    return np.insert(ids, np.cumsum(sizes), end_id), sizes + 1


class WordEncoder:
    """Encodes texts with a tokenizer that ignores A-Z case and drops white space.

    A text's ids are then those of its words in a row, so each different word
    of a group of texts is encoded once, and often comes from memory.  Texts
    that may name special tokens go whole, as do all if ``by_word`` is false.
    """

    def __init__(self, path: str, by_word: bool = True):
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        # Lower-case ASCII words are in their normal form already.
        self._normal, self._unchanged = self._tokenizer.normalizer, normalizers.Sequence([])
        self._by_word = by_word
        self._known: dict[str, bytes] = {}
        self._bytes = 0
        # Words of letters alone end in their last id, if the tokenizer marks the ends of words.
        mark = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), dtype=bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if mark and token.endswith(mark)]] = True

    def _encode(self, texts: list[str], plain: bool = False) -> list[np.ndarray]:
        if plain:
            self._tokenizer.normalizer = self._unchanged
        try:
            encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        finally:
            if plain:
                self._tokenizer.normalizer = self._normal
        return [np.array(e.ids, dtype="<u4") for e in encoded]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a group of texts (UTF-8 bytes, not null) in a row, and each text's number of ids."""
        texts = texts.cast(pa.string())
        whole = pc.match_substring(texts, "<|") if self._by_word else pa.array(np.ones(len(texts), dtype=bool))
        ids, sizes = self._from_words(pc.if_else(whole, "", texts))
        ends, parts, at = np.cumsum(sizes), [], 0
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)).tolist():
            own = self._encode([texts[k].as_py()])[0]
            parts += [ids[at : ends[k]], own]
            sizes[k], at = len(own), ends[k]
        return np.concatenate([*parts, ids[at:]]), sizes

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), _CLOSED_WORD, r"\1 \2\3")
        words = pc.ascii_split_whitespace(spaced)
        bounds = words.offsets.to_numpy() - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = coded.indices.to_numpy()
        sizes = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids)) // 4
        starts = np.cumsum(sizes, dtype=np.int32) - sizes
        taken = sizes[which]
        ends = np.concatenate([np.zeros(1, np.int32), np.cumsum(taken, dtype=np.int32)])
        # Each id of the result lies as far behind the start of its word's ids as it does behind the word's place.
        places = np.repeat(starts[which] - ends[:-1], taken)
        places += np.arange(len(places), dtype=np.int32)
        return np.frombuffer(b"".join(ids), dtype="<u4")[places], np.diff(ends[bounds]).astype(np.int64)

    def _ids(self, words: list[str]) -> list[bytes]:
        """The ids of different words, from memory where they are known."""
        known = self._known
        ids = list(map(known.get, words))
        new = [w for w, found in zip(words, ids) if found is None]
        if not new:
            return ids
        if self._bytes > CACHE_BYTES:
            known.clear()
            self._bytes, new = 0, words
        for plain in (True, False):
            letters = [w for w in new if w.isalpha() and w.isascii() == plain]
            for at in range(0, len(letters), _WORDS_AT_ONCE):
                some = letters[at : at + _WORDS_AT_ONCE]
                joined = self._encode([" ".join(some)], plain)[0]
                cuts = np.flatnonzero(self._ends_word[joined]) * 4 + 4
                if len(cuts) == len(some):
                    data, cuts = joined.tobytes(), cuts.tolist()
                    known.update(zip(some, [data[a:b] for a, b in zip([0, *cuts], cuts)]))
        alone = [w for w in new if w not in known]
        known.update((w, found.tobytes()) for w, found in zip(alone, self._encode(alone)))
        self._bytes += _ENTRY_BYTES * len(new) + sum(map(len, new))
        return list(map(known.get, words))


_encoders: dict[tuple[str, bool], WordEncoder] = {}


def shared_encoder(path: str, by_word: bool = True) -> WordEncoder:
    """One encoder for each Python worker, kept over its tasks until one runs that does not encode."""
    if (path, by_word) not in _encoders:
        _encoders[path, by_word] = WordEncoder(path, by_word)
    return _encoders[path, by_word]


def release_encoders() -> None:
    """Give back the memory of this Python worker's encoders, for the tasks of other work."""
    if _encoders:
        _encoders.clear()
        pa.default_memory_pool().release_unused()
