"""Token ids of whole texts from a vocabulary file whose tokens never span white space."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
#: Bytes of remembered words and their ids per Python worker: some 500,000 words.
REMEMBERED_BYTES = 16 << 20
#: New words encoded in one call: the tokenizer takes some hundred bytes for every letter meanwhile.
WORDS_AT_ONCE = 2000
SEPARATOR = "0"


def vocabulary_path(path: str | None = None) -> str:
    """The given file, or the word vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


class WordEncoder:
    """Encodes texts word by word, remembering words: most of a text is made of few words.

    The vocabulary ignores case and never joins a letter and a punctuation mark in
    one token, so a word with a full stop or comma is the word and the mark.  New
    words are encoded together, with the digit 0 between them as a separator; words
    that hold a 0 themselves are encoded alone.

    Remembered words lie in one Arrow array and their ids in another, end to end.
    Beyond ``most_bytes`` the half of the words that the fewest calls had is forgotten.
    """

    def __init__(self, path: str, most_bytes: int = REMEMBERED_BYTES):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._separator = self._encode([SEPARATOR])[0][0]
        self._most_bytes = most_bytes
        self._words = pa.array([], pa.binary())
        self._ids = np.empty(0, np.uint32)
        self._lengths = np.empty(0, np.int32)
        self._calls = np.empty(0, np.int32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, as the bytes of unsigned 32-bit numbers."""
        marked = {w for w in words if w[-1:] in (b".", b",") and w[-2:-1].isalpha()}
        parts = set(words).difference(marked).union(w[:-1] for w in marked).union(w[-1:] for w in marked)
        alone, plain = [w for w in parts if b"0" in w], [w for w in parts if b"0" not in w]
        known = {word: np.array(ids, np.uint32).tobytes()
                 for word, ids in zip(alone, self._encode([w.decode("utf-8", "replace") for w in alone]))}
        for first in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[first:first + WORDS_AT_ONCE]
            ids = np.array(self._encode([f" {SEPARATOR} ".join(w.decode("utf-8", "replace") for w in some)])[0], np.uint32)
            ends = [*np.flatnonzero(ids == self._separator).tolist(), len(ids)]
            packed, start = ids.tobytes(), 0
            for word, end in zip(some, ends, strict=True):
                known[word] = packed[4 * start:4 * end]
                start = end + 1
        return [known[w[:-1]] + known[w[-1:]] if w in marked else known[w] for w in words]

    def _forget_rare(self) -> None:
        keep = self._calls > np.median(self._calls)
        self._words = self._words.filter(pa.array(keep))
        self._ids = self._ids[np.repeat(keep, self._lengths)]
        self._lengths, self._calls = self._lengths[keep], self._calls[keep] // 2

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where distinct words lie among the remembered ones, new words learnt first."""
        if self._words.nbytes + self._ids.nbytes + 8 * len(self._words) > self._most_bytes:
            self._forget_rare()
        places = pc.fill_null(pc.index_in(words, self._words), -1).to_numpy().copy()
        new = np.flatnonzero(places < 0)
        if len(new):
            added = words.take(pa.array(new))
            ids = self._ids_of(added.to_pylist())
            places[new] = len(self._words) + np.arange(len(new))
            self._words = pa.concat_arrays([self._words, added])
            self._ids = np.concatenate([self._ids, np.frombuffer(b"".join(ids), np.uint32)])
            self._lengths = np.concatenate([self._lengths, np.array([len(i) // 4 for i in ids], np.int32)])
            self._calls = np.concatenate([self._calls, np.zeros(len(new), np.int32)])
        self._calls[places] += 1
        return places

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of whole texts, without special tokens added; a null text has none."""
        texts = pc.fill_null(texts, "")
        # the special tokens' own strings are told apart by case
        split = pc.ascii_split_whitespace(pc.if_else(pc.match_substring(texts, "<|"), texts, pc.ascii_lower(texts)))
        words = split.flatten().dictionary_encode()
        at = self._places(words.dictionary.cast(pa.binary()))[words.indices.to_numpy()]
        lengths = self._lengths[at]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        starts = np.cumsum(self._lengths, dtype=np.int64) - self._lengths
        ids = self._ids[np.repeat(starts[at] - ends[:-1], lengths) + np.arange(ends[-1])]
        bounds = ends[np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])]
        return [ids[start:end] for start, end in zip(bounds[:-1], bounds[1:])]
