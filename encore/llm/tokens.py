"""Fast tokenization of text columns with a word-level cache.

A tokenizer that drops white space and case gives a word the same ids wherever
and however it stands, so each distinct word is tokenized once per worker process
and texts are assembled from the cached ids with array operations.  Tokenizers
that keep white space or case encode whole texts.
"""

from __future__ import annotations

import os
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from encore.llm.words import hash_spans, text_bytes, word_bounds

CACHED_WORDS = 1_000_000
_SAMPLE = ("One two, three.", "four")


class WordCachedTokenizer:
    """Token ids of text columns under one tokenizer definition."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        self.id_type = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        first, second, both = self._encode([*_SAMPLE, "\n ".join(_SAMPLE)])
        cases = self._encode([case(text) for text in _SAMPLE for case in (str.lower, str.upper)])
        self.by_word = (both == first + second and self._ends_word[both].any()
                        and cases == [first, first, second, second])
        self._forget()

    def _forget(self) -> None:
        self._words = np.zeros(0, dtype=np.uint64)
        self._first = np.zeros(0, dtype=np.int32)
        self._count = np.zeros(0, dtype=np.int32)
        self._ids = np.zeros(0, dtype=self.id_type)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids per word.  Words of plain letters are one run each, so many
        are encoded at once and cut where a token ends a word."""
        plain = [i for i, w in enumerate(words) if w.isascii() and w.isalpha()
                 or w.lower().isalpha() and w.isprintable() and len(w.encode()) < 200
                 and _is_composed(w)]
        out: list = [None] * len(words)
        lots = [plain[i:i + 100] for i in range(0, len(plain), 100)]
        for lot, ids in zip(lots, self._encode([" ".join(words[i] for i in lot) for lot in lots])):
            ids = np.array(ids, dtype=self.id_type)
            parts = np.split(ids, np.flatnonzero(self._ends_word[ids])[:-1] + 1)
            if len(parts) == len(lot):
                for i, part in zip(lot, parts):
                    out[i] = part
        rest = [i for i, ids in enumerate(out) if ids is None]
        for i, ids in zip(rest, self._encode([words[i] for i in rest])):
            out[i] = np.array(ids, dtype=self.id_type)
        return out

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        encoded = self._encode_words(words)
        count = np.array([len(x) for x in encoded], dtype=np.int64)
        first = len(self._ids) + np.cumsum(count) - count
        at = np.searchsorted(self._words, hashes)
        self._words = np.insert(self._words, at, hashes)
        self._first = np.insert(self._first, at, first)
        self._count = np.insert(self._count, at, count)
        self._ids = np.concatenate([self._ids, *encoded])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a column and the number of ids per row; NULL is empty."""
        if not self.by_word:
            encoded = self._encode([t or "" for t in texts.to_pylist()])
            return (np.array([i for ids in encoded for i in ids], dtype=self.id_type),
                    np.array([len(ids) for ids in encoded], dtype=np.int64))
        data, offsets = text_bytes(texts)
        starts, ends = _units(data, *word_bounds(data, offsets))
        hashes = hash_spans(data, starts, ends)
        _keep_case_of_marks(data, starts, ends, hashes)
        distinct, example, unit = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self._words) + len(distinct) > CACHED_WORDS:
            self._forget()
        at = np.searchsorted(self._words, distinct)
        known = np.zeros(len(distinct), dtype=bool)
        inside = at < len(self._words)
        known[inside] = self._words[at[inside]] == distinct[inside]
        if not known.all():
            new = example[~known]
            raw = data.tobytes()
            self._learn(distinct[~known],
                        [raw[s:e].decode("utf-8", "replace") for s, e in zip(starts[new], ends[new])])
            at = np.searchsorted(self._words, distinct)
        count = self._count[at][unit]
        total = np.concatenate([[0], np.cumsum(count)])
        source = np.repeat((self._first[at][unit] - total[:-1]).astype(np.int32), count)
        source += np.arange(total[-1], dtype=np.int32)
        return self._ids[source], np.diff(total[np.searchsorted(starts, offsets)])


def _is_composed(word: str) -> bool:
    import unicodedata

    return unicodedata.is_normalized("NFC", word)


def _units(data: np.ndarray, starts: np.ndarray, ends: np.ndarray):
    """Words, with one closing mark after an ASCII letter as a unit of its own,
    so that "word" and "word," share a cache entry."""
    letter, closing = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
    letter[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
    closing[[ord(c) for c in ".,;:!?"]] = True
    if not len(starts):
        return starts, ends
    cut = (ends - starts > 1) & closing[data[ends - 1]] & letter[data[np.maximum(ends - 2, 0)]]
    marks = ends[cut] - 1
    starts = np.sort(np.concatenate([starts, marks]))
    return starts, np.sort(np.concatenate([ends, marks]))


def _keep_case_of_marks(data, starts, ends, hashes) -> None:
    """Special tokens such as ``<|x|>`` are told apart by case, other words are
    not: words that hold such a mark are hashed again with their case."""
    opening = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
    for i in np.unique(np.searchsorted(starts, opening, side="right") - 1):
        digest = blake2b(data[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = np.frombuffer(digest, dtype=np.uint64)[0]


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> WordCachedTokenizer:
    """One tokenizer and cache per worker process and definition."""
    return WordCachedTokenizer(definition)
