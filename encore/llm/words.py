"""Vectorised hashing of the words of Arrow text columns.

Words are maximal runs of anything but ASCII white space.  Every word gets a
64-bit hash of its bytes with A-Z lower-cased, computed for a whole column at
once from running sums of a polynomial, without a Python object per word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def constants(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit numbers that differ per seed."""
    start = np.uint64(seed) * np.uint64(1_000_003)
    return mix((np.arange(1, n + 1, dtype=np.uint64) + start) * _BASE) | np.uint64(1)


@lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    values = constants(256, 1)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(_BLOCK, _BASE), np.full(_BLOCK, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; NULL is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_bounds(data: np.ndarray, offsets: np.ndarray,
                separators: tuple = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word; words never cross a row."""
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    inside = np.concatenate([inside[data], [False]])
    row_start = np.zeros(len(data) + 1, dtype=bool)
    row_start[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | row_start[1:]
    ends = inside[:-1] & (~inside[1:] | row_start[1:])
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def _long_word(data: np.ndarray) -> np.uint64:
    """Hash of a word longer than a block, by the same polynomial."""
    up, _ = _powers()
    total, scale = np.uint64(0), np.uint64(1)
    step = up[-1] * _BASE
    for at in range(0, len(data), _BLOCK):
        part = _byte_values()[data[at:at + _BLOCK]] * up[:len(data[at:at + _BLOCK])]
        total += part.sum(dtype=np.uint64) * scale
        scale *= step
    return total


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span; spans are ascending and do not overlap."""
    values, (up, down) = _byte_values(), _powers()
    out = np.zeros(len(starts), dtype=np.uint64)
    at = 0
    with np.errstate(over="ignore"):
        while at < len(starts):
            first = starts[at]
            to = int(np.searchsorted(ends, first + _BLOCK - 1, side="right"))
            if to <= at:
                out[at] = _long_word(data[first:ends[at]])
                at += 1
                continue
            block = values[data[first:ends[to - 1]]]
            block *= up[:len(block)]
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(block, dtype=np.uint64)])
            s, e = starts[at:to] - first, ends[at:to] - first
            out[at:to] = (sums[e] - sums[s]) * down[s]
            at = to
        return mix(out + (ends - starts).astype(np.uint64) * _BASE)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column and, per row, where its words begin
    (one entry more than rows)."""
    data, offsets = text_bytes(texts)
    starts, ends = word_bounds(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of runs of ``size`` words; a shorter text is one run."""
    if len(words) == 0:
        return words
    width = min(size, len(words))
    factors = constants(size, 2 + width)
    n = len(words) - width + 1
    with np.errstate(over="ignore"):
        total = words[:n] * factors[0]
        for k in range(1, width):
            total = total + mix(words[k:k + n]) * factors[k]
        return np.unique(mix(total))


def text_slices(batch: pa.RecordBatch, text_col: str, max_bytes: int = 8 << 20):
    """Cut a record batch into runs of rows with at most ``max_bytes`` of text
    each; a longer row comes alone."""
    column = batch.column(batch.schema.get_field_index(text_col))
    _, offsets = text_bytes(column)
    at = 0
    while at < batch.num_rows:
        to = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        to = max(to, at + 1)
        yield batch.slice(at, to - at)
        at = to
