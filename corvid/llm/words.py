"""Words of many texts at once, as NumPy arrays.

An Arrow string column is one buffer of bytes.  Words are found and hashed on
that buffer as a whole, so a batch costs a few array passes instead of a Python
step per word.  Hashes are 64-bit, equal on every machine, and stand for the
word (or run of words) wherever only equality matters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes that end a word: blank and the control characters tab to carriage return.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
# Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BYTE_STEP, _WORD_STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finishing steps of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Powers:
    """Powers of an odd number modulo 2**64 and their inverses, grown on demand.

    With ``s`` the running sum of ``x[i] * step**i``, the value
    ``(s[b] - s[a]) / step**a`` depends only on ``x[a:b]``, wherever it stands.
    """

    def __init__(self, step: int):
        self.step, self.inverse = step, pow(step, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def ranges(self, x: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        if len(self.up) <= len(x):
            n = len(x) + len(x) // 4 + 1
            for name, base in (("up", self.step), ("down", self.inverse)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.cumprod(steps, dtype=np.uint64))
        sums = np.zeros(len(x) + 1, np.uint64)
        np.cumsum(x * self.up[:len(x)], out=sums[1:])
        return (sums[last] - sums[first]) * self.down[first]


@dataclass
class WordBatch:
    """``starts``/``ends``: byte range of each word in ``data``, the bytes of all
    texts.  Text ``d`` has the bytes ``offsets[d]`` to ``offsets[d + 1]`` and the
    words ``bounds[d]`` to ``bounds[d + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray

    @property
    def texts(self) -> np.ndarray:
        """Number of the text each word stands in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of UTF-8 bytes, and the offsets of each in it."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw if raw is not None else b"", np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class WordHasher:
    """Splits and hashes texts; make one per task, it keeps its tables."""

    def __init__(self, separators: bytes = BLANKS, fold_case: bool = False):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_WORD_STEP))
        if fold_case:
            codes[65:91] = codes[97:123]
        self.codes = codes
        self.inside = np.ones(256, bool)
        self.inside[list(separators)] = False
        self.bytes, self.words = Powers(_BYTE_STEP), Powers(_WORD_STEP)

    def split(self, texts: pa.Array) -> WordBatch:
        """Words of a string array; null texts have none."""
        data, offsets = text_bytes(texts)
        inside = self.inside[data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        heads = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[heads] = inside[heads]
        tails = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        last[tails] = inside[tails]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        hashes = mix(self.bytes.ranges(self.codes[data], starts, ends))
        return WordBatch(data, offsets, starts, ends, np.searchsorted(starts, offsets), hashes)

    def runs(self, batch: WordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        n = len(batch.hashes)
        ends = np.repeat(batch.bounds[1:], np.diff(batch.bounds))
        first = np.flatnonzero(np.arange(n) + size <= ends)
        return first, mix(self.words.ranges(batch.hashes, first, first + size))


def pieces(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, one row at
    least: bounds the working memory however many rows a batch brings."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)
