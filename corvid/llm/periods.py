"""Stretches of text that repeat themselves: loops of generated text, tables, menus.

A run is a stretch of words that are the same ``period`` words apart.  It holds
a block of about its period's length whose copy follows one period later.  So at
every scale, a power of two, the text is cut into blocks, and each is compared
with all places of the window behind it at once: the sums of squared differences
are a convolution, computed exactly with a number-theoretic transform.  Where a
sum is zero, the distance is a possible period, and the stretch around it is
extended as far as that period holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corvid.llm.words import WordHasher, pieces

# A prime with roots of unity for every power of two up to 2**23, and a generator.
PRIME, GENERATOR = np.uint64(998244353), 3
CELLS = 1 << 20  # numbers transformed at a time


@cache
def _roots(size: int) -> np.ndarray:
    """Powers of a root of unity of this order."""
    root, out = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME)), np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), int(PRIME))) % PRIME])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the length is a power of two."""
    count, size = rows.shape
    out = rows.reshape(count, size, 1)
    while out.shape[1] > 1:
        half = out.shape[1] // 2
        even, odd = out[:, :half], out[:, half:]
        turned = odd * _roots(size)[::half][:out.shape[2]] % PRIME
        out = np.concatenate([(even + turned) % PRIME, (even + PRIME - turned) % PRIME], axis=2)
    return out.reshape(count, size)


def mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo ``PRIME``, of each block and every place
    of its window where it fits.  Values are below ``PRIME``."""
    length, size = blocks.shape[1], windows.shape[1]
    padded = 1 << (size - 1).bit_length()
    first, second = np.zeros((2, len(blocks), padded), np.uint64)
    first[:, 0], first[:, padded - length + 1:] = blocks[:, 0], blocks[:, :0:-1]
    second[:, :size] = windows
    product = transform(transform(first) * transform(second) % PRIME)
    product = np.roll(product[:, ::-1], 1, axis=1) * np.uint64(pow(padded, -1, int(PRIME))) % PRIME
    squares = np.concatenate([np.zeros((len(windows), 1), np.uint64), np.cumsum(windows * windows % PRIME, axis=1)], axis=1)
    both = squares[:, length:] - squares[:, :-length] + (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (both + np.uint64(2) * (PRIME - product[:, :size - length + 1])) % PRIME


class Extender:
    """How far two places of a sequence agree, for many pairs at once.

    ``names[k][i]`` numbers the ``2**k`` values from ``i`` on: equal numbers, equal
    values.  Steps beyond the last level are repeated, so memory stays in
    proportion to the sequence."""

    def __init__(self, values: np.ndarray, levels: int = 10):
        self.names = [values]
        for k in range(levels):
            last, step = self.names[-1], 1 << k
            if len(last) <= step:
                break
            self.names.append(np.unique(last[:-step] * np.int64(last.max() + 1) + last[step:], return_inverse=True)[1])

    def agree(self, left: np.ndarray, right: np.ndarray, back: bool = False) -> np.ndarray:
        """Number of equal values from ``left`` and ``right`` on, or before them."""
        done = np.zeros(len(left), np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names, step, live = self.names[k], 1 << k, np.arange(len(left))
            while len(live):
                move = -done[live] - step if back else done[live]
                a, b = left[live] + move, right[live] + move
                fits = (a >= 0) & (b < len(names))
                live, a, b = live[fits], a[fits], b[fits]
                live = live[names[a] == names[b]]
                done[live] += step
                if k + 1 < len(self.names):
                    break
        return done


def find_runs(words: np.ndarray, least: int = 24, times: int = 3) -> np.ndarray:
    """All runs as rows ``start, length, period``, by start, then period.

    ``words`` are numbers from 0 on.  A run is at least ``least`` words and ``times``
    periods long, no smaller period fits it, and no word beside it carries it on.
    """
    n, found, extender = len(words), np.zeros((0, 3), np.int64), None
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)  # words until the same word comes again
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    # Every stretch of 2 * length - 1 words holds a whole block: what a run has beyond one period must be that long.
    beyond = min(max(least - period, (times - 1) * period) for period in range(1, least + 1))
    length, low = 1 << ((beyond + 1) // 2).bit_length() - 1, 1
    while times * low <= n and length <= n:
        high = max(low, -(-(4 * length - 1) // (times - 1)))  # from this period on, blocks may be twice as long
        starts = np.arange(0, n - length + 1, length)
        # A block whose words do not all come again in its window has no copy there.
        starts = starts[np.maximum.reduceat(again[:len(starts) * length], starts) < high]
        # Within a run of a short period every distance that fits is a multiple of it: nothing new is there.
        short = found[found[:, 2] <= length]
        reach = np.concatenate([[0], np.maximum.accumulate(short[:, 0] + short[:, 1])])
        starts = starts[reach[np.searchsorted(short[:, 0], starts, side="right")] < starts + length + high]
        window = np.concatenate([words, np.full(high + length, n, np.int64)])
        at, distance = [], []
        rows = max(1, CELLS // (high + length))
        for part in (starts[i:i + rows] for i in range(0, len(starts), rows)):
            blocks = words[part[:, None] + np.arange(length)].astype(np.uint64)
            behind = window[part[:, None] + np.arange(low, high + length - 1)].astype(np.uint64)
            row, place = np.nonzero(mismatches(blocks, behind) == 0)
            at.append(part[row])
            distance.append(place + low)
        at, distance = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (at, distance))
        order = np.lexsort([at, distance])
        at, distance = at[order], distance[order]
        # Blocks in a row with the same distance lie in one stretch.
        fresh = np.concatenate([[True], (np.diff(distance) != 0) | (np.diff(at) != length)])[:len(at)] & (at + distance < n)
        at, distance = at[fresh], distance[fresh]
        if len(at):
            extender = extender or Extender(words)
            before = extender.agree(at, at + distance, back=True)
            size = before + extender.agree(at, at + distance) + distance
            keep = size >= np.maximum(least, times * distance)
            found = np.unique(np.concatenate([found, np.stack([at - before, size, distance], axis=1)[keep]]), axis=0)
            # A stretch that was found with a smaller period has that one.
            found = found[np.concatenate([[True], (np.diff(found[:, :2], axis=0) != 0).any(axis=1)])[:len(found)]]
        length, low = 2 * length, high
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = 24,
                  times: int = 3) -> DataFrame:
    """Per document: ``id, n_words, runs, collapsed_text``.

    ``runs`` are all runs (``start, length, period``, in words from 0 on) of at least
    ``least`` words and ``times`` periods, by start, then period.  ``collapsed_text``
    keeps the first period of each and every word outside runs, joined by single
    blanks.  Words end at blanks and ASCII control space.  Null texts are empty,
    and every row gives one row.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in pieces(batches, "text"):
            split = hasher.split(batch.column("text"))
            names, n = np.unique(split.hashes, return_inverse=True)[1], batch.num_rows
            # A number of its own behind each text keeps runs within texts.
            words = np.insert(names, split.bounds[1:], names.max(initial=-1) + 1 + np.arange(n))
            found = find_runs(words, least, times)
            start, size, period = found.T
            begins = split.bounds[:-1] + np.arange(n)
            text = np.searchsorted(begins, start, side="right") - 1
            change = np.bincount(start + period, minlength=len(words) + 1) - np.bincount(start + size, minlength=len(words) + 1)
            kept = np.cumsum(change) == 0
            short = [b" ".join(compress(t.as_buffer().to_pybytes().split(), kept[a:].tolist() if drop else iter(lambda: True, False)))
                     for t, a, drop in zip(batch.column("text"), begins, np.bincount(text, minlength=n))]
            runs = pa.StructArray.from_arrays([pa.array(start - begins[text]), pa.array(size), pa.array(period)], fields=list(kind.value_type))
            edges = pa.array(np.searchsorted(text, np.arange(n + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(np.diff(split.bounds)), pa.ListArray.from_arrays(
                edges, runs), pa.array(short, pa.binary()).cast(pa.string())], names=["id", "n_words", "runs", "collapsed_text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, "
                                "runs array<struct<start:long,length:long,period:long>>, collapsed_text string")
