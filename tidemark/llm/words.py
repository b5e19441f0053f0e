"""Words of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of bytes other than space and the control characters 9 to 13.
All separators are ASCII, so cutting bytes never splits a character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def blocks(batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``size`` bytes of text, one row at least.

    Work arrays are several times as large as the text, so this bounds a
    task's memory by ``size`` and the longest text, not by the batch.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' bytes end to end, and where each text begins (one entry more than texts); NULL is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, starts, data = column.buffers()
    starts = np.frombuffer(starts, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, dtype=np.uint8), starts - starts[0]
    return np.frombuffer(data, dtype=np.uint8)[starts[0] : starts[-1]], starts - starts[0]


def word_spans(data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Begin and end of every word, and each text's first word (one entry more than texts)."""
    word = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[texts] = True
    before = np.concatenate(([False], word))[:-1]
    after = np.concatenate((word, [False]))[1:]
    begin = np.flatnonzero(word & (~before | edge[:-1]))
    end = np.flatnonzero(word & (~after | edge[1:])) + 1
    return begin, end, np.searchsorted(begin, texts)


def single_spaced(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with one space after each word and no other separators, and the words' new spans."""
    keep = ~SPACE[data]
    keep[end[end < len(data)]] = True
    place = np.cumsum(keep)
    out = data[keep]
    out[SPACE[out]] = 32
    return out, place[begin] - 1, place[end - 1]


_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, never zero, the same in every text and task."""
    terms = (data.astype(np.uint64) + np.uint64(1)) * _powers(_FACTOR, len(data))
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(terms, dtype=np.uint64)))
    out = (sums[end] - sums[begin]) * _powers(_INVERSE, len(data) + 1)[begin]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(29)
    return np.maximum(out, np.uint64(1))


class Tally:
    """Counts of 64-bit keys, merged only once many have come together, so that adding stays cheap."""

    def __init__(self, merge_at: int = 1_000_000):
        self.merge_at, self.held = merge_at, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.held += len(self.parts[-1][0])
        if self.held > self.merge_at:
            self.merge_at = max(self.merge_at, 2 * len(self.merged()[0]))

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Distinct keys and their counts so far."""
        if len(self.parts) != 1:
            keys = np.concatenate([np.zeros(0, dtype=np.int64), *(k for k, _ in self.parts)])
            counts = np.concatenate([np.zeros(0, dtype=np.int64), *(n for _, n in self.parts)])
            order = np.argsort(keys)
            keys, counts = keys[order], counts[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
            self.parts = [(keys[first], np.add.reduceat(counts, first) if len(first) else counts)]
            self.held = len(first)
        return self.parts[0]
