"""Benchmark passages inside documents, found by shared character q-grams and verified by edit distance."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import blocks

Q = 8
#: Edits allowed in a passage, as a share of its characters.
EDIT_SHARE = 0.08
#: Items are cut into passages of this many characters up to twice as many; shorter items stay whole.
PASSAGE_CHARS = 100
#: Items with fewer characters also occur in clean text and are left out.
LEAST_CHARS = 40
#: Characters of benchmark items searched for in one pass over the documents.
PASS_CHARS = 2_000_000
FILTER_BITS = 22
#: No character has this number.
NOTHING = 0xFFFFFFFF


def _folded_signs() -> np.ndarray:
    """Lower case for every character of the basic plane whose lower case is one character; white space is a space."""
    fold = np.arange(0x10000, dtype=np.uint32)
    for i in range(0x10000):
        lower = chr(i).lower()
        fold[i] = 32 if lower.isspace() else ord(lower) if len(lower) == 1 else i
    return fold


_FOLD = _folded_signs()


def folded(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by a zero, and where each begins (one entry more than texts)."""
    codes = np.frombuffer("".join(f"{t}\0" for t in texts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    basic = codes < 0x10000
    codes = np.where(basic, _FOLD[np.where(basic, codes, 0)], codes)
    return codes, np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram at each position."""
    n = max(0, len(codes) - Q + 1)
    out = np.zeros(n, dtype=np.uint64)
    for i in range(Q):
        out *= np.uint64(0x9E3779B97F4A7C15)
        out += codes[i : i + n]
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out


class Passage(NamedTuple):
    item: int
    codes: np.ndarray
    edits: int

    @property
    def shared(self) -> int:
        """Q-grams that a copy within the edit budget keeps at least: every edit destroys Q of them at most."""
        return max(1, len(self.codes) - Q + 1 - Q * self.edits)


def passages_of(items: list[str]) -> list[Passage]:
    out = []
    for i, text in enumerate(items):
        codes = folded([text])[0][:-1]
        parts = max(1, len(codes) // PASSAGE_CHARS)
        out += [Passage(i, part, int(EDIT_SHARE * len(part))) for part in np.array_split(codes, parts)]
    return out


def banded_distance(passage: np.ndarray, text: np.ndarray, band: int) -> tuple[int, int]:
    """Least edits that turn the passage into a part of ``text``, and where that part ends.

    Only alignments whose text position runs 0 to ``band`` characters ahead of
    the passage position are tried.  ``text`` has len(passage) + band characters.
    """
    ahead = np.arange(band + 1)
    row = np.zeros(band + 1, dtype=np.int64)
    for i, sign in enumerate(passage):
        step = row + (text[i : i + band + 1] != sign) if i + band < len(text) else row + np.append(text[i:] != sign, True)
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        row = np.minimum.accumulate(step - ahead) + ahead
    best = int(row.argmin())
    return int(row[best]), len(passage) + best


class Index:
    """Q-grams of the passages, for lookups of whole blocks of text."""

    def __init__(self, items: list[str]):
        self.passages = passages_of(items)
        grams = [_grams(p.codes) for p in self.passages]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        self.filter = np.zeros(1 << FILTER_BITS, dtype=bool)
        self.filter[grams >> np.uint64(64 - FILTER_BITS)] = True
        self.shared = np.array([p.shared for p in self.passages])
        self.step = max(1, *(p.edits for p in self.passages))
        self.span = max(len(p.codes) + p.edits for p in self.passages)

    def dense(self, codes: np.ndarray) -> np.ndarray:
        """Positions of benchmark q-grams that lie as close together as in the least demanding passage."""
        hits = np.flatnonzero(self.filter[_grams(codes) >> np.uint64(64 - FILTER_BITS)])
        need = int(self.shared.min())
        if len(hits) < need:
            return hits[:0]
        first = np.flatnonzero(hits[need - 1 :] - hits[: len(hits) - need + 1] <= self.span)
        cover = np.zeros(len(hits) + 1, dtype=np.int64)
        np.add.at(cover, first, 1)
        np.add.at(cover, first + need, -1)
        return hits[np.cumsum(cover[:-1]) > 0]

    def bands(self, codes: np.ndarray) -> Iterator[tuple[Passage, int]]:
        """(passage, first diagonal) of the bands with enough shared q-grams.

        A q-gram at text position p and passage position o lies on diagonal
        p - o.  An alignment with k edits stays within k + 1 diagonals, so one
        of the bands, each overlapping half of the next, holds all of it.
        """
        at = self.dense(codes)
        if not len(at):
            return
        grams = _grams(codes)[at]
        low, high = np.searchsorted(self.grams, grams, "left"), np.searchsorted(self.grams, grams, "right")
        many = high - low
        entry = np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
        band = (np.repeat(at, many) - self.place[entry]) // (self.step + 1) + 1
        owner = self.owner[entry].astype(np.int64) << 40
        keys, counts = np.unique(np.concatenate((owner | band, owner | (band + 1))) , return_counts=True)
        enough = counts >= self.shared[keys >> 40]
        for key in keys[enough].tolist():
            yield self.passages[key >> 40], ((key & ((1 << 40) - 1)) - 2) * (self.step + 1)

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, end position, edits) of every verified passage."""
        codes, begins = folded(texts)
        for passage, diagonal in self.bands(codes):
            start = max(0, diagonal - passage.edits)
            width = 2 * (self.step + 1) + 2 * passage.edits
            window = codes[start : start + len(passage.codes) + width]
            window = np.pad(window, (0, len(passage.codes) + width - len(window)))
            first, last = np.searchsorted(begins, (start, min(start + len(window), begins[-1]) - 1), "right") - 1
            for text in range(int(first), int(last) + 1):
                # A match lies in one text: the characters of its neighbours match nothing.
                begin, stop = max(0, int(begins[text]) - start), min(len(window), int(begins[text + 1]) - 1 - start)
                if stop - begin < len(passage.codes) - passage.edits:
                    continue
                own = np.full(len(window), NOTHING, dtype=np.uint32)
                own[begin:stop] = window[begin:stop]
                edits, end = banded_distance(passage.codes, own, width)
                if edits <= passage.edits:
                    yield text, passage.item, int(min(end, stop) + start - begins[text]), edits


def _passes(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[tuple[list, list[str]]]:
    """The items in blocks of bounded size; the driver holds one block at a time."""
    usable = benchmark.where(F.char_length(text_col) >= LEAST_CHARS).select(item_col, text_col).distinct()
    ids, texts, held = [], [], 0
    for item, text in usable.toLocalIterator():
        ids.append(item)
        texts.append(text)
        held += len(text)
        if held >= PASS_CHARS:
            yield ids, texts
            ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage: (id_col, item_col, end, edits).

    Long items are cut into passages of 100 to 199 characters, and one passage
    is enough.  A document holds a passage if a part of its text is at most
    8 % of the passage's length in edits away, ignoring case and the kind of
    white space.  ``end`` is the character position after the closest match,
    ``edits`` its distance.  Clean documents are not in the result.

    The items are a query set: they are sent to the tasks in blocks of bounded
    size, one pass over the documents each, and nothing is shuffled but the
    matches.  NULL texts match nothing; items under 40 characters are left out.
    """
    kinds = [docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType.simpleString()]
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, end long, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _passes(benchmark, item_col, item_text_col):
        sent = docs.sparkSession.sparkContext.broadcast((ids, texts))

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            ids, texts = sent.value
            index = Index(texts)
            for part in blocks(batches, text_col):
                own = part.column(id_col)
                hits = list(index.matches([t or "" for t in part.column(text_col).to_pylist()]))
                if hits:
                    text, item, end, edits = zip(*hits)
                    columns = [own.take(pa.array(text)), pa.array([ids[i] for i in item]), pa.array(end), pa.array(edits, pa.int32())]
                    yield pa.RecordBatch.from_arrays(columns, [id_col, item_col, "end", "edits"])

        found = found.unionByName(docs.select(id_col, text_col).mapInArrow(run, schema))
    closest = F.min(F.struct("edits", "end"))
    return found.groupBy(id_col, item_col).agg(closest.alias("m")).select(id_col, item_col, "m.end", "m.edits")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark passage."""
    leaks = find_leaks(docs, benchmark, id_col).select(id_col).distinct()
    return docs.join(leaks, id_col, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents under ``root`` that hold a passage of its benchmark items."""
    return find_leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
