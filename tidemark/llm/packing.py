"""Packing documents into training sequences of fixed length, in order and cut where it hurts least."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.tokens import encoder, read_definition
from tidemark.llm.words import blocks

#: Cost of a cut, in padding tokens: none between documents.
SENTENCE_CUT = 2
INNER_CUT = 12
#: Cuts inside a sentence are tried at every so many tokens.
INNER_STEP = 32
#: Sequences of a power of two from here up to the full length need no padding.
LEAST_BUCKET = 64
#: Tokens planned at once.
HORIZON = 1 << 17
END_OF_DOCUMENT = 0

PIECES = (
    "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, sequence_tokens long"
)


def best_cuts(ends: np.ndarray, sentences: np.ndarray, total: int, length: int) -> list[int]:
    """Positions from 0 to ``total`` that cut a token run into sequences at the least cost.

    The cost of a sequence is its padding plus the penalty of the cut at its
    end.  ``cost[i] = min(cost[j] + length - (at[i] - at[j])) + penalty[i]``
    over the cuts j at most ``length`` tokens back.  As ``cost[j] + at[j]``
    does not depend on i, a monotone queue holds the minimum of that sliding
    range, and every cut enters and leaves it once.
    """
    penalty = np.full(total + 1, -1, dtype=np.int32)
    penalty[:: min(INNER_STEP, length)] = INNER_CUT
    penalty[sentences] = SENTENCE_CUT
    penalty[ends] = 0
    penalty[[0, total]] = 0
    at = np.flatnonzero(penalty >= 0)
    place, fees = at.tolist(), penalty[at].tolist()
    buckets = [b for b in (1 << k for k in range(length.bit_length())) if min(LEAST_BUCKET, length) <= b < length]
    cost, back = [0], [0]
    queue = deque([(0, 0, 0)])  # (cost + place, place, index), costs rising
    for i in range(1, len(place)):
        here, fee = place[i], fees[i]
        while queue[0][1] < here - length:
            queue.popleft()
        least, _, best = queue[0]
        least += length - here
        if not fee:
            for size in buckets:
                j = bisect_left(place, here - size, 0, i)
                if place[j] == here - size and cost[j] < least:
                    least, best = cost[j], j
        cost.append(least + fee)
        back.append(best)
        key = least + fee + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, here, i))
    cuts, i = [total], len(place) - 1
    while i:
        i = back[i]
        cuts.append(place[i])
    return cuts[::-1]


class _Packer:
    """Holds the tokens not yet dealt out and the documents they belong to."""

    def __init__(self, length: int, first_sequence: int):
        self.length, self.sequence = length, first_sequence
        self.ids: list[np.ndarray] = []
        self.held = 0
        self.docs: list[tuple] = []  # (id, where it begins here, below 0 if cut before, its tokens)

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.docs.append((doc_id, self.held, len(ids)))
        self.ids.append(ids)
        self.held += len(ids)

    def pieces(self, ends_sentence: np.ndarray, last: bool) -> list[tuple]:
        """Plan everything held and deal out all sequences but the latest ones, which later documents may fill."""
        if not self.held:
            return []
        ids = np.concatenate(self.ids)
        begins = np.array([b for _, b, _ in self.docs])
        cuts = best_cuts(begins[begins > 0], np.flatnonzero(ends_sentence[ids]) + 1, len(ids), self.length)
        if not last:
            cuts = [c for c in cuts if c <= len(ids) - 4 * self.length] or [0]
        done = cuts[-1]
        points = np.unique(np.concatenate((cuts, begins[(begins > 0) & (begins < done)]))).tolist()
        doc = (np.searchsorted(begins, points, "right") - 1).tolist()
        run = (np.searchsorted(cuts, points, "right") - 1).tolist()
        out = []
        for a, b, d, s in zip(points, points[1:], doc, run):
            doc_id, begin, tokens = self.docs[d]
            crc = zlib.crc32(ids[a:b].tobytes())
            out.append((doc_id, a - begin, b - a, crc, tokens, self.sequence + s, a - cuts[s], cuts[s + 1] - cuts[s]))
        self.sequence += len(cuts) - 1
        self.docs = [(i, b - done, n) for i, b, n in self.docs if b + n > done]
        self.ids, self.held = [ids[done:].copy()], len(ids) - done
        return out


def pack(
    docs: DataFrame, tokenizer_file: str, length: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens; one row per piece of a document.

    A document's tokens are its text's ids and a closing id 0; a NULL or
    empty text is the closing id alone.  Every id lies in exactly one piece
    (``start``, ``length`` in its document), and the pieces of a sequence
    follow each other without a gap from ``offset`` 0.  ``ids_crc32`` is the
    checksum of the piece's ids as little-endian unsigned 32-bit numbers.

    Each input partition is packed by itself in its own order, so no text is
    shuffled and a lost task is simply run again.  A partition's last sequence
    is the only one that later documents cannot fill.  Repeated rows and NULL
    ids are packed like others; an empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(tokenizer_file))
    kind = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(definition.value)
        packer = _Packer(length, TaskContext.get().partitionId() << 32)
        closing = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        id_type = None

        def rows(last: bool) -> Iterator[pa.RecordBatch]:
            if found := packer.pieces(own.ends_sentence, last):
                ids, *rest = zip(*found)
                names = [id_col, *(c.split()[0] for c in PIECES.split(", "))]
                yield pa.RecordBatch.from_arrays([pa.array(ids, id_type), *(pa.array(c, pa.int64()) for c in rest)], names)

        for part in blocks(batches, text_col):
            id_type = part.column(id_col).type
            for doc_id, text in zip(part.column(id_col).to_pylist(), part.column(text_col).to_pylist()):
                packer.add(doc_id, np.frombuffer(own.encode(text or "") + closing, dtype="<u4"))
                if packer.held >= HORIZON:
                    yield from rows(last=False)
        yield from rows(last=True)

    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, {PIECES}")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pieces of every document under ``root`` in sequences of 1024 tokens.

    The tokenizer is ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    return pack(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
