"""Hard negatives of embedding anchors: rows of another label that score nearly as high as a positive.

Scores reach an anchor through one secondary sort: pairs are dealt by anchor
and sorted by descending score, and an iterator reads them once, opening a
window at each positive and filling it with the negatives that follow.  Only
pairs that can still be part of the result are dealt: of each block of rows
the best few positives, and the first few negatives under each of the
anchor's positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import write_shared

ROWS_PER_BLOCK = 10_000
ANCHORS_PER_BLOCK = 512
BLOCK = "ids binary, labels binary, vectors binary, width int, floors binary"
PAIRS = "anchor_id long, other_id long, score long, is_negative boolean"
NO_POSITIVE = -1


def _whole_numbers(vectors: pa.Array, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component, one row a vector; shorter vectors end in zeros."""
    length = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    out = np.zeros((len(vectors), max(1, length.max(initial=0))), dtype=np.int32)
    limit = np.iinfo(np.int32)
    out[np.arange(out.shape[1]) < length[:, None]] = np.clip(values, limit.min, limit.max)
    return out


def _blocks(rows: DataFrame, scale: int, size: int, positives: int) -> DataFrame:
    """Rows packed into blocks of ``size`` at most, as arrays ordered by id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                part = part.take(pa.array(np.argsort(part.column("id").to_numpy(), kind="stable")))
                vectors = _whole_numbers(part.column("vector"), scale)
                floors = np.full((part.num_rows, positives), NO_POSITIVE, dtype=np.int64)
                for i, scores in enumerate(part.column("floors").to_pylist()):
                    floors[i, : len(scores)] = scores
                columns = [part.column("id").to_numpy(), part.column("label").to_numpy(), vectors]
                packed = [pa.array([c.tobytes()], pa.binary()) for c in columns]
                packed += [pa.array([vectors.shape[1]], pa.int32()), pa.array([floors.tobytes()], pa.binary())]
                yield pa.RecordBatch.from_arrays(packed, ["ids", "labels", "vectors", "width", "floors"])

    return rows.select("id", "label", "vector", "floors").mapInArrow(run, BLOCK)


def _unpacked(batch: pa.RecordBatch, row: int, prefix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, labels, vectors = (
        np.frombuffer(batch.column(prefix + name)[row].as_buffer(), dtype=kind)
        for name, kind in (("ids", np.int64), ("labels", np.int64), ("vectors", np.int32))
    )
    return ids, labels, vectors.reshape(-1, batch.column(prefix + "width")[row].as_py())


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows, as longs; those beyond 2**56 are cut to it."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    most = float(np.abs(a.astype(np.int64)).max(initial=0)) * float(np.abs(b.astype(np.int64)).max(initial=0)) * width
    if most < 1 << 53:
        kind = np.float32 if most < 1 << 24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -(1 << 56), 1 << 56).astype(np.int64)


def _pairs(anchors: np.ndarray, others: np.ndarray, scores: np.ndarray, negative: bool) -> pa.RecordBatch:
    flags = np.full(len(anchors), negative)
    return pa.RecordBatch.from_arrays(
        [pa.array(anchors), pa.array(others), pa.array(scores), pa.array(flags)],
        ["anchor_id", "other_id", "score", "is_negative"],
    )


def _block_positives(batch: pa.RecordBatch, row: int, count: int) -> Iterator[pa.RecordBatch]:
    """The best ``count`` rows of the anchor's own label in one block, for every anchor of another."""
    ids, labels, vectors = _unpacked(batch, row, "")
    anchor_ids, anchor_labels, anchor_vectors = _unpacked(batch, row, "anchor_")
    for label in np.intersect1d(labels, anchor_labels):
        some, ours = np.flatnonzero(labels == label), np.flatnonzero(anchor_labels == label)
        scores = inner_products(anchor_vectors[ours], vectors[some])
        # Rows are in id order, which settles ties.  An id may repeat, and one place may be the anchor itself.
        most = (count + 1) * np.unique(ids[some], return_counts=True)[1].max()
        other = np.argsort(-scores, axis=1, kind="stable")[:, :most]
        at = np.repeat(np.arange(len(ours)), other.shape[1])
        other = other.ravel()
        differs = ids[some][other] != anchor_ids[ours][at]
        at, other = at[differs], other[differs]
        yield _pairs(anchor_ids[ours][at], ids[some][other], scores[at, other], False)


def _block_negatives(batch: pa.RecordBatch, row: int, count: int, share: int) -> Iterator[pa.RecordBatch]:
    """The first ``count`` rows of other labels under each positive of each anchor, in one block."""
    ids, labels, vectors = _unpacked(batch, row, "")
    anchor_ids, anchor_labels, anchor_vectors = _unpacked(batch, row, "anchor_")
    floors = np.frombuffer(batch.column("anchor_floors")[row].as_buffer(), dtype=np.int64).reshape(len(anchor_ids), -1)
    highest = floors.max(axis=1)
    lowest = np.where(floors < 0, np.iinfo(np.int64).max // 100, floors).min(axis=1)
    scores = inner_products(anchor_vectors, vectors)
    fits = (scores <= highest[:, None]) & (100 * scores >= share * lowest[:, None])
    fits &= (labels != anchor_labels[:, None]) & (ids != anchor_ids[:, None])
    at, other = np.nonzero(fits)
    score, other = scores[at, other], ids[other]
    order = np.lexsort((other, -score, at))
    at, score, other = at[order], score[order], other[order]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (at[1:] != at[:-1]) | (score[1:] != score[:-1]) | (other[1:] != other[:-1])
    at, score, other = at[new], score[new], other[new]
    place = np.arange(len(at))
    keep = np.zeros(len(at), dtype=bool)
    anchor_start = np.searchsorted(at, np.arange(len(anchor_ids)))
    for positive in floors.T:
        under = score <= positive[at]
        first = anchor_start + np.bincount(at[~under], minlength=len(anchor_ids))
        keep |= under & (place < first[at] + count) & (100 * score >= share * positive[at])
    yield _pairs(anchor_ids[at[keep]], other[keep], score[keep], True)


def _windows(batches: Iterable[pa.RecordBatch], count: int, share: int) -> Iterator[pa.RecordBatch]:
    """Read pairs sorted by anchor and descending score once; hold only the open windows of one anchor."""
    anchor, before, windows = None, None, []
    for batch in batches:
        out = []
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row == before:
                continue
            before = row
            anchor_id, other, score, negative = row
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not negative:
                windows.append([other, score, 0])
                continue
            windows = [w for w in windows if w[2] < count and 100 * score >= share * w[1]]
            for window in windows:
                window[2] += 1
                out.append((anchor, window[0], window[2], other, window[1], score))
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        columns = zip(*out) if out else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _scored(rows: DataFrame, anchors: DataFrame, score) -> DataFrame:
    """``score(batch, row)`` for every block of rows with every block of anchors.

    Spark broadcasts the anchors' blocks while they are under its size limit
    and otherwise pairs partitions, so no task holds more than two blocks.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from score(batch, row)

    named = anchors.select(*[F.col(c).alias(f"anchor_{c}") for c in anchors.columns])
    return rows.drop("floors").crossJoin(named).mapInArrow(run, PAIRS)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components became
    ``floor(scale * x)``.  Each row that ``is_anchor`` selects has as positives
    its ``positives`` best-scoring other rows of the same label; each positive
    gets the ``negatives`` best-scoring rows of other labels that score at
    least ``least_percent`` of it and not more than it.  Ties go to the smaller
    id.  A positive under zero has no such row.

    ``id_col`` and ``label_col`` hold whole numbers.  Rows with a NULL id,
    label or vector, or a component that is NULL, NaN or infinite, take no
    part.  A vector that is shorter than another counts as ending in zeros.
    Repeated rows count once; of an anchor's rows that differ, the one with
    the smallest label and vector is used.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    vector = F.col(vector_col)
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & sound)
    nothing = F.array().cast("array<long>").alias("floors")
    items = usable.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector.alias("vector"),
        is_anchor.alias("is_anchor"), nothing,
    )
    blocks = write_shared(_blocks(items, scale, ROWS_PER_BLOCK, positives), "vector-blocks")
    anchors = write_shared(
        items.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"),
        "anchors",
    )
    found = _scored(
        blocks,
        _blocks(anchors.select("*", nothing), scale, ANCHORS_PER_BLOCK, positives),
        lambda batch, row: _block_positives(batch, row, positives),
    )
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    top = write_shared(
        found.distinct().withColumn("place", F.row_number().over(best)).where(F.col("place") <= positives).drop("place"),
        "positives",
    )
    floors = top.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("floors"))
    under = _scored(
        blocks,
        _blocks(anchors.join(floors, "id"), scale, ANCHORS_PER_BLOCK, positives),
        lambda batch, row: _block_negatives(batch, row, negatives, least_percent),
    )
    return (
        top.unionByName(under)
        .repartition("anchor_id")
        .sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "other_id")
        .mapInArrow(
            lambda batches: _windows(batches, negatives, least_percent),
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        )
    )
