"""Near-duplicate passages inside documents, found by compact windows of shared min-hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, blocks, text_bytes, word_hashes, word_spans
from tidemark.session import write_shared

SHINGLE_WORDS = 5
#: Shortest passage, in words.
LEAST_WORDS = 50
#: Share of a passage's shingles that the other document must have.
SIMILARITY = 0.8
#: Changed shingles in a row that a passage may run over: those of two neighbouring words.
GAP = 2 * SHINGLE_WORDS
#: Hash functions.  Of passages with 0.8 of their shingles in common, 1 in 15,000 shares the min-hash of none.
FUNCTIONS = 6
#: Min-hashes that passages must share to be compared, where the earliest holder of one is not similar.
ENOUGH = 3
#: Shingles in the shortest passage.
_SIZE = LEAST_WORDS - SHINGLE_WORDS + 1
#: Bits of a key that hold a shingle's place; no text has more words.
_PLACE = 30


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    out = (values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(31)
    return out * np.uint64(0x94D049BB133111EB)


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every run of SHINGLE_WORDS words, and each text's first one (one entry more than texts)."""
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    begin, end, first = word_spans(data, bounds)
    words, many = word_hashes(data, begin, end), np.diff(first)
    shingles = np.zeros(max(0, len(words) - SHINGLE_WORDS + 1), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        shingles = shingles * np.uint64(0xD6E8FEB86659FD93) + words[i : i + len(shingles)]
    inside = np.arange(len(shingles)) + SHINGLE_WORDS <= np.repeat(first[1:], many)[: len(shingles)]
    return _mixed(shingles[inside], 0), np.concatenate(([0], np.cumsum(np.maximum(many - SHINGLE_WORDS + 1, 0))))


def _window_minima(keys: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring keys, from minima of blocks read forwards and backwards."""
    padded = np.append(keys, np.full(-len(keys) % size, np.iinfo(np.uint64).max, dtype=np.uint64)).reshape(-1, size)
    forward = np.minimum.accumulate(padded, axis=1).ravel()
    backward = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - size + 1
    return np.minimum(backward[:n], forward[size - 1 : size - 1 + n])


def _extents(nodes: np.ndarray, keys: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far each node's subtree reaches in its Cartesian tree: up to the nearest smaller key, ``low`` and ``high`` at most.

    Every smaller neighbour of a node is above it in the tree and so spans a
    window too; the nodes alone therefore tell all extents.  All nodes look
    one neighbour further at a time, until they meet a smaller one or their limit.
    """
    for step, limit in ((-1, low), (1, high)):
        at, by = np.arange(len(nodes)), step
        while len(at):
            at = at[(at + by >= 0) & (at + by < len(nodes))]
            at = at[(nodes[at + by] - limit[at]) * step <= 0]
            smaller = keys[at + by] < keys[at]
            limit[at[smaller]] = nodes[at[smaller] + by] - step
            at, by = at[~smaller], by + step
    return low, high


def compact_windows(hashes: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
    """Groups of passages that share a min-hash: signature, text, anchor, and first and last shingle.

    For each hash function, the passages whose least hash is at one place form
    a compact window: they span that place and stay within its subtree of the
    Cartesian tree.  Windows end two passages' lengths from their anchor at the latest.
    """
    if len(hashes) < _SIZE:
        return {c: np.zeros(0, dtype=np.int64) for c in ("signature", "text", "anchor", "first", "last")}
    start = np.arange(len(hashes) - _SIZE + 1)
    whole = start + _SIZE <= first[np.searchsorted(first, start, "right")]
    place = np.arange(len(hashes), dtype=np.uint64)
    found = []
    for function in range(FUNCTIONS):
        mixed = _mixed(hashes, function + 1)
        keys = mixed >> np.uint64(_PLACE) << np.uint64(_PLACE) | place
        least = np.zeros(len(hashes), dtype=bool)
        least[(_window_minima(keys, _SIZE)[whole] & np.uint64((1 << _PLACE) - 1)).astype(np.int64)] = True
        nodes = np.flatnonzero(least)
        # Each function's tree has a stretch of numbers of its own, so all are searched at once.
        found.append((mixed[nodes], keys[nodes], nodes, np.full(len(nodes), function * (len(hashes) + 2 * _SIZE))))
    signature, keys, nodes, tree = map(np.concatenate, zip(*found))
    text = np.searchsorted(first, nodes, "right") - 1
    low = np.maximum(first[text], nodes - 2 * _SIZE)
    high = np.minimum(first[text + 1] - 1, nodes + 2 * _SIZE)
    low, high = _extents(nodes + tree, keys, low + tree, high + tree)
    return {"signature": signature, "text": text, "anchor": nodes, "first": low - tree, "last": high - tree}


def _windows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(signature, doc, place) of every window; ``place`` holds its anchor and its reach to both sides in one number."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            hashes, first = shingle_hashes(part.column(text_col))
            found = compact_windows(hashes, first)
            ids = part.column(id_col).take(pa.array(found["text"]))
            back, ahead = found["anchor"] - found["first"], found["last"] - found["anchor"]
            place = (found["anchor"] - first[found["text"]]) << 16 | back << 8 | ahead
            signature = pa.array(found["signature"].astype(np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([signature, ids, pa.array(place)], ["signature", "doc", "place"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"signature long, doc {kind}, place long")


def _window(doc: str, place: str) -> F.Column:
    parts = {"anchor": f"int({place} >> 16)", "back": f"tinyint({place} >> 8 & 255)", "ahead": f"tinyint({place} & 255)"}
    return F.struct(F.col(doc).alias("doc"), *(F.expr(e).alias(c) for c, e in parts.items()))


def _links(windows: DataFrame) -> DataFrame:
    """(signature, w, o): each window and the one of the earliest document with its signature."""
    order = Window.partitionBy("signature").orderBy("doc", "place").rowsBetween(Window.unboundedPreceding, 0)
    earliest = [F.first(c).over(order).alias(f"first_{c}") for c in ("doc", "place")]
    met = windows.select("*", *earliest).where("first_doc < doc")
    return met.select("signature", _window("doc", "place").alias("w"), _window("first_doc", "first_place").alias("o"))


def _candidates(pairs: DataFrame) -> DataFrame:
    """(doc, other, first, last, other_first, other_last): stretches of two documents that windows ``w`` and ``o`` span."""
    return pairs.groupBy(
        F.col("w.doc").alias("doc"), F.col("o.doc").alias("other"), F.expr("w.anchor - o.anchor").alias("shift")
    ).agg(
        F.expr("min(w.anchor - w.back)").alias("first"),
        F.expr("max(w.anchor + w.ahead)").alias("last"),
        F.expr("min(o.anchor - o.back)").alias("other_first"),
        F.expr("max(o.anchor + o.ahead)").alias("other_last"),
    )


def shared_windows(windows: list[tuple[int, int, int, int]]) -> Iterator[tuple[int, int, int, int]]:
    """(key, anchor, back, ahead) for every ENOUGH windows of a text that have a passage in common.

    Each window is an (anchor, signature, back, ahead).  Passages share the
    min-hashes of all the windows that overlap in them, so two documents with the
    same key have passages with ENOUGH equal min-hashes.
    """
    windows = sorted(windows)
    for i, (anchor, signature, back, ahead) in enumerate(windows):
        near = {}
        for other in islice(windows, i + 1, None):
            if other[0] >= anchor + _SIZE:
                break
            if other[1] != signature and other[0] - other[2] <= anchor and other[0] <= anchor + ahead:
                near.setdefault(other[1], other)
        for rest in combinations(near.values(), ENOUGH - 1):
            first = max(anchor - back, *(a - b for a, _, b, _ in rest))
            last = min(anchor + ahead, *(a + n for a, _, _, n in rest))
            if last - first + 1 >= _SIZE and first <= anchor and rest[-1][0] <= last:
                key = (signature + sum(s for _, s, _, _ in rest)) % 2**64 - 2**63
                yield key, anchor, anchor - first, last - anchor


def _overlaps(windows: DataFrame) -> DataFrame:
    """(key, w): the overlapping windows of every document, by the signatures that they share."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i, listed in enumerate(batch.column("windows").to_pylist()):
                rows += [(i, *x) for x in shared_windows([tuple(w.values()) for w in listed])]
            row, *columns = zip(*rows) if rows else [()] * 5
            kinds = [pa.int64(), pa.int32(), pa.int8(), pa.int8()]
            ids = batch.column("doc").take(pa.array(row, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, columns, kinds)], ["doc", "key", "anchor", "back", "ahead"])

    kind = windows.schema["doc"].dataType.simpleString()
    listed = windows.groupBy("doc").agg(F.collect_set(F.struct("anchor", "signature", "back", "ahead")).alias("windows"))
    found = listed.mapInArrow(run, f"doc {kind}, key long, anchor int, back byte, ahead byte")
    return found.select("key", F.struct("doc", "anchor", "back", "ahead").alias("w"))


def _sharing(links: DataFrame, passages: DataFrame) -> DataFrame:
    """Documents that share ENOUGH signatures with another: (doc, later), ``later`` if outside the passages found so far.

    Windows within an exact copy of an earlier passage need no partners: the earlier one stands for them.
    """
    spans = passages.select(F.col(passages.columns[0]).alias("done"), "first_word", "last_word", F.expr("similarity = 1").alias("exact"))
    spans = spans.distinct().hint("merge")
    same = F.col("w.doc") == F.col("done")
    widest = F.expr(f"first_word <= w.anchor - least(w.back, {_SIZE}) AND last_word >= w.anchor + least(w.ahead, {_SIZE}) + {SHINGLE_WORDS - 1}")
    own = write_shared(links.join(spans, same & F.col("exact") & widest, "left_anti"), "passage-holders")
    left = own.join(spans, same & F.col("w.anchor").between(F.col("first_word"), F.col("last_word")), "left_anti")
    left = write_shared(left.select("signature", "w.*"), "passage-windows")
    later = write_shared(_overlaps(left).select("key", "w.doc").distinct(), "passage-overlaps")
    wanted = left.join(later.select("doc").distinct().hint("merge"), "doc", "left_semi").select("signature").distinct()
    holders = own.select("signature", "w.*").union(links.select("signature", "o.*").distinct())
    earlier = _overlaps(holders.join(wanted.hint("merge"), "signature", "left_semi")).select("key", "w.doc")
    both = later.withColumn("later", F.lit(True)).union(earlier.withColumn("later", F.lit(False)))
    ends = both.groupBy("key").agg(F.min(F.expr("IF(later, NULL, doc)")).alias("least"), F.max(F.expr("IF(later, doc, NULL)")).alias("most"))
    met = both.join(ends.where("least < most").hint("merge"), "key").where("IF(later, least < doc, doc < most)")
    return met.groupBy("doc").agg(F.max("later").alias("later"))


def rarest(place: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Which shingles to look up so that no similar passage is missed: the others are too few to make one.

    ``place`` are a text's shingles that earlier documents have, in order, and
    ``holders`` says how many have each.  A document with none of the chosen
    shingles shares only others, and these are nowhere dense enough for a
    passage.  So a line that many documents have pairs none of them.
    """
    first, last = dense_stretches(place)
    apart = np.flatnonzero(first[1:] > last[:-1])
    chosen = [np.zeros(0, dtype=np.int64)]
    for begin, end in zip(first[np.append(0, apart + 1)], last[np.append(apart, -1)]) if len(first) else ():
        at = place[begin : end + 1]
        # Equally rare ones are taken evenly over the stretch.
        order = np.lexsort((at * 0.6180339887498949 % 1, holders[begin : end + 1]))
        low, high = 0, len(order)
        while low < high:
            middle = (low + high) // 2
            if len(dense_stretches(at[np.sort(order[middle:])])[0]):
                low = middle + 1
            else:
                high = middle
        chosen.append(begin + np.sort(order[:low]))
    return np.concatenate(chosen)


def _items(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All items of the lists, the number of each one's list, and where each list begins."""
    starts = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    return lists.flatten(), np.repeat(np.arange(len(lists)), np.diff(starts)), starts


def _places(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """(shingle, doc, place, open) of all shingles outside exact copies.

    ``open`` are those outside every passage found so far, in documents that may have more.
    """
    spans = passages.groupBy(F.col(passages.columns[0]).alias("doc")).agg(
        F.collect_set(F.struct("first_word", "last_word", F.expr("similarity = 1").alias("exact"))).alias("spans")
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, doc, starts = _items(batch.column("shingles"))
            own = np.ones(len(shingles), dtype=bool)
            fresh = batch.column("later").to_numpy(zero_copy_only=False)[doc]
            for start, spans in zip(starts, batch.column("spans").to_pylist()):
                for span in spans or []:
                    inside = slice(start + span["first_word"], start + span["last_word"] - SHINGLE_WORDS + 2)
                    fresh[inside] = False
                    if span["exact"]:
                        own[inside] = False
            at = np.flatnonzero(own)
            ids, place = batch.column("doc").take(pa.array(doc[at])), pa.array(at - starts[doc[at]], pa.int32())
            yield pa.RecordBatch.from_arrays([shingles.take(pa.array(at)), ids, place, pa.array(fresh[at])], ["shingle", "doc", "place", "open"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.join(spans.hint("merge"), "doc", "left").mapInArrow(run, f"shingle int, doc {kind}, place int, open boolean")


def _other_pairs(texts: DataFrame, passages: DataFrame) -> DataFrame:
    """(w, o): the rare shingles outside the passages found so far, with the same ones in all earlier documents."""
    places = write_shared(_places(texts, passages), "passage-places")
    known = places.groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc").alias("least"), F.max("open").alias("open"))
    known = known.where("open AND holders > 1").select("shingle", "holders", "least")
    listed = places.where("open").join(known.hint("merge"), "shingle").where("least < doc")
    listed = listed.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("place", "holders", "shingle"))).alias("known"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, doc, starts = _items(batch.column("known"))
            place, holders, shingle = known.flatten()
            places, many = place.to_numpy(), holders.to_numpy()
            at = np.concatenate([starts[:0], *(a + rarest(places[a:b], many[a:b]) for a, b in pairwise(starts))])
            ids = batch.column("doc").take(pa.array(doc[at]))
            yield pa.RecordBatch.from_arrays([shingle.take(pa.array(at)), ids, place.take(pa.array(at))], ["shingle", "doc", "place"])

    kind = texts.schema["doc"].dataType.simpleString()
    chosen = listed.mapInArrow(run, f"shingle int, doc {kind}, place int")
    around = [F.expr(f"least(place, {2 * _SIZE})").alias("back"), F.lit(2 * _SIZE).alias("ahead")]
    window = F.struct("doc", F.col("place").alias("anchor"), *around)
    later, earlier = chosen.select("shingle", window.alias("w")), places.select("shingle", window.alias("o"))
    return later.join(earlier.hint("merge"), "shingle").where("o.doc < w.doc").select("w", "o")


def _numbered_items(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All items of the lists, each joined with its list's number; that number; and where each list begins."""
    items, number, starts = _items(lists)
    return number.astype(np.uint64) << np.uint64(32) | items.to_numpy().view(np.uint32), number, starts


def dense_stretches(at: np.ndarray, row: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The longest passages that the shingles at the places ``at`` make: indices of their first and last one.

    A passage has at least the share SIMILARITY of its places in ``at``, and no
    gap over GAP.  Those that lie in another one are left out; others may overlap.
    """
    if not len(at):
        return at, at
    cut = np.diff(at) > GAP + 1
    part = np.concatenate(([0], np.cumsum(cut if row is None else cut | (np.diff(row) > 0))))
    # From begin to end, 100 * shingles - share * places is end's level less begin's; parts lie too far apart to meet.
    share = round(100 * SIMILARITY)
    begin = 100 * np.arange(len(at)) - share * at.astype(np.int64) - part * (100 * len(at) + 1)
    best = np.maximum.accumulate((begin + 100 - share)[::-1])[::-1]
    last = np.searchsorted(-best, -begin, "right") - 1
    reach = np.where(at[last] - at + 1 >= _SIZE, last, -1)
    first = np.flatnonzero(reach > np.concatenate(([-1], np.maximum.accumulate(reach)[:-1])))
    return first, reach[first]


def common_stretches(own: pa.ListArray, other: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first, last and similarity of the stretches of ``own`` shingles that ``other`` has too, long and dense enough."""
    items, row, starts = _numbered_items(own)
    others = np.append(np.sort(_numbered_items(other)[0]), np.iinfo(np.uint64).max)
    at = np.flatnonzero(others[np.searchsorted(others, items)] == items)
    begin, end = dense_stretches(at, row[at])
    share = (end - begin + 1) / (at[end] - at[begin] + 1)
    row = row[at[begin]]
    return row, at[begin] - starts[row], at[end] - starts[row], share


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of 50 words or more that an earlier document (smaller id) has too.

    One row a passage: (id_col, first_word, last_word, other_id, similarity),
    with words numbered from 0.  ``other_id`` is the earliest document found
    to share some of it.  The ``similarity`` of two passages is the share of
    five-word shingles that the other document has nearby, 0.8 or more; where
    overlapping passages of several documents are joined, the least is given.  Rows with a NULL id or text are ignored;
    rows that repeat an id count as one document.
    """
    docs = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col, text_col)
    links = write_shared(_links(_windows(docs, id_col, text_col)), "passage-links")
    shingles = _shingles(docs, id_col, text_col)
    found = write_shared(_verified(_candidates(links), shingles, id_col), "passages")
    sharing = write_shared(_sharing(links, found), "passage-sharing")
    texts = write_shared(shingles.join(sharing.hint("merge"), "doc"), "passage-shingles")
    others = write_shared(_candidates(_other_pairs(texts, found)), "passage-pairs")
    return _merged(found.union(_verified(others, texts.drop("later"), id_col)), id_col)


def _shingles(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, shingles): hashes of every document's shingles in order.

    They take about as much room as the texts, so they are not stored: a query
    that joins them twice makes and shuffles them once.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            hashes, first = shingle_hashes(part.column(text_col))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column(id_col), lists], ["doc", "shingles"])

    shingles = docs.mapInArrow(hashed, f"doc {kind}, shingles array<int>").repartition("doc")
    return shingles.groupBy("doc").agg(F.min("shingles").alias("shingles"))


def _verified(found: DataFrame, shingles: DataFrame, id_col: str) -> DataFrame:
    """The passages in which candidate stretches are similar enough."""
    kind = found.schema["doc"].dataType.simpleString()
    sides = found.join(shingles.hint("merge"), "doc").select(
        "doc", "other", "first", "other_first", "other_last", F.expr("slice(shingles, first + 1, last - first + 1)").alias("own")
    )
    others = shingles.select(F.col("doc").alias("other"), "shingles")
    sides = sides.join(others.hint("merge"), "other").select(
        "doc", "other", "first", "own", F.expr("slice(shingles, other_first + 1, other_last - other_first + 1)").alias("theirs")
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, begin, end, share = common_stretches(batch.column("own"), batch.column("theirs"))
            begins = batch.column("first").to_numpy()[row]
            ids = [batch.column(c).take(pa.array(row)) for c in ("doc", "other")]
            places = [pa.array(begins + begin, pa.int32()), pa.array(begins + end + SHINGLE_WORDS - 1, pa.int32())]
            yield pa.RecordBatch.from_arrays([ids[0], *places, ids[1], pa.array(share)], [id_col, "first_word", "last_word", "other_id", "similarity"])

    schema = f"`{id_col}` {kind}, first_word int, last_word int, other_id {kind}, similarity double"
    return sides.mapInArrow(verify, schema)


def _merged(passages: DataFrame, id_col: str) -> DataFrame:
    """One row for passages of a document that overlap."""
    order = Window.partitionBy(id_col).orderBy("first_word", "last_word", "other_id")
    reach = F.max("last_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("first_word") > reach, F.lit(True)).cast("int")
    numbered = passages.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(order))
    return (
        numbered.groupBy(id_col, "passage")
        .agg(
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
            F.min("other_id").alias("other_id"),
            F.min("similarity").alias("similarity"),
        )
        .drop("passage")
    )


def repeated_document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the documents under ``root`` that repeat an earlier document."""
    return repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
