"""Near-duplicate documents by SimHash fingerprints a few bits apart."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import component_roots
from tidemark.llm.words import LOWER, blocks, single_spaced, text_bytes, word_spans
from tidemark.session import write_shared

BITS = 64
HASH_SEED = 42


def fingerprints_of(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """The 64-bit SimHash of each text (unsigned).

    A bit is set when more than half of the text's shingle hashes have it.
    A text with fewer words than a shingle is one shingle; one without words
    has fingerprint zero.
    """
    data, bounds = text_bytes(texts)
    begin, end, first = word_spans(LOWER[data], bounds)
    out = np.zeros(len(texts), dtype=np.uint64)
    if not len(begin):
        return out
    data, begin, end = single_spaced(LOWER[data], begin, end)
    words = np.diff(first)
    at = np.arange(len(begin))
    text_end = np.repeat(first[1:], words)
    head = at[(at + shingle_words <= text_end) | (at == np.repeat(first[:-1], words))]
    tail = np.minimum(head + shingle_words, text_end[head]) - 1
    raw, digest = data.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(raw[a:b], HASH_SEED) for a, b in zip(begin[head].tolist(), end[tail].tolist())),
        dtype=np.uint64,
        count=len(head),
    )
    some = np.flatnonzero(words)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    shingles = np.where(words >= shingle_words, words - shingle_words + 1, 1)[some]
    starts = np.concatenate(([0], np.cumsum(shingles)[:-1]))
    ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
    out[some] = np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """(id_col, fingerprint) of every row; the fingerprint's 64 bits are held in a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            found = fingerprints_of(part.column(text_col), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(id_col), pa.array(found)], [id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(shift, width) of the segments.

    With max_bits // 2 + 1 segments, two or more differing bits in every one
    would exceed ``max_bits``, so one segment differs by at most one bit.
    """
    n = max_bits // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _segment(shift: int, width: int) -> F.Column:
    return F.shiftrightunsigned("fingerprint", shift).bitwiseAND(F.lit((1 << width) - 1 if width < BITS else -1))


def _close(a: str, b: str, max_bits: int) -> F.Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= max_bits


def _links_to_neighbours(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that stand next to each other among those sharing a whole segment.

    One link a fingerprint and segment at most, yet they tie nearly all of a
    large group of near copies together, so that the exact join below has
    only few links left to find.
    """
    keys = F.array(*[F.struct(F.lit(i).alias("part"), _segment(*s).alias("bits")) for i, s in enumerate(_segments(max_bits))])
    rows = prints.select("node", "fingerprint", F.explode(keys).alias("key"))
    order = "PARTITION BY key ORDER BY fingerprint"
    return (
        rows.selectExpr(
            "node AS a", "fingerprint", f"lag(node) OVER ({order}) AS b", f"lag(fingerprint) OVER ({order}) AS other"
        )
        .where(_close("fingerprint", "other", max_bits))
        .select("a", "b")
    )


def _links_by_variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every link between different groups: equal one-wildcard segment variants, then the bit distance.

    ``prints`` has (fingerprint, node, root).  A variant is a segment with one
    bit cleared, named by that bit, so two fingerprints share a variant
    exactly if a segment differs by at most one bit.  The distance is checked
    inside the join: only true links between groups leave it.

    Both sides are shuffled whatever the table's size.  Spark's estimate leaves
    out that each fingerprint becomes 64 variants, so it would send many times
    its broadcast threshold through the driver.
    """
    variants = []
    for shift, width in _segments(max_bits):
        for bit in range(width):
            cleared = _segment(shift, width).bitwiseAND(F.lit(~(1 << bit)))
            variants.append(F.struct(F.lit(shift + bit).cast("byte").alias("bit"), cleared.alias("rest")))
    rows = prints.select("root", "fingerprint", F.explode(F.array(*variants)).alias("v")).select(
        "root", "fingerprint", F.col("v.bit").alias("bit"), F.col("v.rest").alias("rest")
    )
    left, right = rows.alias("l"), rows.alias("r")
    return left.join(
        right.hint("merge"),
        (F.col("l.bit") == F.col("r.bit"))
        & (F.col("l.rest") == F.col("r.rest"))
        & (F.col("l.root") > F.col("r.root"))
        & _close("l.fingerprint", "r.fingerprint", max_bits),
    ).select(F.col("l.root").alias("a"), F.col("r.root").alias("b"))


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """(id_col, fingerprint, component_id) of every row of ``docs``.

    Two documents are linked when their fingerprints differ by ``max_bits``
    bits or fewer; ``component_id`` is the smallest id reachable over links.
    Equal fingerprints meet once, as one node, so copies cost no pairs.
    NULL texts and texts without words have fingerprint zero and are linked
    like any other.  Repeated rows stay, each with its component.  Rows with
    a NULL id count as members but never name a component; one all of whose
    copies lack an id has component NULL.  Other columns are ignored, and an
    empty table gives an empty result.
    """
    prints = write_shared(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    nodes = write_shared(
        prints.groupBy("fingerprint").agg(F.min(id_col).alias("node")).where(F.col("node").isNotNull()), "nodes"
    )
    near = component_roots(_links_to_neighbours(nodes, max_bits))
    nodes = write_shared(
        nodes.join(near, "node", "left").select("fingerprint", "node", F.coalesce("root", "node").alias("root")), "nodes"
    )
    merged = component_roots(_links_by_variants(nodes, max_bits)).select(
        F.col("node").alias("root"), F.col("root").alias("top")
    )
    groups = nodes.join(merged, "root", "left").select("fingerprint", F.coalesce("top", "root").alias("component_id"))
    return prints.join(groups, "fingerprint", "left").select(id_col, "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle_words, max_bits)
    first = groups.where(F.col(id_col) == F.col("component_id")).select(id_col).distinct()
    return docs.join(first, id_col, "left_semi").select(*docs.columns)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
