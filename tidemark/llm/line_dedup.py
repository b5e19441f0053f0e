"""Deletes lines that repeat an earlier document, found by aligning the two documents."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import word_hashes
from tidemark.session import write_shared

#: Characters that a common block must have; shorter ones also repeat by chance.
LEAST_CHARS = 40


def _anchors(a: list[int], b: list[int], a0: int, a1: int, b0: int, b1: int) -> list[tuple[int, int]]:
    """The longest run, rising in both, of lines that occur exactly once in either range."""
    once_a, once_b = Counter(a[a0:a1]), Counter(b[b0:b1])
    where_b = {b[j]: j for j in range(b0, b1) if once_b[b[j]] == 1}
    pairs = [(i, where_b[a[i]]) for i in range(a0, a1) if once_a[a[i]] == 1 and a[i] in where_b]
    tails: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for n, (_, j) in enumerate(pairs):
        k = bisect_left(tails, j)
        before.append(ends[k - 1] if k else -1)
        tails[k : k + 1] = [j]
        ends[k : k + 1] = [n]
    n, out = ends[-1] if ends else -1, []
    while n >= 0:
        out.append(pairs[n])
        n = before[n]
    return out[::-1]


def aligned_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Pairs of equal lines of two documents in a patience alignment, in order."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            out.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            out.append((a1, b1))
        if a0 < a1 and b0 < b1 and (found := _anchors(a, b, a0, a1, b0, b1)):
            out += found
            edges = [(a0 - 1, b0 - 1), *found, (a1, b1)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(out)


def line_runs(
    hashes: np.ndarray, chars: np.ndarray, texts: np.ndarray, least_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text, first and last line of the shortest runs with enough characters that begin or end at each line.

    ``texts`` holds each text's first line (one entry more than texts).  Every
    longer run is made up of such runs, so two texts share a run with enough
    characters exactly if they share one of these.
    """
    total = np.concatenate(([0], np.cumsum(chars, dtype=np.int64)))
    at, least = np.flatnonzero(chars), max(least_chars, 1)
    first = np.concatenate((at, np.searchsorted(total, total[at + 1] - least, "right") - 1))
    last = np.concatenate((np.searchsorted(total, total[at] + least) - 1, at))
    text = np.tile(np.searchsorted(texts, at, "right") - 1, 2)
    again = np.concatenate((np.zeros(len(at), dtype=bool), (first[len(at) :] == at) & (last[: len(at)] == at)))
    whole = (first >= texts[text]) & (last < texts[text + 1]) & ~again
    first, last = first[whole], last[whole]
    return word_hashes(hashes.view(np.uint64), first, last + 1), text[whole], first, last


def _shared_runs(a: list[int], b: list[int], chars: list[int], least_chars: int) -> list[tuple[int, int]]:
    """(first, last) lines of the shortest runs of ``a`` with enough characters that ``b`` has too, wherever they stand."""
    known = dict(zip(a, chars))
    runs = [
        line_runs(np.array(x, dtype=np.int64), np.array(n, dtype=np.int64), np.array([0, len(x)]), least_chars)
        for x, n in ((a, chars), (b, [known.get(h, least_chars) for h in b]))
    ]
    shared = np.isin(runs[0][0], runs[1][0])
    return list(zip(runs[0][2][shared].tolist(), runs[0][3][shared].tolist()))


def common_blocks(a: list[int], b: list[int], chars: list[int], least_chars: int) -> list[tuple[int, int]]:
    """(first, last) lines of ``a`` in blocks that run on in both documents and have enough characters.

    The alignment finds blocks in the same order; those that are repeated or
    stand in another order are looked up among the lines it leaves.
    """
    aligned: list[list[int]] = []
    before = (-2, -2)
    for i, j in aligned_lines(a, b):
        if (i - 1, j - 1) == before:
            aligned[-1][1] = i
        else:
            aligned.append([i, i])
        before = (i, j)
    out = [(i, j) for i, j in aligned if sum(chars[i : j + 1]) >= least_chars]
    covered = {k for i, j in out for k in range(i, j + 1)}
    held = set(b)
    if any(n and h in held and k not in covered for k, (h, n) in enumerate(zip(a, chars))):
        out += _shared_runs(a, b, chars, least_chars)
    return out


def _pairs(lines: DataFrame, least_chars: int) -> DataFrame:
    """(doc, earlier): documents that share a run of lines with enough characters, each with the run's earliest holder.

    Rare and common runs are treated alike: a run in n documents gives n - 1
    pairs, not n * n, and none is left out for being frequent.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, chars = batch.column("hashes"), batch.column("chars")
            texts = hashes.offsets.to_numpy() - hashes.offsets[0].as_py()
            found, text, _, _ = line_runs(hashes.flatten().to_numpy(), chars.flatten().to_numpy(), texts, least_chars)
            yield pa.RecordBatch.from_arrays([batch.column("doc").take(pa.array(text)), pa.array(found.view(np.int64))], ["doc", "hash"])

    held = lines.mapInArrow(run, f"doc {lines.schema['doc'].dataType.simpleString()}, hash long")
    held = write_shared(held, "line-runs")
    first = held.groupBy("hash").agg(F.min("doc").alias("earlier"), F.max("doc").alias("last")).where("earlier < last")
    # Stored, so that both sides of the join are plain shuffles and Spark can split the rows of a very common run.
    first = write_shared(first.drop("last"), "first-holders")
    return held.join(first, "hash").where(F.col("doc") > F.col("earlier")).select("doc", "earlier").distinct()


def repeated_blocks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_chars: int = LEAST_CHARS) -> DataFrame:
    """(doc, blocks): the line ranges of each document that are aligned with an earlier one."""
    trimmed = F.transform(F.split(text_col, "\n"), lambda x: F.trim(x))
    lines = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("doc"),
        F.transform(trimmed, lambda x: F.xxhash64(x)).alias("hashes"),
        F.transform(trimmed, lambda x: F.char_length(x)).alias("chars"),
    )
    lines = write_shared(lines, "line-hashes")
    one_each = lines.groupBy("doc").agg(F.min_by(F.struct("hashes", "chars"), F.xxhash64("hashes")).alias("x"))
    earlier = one_each.select(F.col("doc").alias("earlier"), F.col("x.hashes").alias("other"))
    pairs = _pairs(lines, least_chars).join(one_each.select("doc", "x.*"), "doc").join(earlier, "earlier")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(c).to_pylist() for c in ("hashes", "other", "chars")]
            found = [common_blocks(a, b, chars, least_chars) for a, b, chars in zip(*columns)]
            found = [[{"first": i, "last": j} for i, j in x] for x in found]
            kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(found, kind)], ["doc", "blocks"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = pairs.select("doc", "hashes", "other", "chars").mapInArrow(
        run, f"doc {kind}, blocks array<struct<first:int,last:int>>"
    )
    return found.where(F.size("blocks") > 0).groupBy("doc").agg(
        F.array_distinct(F.flatten(F.collect_list("blocks"))).alias("blocks")
    )


def delete_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_chars: int = LEAST_CHARS,
    count_col: str = "lines_deleted",
) -> DataFrame:
    """``docs`` with repeated lines deleted from the texts, and their number in ``count_col`` (long).

    A document is aligned by patience diff with every document that is the
    earliest holder (smallest id) of one of its lines, or of a run of lines
    where single ones have fewer than ``least_chars`` characters.  Blocks of aligned
    lines with at least ``least_chars`` characters go from the later document,
    and so do such blocks that it repeats or has in another order; the
    earliest copy of a line always stays.  White space around a line does
    not count.  An exact copy loses all its lines and has an empty text.

    Rows with a NULL id or text are returned as they are.  Rows that repeat an
    id count as one document, represented by one of its texts.  A column that
    is already named ``count_col`` is replaced; others are kept.
    """
    blocks = write_shared(repeated_blocks(docs, id_col, text_col, least_chars), "repeated-blocks")
    blocks = blocks.select(F.col("doc").alias(id_col), F.col("blocks").alias("_blocks"))
    lines = F.split(text_col, "\n")
    kept = F.filter(lines, lambda x, i: ~F.exists("_blocks", lambda b: i.between(b["first"], b["last"])))
    # The same plan at every size: without the hint, small inputs broadcast the blocks and large ones shuffle the texts.
    out = docs.join(blocks.hint("merge"), id_col, "left").withColumn("_kept", F.when(F.col("_blocks").isNotNull(), kept))
    return out.select(
        *[
            F.when(F.col("_kept").isNull(), F.col(c)).otherwise(F.array_join("_kept", "\n")).alias(c) if c == text_col else F.col(c)
            for c in docs.columns
            if c != count_col
        ],
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).cast("long").alias(count_col),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document under ``root`` with the text that no earlier document has, and the lines deleted."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return delete_repeated_lines(docs)
