"""Word frequencies of a corpus, and texts scored by them with add-one smoothing."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import LOWER, Tally, blocks, text_bytes, word_hashes, word_spans
from tidemark.session import write_shared

#: Stands for the end of a text among the words' hashes.
END = 0
#: Words with this share of all tokens are known to every task: at most 1 / FREQUENT_SHARE words.
FREQUENT_SHARE = 1e-5
#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 2_000_000


def _hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    begin, end, first = word_spans(data, bounds)
    return word_hashes(data, begin, end).view(np.int64), first


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often each word occurs in all texts, A-Z lower-cased, by the word's 64-bit hash.

    The end of each text counts as a word with hash 0.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, texts = Tally(), 0
        for part in blocks(batches, text_col):
            tally.add(_hashes(part.column(text_col))[0])
            texts += part.num_rows
            if tally.held > GATHERED:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in tally.merged()], ["word", "n"])
                tally = Tally()
        if texts:
            words, counts = tally.merged()
            columns = [pa.array(np.append(words, END)), pa.array(np.append(counts, texts))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n"])

    return docs.select(text_col).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def score_words(
    docs: DataFrame,
    counts: DataFrame,
    text_col: str = "text",
    others: dict[str, Callable[[pa.Array], np.ndarray]] | None = None,
) -> DataFrame:
    """``docs`` without its text, with n_tokens, n_known, train_tokens (long) and base_score.

    ``counts`` is a stored table from ``count_words``.  ``base_score`` sums
    log10((c + 1) / (N + V + 1)) over a text's words and its end, with c the
    word's count, N all counts and V the words counted.  ``n_known`` counts
    the tokens with c > 0.

    ``others`` names further scores (double) and how to get them from texts, so
    that several models read the texts once.

    Frequent words are looked up where the texts lie.  The others, a small part
    of all tokens, are joined with the counts by hash and summed per row.
    """
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") >= max(1, FREQUENT_SHARE * total)).orderBy("word").toArrow()
    sent = docs.sparkSession.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["n"].to_numpy()))
    names = [c for c in docs.columns if c != text_col]
    whole, others = total + kinds + 1, others or {}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, n = sent.value
        words, n = np.append(words, np.iinfo(np.int64).max), np.append(n, 0)
        logs = np.log10((n + 1) / whole)
        row = TaskContext.get().partitionId() << 33
        for part in blocks(batches, text_col):
            own, first = _hashes(part.column(text_col))
            own, first = np.insert(own, first[1:], END), first + np.arange(len(first))
            at = np.searchsorted(words, own)
            known = words[at] == own
            sums = np.add.reduceat(np.where(known, logs[at], 0.0), first[:-1])
            rare = np.concatenate(([0], np.cumsum(~known)))[first]
            columns = {
                "_row": pa.array(np.arange(row, row + part.num_rows)),
                "n_tokens": pa.array(np.diff(first)),
                "_known": pa.array(np.add.reduceat(known.astype(np.int64), first[:-1])),
                "_score": pa.array(sums),
                "_rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(own[~known])),
                **{name: pa.array(score(part.column(text_col)), pa.float64()) for name, score in others.items()},
            }
            row += part.num_rows
            yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *columns.values()], [*names, *columns])

    added = {"_row": "long", "n_tokens": "long", "_known": "long", "_score": "double", "_rare": "array<long>"}
    added |= dict.fromkeys(others, "double")
    schema = docs.select(*names, *[F.lit(None).cast(kind).alias(c) for c, kind in added.items()]).schema
    rows = write_shared(docs.mapInArrow(run, schema), "unigram-rows")
    rare = rows.select("_row", F.explode("_rare").alias("word")).join(counts, "word", "left")
    sums = rare.groupBy("_row").agg(
        F.count("n").alias("_more"), F.sum(F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(whole)))).alias("_rest")
    )
    return rows.join(sums, "_row", "left").select(
        *names,
        "n_tokens",
        (F.col("_known") + F.coalesce("_more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("_score") + F.coalesce("_rest", F.lit(0.0))).alias("base_score"),
        *others,
    )
