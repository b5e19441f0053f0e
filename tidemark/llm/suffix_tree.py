"""Scores documents with a probabilistic suffix tree over characters."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.unigram import count_words, score_words
from tidemark.llm.words import LOWER, Tally, blocks, single_spaced, text_bytes, word_spans
from tidemark.session import write_shared

#: Longest context, in characters.
DEPTH = 5
#: Contexts up to this length are looked up in a table of all contexts; the kept longer ones by search.
TABLE_DEPTH = 3
#: Symbols, a power of two: the end of a text (0), any rare character (1), a space (2) and the most frequent characters.
SYMBOLS = 64
END, OTHER, GAP = 0, 1, 2
#: Code points that a rare character may be.
RARE = 0x110000
#: A kept context makes up this share of all characters at least, but in a large corpus (over 6.25e8
#: characters) a quarter of their number's square root is enough: the tree grows with the corpus,
#: to at most 4 * DEPTH * sqrt(characters) contexts.
LEAST_SHARE = 1e-5


def least_count(characters: int) -> float:
    """Occurrences that a context needs to be kept."""
    return min(LEAST_SHARE * characters, characters**0.5 / 4)


#: Bits that a context must save over its own longer-known suffix, summed over its occurrences.
LEAST_GAIN = 30.0


def _code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased words of all texts with single spaces between, as code points, and each text's begin.

    Every text is followed by a zero, its end.
    """
    data, bounds = text_bytes(texts)
    data = LOWER[data]
    begin, end, first = word_spans(data, bounds)
    if not len(begin):
        return np.zeros(len(texts), dtype=np.uint32), np.arange(len(texts) + 1)
    data, begin, end = single_spaced(data, begin, end)
    raw = data.tobytes()
    begins, ends, first = begin.tolist(), end.tolist(), first.tolist()
    joined = [raw[begins[a] : ends[b - 1]].decode("utf-8", "replace") if b > a else "" for a, b in zip(first, first[1:])]
    codes = np.frombuffer("".join(f"{t.replace('\0', '\1')}\0" for t in joined).encode("utf-32-le"), dtype=np.uint32)
    return codes, np.concatenate(([0], np.cumsum([len(t) + 1 for t in joined], dtype=np.int64)))


class Alphabet:
    """Numbers the most frequent characters."""

    def __init__(self, signs: list[int]):
        self.table = np.full(RARE, OTHER, dtype=np.uint8)
        self.table[32] = GAP
        for i, sign in enumerate(signs):
            self.table[sign] = GAP + 1 + i
        self.table[0] = END


def _contexts(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For each symbol the DEPTH symbols before it in its text, packed; before the begin stands END."""
    packed = np.zeros(len(symbols), dtype=np.int64)
    for back in range(DEPTH, 0, -1):
        packed *= SYMBOLS
        packed[back:] += symbols[:-back]
    for since in range(DEPTH):  # near a text's begin, forget the text before it
        at = begins[:-1] + since
        at = at[at < begins[1:]]
        packed[at] &= SYMBOLS**since - 1
    return packed


def _count_signs(docs: DataFrame, text_col: str) -> DataFrame:
    """(sign, n): how often each code point occurs in the words of the texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(RARE, dtype=np.int64)
        for part in blocks(batches, text_col):
            codes = _code_points(part.column(text_col))[0]
            found = np.bincount(codes)
            total[: len(found)] += found
        signs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(signs), pa.array(total[signs])], ["sign", "n"])

    return docs.select(text_col).mapInArrow(run, "sign long, n long").groupBy("sign").agg(F.sum("n").alias("n"))


def _count_grams(docs: DataFrame, signs: list[int], text_col: str) -> DataFrame:
    """(context, symbol, n) over all texts: what follows each full-length context, how often."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = Alphabet(signs).table
        tally = Tally()
        for part in blocks(batches, text_col):
            codes, begins = _code_points(part.column(text_col))
            symbols = table[codes].astype(np.int64)
            tally.add(_contexts(symbols, begins) * SYMBOLS + symbols)
        keys, counts = tally.merged()
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys // SYMBOLS), pa.array(keys % SYMBOLS), pa.array(counts)], ["context", "symbol", "n"]
        )

    found = docs.select(text_col).mapInArrow(run, "context long, symbol long, n long")
    return found.groupBy("context", "symbol").agg(F.sum("n").alias("n"))


class Tree:
    """The kept contexts with the distribution of the symbol after each."""

    def __init__(self, signs: list[int], levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[d]`` has the packed contexts of length d, sorted, and their symbol counts (contexts x symbols)."""
        self.alphabet = Alphabet(signs)
        total = levels[0][1].sum() if len(levels[0][0]) else 0
        #: Distributions: the one without context first, smoothed evenly over all symbols.
        root = (levels[0][1].sum(axis=0) + 1.0) / (total + SYMBOLS)
        self.chances = [root]
        #: For each packed context of TABLE_DEPTH symbols, its longest kept suffix.
        self.table = np.zeros(1, dtype=np.int32)
        #: The kept longer contexts of each length, sorted, and their distributions.
        self.longer: list[tuple[np.ndarray, np.ndarray]] = []
        for depth in range(1, DEPTH + 1):
            contexts, counts = levels[depth]
            shorter = np.array(self.chances)[self.states(contexts % SYMBOLS ** (depth - 1))]
            n = counts.sum(axis=1, keepdims=True)
            kinds = (counts > 0).sum(axis=1, keepdims=True)
            # Witten-Bell: as much weight for the shorter context as the context has kinds of successors
            chances = (counts + kinds * shorter) / (n + kinds)
            gain = (counts * np.log2(chances / shorter)).sum(axis=1)
            kept = (n[:, 0] >= least_count(total)) & (gain >= LEAST_GAIN)
            if depth > TABLE_DEPTH + 1:
                kept &= np.isin(contexts & (SYMBOLS ** (depth - 1) - 1), self.longer[-1][0])
            numbers = len(self.chances) + np.arange(kept.sum(), dtype=np.int32)
            if depth <= TABLE_DEPTH:
                self.table = np.tile(self.table, SYMBOLS)
                self.table[contexts[kept]] = numbers
            else:
                self.longer.append((contexts[kept], numbers))
            self.chances += list(chances[kept])
        self.logs = np.log10(np.array(self.chances)).astype(np.float32)
        self.chances = []

    def states(self, contexts: np.ndarray) -> np.ndarray:
        """The distribution of the longest kept suffix of each packed context."""
        out = self.table[contexts & (len(self.table) - 1)]
        at = np.arange(len(contexts))
        for depth, (kept, numbers) in enumerate(self.longer, TABLE_DEPTH + 1):
            if not len(kept):
                break
            own = contexts[at] & (SYMBOLS**depth - 1)
            place = np.minimum(np.searchsorted(kept, own), len(kept) - 1)
            found = kept[place] == own
            at = at[found]  # a longer context is kept only along with its suffixes
            out[at] = numbers[place[found]]
        return out


def _levels(grams: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the frequent contexts of every length; rarer ones do not reach the driver."""
    total = grams.agg(F.sum("n")).first()[0] or 0
    out = []
    for depth in range(DEPTH + 1):
        shorter = grams.withColumn("context", F.col("context") % SYMBOLS**depth)
        by_symbol = shorter.groupBy("context", "symbol").agg(F.sum("n").alias("n"))
        rows = by_symbol.groupBy("context").agg(
            F.sum("n").alias("all"), F.collect_list("symbol").alias("symbols"), F.collect_list("n").alias("counts")
        )
        found = rows.where(F.col("all") >= least_count(total)).orderBy("context").drop("all").toArrow()
        counts = np.zeros((len(found), SYMBOLS))
        for row, (symbols, n) in enumerate(zip(found["symbols"].to_pylist(), found["counts"].to_pylist())):
            counts[row, symbols] = n
        out.append((found["context"].to_numpy().astype(np.int64), counts))
    return out


def learn(docs: DataFrame, text_col: str = "text") -> Tree:
    """Learn a tree from all texts of ``docs``."""
    counted = write_shared(_count_signs(docs, text_col), "signs").where(~F.col("sign").isin(0, 32))
    signs = [r[0] for r in counted.orderBy(F.desc("n"), "sign").limit(SYMBOLS - GAP - 1).collect()]
    return Tree(signs, _levels(write_shared(_count_grams(docs, signs, text_col), "grams")))


def text_scores(tree: Tree, texts: pa.Array) -> np.ndarray:
    """The base-10 logarithm of the probability of each text."""
    codes, begins = _code_points(texts)
    symbols = tree.alphabet.table[codes]
    each = tree.logs[tree.states(_contexts(symbols.astype(np.int64), begins)), symbols].astype(np.float64)
    each[symbols == OTHER] -= np.log10(RARE)
    return np.add.reduceat(each, begins[:-1])


def score(docs: DataFrame, tree: Tree, text_col: str = "text") -> DataFrame:
    """``docs`` with score: the base-10 logarithm of the probability of each whole text.

    A text is its lower-cased words with single spaces and an end.  Each
    character is scored in the state of the longest kept suffix of what
    precedes it.  NULL and empty texts are an end alone.  A rare character
    shares its symbol's probability with all other code points.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tree)
    names = docs.columns

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches, text_col):
            found = text_scores(sent.value, part.column(text_col))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found)], [*names, "score"])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("score")).schema)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under ``root``, beside that by word frequency alone.

    Both models learn from the documents whose id's CRC-32 leaves a remainder
    other than 2 modulo 7; the others are held out.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    training = docs.where(~held_out)
    counts = write_shared(count_words(training), "word-counts")
    tree = spark.sparkContext.broadcast(learn(training))
    scored = score_words(docs, counts, others={"score": lambda texts: text_scores(tree.value, texts)})
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
