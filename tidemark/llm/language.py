"""Languages of the words of mixed-language texts, by a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.words import blocks

#: The training sample: texts per language, and words taken from each, from a place that the text's hash picks.
SAMPLE_TEXTS = 400
SAMPLE_WORDS = 150
BUCKETS = 1 << 16
#: Words scored together; a longer text is cut into windows of so many words.
WINDOW = 64
REMEMBERED = 400_000
MARKS = ".,;:!?\"'()[]|"
UNKNOWN = "und"
#: Most characters of a word; longer ones are cut.
LONGEST = 40
#: Letters and marks of scripts written without spaces: Thai to Myanmar, Khmer, kana and Chinese characters.
UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
#: What must be cut, and its pieces: a letter with the marks on it, or a run of other characters.
_UNCUT = re.compile(rf"[{UNSPACED}]|\S{{{LONGEST + 1}}}")
_PIECES = re.compile(rf"[{UNSPACED}](?:(?!\w)[{UNSPACED}]){{0,8}}|[^\s{UNSPACED}]{{1,{LONGEST}}}")


def _features(word: str, lexicon: dict[str, int]) -> list[int]:
    """Hashed affixes, n-grams and the word itself, and the language whose lexicon has the word."""
    word = word.strip(MARKS)
    framed = f"<{word}>"
    parts = [f"w{word}", f"l{lexicon.get(word, '')}"]
    parts += [f"p{word[:n]}" for n in (1, 2, 3)] + [f"s{word[-n:]}" for n in (1, 2, 3)]
    parts += [framed[i : i + 3] for i in range(len(framed) - 2)]
    return [crc32(p.encode("utf-8", "replace")) % BUCKETS for p in parts]


def _words_of(text: str) -> list[str]:
    """Lower-cased words; punctuation stays on them until their features are taken.

    In scripts without spaces every letter is a word of its own, and runs of
    more than LONGEST characters are cut into several words.
    """
    text = text.lower()
    return _PIECES.findall(text) if _UNCUT.search(text) else text.split()


def _emission(score: np.ndarray) -> np.ndarray:
    return np.exp(np.clip(score - score.max(axis=1, keepdims=True), -30, 0))


def _forward_backward(emission: np.ndarray, moves: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label chances of each word, and of each pair of neighbours summed over all windows.

    ``emission`` is (windows, words, labels), positive; ``real`` marks the
    words that are not padding.  Messages are scaled at every step.
    """
    rows, steps, labels = emission.shape
    ahead, behind = np.empty_like(emission), np.ones_like(emission)
    ahead[:, 0] = emission[:, 0]
    for t in range(steps):
        if t:
            ahead[:, t] = (ahead[:, t - 1] @ moves) * emission[:, t]
        ahead[:, t] /= ahead[:, t].sum(axis=1, keepdims=True)
    pairs = np.zeros((labels, labels))
    for t in range(steps - 2, -1, -1):
        after = emission[:, t + 1] * behind[:, t + 1]
        message = after @ moves.T
        message /= message.sum(axis=1, keepdims=True)
        on = real[:, t + 1, None]
        behind[:, t] = np.where(on, message, 1.0)
        scale = ((ahead[:, t] @ moves) * after).sum(axis=1, keepdims=True)
        pairs += (ahead[:, t] * on / scale).T @ after * moves
    chances = ahead * behind
    return chances / chances.sum(axis=2, keepdims=True), pairs


class Model:
    """Feature weights, transitions between the languages of neighbouring words, and a lexicon."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray, lexicon: dict[str, int]):
        self.languages, self.weights, self.moves, self.lexicon = languages, weights, moves, lexicon

    @cached_property
    def words(self) -> _Words:
        return _Words(self)


class _Words(dict):
    """Row of each word in a table of scores; row 0 is for words without a letter, which favour no language."""

    def __init__(self, model: Model):
        super().__init__()
        self.model = model
        self.scores = np.zeros((REMEMBERED, len(model.languages)), dtype=np.float32)
        self.used = 1
        self.pending: list[list[int]] = []  # features of the latest rows, not yet scored

    def __missing__(self, word: str) -> int:
        row = 0
        if any(map(str.isalpha, word)):
            row, self.used = self.used, self.used + 1
            if row == len(self.scores):
                self.scores = np.concatenate((self.scores, np.zeros_like(self.scores)))
            self.pending.append(_features(word, self.model.lexicon))
        self[word] = row
        return row

    def scored(self) -> np.ndarray:
        """The table, with the words met since the last call scored at once."""
        if self.pending:
            starts = np.cumsum([0, *map(len, self.pending[:-1])])
            flat = np.fromiter(chain.from_iterable(self.pending), dtype=np.int64)
            self.scores[self.used - len(self.pending) : self.used] = np.add.reduceat(self.model.weights[flat], starts)
            self.pending = []
        return self.scores

    def forget(self) -> None:
        """Start afresh once the table is full; called between blocks, whose rows are still in use."""
        if self.used >= REMEMBERED:
            self.clear()
            self.used = 1


def _train(texts: list[tuple[str, str]], rounds: int = 4, rate: float = 0.5) -> Model:
    """Fit a model to (language, words) samples by gradient ascent on the likelihood of mixed sequences.

    The samples are cut into runs of 4 to 30 words, shuffled and chained, so
    that the model also learns how languages follow each other.
    """
    languages = sorted({lang for lang, _ in texts})
    number = {lang: i for i, lang in enumerate(languages)}
    k, rng = len(languages), np.random.default_rng(7)
    counts: dict[str, np.ndarray] = {}
    runs = []
    for lang, text in sorted(texts):
        words = [w for w in (w.strip(MARKS) for w in _words_of(text)) if any(map(str.isalpha, w))][:SAMPLE_WORDS]
        for word in words:
            counts.setdefault(word, np.zeros(k))[number[lang]] += 1
        at = 0
        while at < len(words):
            n = int(rng.integers(4, 31))
            runs.append((number[lang], words[at : at + n]))
            at += n
    lexicon = {w: int(c.argmax()) for w, c in counts.items() if c.sum() >= 3 and c.max() >= 0.9 * c.sum()}
    known = {w: np.array(_features(w, lexicon)) for w in counts}
    weights, moves = np.zeros((BUCKETS, k)), np.zeros((k, k))
    seen, seen_moves = np.full((BUCKETS, k), 1e-3), np.full((k, k), 1e-3)
    for _ in range(rounds if k else 0):
        order = rng.permutation(len(runs))
        labels = np.concatenate([np.full(len(runs[i][1]), runs[i][0]) for i in order])
        words = [w for i in order for w in runs[i][1]]
        size = WINDOW * 64
        for a in range(0, len(words) - len(words) % WINDOW, size):
            own = words[a : min(a + size, len(words) - len(words) % WINDOW)]
            truth = np.eye(k)[labels[a : a + len(own)]]
            features = [known[w] for w in own]
            many = np.array([len(f) for f in features])
            flat, word = np.concatenate(features), np.repeat(np.arange(len(own)), many)
            score = np.add.reduceat(weights[flat], np.concatenate(([0], np.cumsum(many)[:-1])), axis=0)
            emission = _emission(score).reshape(-1, WINDOW, k)
            chances, pairs = _forward_backward(emission, np.exp(moves), np.ones(emission.shape[:2], dtype=bool))
            error = (truth - chances.reshape(-1, k))[word]
            slope = np.stack([np.bincount(flat, error[:, j], BUCKETS) for j in range(k)], axis=1) / len(own)
            true = truth.reshape(-1, WINDOW, k)
            slope_moves = (np.einsum("wti,wtj->ij", true[:, :-1], true[:, 1:]) - pairs) / len(own)
            seen += slope**2
            seen_moves += slope_moves**2
            weights += rate * slope / np.sqrt(seen)
            moves += rate * slope_moves / np.sqrt(seen_moves)
    return Model(languages, weights.astype(np.float32), np.exp(moves), lexicon)


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit a model to labelled texts; rows with a NULL text or language are ignored.

    Fits on a sample: about SAMPLE_TEXTS texts of each language, picked by
    their hash, with SAMPLE_WORDS neighbouring words of each.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = labelled.groupBy(lang_col).count().collect()  # a row a language, as many as the model has labels
    if not sizes:
        return _train([])
    size = F.element_at(F.create_map(*[F.lit(v) for row in sizes for v in row]), F.col(lang_col))
    chosen = labelled.withColumn("_hash", F.xxhash64(text_col))
    chosen = chosen.where(F.pmod("_hash", F.lit(1_000_003)) * size < F.lit(1_000_003 * SAMPLE_TEXTS))
    words = F.split(text_col, r"\s+")
    begin = F.pmod(F.col("_hash"), F.greatest(F.size(words) - SAMPLE_WORDS, F.lit(1))).cast("int") + 1
    excerpt = F.left(F.array_join(F.slice(words, begin, SAMPLE_WORDS), " "), F.lit(SAMPLE_WORDS * LONGEST))
    return _train([(r[0], r[1]) for r in chosen.select(lang_col, excerpt).collect()])


def label_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with lang_pred, score and spans.

    ``spans`` lists the runs of words in one language (lang, first, last), by
    word number from 0; letters of scripts without spaces, and each LONGEST
    characters of a longer word, count as words.  ``lang_pred`` is the language with the largest mean
    chance over the words that have a letter, and ``score`` that mean.  A NULL
    text or one without letters is ``und`` with score 0 and no spans.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != text_col]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for part in blocks(batches, text_col):
            columns = _label(own, [t or "" for t in part.column(text_col).to_pylist()])
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in names), *columns], [*names, "lang_pred", "score", "spans"]
            )

    spans = F.lit(None).cast("array<struct<lang:string,first:int,last:int>>")
    schema = docs.select(*names, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), spans.alias("spans")).schema
    return docs.mapInArrow(run, schema)


def _label(model: Model, texts: list[str]) -> tuple[pa.Array, pa.Array, pa.Array]:
    languages = np.array([*model.languages, UNKNOWN], dtype=object)
    k = len(model.languages)
    words = [_words_of(t) for t in texts]
    many = np.array([len(w) for w in words])
    first = np.concatenate(([0], np.cumsum(many)))
    chances, lettered = np.zeros((first[-1], k)), np.zeros(first[-1], dtype=bool)
    if k and first[-1]:
        model.words.forget()
        rows = np.fromiter(map(model.words.__getitem__, chain.from_iterable(words)), dtype=np.int64, count=first[-1])
        lettered = rows > 0
        place = np.arange(first[-1]) - np.repeat(first[:-1], many)
        windows = -(-many // WINDOW)
        row = np.repeat(np.cumsum(windows) - windows, many) + place // WINDOW
        emission, real = np.ones((windows.sum(), WINDOW, k)), np.zeros((windows.sum(), WINDOW), dtype=bool)
        emission[row, place % WINDOW] = _emission(model.words.scored()[rows])
        real[row, place % WINDOW] = True
        chances = _forward_backward(emission, model.moves, real)[0][row, place % WINDOW]
    sums = np.concatenate((np.zeros((1, k)), np.cumsum(chances * lettered[:, None], axis=0)))
    letters = np.concatenate(([0], np.cumsum(lettered)))
    n = np.diff(letters[first])
    means = np.diff(sums[first], axis=0) / np.maximum(n, 1)[:, None] if k else np.zeros((len(texts), 1))
    known = (n > 0) & (k > 0)
    best = np.where(known, means.argmax(axis=1), k)
    score = np.where(known, np.clip(means.max(axis=1), 0, 1), 0.0)
    label = chances.argmax(axis=1) if k else np.zeros(first[-1], dtype=np.int64)
    text = np.repeat(np.arange(len(texts)), many)
    shown = known[text]
    begins = np.ones(first[-1], dtype=bool)
    begins[1:] = (label[1:] != label[:-1]) | (text[1:] != text[:-1])
    ends = np.append(begins[1:], True)[: first[-1]]
    begins, ends = np.flatnonzero(begins & shown), np.flatnonzero(ends & shown)
    runs = pa.StructArray.from_arrays(
        [
            pa.array(languages[label[begins]], pa.string()),
            pa.array(begins - first[text[begins]], pa.int32()),
            pa.array(ends - first[text[begins]], pa.int32()),
        ],
        ["lang", "first", "last"],
    )
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(begins, first), pa.int32()), runs)
    return pa.array(languages[best], pa.string()), pa.array(score), spans


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document under ``root``.

    Learns from the documents whose id's CRC-32 is not a multiple of 5; the
    others are held out.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    model = learn(docs.where(~held_out))
    return label_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
