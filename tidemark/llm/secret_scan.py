"""Secrets in texts: candidates by form, false positives removed by a random forest."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import write_shared

LEAST_CHARS = 12
#: An unbroken run of key characters; a candidate is one with a digit.
RUN = rf"([A-Za-z0-9+/_\-]{{{LEAST_CHARS},}}={{0,2}})"
CONTEXT_WORDS = {
    "names_secret": r"pass|pwd|secret|token|key|auth|credential|bearer|private",
    "names_sample": r"example|sample|dummy|fake|test|placeholder|changeme|xxxx",
    "assigned": r"[=:]",
}
#: Changes of character kind from one character to the next.
TRANSITIONS = {
    "letter_to_digit": "(?=[A-Za-z][0-9])",
    "digit_to_letter": "(?=[0-9][A-Za-z])",
    "lower_to_upper": "(?=[a-z][A-Z])",
    "upper_to_lower": "(?=[A-Z][a-z])",
    "digit_to_digit": "(?=[0-9][0-9])",
    "vowel_to_consonant": "(?=[aeiouAEIOU][b-df-hj-np-tv-zB-DF-HJ-NP-TV-Z])",
}
#: Labelled findings used for training at most, picked by their hash.
TRAINING_ROWS = 20_000
#: A word of the dictionary occurs so often in the texts at least.
DICTIONARY_COUNT = 20


def dictionary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word): letter-only words of three letters or more that all texts together use often."""
    words = docs.select(F.explode(F.split(text_col, r"[^\p{L}]+")).alias("word")).where(F.length("word") >= 3)
    counted = words.groupBy("word").agg(F.count("*").alias("n")).groupBy(F.lower("word").alias("word")).agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= DICTIONARY_COUNT).select("word")


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """(id_col, position, value, before, after, path): every run that looks like a key, with its neighbours.

    ``position`` is the number of the run's word in its text, from 0; a word
    such as a URL or minified JSON may hold several.  ``before`` and ``after``
    reach to the runs next to it in its own word, these included; where there
    is none, they go on with the two words before and the one after.
    """
    words = docs.select(
        id_col, F.coalesce(F.col(path_col).cast("string"), F.lit("")).alias("path"), F.split(text_col, r"\s+").alias("words")
    )
    keyed = F.filter(
        F.sequence(F.lit(0), F.size("words") - 1),
        lambda i: (F.length(F.get("words", i)) >= LEAST_CHARS) & F.get("words", i).rlike("[0-9]"),
    )
    near = F.transform(
        keyed,
        lambda i: F.struct(
            i.alias("position"),
            # A word has no spaces: put around its runs, they cut it into gaps (even places) and runs (odd places).
            F.split(F.regexp_replace(F.get("words", i), RUN, " $1 "), " ").alias("parts"),
            F.concat_ws(" ", F.get("words", i - 2), F.get("words", i - 1)).alias("left"),
            F.coalesce(F.get("words", i + 1), F.lit("")).alias("right"),
        ),
    )
    found = words.where(F.size("words") > 0).select(id_col, "path", F.explode(near).alias("c")).select(id_col, "path", "c.*")
    last = F.size("parts") - 2
    runs = F.transform(
        F.filter(F.sequence(F.lit(1), last, F.lit(2)), lambda i: F.get("parts", i).rlike("[0-9]")),
        lambda i: F.struct(
            F.get("parts", i).alias("value"),
            F.concat_ws(" ", F.when(i == 1, F.col("left")), F.concat_ws("", F.get("parts", i - 2), F.get("parts", i - 1))).alias("before"),
            F.concat_ws(" ", F.concat_ws("", F.get("parts", i + 1), F.get("parts", i + 2)), F.when(i == last, F.col("right"))).alias("after"),
        ),
    )
    found = found.where(last > 0).select(id_col, "path", "position", F.explode(runs).alias("run"))
    return found.select(id_col, "position", "run.value", "run.before", "run.after", "path")


def _with_features(found: DataFrame, known_words: DataFrame) -> tuple[DataFrame, list[str]]:
    """``found`` with numeric features of length, transitions, dictionary coverage, path and neighbours."""
    length = F.length("value")
    features = {name: F.regexp_count("value", F.lit(pattern)) / length for name, pattern in TRANSITIONS.items()}
    features |= {
        "chars": length,
        "distinct_chars": F.size(F.array_distinct(F.split("value", ""))) / length,
        "digit_share": F.regexp_count("value", F.lit("[0-9]")) / length,
        "hex": F.col("value").rlike("^[0-9a-f]+$|^[0-9A-F]+$"),
        "path_depth": F.regexp_count("path", F.lit("/")),
        "path_sample": F.lower("path").rlike("test|example|sample|doc|spec|fixture|mock"),
    }
    features |= {name: F.lower("before").rlike(pattern) for name, pattern in CONTEXT_WORDS.items()}
    features |= {"after_" + name: F.lower("after").rlike(pattern) for name, pattern in CONTEXT_WORDS.items()}
    out = found.withColumns({name: column.cast("double") for name, column in features.items()})
    parts = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("value"), F.lit("([a-z]{3,})"), 1)))
    covered = (
        found.select("value")
        .distinct()
        .select("value", parts.alias("word"))
        .join(known_words, "word")
        .groupBy("value")
        .agg((F.sum(F.length("word")) / F.first(length)).alias("covered"))
    )
    return out.join(covered, "value", "left").fillna(0.0, ["covered"]), [*features, "covered"]


def train(findings: DataFrame, known_words: DataFrame, label_col: str = "is_secret") -> PipelineModel | None:
    """A forest fitted to labelled findings, candidates with a 0/1 label; None without any.

    Fits on TRAINING_ROWS of them at most.  Rows without a label are ignored.
    """
    sample = findings.where(F.col(label_col).isNotNull()).orderBy(F.xxhash64("value", "before", "after")).limit(TRAINING_ROWS)
    rows, names = _with_features(sample, known_words)
    rows = write_shared(rows.select(*names, F.col(label_col).cast("double").alias("label")), "findings")
    if rows.isEmpty():
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=11, labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=names, outputCol="features"), forest]).fit(rows)


def scan(
    docs: DataFrame, findings: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source"
) -> DataFrame:
    """Every candidate in ``docs`` with probability (of being a secret) and is_secret (above one half).

    ``findings`` are labelled candidates in the form that ``candidates``
    returns, with is_secret 0 or 1.  NULL texts have no candidates, a NULL
    path counts as empty, and repeated rows are all scanned.  Without any
    labelled finding nothing can be ruled out: every candidate has
    probability 1.
    """
    known_words = write_shared(dictionary(docs, text_col), "dictionary")
    found = write_shared(candidates(docs, id_col, text_col, path_col), "candidates")
    columns = [id_col, "position", "value", "before", "after", "path"]
    model = train(findings, known_words)
    if model is None:
        scored = found.withColumn("probability", F.lit(1.0))
    else:
        rows = model.transform(_with_features(found, known_words)[0])
        chances = vector_to_array("probability")
        scored = rows.select(*columns, F.coalesce(F.get(chances, F.lit(1)), F.lit(0.0)).alias("probability"))
    return scored.select(*columns, "probability", (F.col("probability") > 0.5).alias("is_secret"))
