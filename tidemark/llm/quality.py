"""Quality rules whose thresholds adapt to each language and source.

What counts as normal differs between languages and sources, so no rule has
a fixed cutoff.  Every group's own quantiles, taken from mergeable sketches
of all its documents, set the range outside which a document is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import write_shared

SEPARATORS = r"[ \t\n\x0B\f\r]+"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Smallest spread between the quartiles that a group is taken to have, per measure.
#: Without it, a group of very even documents would reject harmless ones.
LEAST_SPREAD = {"word_length": 0.25, "symbols_per_word": 0.02, "repeated_line_share": 0.15, "repeated_word_share": 0.12}
GROUP = ("lang", "source")


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with its text measures: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    ``n_repeat_words`` counts the words covered by three-word windows that
    occur more than once.  A window's words are compared by a 64-bit hash.
    Sorting (hash, position) pairs brings equal windows together, so the work
    grows as n log n in the length of a text.  NULL texts have no words.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), SEPARATORS), "")
    lines = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = docs.withColumns({"_words": words, "_lines": lines})
    windows = F.transform(
        F.sequence(F.lit(0), F.size("_words") - 3),
        lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    out = out.withColumn("_windows", F.when(F.size("_words") > 3, windows))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("_ordered", F.when(repeated, ordered))
    met_again = F.filter(
        "_ordered",
        lambda x, i: x["h"].eqNullSafe(F.get("_ordered", i + 1)["h"]) | x["h"].eqNullSafe(F.get("_ordered", i - 1)["h"]),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(met_again, lambda x: x["i"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    return out.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.char_length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.coalesce(F.regexp_count(text_col, F.lit(SYMBOLS)), F.lit(0)).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
            "_n_lines": F.size("_lines"),
        }
    ).drop("_words", "_lines", "_windows", "_ordered")


def _rates() -> dict[str, F.Column]:
    words = "n_words"
    return {
        "word_length": F.try_divide("word_chars", words),
        "symbols_per_word": F.try_divide("n_symbols", words),
        "repeated_line_share": F.try_divide("n_dup_lines", "_n_lines"),
        "repeated_word_share": F.try_divide("n_repeat_words", words),
    }


def thresholds(measured: DataFrame, reach: float, min_group: int) -> DataFrame:
    """(lang, source) with the lowest and highest accepted value of every rate.

    One sketch per group and rate is built where the rows lie, and only
    sketches are shuffled.  The groups' sketches are merged into one per
    language and one over everything; a group with fewer than ``min_group``
    documents uses the next wider one that has as many.
    """
    rates = _rates()
    groups = measured.groupBy(*GROUP).agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(c, F.lit(2048)).alias(r) for r, c in rates.items()]
    )
    groups = write_shared(groups, "quality-sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(r).alias(r) for r in rates]]
    wider = F.struct("n", *rates)
    by_language = groups.groupBy("lang").agg(*merged).select(F.col("lang").alias("_lang"), wider.alias("l"))
    overall = groups.agg(*merged).select(wider).scalar()
    out = (
        groups.select(*GROUP, wider.alias("g"))
        .join(by_language, F.col("lang").eqNullSafe(F.col("_lang")))
        .withColumn(
            "used",
            F.when(F.col("g.n") >= min_group, F.col("g")).when(F.col("l.n") >= min_group, F.col("l")).otherwise(overall),
        )
    )
    limits = []
    for rate in rates:
        low, high = (F.kll_sketch_get_quantile_double(f"used.{rate}", F.lit(q)) for q in (0.25, 0.75))
        spread = reach * F.greatest(high - low, F.lit(LEAST_SPREAD[rate]))
        limits.append(F.struct((low - spread).alias("low"), (high + spread).alias("high")).alias(f"_{rate}"))
    return out.select(*[F.col(c).alias(f"_{c}") for c in GROUP], *limits)


def judge(measured: DataFrame, reach: float = 3.0, min_group: int = 100) -> DataFrame:
    """``measured`` with base_failed and kept.

    ``base_failed``: fewer than 50 words, or more than half of the words
    repeated.  The other documents are kept if each rate lies within
    ``reach`` times the distance between its group's quartiles of them.
    Needs columns lang and source; NULL is a group like any other.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    limits = write_shared(thresholds(measured.where(~F.col("base_failed")), reach, min_group), "quality-limits")
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left"
    )
    within = F.lit(True)
    for rate, value in _rates().items():
        within &= value.between(F.col(f"_{rate}.low"), F.col(f"_{rate}.high"))
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(False))).select(
        *measured.columns, "kept"
    )


def verdicts(docs: DataFrame, id_col: str = "doc_id", reach: float = 3.0, min_group: int = 100) -> DataFrame:
    """(id_col, measures, base_failed, kept) of every row of ``docs``.

    The measures are stored once, without the texts, and read three times.
    """
    measured = measure(docs.select(id_col, "text", *GROUP)).drop("text")
    return judge(write_shared(measured, "quality-measures"), reach, min_group).drop(*GROUP, "_n_lines")


def drop_low_quality(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the rejected documents; rows with a NULL id are rejected, as nothing can refer to them."""
    kept = verdicts(docs, id_col).where("kept").select(id_col).distinct()
    return docs.join(kept, id_col, "left_semi").select(*docs.columns)


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures and the verdict on every document under ``root``."""
    return verdicts(spark.read.parquet(f"{root}/documents.parquet"))
