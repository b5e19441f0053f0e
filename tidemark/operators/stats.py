"""Whole-history statistics of each series: percentile rank and z-score.

The sample of a series is its non-null values dated on or after a start
date, later dates included (so these are descriptive, not for backtests).
Rows outside the sample keep their place with NULL statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.operators.changes import CHANGE_PANEL_COLUMNS, change_columns, with_filled

DEFAULT_START = "2012-11-28"
RANK_GRID = 200


def _in_sample(start_date: str) -> Column:
    return F.col("value").isNotNull() & (F.col("date") >= F.lit(start_date).cast("date"))


def percentile_rank_col(keys: list[str], start_date: str = DEFAULT_START) -> Column:
    """(average 1-based rank among ties) / sample size, NULL outside the sample.

    Out-of-sample rows sort first (flag 0), so within one ordering of the
    series by (flag, value): rank() is ``below + m + 1`` and a RANGE frame up
    to the current row counts ``below + ties + m``, where ``m`` is the number
    of out-of-sample rows.  Their mean minus ``m`` is the tie-averaged rank.
    """
    flag = F.when(_in_sample(start_date), F.lit(1)).otherwise(F.lit(0))
    by_value = Window.partitionBy(*keys).orderBy(flag, F.col("value"))
    upto_peers = by_value.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    n_in = F.count(F.when(flag == 1, 1)).over(whole)
    n_out = F.count(F.when(flag == 0, 1)).over(whole)
    avg_rank = (F.rank().over(by_value) + F.count(F.lit(1)).over(upto_peers)) / F.lit(2.0) - n_out
    return F.when(flag == 1, safe_div(avg_rank, n_in))


def zscore_col(keys: list[str], start_date: str = DEFAULT_START) -> Column:
    """(value - mean) / sample std over the sample; NULL if fewer than 2 values or std is 0."""
    sample = F.when(_in_sample(start_date), F.col("value"))
    whole = Window.partitionBy(*keys)
    mean = F.avg(sample).over(whole)
    std = F.stddev_samp(sample).over(whole)
    n = F.count(sample).over(whole)
    return F.when(_in_sample(start_date) & (n >= 2) & (std != 0), (F.col("value") - mean) / std)


def percentile_rank(long_df: DataFrame, keys: list[str], start_date: str = DEFAULT_START) -> DataFrame:
    return long_df.select(*keys, "date", percentile_rank_col(keys, start_date).alias("pct_rank"))


def zscore(long_df: DataFrame, keys: list[str], start_date: str = DEFAULT_START) -> DataFrame:
    return long_df.select(*keys, "date", zscore_col(keys, start_date).alias("zscore"))


def percentile_rank_approx(
    long_df: DataFrame, keys: list[str], start_date: str = DEFAULT_START, grid: int = RANK_GRID,
    accuracy: int = 20000,
) -> DataFrame:
    """Percentile rank from a per-series quantile sketch instead of a sort by value.

    One mergeable aggregate per series computes ``grid + 1`` quantile cut
    points; every row is then placed between the cuts.  With F the share of
    cuts at or below a value and F- the share strictly below it, the rank is
    (F- + F) / 2 + 1 / (2 n), within 1 / grid + 1 / accuracy of the exact
    tie-averaged rank, monotone in the value, and clamped to [0, 1].
    """
    in_sample = _in_sample(start_date)
    probs = [i / grid for i in range(grid + 1)]
    sketch = (
        long_df.where(in_sample)
        .groupBy(*keys)
        .agg(
            F.percentile_approx("value", probs, accuracy).alias("_cuts"),
            F.count("value").alias("_n"),
        )
    )
    placed = _with_places(long_df.join(sketch, keys, "left"), grid + 1)
    share_le = (F.col("_upto") - 1) / F.lit(float(grid))
    share_lt = F.greatest(F.col("_below") - 1, F.lit(0)) / F.lit(float(grid))
    est = (share_le + share_lt) / F.lit(2.0) + F.lit(0.5) / F.col("_n")
    clamped = F.least(F.greatest(est, F.lit(0.0)), F.lit(1.0))
    return placed.select(*keys, "date", F.when(in_sample, clamped).alias("pct_rank"))


def _with_places(rows: DataFrame, size: int) -> DataFrame:
    """Add the number of ``_cuts`` up to ``value`` (``_upto``) and below it (``_below``).

    The cuts are in order, so each step of a binary search settles one bit of
    both numbers: 8 comparisons for 201 cuts instead of a pass over them all.
    """
    rows = rows.select("*", F.lit(0).alias("_upto"), F.lit(0).alias("_below"))
    for bit in reversed(range(size.bit_length())):
        step = F.lit(1 << bit)
        next_upto, next_below = (F.get("_cuts", F.col(c) + step - 1) for c in ("_upto", "_below"))
        rows = rows.withColumns({
            "_upto": F.col("_upto") + F.when(next_upto <= F.col("value"), step).otherwise(0),
            "_below": F.col("_below") + F.when(next_below < F.col("value"), step).otherwise(0),
        })
    return rows


ANALYSIS_COLUMNS = ["value", *CHANGE_PANEL_COLUMNS, "pct_rank", "zscore"]


def analysis_panel(long_df: DataFrame, keys: list[str], start_date: str = DEFAULT_START) -> DataFrame:
    """Value, twelve changes, percentile rank and z-score per row, in one projection."""
    filled = with_filled(long_df, keys)
    return filled.select(
        *keys,
        "date",
        "value",
        *change_columns(keys),
        percentile_rank_col(keys, start_date).alias("pct_rank"),
        zscore_col(keys, start_date).alias("zscore"),
    )
