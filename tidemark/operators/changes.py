"""Changes over fixed row offsets and calendar anchors.

All functions here return column expressions over one window ordering,
``partitionBy(keys).orderBy(date)``; callers put them in a single
projection so Spark evaluates every change after one shuffle and one sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div, stack_rows

PERIODS = (1, 7, 30, 90, 365, 730, 1095, 1460, 1825)
CAGR_YEARS = (2, 4)


def series_window(keys: list[str], date_col: str = "date"):
    return Window.partitionBy(*keys).orderBy(date_col)


def fraction_change(value: Column, earlier: Column) -> Column:
    """value / earlier - 1; NULL if either is NULL or earlier is 0."""
    return safe_div(value, earlier) - F.lit(1.0)


def period_change_col(filled: str, n: int, w) -> Column:
    """Fractional change over ``n`` rows of an already forward-filled column."""
    return fraction_change(F.col(filled), F.lag(filled, n).over(w))


def anchored_base(value: str, anchor: Column, w) -> Column:
    """Value on the anchor day (1 January or the 1st) of the row's period, if that row exists.

    The latest anchor row at or before the current row is found with one
    running ``last`` over the same ordering as every other change, so no
    extra partitioning by year or month is introduced.
    """
    date = F.col("date")
    mark = F.when(date == anchor, F.struct(date.alias("d"), F.col(value).alias("v")))
    seen = F.last(mark, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return F.when(seen["d"] == anchor, seen["v"])


def ytd_change_col(value: str, w) -> Column:
    base = anchored_base(value, F.trunc(F.col("date"), "year"), w)
    return fraction_change(F.col(value), base)


def mtd_change_col(value: str, w) -> Column:
    base = anchored_base(value, F.trunc(F.col("date"), "month"), w)
    return fraction_change(F.col(value), base)


def yoy_change_pct_col(value: str, w) -> Column:
    """Percent change against 365 rows earlier, no filling."""
    return F.lit(100.0) * fraction_change(F.col(value), F.lag(value, 365).over(w))


def cagr_col(value: str, years: int, w) -> Column:
    """(value / value 365*years rows back)^(1/years) - 1; NULL for a negative ratio."""
    ratio = safe_div(F.col(value), F.lag(value, 365 * years).over(w))
    return F.when(ratio >= 0, F.pow(ratio, F.lit(1.0 / years)) - F.lit(1.0))


def with_filled(long_df: DataFrame, keys: list[str], value: str = "value", out: str = "_filled") -> DataFrame:
    w = series_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    return long_df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def period_change(long_df: DataFrame, keys: list[str], periods=PERIODS) -> DataFrame:
    """One row per (keys, period, date): fractional change of forward-filled values."""
    w = series_window(keys)
    filled = with_filled(long_df, keys)
    items = [(n, [period_change_col("_filled", n, w)]) for n in periods]
    out = stack_rows(filled, [*keys, "date"], "period", items, ["change"])
    return out.select(*keys, F.col("period").cast("int").alias("period"), "date", "change")


def ytd_change(long_df: DataFrame, keys: list[str]) -> DataFrame:
    w = series_window(keys)
    return long_df.select(*keys, "date", ytd_change_col("value", w).alias("ytd_change"))


def mtd_change(long_df: DataFrame, keys: list[str]) -> DataFrame:
    w = series_window(keys)
    return long_df.select(*keys, "date", mtd_change_col("value", w).alias("mtd_change"))


def yoy_change(long_df: DataFrame, keys: list[str]) -> DataFrame:
    w = series_window(keys)
    return long_df.select(*keys, "date", yoy_change_pct_col("value", w).alias("yoy_change_pct"))


def rolling_cagr(long_df: DataFrame, keys: list[str], years=CAGR_YEARS) -> DataFrame:
    """One row per (keys, years, date): compound annual growth over 365*years rows."""
    w = series_window(keys)
    items = [(y, [cagr_col("value", y, w)]) for y in years]
    out = stack_rows(long_df, [*keys, "date"], "years", items, ["cagr"])
    return out.select(*keys, F.col("years").cast("int").alias("years"), "date", "cagr")


def change_columns(keys: list[str]) -> list[Column]:
    """The twelve change measures, to be evaluated over a frame holding ``value`` and ``_filled``."""
    w = series_window(keys)
    cols = [period_change_col("_filled", n, w).alias(f"change_{n}d") for n in PERIODS]
    cols += [
        ytd_change_col("value", w).alias("ytd_change"),
        mtd_change_col("value", w).alias("mtd_change"),
        yoy_change_pct_col("value", w).alias("yoy_change_pct"),
    ]
    return cols


CHANGE_PANEL_COLUMNS = [f"change_{n}d" for n in PERIODS] + ["ytd_change", "mtd_change", "yoy_change_pct"]


def change_panel(long_df: DataFrame, keys: list[str]) -> DataFrame:
    """All twelve changes of every series on every date, one wide row each."""
    filled = with_filled(long_df, keys)
    return filled.select(*keys, "date", *change_columns(keys))
