"""Trailing-window statistics over row and calendar frames.

Row windows follow the full-window rule: an output exists only when all
``n`` rows of the frame hold a value, so the first ``n - 1`` rows are NULL
and one NULL blanks the next ``n`` outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import full_window
from tidemark.operators.windows import window_means, with_rolling_medians, with_window_range

# Series and row windows of the standard moving averages.
PRICE_MA_WINDOWS = (7, 50, 100, 200, 1400)
ACTIVITY_MA_SERIES = (
    "HashRate",
    "AdrActCnt",
    "TxCnt",
    "TxTfrValAdjUSD",
    "TxTfrValMeanUSD",
    "FeeMeanUSD",
    "FeeMeanNtv",
    "IssContNtv",
    "RevUSD",
)
ACTIVITY_MA_WINDOWS = (7, 30, 365)

# Value-to-transactions ratios and their median windows.
MEDIAN_WINDOWS = (("NVTAdj", 730), ("NVTAdj90", 365))


def trailing(keys: list[str], n: int, date_col: str = "date"):
    return Window.partitionBy(*keys).orderBy(date_col).rowsBetween(-(n - 1), 0)


def rolling_mean_col(value: str, n: int, keys: list[str]) -> Column:
    """Mean of the ``n`` rows ending at the current one, NULL unless all are non-null."""
    w = trailing(keys, n)
    return full_window(F.avg(value).over(w), F.count(value).over(w), n)


def moving_average(long_df: DataFrame, keys: list[str], spec=None) -> DataFrame:
    """One row per (keys, window, date) for the configured series and windows.

    ``spec`` maps a series name to its windows; by default price gets 7 to
    1400 rows and nine activity series get 7, 30 and 365 rows.  Each group
    of series sharing a window set is one branch, so no frame is computed
    for a series that does not ask for it.
    """
    if spec is None:
        spec = {"PriceUSD": PRICE_MA_WINDOWS, **{s: ACTIVITY_MA_WINDOWS for s in ACTIVITY_MA_SERIES}}
    groups: dict[tuple, list[str]] = {}
    for series, windows in spec.items():
        groups.setdefault(tuple(windows), []).append(series)
    out = None
    for windows, names in groups.items():
        part = long_df.where(F.col("series").isin(names))
        part = window_means(part.select(*keys, "date", "value"), keys, ["value"], list(windows))
        part = part.select(*keys, "window", "date", F.col("mean_value").alias("ma"))
        out = part if out is None else out.unionByName(part)
    return out


def rolling_median(long_df: DataFrame, keys: list[str], spec=MEDIAN_WINDOWS, approx: bool = False) -> DataFrame:
    """One row per (keys, window, date): exact trailing medians, or with ``approx`` the lower
    middle window value (rank n // 2), which is within one rank of the median and needs
    no averaging."""
    out = None
    for series, n in spec:
        part = long_df.where(F.col("series") == series)
        part = with_rolling_medians(part, keys, [("value", n, "median")], lower_middle=approx).select(
            *keys, F.lit(n).cast("int").alias("window"), "date", "median"
        )
        out = part if out is None else out.unionByName(part)
    return out


def high_low_52w(long_df: DataFrame, keys: list[str], days: int = 364) -> DataFrame:
    """Min and max of non-null values dated within [date - 364 days, date].

    Series are on gap-free daily calendars, so the 365 calendar days are the
    365 rows ending at the date.
    """
    out = with_window_range(long_df.select(*keys, "date", "value"), keys, "value", days + 1, "low_52w", "high_52w")
    return out.select(*keys, "date", "low_52w", "high_52w")
