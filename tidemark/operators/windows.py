"""Trailing windows of any length in a fixed number of passes.

Spark re-aggregates the whole frame of a sliding ``ROWS BETWEEN n-1 PRECEDING``
aggregate for every row, which costs rows * n.  Here the rows of a series are
cut into blocks of n.  A window of n rows then consists of the newest rows of
one block and the first rows of the next, and both are running aggregates
within a block.  That takes four Window nodes for all sizes together, each
linear in the rows, whatever n is.  Nothing is subtracted, so no precision is
lost to cancellation, and any aggregate whose parts can be combined will do.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OLDER, NEWER = "_older", "_newer"


def in_halves(df: DataFrame, keys: list[str], sizes: list[int], parts: dict[str, Column], date_col: str = "date",
              once: str | None = None) -> DataFrame:
    """Every row once per window size (``window``), with the aggregates ``parts`` of its window in two halves.

    ``_newer`` is a struct of the aggregates over the window's rows in the
    row's own block, ``_older`` over those in the block before it, NULL if
    there are none.  At the start of a series the halves cover the rows that exist.
    The column ``once`` stays only in the rows of the first size: the sorts
    here hold whole series, so a wide one should not be in them for every size.
    """
    rows = df.withColumn("_row", F.row_number().over(Window.partitionBy(*keys).orderBy(date_col)) - 1)
    rows = rows.select("*", F.explode(F.array(*[F.lit(n) for n in sizes])).alias("window"))
    if once:
        rows = rows.withColumn(once, F.when(F.col("window") == sizes[0], F.col(once)))
    rows = rows.withColumn("_place", F.col("_row") % F.col("window")).withColumn("_block", F.col("_row") - F.col("_place"))
    block = Window.partitionBy(*keys, "window", "_block")
    to_end = block.orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, 0)
    from_start = block.orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    across = Window.partitionBy(*keys, "window").orderBy("_block", "_place")
    rows = rows.withColumn("_to_end", F.struct(*[part.over(to_end).alias(name) for name, part in parts.items()]))
    rows = rows.withColumn(NEWER, F.struct(*[part.over(from_start).alias(name) for name, part in parts.items()]))
    before = F.coalesce(*[F.when(F.col("window") == n, F.lag("_to_end", n - 1).over(across)) for n in sizes])
    two_blocks = (F.col("_block") > 0) & (F.col("_place") < F.col("window") - 1)
    return rows.withColumn(OLDER, F.when(two_blocks, before)).drop("_row", "_place", "_block", "_to_end")


def window_means(df: DataFrame, keys: list[str], values: list[str], sizes: list[int], date_col: str = "date",
                 once: str | None = None) -> DataFrame:
    """Every row once per size (``window``), with ``mean_<value>`` over the window, NULL unless all its rows hold values.

    The column ``once`` stays only in the rows of the first size.
    """
    parts = {f"{kind}_{v}": of(v) for v in values for kind, of in (("sum", F.sum), ("count", F.count))}
    halves = in_halves(df, keys, sizes, parts, date_col, once)

    def total(name: str) -> Column:
        return F.coalesce(F.col(f"{OLDER}.{name}"), F.lit(0)) + F.coalesce(F.col(f"{NEWER}.{name}"), F.lit(0))

    means = [F.when(total(f"count_{v}") == F.col("window"), total(f"sum_{v}") / F.col("window")).alias(f"mean_{v}") for v in values]
    return halves.select("*", *means).drop(OLDER, NEWER)


def with_window_mean(df: DataFrame, keys: list[str], src: str, n: int, out: str, date_col: str = "date") -> DataFrame:
    """Add ``out`` = mean of ``src`` over the n rows ending at each row, NULL unless all n hold values."""
    return window_means(df, keys, [src], [n], date_col).withColumnRenamed(f"mean_{src}", out).drop("window")


def with_window_range(df: DataFrame, keys: list[str], src: str, n: int, low: str, high: str, date_col: str = "date") -> DataFrame:
    """Add ``low`` and ``high`` = extremes of the non-null values of ``src`` among the n rows ending at each row."""
    halves = in_halves(df, keys, [n], {"low": F.min(src), "high": F.max(src)}, date_col)
    return halves.select(
        *df.columns,
        F.least(f"{OLDER}.low", f"{NEWER}.low").alias(low),
        F.greatest(f"{OLDER}.high", f"{NEWER}.high").alias(high),
    )


def _running_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Means and centred moments (x, y, xx, yy, xy) of the rows up to each one; all columns run side by side."""
    out = np.empty((5, *x.shape))
    mean_x, mean_y, xx, yy, xy = np.zeros((5, x.shape[1]))
    for i in range(len(x)):
        from_x, from_y = x[i] - mean_x, y[i] - mean_y
        mean_x = mean_x + from_x / (i + 1)
        mean_y = mean_y + from_y / (i + 1)
        rest_y = y[i] - mean_y
        xx = xx + from_x * (x[i] - mean_x)
        yy = yy + from_y * rest_y
        xy = xy + from_x * rest_y
        out[:, i] = mean_x, mean_y, xx, yy, xy
    return out


def sliding_correlations(x: np.ndarray, y: np.ndarray, n: int) -> np.ndarray:
    """Pearson correlation of the n pairs ending at each place; NaN before the n-th or if a side is constant.

    Windows are halved as in :func:`in_halves`.  Means and centred moments of
    two halves combine without loss, so a constant side has a moment of exactly 0.
    """
    blocks = -(-len(x) // n)
    sides = np.full((2, blocks * n), np.nan)
    sides[:, : len(x)] = x, y
    x_cut, y_cut = (side.reshape(blocks, n).T for side in sides)
    newer = _running_moments(x_cut, y_cut)
    to_end = _running_moments(x_cut[::-1], y_cut[::-1])[:, ::-1]
    older = np.zeros_like(newer)
    older[:, :-1, 1:] = to_end[:, 1:, :-1]
    n_new = np.arange(1, n + 1)[:, None]
    weight = n_new * (n - n_new) / n
    apart_x, apart_y = older[0] - newer[0], older[1] - newer[1]
    xx = older[2] + newer[2] + apart_x * apart_x * weight
    yy = older[3] + newer[3] + apart_y * apart_y * weight
    xy = older[4] + newer[4] + apart_x * apart_y * weight
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = np.where((xx > 0) & (yy > 0), np.clip(xy / (np.sqrt(xx) * np.sqrt(yy)), -1.0, 1.0), np.nan)
    corr = corr.T.ravel()[: len(x)]
    corr[: n - 1] = np.nan
    return corr


def sliding_medians(values: list[float], n: int, lower_middle: bool = False) -> list[float | None]:
    """Median of the n values ending at each place; None before the n-th and where one of the n is NaN.

    The window's values stay sorted: each step takes one out and puts one in.
    With ``lower_middle`` an even window gives the lower of its middle values.
    """
    window: list[float] = []
    out: list[float | None] = []
    low, high = (n - 1) // 2, (n - 1) // 2 if lower_middle else n // 2
    for i, value in enumerate(values):
        if i >= n and values[i - n] == values[i - n]:
            del window[bisect_left(window, values[i - n])]
        if value == value:
            insort(window, value)
        out.append((window[low] + window[high]) / 2 if len(window) == n else None)
    return out


def with_rolling_medians(df: DataFrame, keys: list[str], items: list[tuple[str, int, str]],
                         date_col: str = "date", lower_middle: bool = False) -> DataFrame:
    """Add ``out`` = exact median of ``src`` over the n rows ending at each row, NULL unless all n hold values.

    ``items`` is a list of (src, n, out).  Halves of a window do not combine to
    its median, so each series is handed to :func:`sliding_medians`.  A group
    is one series on a daily calendar, so its size is bounded by the
    calendar's length however large the tables grow.

    With ``lower_middle`` the result is an actual window value within one rank
    of the median, for uses that accept a rank error.
    """
    from pyspark.sql.types import DoubleType, StructField, StructType

    schema = StructType(list(df.schema.fields) + [StructField(out, DoubleType(), True) for _, _, out in items])

    def medians(pdf):
        pdf = pdf.sort_values(date_col, kind="stable").reset_index(drop=True)
        for src, n, out in items:
            pdf[out] = sliding_medians(pdf[src].astype("float64").tolist(), n, lower_middle)
            pdf[out] = pdf[out].astype("float64")
        return pdf

    computed = df.groupBy(*keys).applyInPandas(medians, schema)
    outs = {out for _, _, out in items}
    return computed.select(
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) if c in outs else F.col(c) for c in computed.columns]
    )
