"""Calendars, long form, fills, snapshots and other row-aligned operators.

Windows count rows, so every series is first put on a gap-free daily
calendar: then ``n`` rows are ``n`` days.  All windows are partitioned by the
series key; a key never spans more than one row per calendar day, so a
partition's size is bounded by the length of the calendar however large the
tables grow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import stack_rows
from tidemark.sources.schemas import ONCHAIN_MEASURES

UNBOUNDED = Window.unboundedPreceding


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` dealt out by ``keys`` over all shuffle partitions, ready for windows over whole series.

    Long series compress to almost nothing, so partitions merged by their
    shuffled size would hold millions of rows, which every sort of the
    windows keeps in memory.  These partitions are never merged.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _calendar_explode(df: DataFrame, keys: list[str], date_col: str) -> DataFrame:
    """Each row repeated on its own date and every missing date up to the key's next row.

    Adds ``_day`` (the calendar date).  No join is needed: the next present
    date comes from ``lead`` over the key's rows.
    """
    w = Window.partitionBy(*keys).orderBy(date_col)
    with_next = spread(df, keys).withColumn("_next", F.lead(date_col).over(w))
    last_day = F.coalesce(F.date_sub(F.col("_next"), 1), F.col(date_col))
    return with_next.withColumn("_day", F.explode(F.sequence(F.col(date_col), last_day))).drop("_next")


def dense_daily(df: DataFrame, keys: list[str], date_col: str, measures: list[str]) -> DataFrame:
    """Wide rows on a gap-free calendar from each key's first to last date.

    Missing dates get NULL measures; present dates keep their values.  The
    output date column is named ``date``.
    """
    exploded = _calendar_explode(df, keys, date_col)
    present = F.col("_day") == F.col(date_col)
    return exploded.select(
        *keys,
        F.col("_day").alias("date"),
        *[F.when(present, F.col(m)).alias(m) for m in measures],
    )


def dense_onchain(clean_onchain: DataFrame) -> DataFrame:
    """Clean on-chain rows on each asset's gap-free calendar (wide form)."""
    return dense_daily(clean_onchain, ["asset"], "time", ONCHAIN_MEASURES)


def to_long(wide: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Unpivot measures into (keys..., series, value) rows, keeping NULL values."""
    ids = [*keys, "date"]
    return wide.unpivot(ids, measures, "series", "value").select(*keys, "series", "date", "value")


def long_series(clean_onchain: DataFrame) -> DataFrame:
    """(asset, series, date, value): every on-chain measure on a dense daily calendar."""
    return to_long(dense_onchain(clean_onchain), ["asset"], ONCHAIN_MEASURES).select(
        "asset", "series", "date", "value"
    )


def forward_fill(df: DataFrame, keys: list[str], value: str = "value", out: str = "value_filled",
                 date_col: str = "date") -> DataFrame:
    """Carry the last non-null value forward without limit; leading NULLs stay."""
    w = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(UNBOUNDED, 0)
    return df.withColumn(out, F.last(value, ignorenulls=True).over(w))


def resample_daily(closes: DataFrame) -> DataFrame:
    """Closes on a gap-free daily calendar per ticker.

    A present date keeps its close, NULL included; an inserted date carries the
    close of the latest earlier present date (NULL if that close is NULL) and
    is flagged ``filled``.  The calendar stops at the ticker's last date.
    """
    exploded = _calendar_explode(closes, ["ticker"], "date")
    return exploded.select(
        "ticker",
        F.col("_day").alias("date"),
        "close",
        (F.col("_day") != F.col("date")).alias("filled"),
    )


def daily_close(clean_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One close per (ticker, date) from landed bars.

    Tickers with a primary venue take that venue's close (``venues`` 1 when it
    is non-null, else 0; other venues only mark that the ticker traded).
    Multi-venue tickers (no primary venue) take the exact median of the
    venues' non-null closes, ``venues`` counting them.  The two kinds run as
    separate branches, so the holistic median aggregate only sees the
    multi-venue rows; both group by (ticker, date), which spreads even the
    busiest ticker over as many reducers as it has days.  Tickers missing
    from the catalogue give no rows.
    """
    cat = instruments.select("ticker", "primary_venue")
    bars = clean_bars.select("ticker", "venue", "date", "close").join(cat, "ticker", "inner")
    on_primary = F.col("venue") == F.col("primary_venue")
    single = (
        bars.where(F.col("primary_venue").isNotNull())
        .groupBy("ticker", "date")
        .agg(
            F.max(F.when(on_primary, F.col("close"))).alias("close"),
            F.count(F.when(on_primary, F.col("close"))).cast("int").alias("venues"),
        )
    )
    multi = (
        bars.where(F.col("primary_venue").isNull())
        .groupBy("ticker", "date")
        .agg(F.median("close").alias("close"), F.count("close").cast("int").alias("venues"))
    )
    return single.unionByName(multi)


def align_to_anchor(resampled: DataFrame, anchor: str) -> DataFrame:
    """Rows of every ticker kept only on dates the anchor ticker has."""
    anchor_dates = resampled.where(F.col("ticker") == anchor).select("date")
    return resampled.join(anchor_dates, "date", "left_semi").select("ticker", "date", "close", "filled")


def complete_cases(series: DataFrame, members: DataFrame, value: str = "close",
                   key: str = "ticker") -> DataFrame:
    """Rows of the member series kept on dates where every member has a value.

    ``members`` lists the member keys (one column named like ``key``).  The
    member count is a scalar subquery, so nothing is collected to the driver.
    """
    member_keys = members.select(key).distinct()
    rows = series.join(member_keys, key, "left_semi")
    n_members = member_keys.select(F.count("*")).scalar()
    good_dates = (
        rows.where(F.col(value).isNotNull())
        .groupBy("date")
        .agg(F.count(key).alias("_n"))
        .where(F.col("_n") == n_members)
        .select("date")
    )
    return rows.join(good_dates, "date", "left_semi").select(key, "date", value)


def snapshot_as_of(long_df: DataFrame, as_of: str, keys: list[str]) -> DataFrame:
    """Values on exactly ``as_of`` (NULLs kept, nothing filled)."""
    return long_df.where(F.col("date") == F.lit(as_of).cast("date")).select(*keys, "value")


def assets_missing_date(long_df: DataFrame, as_of: str, key: str = "asset") -> DataFrame:
    """Keys whose calendar does not include ``as_of``, with their last date."""
    d = F.lit(as_of).cast("date")
    return (
        long_df.groupBy(key)
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .where((d < F.col("first_date")) | (d > F.col("last_date")))
        .select(key, "last_date")
    )


def boundary_values(long_df: DataFrame, keys: list[str]) -> DataFrame:
    """First and last calendar row of each series, with their values even if NULL."""
    return long_df.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.min_by("value", "date").alias("first_value"),
        F.max("date").alias("last_date"),
        F.max_by("value", "date").alias("last_value"),
    ).select(*keys, "first_date", "first_value", "last_date", "last_value")


def lag_diff(long_df: DataFrame, keys: list[str], lags=(1, 31)) -> DataFrame:
    """Value ``n`` rows back and the difference from it, one row per lag."""
    w = Window.partitionBy(*keys).orderBy("date")
    items = [(n, [F.lag("value", n).over(w), F.col("value") - F.lag("value", n).over(w)]) for n in lags]
    out = stack_rows(long_df, [*keys, "date"], "lag", items, ["lagged", "diff"])
    return out.select(*keys, F.col("lag").cast("int").alias("lag"), "date", "lagged", "diff")
