"""Small hand-built series: warm-up, inner NULLs, ties, zero divisors and calendar edges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tidemark.operators import changes, epochs, rolling, stats, timeseries, windows

D0 = dt.date(2024, 1, 1)


def series(spark, values, key="a", start=D0):
    rows = [(key, "s", start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "asset string, series string, date date, value double")


def column(df, name, order="date"):
    return [r[name] for r in df.orderBy(order).collect()]


def test_rolling_median_full_window(spark):
    df = series(spark, [1, 4, None, 4, 9, 2])
    out = windows.with_rolling_medians(df, ["asset", "series"], [("value", 2, "m")])
    assert column(out, "m") == [None, 2.5, None, None, 6.5, 5.5]


def test_rolling_mean_blocks_follow_full_window_rule(spark):
    df = series(spark, [1, 2, 3, None, 5, 6, 7, 8])
    out = windows.with_window_mean(df, ["asset", "series"], "value", 3, "m")
    assert column(out, "m") == [None, None, 2.0, None, None, None, 6.0, 7.0]


def test_percentile_rank_ties_averaged(spark):
    df = series(spark, [1, 4, None, 4, 9, 2], start=dt.date(2013, 1, 1))
    out = stats.percentile_rank(df, ["asset", "series"])
    got = column(out, "pct_rank")
    assert got[2] is None
    assert [round(x, 12) for x in got if x is not None] == [0.2, 0.7, 0.7, 1.0, 0.4]


def test_percentile_rank_ignores_rows_before_start(spark):
    df = series(spark, [100, 1, 2], start=dt.date(2012, 11, 27))
    got = column(stats.percentile_rank(df, ["asset", "series"]), "pct_rank")
    assert got == [None, 0.5, 1.0]


def test_percentile_rank_approx_bound_and_order(spark):
    import random

    random.seed(7)
    values = [float(random.randint(0, 40)) for _ in range(700)] + [None] * 5
    df = series(spark, values, start=dt.date(2013, 1, 1))
    exact = {r["date"]: r["pct_rank"] for r in stats.percentile_rank(df, ["asset", "series"]).collect()}
    approx = stats.percentile_rank_approx(df, ["asset", "series"]).collect()
    vals = {r["date"]: r["value"] for r in df.collect()}
    for r in approx:
        e = exact[r["date"]]
        if e is None:
            assert r["pct_rank"] is None
        else:
            assert 0.0 <= r["pct_rank"] <= 1.0
            assert abs(r["pct_rank"] - e) <= 0.01
    pairs = sorted((vals[r["date"]], r["pct_rank"]) for r in approx if r["pct_rank"] is not None)
    assert all(a[1] <= b[1] for a, b in zip(pairs, pairs[1:]))


def test_zscore_sample_and_constant(spark):
    df = series(spark, [1, 2, 3], start=dt.date(2013, 1, 1))
    got = column(stats.zscore(df, ["asset", "series"]), "zscore")
    assert got == pytest.approx([-1.0, 0.0, 1.0])
    flat = series(spark, [5, 5, 5], start=dt.date(2013, 1, 1))
    assert column(stats.zscore(flat, ["asset", "series"]), "zscore") == [None, None, None]


def test_period_change_fills_before_comparing(spark):
    df = series(spark, [1, 2, None, 4])
    out = changes.period_change(df, ["asset", "series"], periods=(1,))
    assert column(out, "change") == [None, 1.0, 0.0, 1.0]


def test_period_change_zero_base_is_null(spark):
    df = series(spark, [0, 2, 0, 4])
    out = changes.period_change(df, ["asset", "series"], periods=(1,))
    assert column(out, "change") == [None, None, -1.0, None]


def test_ytd_needs_the_first_of_january(spark):
    df = series(spark, [2, 3, 4], start=dt.date(2023, 12, 31))
    got = column(changes.ytd_change(df, ["asset", "series"]), "ytd_change")
    assert got == [None, 0.0, pytest.approx(1 / 3)]
    late = series(spark, [2, 3], start=dt.date(2024, 1, 2))
    assert column(changes.ytd_change(late, ["asset", "series"]), "ytd_change") == [None, None]


def test_mtd_uses_the_first_of_the_month(spark):
    df = series(spark, [10, 20, 30], start=dt.date(2024, 2, 29))
    assert column(changes.mtd_change(df, ["asset", "series"]), "mtd_change") == [None, 0.0, 0.5]


def test_cagr_negative_ratio_is_null_and_zero_gives_minus_one(spark):
    values = [1.0] + [None] * 729 + [4.0]
    df = series(spark, values)
    out = changes.rolling_cagr(df, ["asset", "series"], years=(2,))
    assert column(out, "cagr")[-1] == pytest.approx(1.0)
    neg = series(spark, [1.0] + [None] * 729 + [-4.0])
    assert column(changes.rolling_cagr(neg, ["asset", "series"], years=(2,)), "cagr")[-1] is None
    zero = series(spark, [1.0] + [None] * 729 + [0.0])
    assert column(changes.rolling_cagr(zero, ["asset", "series"], years=(2,)), "cagr")[-1] == -1.0


def test_high_low_skips_nulls_over_calendar_days(spark):
    values = [5.0, None] + [1.0] * 363 + [None, 2.0]
    df = series(spark, values)
    got = rolling.high_low_52w(df, ["asset", "series"]).orderBy("date").collect()
    assert (got[0]["low_52w"], got[0]["high_52w"]) == (5.0, 5.0)
    assert got[364]["high_52w"] == 5.0
    assert got[365]["high_52w"] == 1.0
    assert got[366]["low_52w"] == 1.0 and got[366]["high_52w"] == 2.0


def test_lag_diff_rows(spark):
    df = series(spark, [1, 2, None, 5])
    out = timeseries.lag_diff(df, ["asset", "series"], lags=(1,))
    assert column(out, "diff") == [None, 1.0, None, None]


def test_forward_fill_is_idempotent_and_keeps_leading_nulls(spark):
    df = series(spark, [None, 1, None, None, 3])
    once = timeseries.forward_fill(df, ["asset", "series"])
    assert column(once, "value_filled") == [None, 1, 1, 1, 3]
    twice = timeseries.forward_fill(once.select("asset", "series", "date", F.col("value_filled").alias("value")),
                                    ["asset", "series"])
    assert column(twice, "value_filled") == [None, 1, 1, 1, 3]


def test_resample_carries_previous_close_even_if_null(spark):
    rows = [("T", dt.date(2024, 1, 1), 1.0), ("T", dt.date(2024, 1, 3), None), ("T", dt.date(2024, 1, 6), 3.0)]
    closes = spark.createDataFrame(rows, "ticker string, date date, close double")
    out = timeseries.resample_daily(closes).orderBy("date").collect()
    assert [r["close"] for r in out] == [1.0, 1.0, None, None, None, 3.0]
    assert [r["filled"] for r in out] == [False, True, False, True, True, False]


def test_dense_calendar_marks_missing_days_null(spark):
    rows = [("x", dt.date(2024, 1, 1), 1.0), ("x", dt.date(2024, 1, 3), 3.0), ("y", dt.date(2024, 1, 2), 7.0)]
    df = spark.createDataFrame(rows, "asset string, time date, v double")
    out = timeseries.dense_daily(df, ["asset"], "time", ["v"]).orderBy("asset", "date").collect()
    assert [(r["asset"], r["date"].day, r["v"]) for r in out] == [("x", 1, 1.0), ("x", 2, None), ("x", 3, 3.0),
                                                                  ("y", 2, 7.0)]


def test_epoch_days_are_midnights_inside_bounds(spark):
    start = int(dt.datetime(2024, 1, 1, 5, tzinfo=dt.timezone.utc).timestamp())
    end = int(dt.datetime(2024, 1, 4, 5, tzinfo=dt.timezone.utc).timestamp())
    df = series(spark, [1, 2, 4, 8, 16], start=dt.date(2024, 1, 1))
    dchange = spark.createDataFrame([("a", 10, start, 1, end)],
                                    "asset string, prev_height long, prev_ts long, height long, retarget_ts long")
    out = epochs.epoch_change(df, dchange).collect()[0]
    assert (out["start_date"], out["end_date"]) == (dt.date(2024, 1, 2), dt.date(2024, 1, 4))
    assert (out["first_value"], out["last_value"], out["change_pct"]) == (2.0, 8.0, 300.0)


def test_epoch_change_rounds_half_to_even(spark):
    df = series(spark, [8.0, 8.0 * 1.00125])
    start = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp())
    dchange = spark.createDataFrame([("a", 10, start, 1, start + 86400)],
                                    "asset string, prev_height long, prev_ts long, height long, retarget_ts long")
    assert epochs.epoch_change(df, dchange).collect()[0]["change_pct"] == 0.12


def test_rank_approximate_median_stays_within_the_rank_bound(spark):
    import math
    import random

    random.seed(5)
    values = [float(random.randint(0, 50)) for _ in range(400)]
    values[150] = None
    df = series(spark, values).withColumn("series", F.lit("NVTAdj90"))
    out = rolling.rolling_median(df, ["asset", "series"], spec=(("NVTAdj90", 60),), approx=True)
    got = column(out, "median")
    for i, m in enumerate(got):
        window = values[i - 59: i + 1] if i >= 59 else None
        if window is None or any(v is None for v in window):
            assert m is None
        else:
            ranked = sorted(window)
            lo, hi = ranked[math.floor(0.49 * 60) - 1], ranked[math.ceil(0.51 * 60) - 1]
            assert lo <= m <= hi


@pytest.mark.parametrize("sizes", [[1, 7, 50], [4, 365]])
def test_windows_in_halves_equal_plain_slices(spark, sizes):
    import random

    rng = random.Random(11)
    values = [None if rng.random() < 0.01 else rng.choice([1e9, 1.0, 1e-6]) * rng.random() for _ in range(900)]
    df = series(spark, values).unionByName(series(spark, values[::-1][:90], key="b"))
    for key, own in (("a", values), ("b", values[::-1][:90])):
        means = windows.window_means(df, ["asset", "series"], ["value"], sizes).where(F.col("asset") == key)
        for n in sizes:
            got = column(means.where(F.col("window") == n), "mean_value")
            for i, mean in enumerate(got):
                window = own[max(0, i - n + 1) : i + 1]
                whole = len(window) == n and None not in window
                assert mean == pytest.approx(sum(window) / n, rel=1e-12) if whole else mean is None
        n = sizes[-1]
        spans = windows.with_window_range(df, ["asset", "series"], "value", n, "low", "high").where(F.col("asset") == key)
        for i, row in enumerate(spans.orderBy("date").collect()):
            window = [v for v in own[max(0, i - n + 1) : i + 1] if v is not None]
            assert (row["low"], row["high"]) == (min(window, default=None), max(window, default=None))


def test_sliding_medians_equal_sorted_slices():
    import random
    import statistics

    rng = random.Random(3)
    values = [float("nan") if rng.random() < 0.02 else float(rng.randrange(20)) for _ in range(500)]
    for n in (1, 2, 9, 30):
        for lower in (False, True):
            middle = statistics.median_low if lower else statistics.median
            for i, got in enumerate(windows.sliding_medians(values, n, lower)):
                window = values[max(0, i - n + 1) : i + 1]
                whole = len(window) == n and all(v == v for v in window)
                assert got == (middle(window) if whole else None)


def test_sliding_correlations_equal_plain_slices():
    import numpy as np

    rng = np.random.default_rng(4)
    x, y = rng.normal(size=(2, 400)).cumsum(axis=1) + 1e6
    x[50:90], y[200:260], x[300] = 7.1, 0.3, 1e12
    for n in (2, 7, 30, 365, 401):
        got = windows.sliding_correlations(x, y, n)
        for i, corr in enumerate(got):
            a, b = x[max(0, i - n + 1) : i + 1], y[max(0, i - n + 1) : i + 1]
            if len(a) < n or np.ptp(a) == 0 or np.ptp(b) == 0:
                assert np.isnan(corr)
            else:
                assert corr == pytest.approx(np.corrcoef(a, b)[0, 1], rel=1e-6, abs=1e-8)


def test_whole_series_stay_spread_over_all_partitions(spark):
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = spark.sql("SELECT concat('a', id % 40) AS asset, date_add(DATE'2020-01-01', int(id / 40)) AS time, double(id) AS v FROM range(400)")
    days = timeseries.dense_daily(rows, ["asset"], "time", ["v"])
    assert days.rdd.getNumPartitions() == n
    series = timeseries.spread(timeseries.to_long(days, ["asset"], ["v"]), ["asset", "series"])
    ranges = rolling.high_low_52w(series, ["asset", "series"])
    assert ranges.rdd.getNumPartitions() == n
    assert ranges.where("high_52w - low_52w = 40 * datediff(date, DATE'2020-01-01')").count() == 400


def test_wide_column_is_carried_for_one_window_size_only(spark):
    first = dt.date(2024, 1, 1)
    rows = [("a", first + dt.timedelta(days=i), float(i), ("wide", i)) for i in range(6)]
    frame = spark.createDataFrame(rows, "asset string, date date, x double, day struct<name: string, i: int>")
    got = windows.window_means(frame, ["asset"], ["x"], [2, 3], once="day").collect()
    assert {(r.window, r.date): r.mean_x for r in got} == {
        (n, d): sum(range(i - n + 1, i + 1)) / n if i >= n - 1 else None for n in (2, 3) for i, (_, d, *_) in enumerate(rows)
    }
    assert sorted(r.day.i for r in got if r.day) == list(range(6))
    assert all(r.day is None for r in got if r.window == 3)
