"""Landing rules: latest delivery wins, repeats collapse, bad API responses are recorded."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import feed_quality, timeseries
from tidemark.plans import jobs, reports
from tidemark.sources import feeds
from tidemark.sources.schemas import ONCHAIN_MEASURES, ONCHAIN_SCHEMA, PRICE_BARS_SCHEMA

T = dt.datetime


def bars(spark, rows):
    return spark.createDataFrame(rows, PRICE_BARS_SCHEMA)


def test_latest_delivery_wins_regardless_of_order(spark):
    rows = [
        ("X", "V", dt.date(2024, 1, 1), 10.0, 1.0, T(2024, 1, 2, 22)),
        ("X", "V", dt.date(2024, 1, 1), 10.1, 1.0, T(2024, 1, 9, 22)),   # restatement, later
        ("X", "V", dt.date(2024, 1, 1), 10.0, 1.0, T(2024, 1, 2, 22)),   # exact repeat
        ("X", "V", dt.date(2024, 1, 2), None, 2.0, T(2024, 2, 1, 22)),   # late, NULL close
        ("X", "V", dt.date(2024, 1, 2), 11.0, 2.0, T(2024, 1, 3, 22)),
        ("X", "V", dt.date(2024, 1, 3), float("nan"), None, T(2024, 1, 4, 22)),
        ("X", "V", dt.date(2024, 1, 4), 0.0, None, T(2024, 1, 5, 22)),
    ]
    out = {r["date"].day: r for r in feeds.clean_price_bars(bars(spark, rows)).collect()}
    assert out[1]["close"] == 10.1
    assert out[2]["close"] is None
    assert out[3]["close"] is None
    assert out[4]["close"] == 0.0
    shuffled = feeds.clean_price_bars(bars(spark, list(reversed(rows)))).collect()
    assert sorted(map(tuple, shuffled)) == sorted(map(tuple, out.values()))


def test_daily_close_primary_venue_and_median(spark):
    inst = spark.createDataFrame(
        [("S", "stock", "XA"), ("C-USD", "crypto", None)], "ticker string, category string, primary_venue string"
    )
    rows = [
        ("S", "XA", dt.date(2024, 1, 1), 5.0, None, T(2024, 1, 2)),
        ("S", "XB", dt.date(2024, 1, 1), 99.0, None, T(2024, 1, 2)),
        ("S", "XB", dt.date(2024, 1, 2), 98.0, None, T(2024, 1, 3)),
        ("C-USD", "CX1", dt.date(2024, 1, 1), 1.0, None, T(2024, 1, 2)),
        ("C-USD", "CX2", dt.date(2024, 1, 1), 4.0, None, T(2024, 1, 2)),
        ("C-USD", "CX3", dt.date(2024, 1, 1), None, None, T(2024, 1, 2)),
        ("C-USD", "CX4", dt.date(2024, 1, 1), 0.0, None, T(2024, 1, 2)),
        ("NOPE", "XA", dt.date(2024, 1, 1), 1.0, None, T(2024, 1, 2)),
    ]
    out = {(r["ticker"], r["date"].day): (r["close"], r["venues"])
           for r in timeseries.daily_close(bars(spark, rows), inst).collect()}
    assert out == {("S", 1): (5.0, 1), ("S", 2): (None, 0), ("C-USD", 1): (1.0, 3)}


def test_onchain_nan_becomes_null(spark):
    base = {m: 1.0 for m in ONCHAIN_MEASURES}
    base["FeeMeanNtv"] = float("nan")
    row = ("kro", dt.date(2024, 1, 1), *[base[m] for m in ONCHAIN_MEASURES], T(2024, 1, 2))
    out = feeds.clean_onchain(spark.createDataFrame([row, row], ONCHAIN_SCHEMA)).collect()
    assert len(out) == 1 and out[0]["FeeMeanNtv"] is None and out[0]["PriceUSD"] == 1.0


def test_sentiment_parsing_and_rejects(spark):
    # Made-up API responses for the test: good, numeric fields, truncated, error status, empty body.
    good = '{"name": "m", "data": [{"value": "40", "value_classification": " extreme fear ", "timestamp": "1704067200"}]}'
    numeric = '{"name": "m", "data": [{"value": 55, "value_classification": "GREED", "timestamp": 1704067200}]}'
    truncated = '{"name": "m", "data": [{"value": "1", "value_classification": "Fear", "timestamp": "1704153600"}]'
    rows = [
        (1, T(2024, 1, 1, 1), 200, good),
        (2, T(2024, 1, 1, 2), 200, numeric),
        (3, T(2024, 1, 2, 1), 200, truncated),
        (4, T(2024, 1, 2, 2), 429, '{"data": [], "metadata": {"error": "rate limit"}}'),
        (5, T(2024, 1, 2, 3), 200, None),
    ]
    raw = spark.createDataFrame(rows, "response_id long, fetched_at timestamp, status int, body string")
    daily, skipped = feeds.clean_sentiment(raw)
    d = daily.collect()
    assert [(r["date"], r["value"], r["classification"], r["response_id"]) for r in d] == [
        (dt.date(2024, 1, 1), 55, "Greed", 2)
    ]
    reasons = {r["response_id"]: r["reason"] for r in skipped.collect()}
    assert set(reasons) == {3, 4, 5}


def test_cap_snapshots_normalised_and_quarantined(spark):
    inst = spark.createDataFrame([("ORBT",)], "ticker string")
    rows = [(" orbt ", T(2024, 1, 1), None), ("ORBT", T(2024, 1, 1), 5.0), ("ORBT", T(2024, 1, 1), 7.0),
            ("ZZZ", T(2024, 1, 1), 1.0)]
    raw = spark.createDataFrame(rows, "ticker string, captured_at timestamp, market_cap double")
    clean, quarantine = feeds.split_cap_snapshots(raw, inst)
    assert [(r["ticker"], r["market_cap"]) for r in clean.collect()] == [("ORBT", 7.0)]
    assert [r["ticker"] for r in quarantine.collect()] == ["ZZZ"]


def test_missing_dates_stay_null_in_long_form(spark):
    base = [1.0] * len(ONCHAIN_MEASURES)
    rows = [("kro", dt.date(2024, 1, 1), *base, T(2024, 1, 2)), ("kro", dt.date(2024, 1, 3), *base, T(2024, 1, 4))]
    long = timeseries.long_series(spark.createDataFrame(rows, ONCHAIN_SCHEMA))
    assert long.count() == 3 * len(ONCHAIN_MEASURES)
    assert long.where(F.col("date") == dt.date(2024, 1, 2)).where(F.col("value").isNotNull()).count() == 0


def test_landing_adds_to_a_stored_table(spark, tmp_path):
    day, table = dt.date(2024, 1, 1), str(tmp_path / "stored")
    for root, close, loaded in (("one", 1.0, 2), ("two", 2.0, 9), ("three", 0.5, 3), ("two", 2.0, 9)):
        bars(spark, [("X", "V", day, close, None, T(2024, 1, loaded))]).write.mode("overwrite").parquet(
            str(tmp_path / root / "price_bars.parquet")
        )
        got = jobs.ingest_price_bars(spark, str(tmp_path / root), table=table)
    assert [(r["ticker"], r["close"]) for r in got.collect()] == [("X", 2.0)]


def test_sentiment_numbers_out_of_range_are_skipped(spark):
    # Made-up API records for the test.
    odd = [("NaN", "1704067200"), ("inf", "1704067200"), ("99999999999", "1704067200"), ("5", "NaN"), ("5", "1e300"), ("7", "1704067200")]
    data = ", ".join(f'{{"value": "{v}", "value_classification": "Fear", "timestamp": "{t}"}}' for v, t in odd)
    raw = spark.createDataFrame(
        [(1, T(2024, 1, 1), 200, f'{{"data": [{data}]}}')], "response_id long, fetched_at timestamp, status int, body string"
    )
    daily, skipped = feeds.clean_sentiment(raw)
    assert [(r["date"], r["value"]) for r in daily.collect()] == [(dt.date(2024, 1, 1), 7)]
    assert skipped.isEmpty()


def test_report_dates_coexist(spark, tmp_path):
    folder = str(tmp_path / "reports")
    for as_of in ("2024-01-01", "2024-01-02", "2024-01-02"):
        reports.publish(spark, spark.createDataFrame([(1, as_of)], "position int, text string"), "made", as_of, folder)
    stored = spark.read.option("header", True).csv(f"{folder}/made")
    assert sorted((str(r["report_date"]), r["text"]) for r in stored.collect()) == [("2024-01-01",) * 2, ("2024-01-02",) * 2]


def test_feed_quality_counts(spark):
    def row(day, loaded, price):
        return ("kro", dt.date(2024, 1, day), price, *[1.0] * (len(ONCHAIN_MEASURES) - 1), loaded)

    rows = [
        row(1, T(2024, 1, 2, 16, 10), 1.0),
        row(1, T(2024, 1, 2, 16, 10), 1.0),
        row(2, T(2024, 1, 3, 16, 11), 1.0),
        row(4, T(2024, 1, 5), 1.0),
        row(4, T(2024, 1, 6), 2.0),
        row(5, T(2024, 1, 6), 3.0),
        row(5, T(2024, 1, 7), float("nan")),
        row(6, T(2024, 1, 7), None),
    ]
    days = feed_quality.delivered_days(spark.createDataFrame(rows, ONCHAIN_SCHEMA))
    counts = {r["series"]: tuple(r)[2:] for r in feed_quality.quality_counts(days).collect()}
    assert counts[ONCHAIN_MEASURES[0]] == (5, 1, 2, 1, 1)
    assert counts[ONCHAIN_MEASURES[1]] == (5, 1, 0, 1, 0)
    found = feed_quality.affected_days(days).where(F.col("series") == ONCHAIN_MEASURES[0]).collect()
    assert sorted((r["date"].day, r["problem"]) for r in found) == [
        (2, "late"), (3, "missing"), (4, "restated"), (5, "null"), (6, "null")
    ]
