"""The daily run over deliveries that come in parts, and what past reports had shown."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tidemark.operators import feed_quality
from tidemark.operators.timeseries import forward_fill, long_series
from tidemark.plans import jobs
from tidemark.sources.feeds import DELIVERY_KEYS, clean_onchain, read_feed, stored_in, take_in
from tidemark.sources.schemas import ONCHAIN_SCHEMA

MEASURES = ("PriceUSD", "TxCnt")


def made_up_deliveries(seed: int) -> list[dict]:
    """Invented deliveries: gaps, late and restated days, values that come and go, repeats."""
    rng, rows = random.Random(seed), []
    for day in range(30):
        if rng.random() < 0.2 and 0 < day < 29:
            continue
        arrivals = {max(0, day + rng.choice([0, 0, 1, 1, 2, 6])) * 86400 + rng.choice([58199, 58200, 58201]) + 86400}
        arrivals |= {max(arrivals) + rng.randrange(1, 900_000) for _ in range(rng.choice([0, 0, 1, 2]))}
        for seconds in sorted(arrivals):
            row = {"asset": "a", "time": dt.date(1970, 1, 1) + dt.timedelta(days=day)}
            row["loaded_at"] = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)
            row |= {m: rng.choice([None, math.nan, 0.0, float(rng.randrange(1, 50)), 7.0, 8.0]) for m in MEASURES}
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def shown(rows: list[dict], measure: str, day: int) -> float | None:
    """The latest value among the deliveries that had come when the report of ``day`` ran."""
    run = dt.datetime(1970, 1, 1, 16, 10, tzinfo=dt.timezone.utc) + dt.timedelta(days=day + 1)
    current = {}
    for row in sorted(rows, key=lambda r: r["loaded_at"]):
        if row["loaded_at"] <= run and row["time"] <= dt.date(1970, 1, 1) + dt.timedelta(days=day):
            current[row["time"]] = row[measure]
    known = [current[t] for t in sorted(current) if current[t] is not None and not math.isnan(current[t])]
    return known[-1] if known else None


def test_published_values_match_a_replay_of_every_report(spark):
    for seed in range(4):
        rows = made_up_deliveries(seed)
        raw = spark.createDataFrame([[r.get(f) for f in ONCHAIN_SCHEMA.fieldNames()] for r in rows], ONCHAIN_SCHEMA)
        found = feed_quality.published_values(raw).collect()
        got = {(r["series"], (r["date"] - dt.date(1970, 1, 1)).days): r["published_value"] for r in found}
        last = max((r["time"] - dt.date(1970, 1, 1)).days for r in rows)
        first = min((r["time"] - dt.date(1970, 1, 1)).days for r in rows)
        want = {(m, d): shown(rows, m, d) for m in MEASURES for d in range(first, last + 1)}
        assert got == {k: v for k, v in want.items() if v is not None}
        filled = forward_fill(long_series(clean_onchain(raw)), ["asset", "series"])
        for r in feed_quality.published_revisions(filled, raw).collect():
            assert r["published_value"] == want[r["series"], (r["date"] - dt.date(1970, 1, 1)).days] != r["current_value"]


def test_deliveries_in_parts_give_the_same_reports(spark, sf0001, tmp_path):
    store, reports, parts = str(tmp_path / "store"), str(tmp_path / "reports"), [str(tmp_path / p) for p in ("late", "early")]
    for feed in DELIVERY_KEYS:
        rows = read_feed(spark, sf0001, feed)
        late = F.col("loaded_at") > "2024-06-01" if "loaded_at" in rows.columns else F.lit(True)
        rows.where(late).write.parquet(f"{parts[0]}/{feed}.parquet")
        rows.where(~late).write.parquet(f"{parts[1]}/{feed}.parquet")
        take_in(spark, parts[0], store, feed)
        take_in(spark, parts[0], store, feed)
    got = {tuple(r)[:3]: r["value"] for r in jobs.daily_refresh(spark, parts[1], store=store, folder=reports).collect()}
    for feed, keys in DELIVERY_KEYS.items():
        assert read_feed(spark, store, feed).count() == read_feed(spark, sf0001, feed).dropDuplicates(keys).count()
    for r in jobs.network_summary_report(spark, sf0001).collect():
        for field in ("supply", "price", "difficulty"):
            assert got["network_summary", r["asset"], field] == r[field]
    names = {"network_summary", "performance", "fundamentals", "valuation", "model"}
    assert {name for name, _, _ in got} == {p.name for p in (tmp_path / "reports").iterdir()} == names


def test_a_delivery_meets_only_its_own_periods(spark, tmp_path):
    store, root = str(tmp_path / "store"), str(tmp_path / "landed")

    def deliver(part, days):
        rows = [("a", day, dt.datetime(2024, 5, 1)) for day in days]
        frame = spark.createDataFrame(rows, "asset string, time date, loaded_at timestamp")
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in ONCHAIN_SCHEMA if f.name not in frame.columns]
        frame.select("*", *missing).write.parquet(f"{root}{part}/onchain_daily.parquet")
        take_in(spark, f"{root}{part}", store, "onchain_daily")

    january, february = [dt.date(2024, 1, d) for d in (1, 2, 31)], [dt.date(2024, 2, d) for d in (1, 29)]
    deliver(1, january)
    deliver(2, [*january[1:], *february])
    deliver(3, february)
    assert sorted(r.time for r in read_feed(spark, store, "onchain_daily").collect()) == january + february
    assert sorted(r.time for r in stored_in(spark, store, "onchain_daily", ["2024-02"]).collect()) == february
    files = {p.parent.name: len([*p.parent.glob("*.parquet")]) for p in (tmp_path / "store").rglob("*.parquet") if p.is_file()}
    assert files == {"period=2024-01": 1, "period=2024-02": 1}
