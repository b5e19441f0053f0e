"""Stocks stay spread over many tasks, although each has only one row before its days are made."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.parity import equity_parity_price, market_cap_daily


def test_days_of_stocks_are_spread_over_tasks(spark):
    tickers = [f"S{i}" for i in range(40)]
    taken = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    caps = spark.createDataFrame([(t, taken, 100.0 + i) for i, t in enumerate(tickers)], "ticker string, captured_at timestamp, market_cap double")
    instruments = spark.createDataFrame([(t, "stock") for t in tickers[1:]], "ticker string, category string")
    days = [dt.date(2024, 1, d) for d in range(1, 6)]
    supplies = [None, 2.0, None, 0.0, 4.0]
    dense = spark.createDataFrame([("coin", d, s) for d, s in zip(days, supplies)], "asset string, date date, SplyCur double")
    daily = market_cap_daily(caps, instruments, "2024-01-01", "2024-01-05")
    rows = equity_parity_price(daily, dense, "coin").withColumn("task", F.spark_partition_id()).collect()
    assert len({r.task for r in rows}) > 1
    filled = [None, 2.0, 2.0, 2.0, 4.0]
    want = {(t, d): s and (101.0 + i) / s for i, t in enumerate(tickers[1:]) for d, s in zip(days, filled)}
    assert {(r.ticker, r.date): r.parity_price for r in rows} == want and len(rows) == len(want)
