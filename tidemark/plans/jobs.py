"""One function per job.  Each takes ``(spark, root)``, where ``root`` is the
folder holding the landed feeds (``<root>/<table>.parquet``), and returns a
lazy DataFrame with the job's documented columns.

Parameters with defaults (report date, start dates, anchor ticker) are
keyword arguments, so a scheduler can pass its own.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tidemark.functions import formatting
from tidemark.functions.columns import sign_color
from tidemark.operators import (
    changes,
    epochs,
    feed_quality,
    mining,
    onchain,
    panel,
    parity,
    risk,
    rolling,
    screening,
    stats,
    timeseries,
    valuation,
)
from tidemark.plans.context import FLAGSHIP_ASSET, Feeds
from tidemark.session import fresh_dir, write_shared
from tidemark.sources import tables
from tidemark.sources.feeds import DELIVERY_KEYS, parse_sentiment_records, table_path, take_in
from tidemark.sources.schemas import (
    MINER_SCHEMA,
    ONCHAIN_SCHEMA,
    PRICE_BARS_SCHEMA,
)
from tidemark.streaming import upserts

AS_OF = "2024-12-31"
START = "2011-01-01"
ANCHOR = "ORBT"
LONG_KEYS = ["asset", "series"]

# ------------------------------------------------------------------ landing


def _land(df: DataFrame, table: str) -> None:
    """Add ``df`` to a stored table as a load of its own; reads resolve it against what is there."""
    tables.write_load(df, table, f"landed-{uuid.uuid4().hex}")


def ingest_onchain(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Landed on-chain feed: one current row per (asset, time).

    Landing jobs add to the stored ``table`` if given one, and start a new
    table otherwise.
    """
    table = table or fresh_dir(spark, "onchain_daily")
    _land(Feeds(spark, root).onchain, table)
    return tables.read_latest(spark, table, ONCHAIN_SCHEMA, ["asset", "time"], ["loaded_at"])


def ingest_price_bars(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Landed vendor bars: the latest delivery per (ticker, venue, date)."""
    table = table or fresh_dir(spark, "price_bars")
    _land(Feeds(spark, root).price_bars, table)
    return tables.read_latest(spark, table, PRICE_BARS_SCHEMA, ["ticker", "venue", "date"], ["loaded_at"])


def ingest_miner_daily(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Landed miner sheet: one row per (asset, time)."""
    table = table or fresh_dir(spark, "miner_daily")
    _land(Feeds(spark, root).miner, table)
    return tables.read_loads(spark, table, MINER_SCHEMA).dropDuplicates(["asset", "time"])


def ingest_sentiment(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Daily market-mood index from raw API responses; skipped responses go to a side table."""
    table = table or fresh_dir(spark, "sentiment")
    records, skipped = parse_sentiment_records(Feeds(spark, root).raw("sentiment_responses"))
    _land(skipped, f"{table}/skipped")
    _land(records.select(*upserts.RECORDS_SCHEMA.fieldNames()), f"{table}/records")
    return upserts.read_sentiment_table(spark, table)


def onchain_quality(spark: SparkSession, root: str, affected: str | None = None) -> DataFrame:
    """Missing, null, late and restated days of every asset and measure; each such day is listed in ``affected``."""
    days = write_shared(feed_quality.delivered_days(Feeds(spark, root).raw("onchain_daily")), "delivered-days")
    feed_quality.affected_days(days).write.mode("append").parquet(affected or fresh_dir(spark, "affected-days"))
    return feed_quality.quality_counts(days)


def published_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the daily report showed another value than the one known now."""
    return feed_quality.published_revisions(forward_fill(spark, root), Feeds(spark, root).raw("onchain_daily"))


def sentiment_skipped(spark: SparkSession, root: str) -> DataFrame:
    """Responses that were not used, with the reason."""
    return Feeds(spark, root).sentiment_and_skipped[1]


def ingest_cap_snapshots(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Market-cap snapshots with normalised tickers; unknown tickers go to quarantine."""
    clean, quarantine = Feeds(spark, root).caps_and_quarantine
    table = table or fresh_dir(spark, "cap_snapshots")
    _land(quarantine, f"{table}/quarantine")
    _land(clean, f"{table}/clean")
    stored = tables.read_loads(spark, f"{table}/clean", clean.schema)
    return stored.groupBy("ticker", "captured_at").agg(F.max("market_cap").alias("market_cap"))


def cap_snapshots_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return Feeds(spark, root).caps_and_quarantine[1]


def daily_close(spark: SparkSession, root: str) -> DataFrame:
    """One close per (ticker, date): primary venue, or the cross-venue median."""
    return Feeds(spark, root).closes


def canonical_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Each asset's canonical chain, stale blocks and repeats removed."""
    return Feeds(spark, root).canonical


# ------------------------------------------------------------------ series shape


def long_series(spark: SparkSession, root: str) -> DataFrame:
    return Feeds(spark, root).long


def forward_fill(spark: SparkSession, root: str) -> DataFrame:
    out = timeseries.forward_fill(Feeds(spark, root).series, LONG_KEYS)
    return out.select("asset", "series", "date", "value_filled")


def resample_daily(spark: SparkSession, root: str) -> DataFrame:
    return Feeds(spark, root).resampled


def align_to_anchor(spark: SparkSession, root: str, anchor: str = ANCHOR) -> DataFrame:
    return timeseries.align_to_anchor(Feeds(spark, root).resampled, anchor)


def complete_cases(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    tickers = f.tickers_with_roles()
    return timeseries.complete_cases(f.resampled_for(tickers), f.role_tickers())


def snapshot_as_of(spark: SparkSession, root: str, as_of: str = AS_OF, missing: str | None = None) -> DataFrame:
    """Every series' value at ``as_of``; assets without that date are written to the folder ``missing``."""
    missing = missing or fresh_dir(spark, "assets-missing")
    assets_missing_as_of(spark, root, as_of).write.mode("append").parquet(missing)
    return timeseries.snapshot_as_of(Feeds(spark, root).long, as_of, LONG_KEYS)


def assets_missing_as_of(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Assets whose calendar does not include ``as_of``, with their last date."""
    return timeseries.assets_missing_date(Feeds(spark, root).long, as_of)


def boundary_values(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.boundary_values(Feeds(spark, root).long, LONG_KEYS)


def lag_diff(spark: SparkSession, root: str) -> DataFrame:
    return timeseries.lag_diff(Feeds(spark, root).series, LONG_KEYS)


def daily_panel(spark: SparkSession, root: str) -> DataFrame:
    """On-chain rows with the same day's miner inputs and market mood (left joins)."""
    f = Feeds(spark, root)
    miner = f.miner.withColumnRenamed("time", "date")
    mood = f.sentiment.select(
        "date", F.col("value").alias("sentiment_value"), F.col("classification").alias("sentiment_class")
    )
    base = f.onchain.drop("loaded_at").withColumnRenamed("time", "date")
    return base.join(miner, ["asset", "date"], "left").join(mood, "date", "left")


# ------------------------------------------------------------------ formatting


def format_values(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    snap = snapshot_as_of(spark, root, as_of)
    v = F.col("value")
    return snap.select(
        "asset",
        "series",
        formatting.as_percentage(v).alias("as_percentage"),
        formatting.as_integer(v).alias("as_integer"),
        formatting.as_float(v).alias("as_float"),
        formatting.as_currency(v).alias("as_currency"),
    )


def sign_class(spark: SparkSession, root: str) -> DataFrame:
    pc = period_change(spark, root)
    return pc.select("asset", "series", "period", "date", sign_color("change").alias("color"))


# ------------------------------------------------------------------ changes


def period_change(spark: SparkSession, root: str) -> DataFrame:
    return changes.period_change(Feeds(spark, root).series, LONG_KEYS)


def ytd_change(spark: SparkSession, root: str) -> DataFrame:
    return changes.ytd_change(Feeds(spark, root).series, LONG_KEYS)


def mtd_change(spark: SparkSession, root: str) -> DataFrame:
    return changes.mtd_change(Feeds(spark, root).series, LONG_KEYS)


def yoy_change(spark: SparkSession, root: str) -> DataFrame:
    return changes.yoy_change(Feeds(spark, root).series, LONG_KEYS)


def rolling_cagr(spark: SparkSession, root: str) -> DataFrame:
    return changes.rolling_cagr(Feeds(spark, root).series, LONG_KEYS)


def change_panel(spark: SparkSession, root: str) -> DataFrame:
    return changes.change_panel(Feeds(spark, root).series, LONG_KEYS)


# ------------------------------------------------------------------ rolling and statistics


def moving_average(spark: SparkSession, root: str) -> DataFrame:
    return rolling.moving_average(Feeds(spark, root).series, LONG_KEYS)


def rolling_median(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_median(Feeds(spark, root).series, LONG_KEYS)


def rolling_median_approx(spark: SparkSession, root: str) -> DataFrame:
    return rolling.rolling_median(Feeds(spark, root).series, LONG_KEYS, approx=True)


def high_low_52w(spark: SparkSession, root: str) -> DataFrame:
    return rolling.high_low_52w(Feeds(spark, root).series, LONG_KEYS)


def percentile_rank(spark: SparkSession, root: str, start_date: str = stats.DEFAULT_START) -> DataFrame:
    return stats.percentile_rank(Feeds(spark, root).series, LONG_KEYS, start_date)


def percentile_rank_approx(spark: SparkSession, root: str, start_date: str = stats.DEFAULT_START) -> DataFrame:
    return stats.percentile_rank_approx(Feeds(spark, root).long, LONG_KEYS, start_date)


def zscore(spark: SparkSession, root: str, start_date: str = stats.DEFAULT_START) -> DataFrame:
    return stats.zscore(Feeds(spark, root).series, LONG_KEYS, start_date)


def analysis_panel(spark: SparkSession, root: str, start_date: str = stats.DEFAULT_START) -> DataFrame:
    return stats.analysis_panel(Feeds(spark, root).series, LONG_KEYS, start_date)


# ------------------------------------------------------------------ risk


def _returns(f: Feeds) -> DataFrame:
    return risk.daily_returns(f.resampled, f.instruments)


def volatility(spark: SparkSession, root: str) -> DataFrame:
    return risk.volatility(_returns(Feeds(spark, root)))


def expected_return(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return risk.horizon_stats(_returns(f), f.instruments).select("ticker", "years", "date", "expected_return")


def return_stddev(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return risk.horizon_stats(_returns(f), f.instruments).select("ticker", "years", "date", "stddev")


def sharpe_ratio(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    stats_ = risk.horizon_stats(_returns(f), f.instruments)
    rf = risk.risk_free_rate(f.resampled, f.role_tickers("risk_free_yield"))
    return risk.sharpe_ratio(stats_, rf)


def _benchmark_rows(f: Feeds) -> DataFrame:
    """Role tickers' closes on dates where all of them have one (reads only their bars)."""
    rows = risk.usable_rows(f.resampled_for(f.tickers_with_roles()), f.role_tickers())
    return write_shared(rows, "benchmark-rows")


def rolling_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return risk.rolling_correlation_matrix(_benchmark_rows(Feeds(spark, root)))


def benchmark_correlation(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    f = Feeds(spark, root)
    return risk.benchmark_correlation(_benchmark_rows(f), f.role_tickers("flagship"), as_of)


# ------------------------------------------------------------------ on-chain models


def realized_value(spark: SparkSession, root: str) -> DataFrame:
    return onchain.realized_value(Feeds(spark, root).dense)


def nvt_price(spark: SparkSession, root: str) -> DataFrame:
    return onchain.nvt_price(Feeds(spark, root).dense)


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    return onchain.price_trend(Feeds(spark, root).dense)


def thermocap(spark: SparkSession, root: str) -> DataFrame:
    return onchain.thermocap(Feeds(spark, root).dense)


def realized_cap_bands(spark: SparkSession, root: str) -> DataFrame:
    return onchain.realized_cap_bands(Feeds(spark, root).dense)


def supply_liquidity(spark: SparkSession, root: str) -> DataFrame:
    return onchain.supply_liquidity(Feeds(spark, root).dense)


def stock_to_flow(spark: SparkSession, root: str) -> DataFrame:
    return onchain.stock_to_flow(Feeds(spark, root).dense).drop("supply")


def stock_to_flow_refit(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return onchain.stock_to_flow_refit(onchain.stock_to_flow(f.dense), f.onchain)


def mining_models(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return mining.mining_models(f.onchain, f.miner)


# ------------------------------------------------------------------ parity prices


def metal_market_caps(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return parity.metal_market_caps(f.resampled_for(f.tickers_with_roles(["gold", "silver"])), f.instruments)


def cap_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return parity.cap_breakdown(metal_market_caps(spark, root))


def metal_parity_price(spark: SparkSession, root: str) -> DataFrame:
    return parity.metal_parity_price(Feeds(spark, root).dense, write_shared(metal_market_caps(spark, root), "metal-caps"))


def fiat_parity_price(spark: SparkSession, root: str) -> DataFrame:
    return parity.fiat_parity_price(Feeds(spark, root).dense)


def market_cap_daily(spark: SparkSession, root: str, start: str = START, as_of: str = AS_OF) -> DataFrame:
    f = Feeds(spark, root)
    return parity.market_cap_daily(f.caps, f.instruments, start, as_of)


def equity_parity_price(spark: SparkSession, root: str, asset: str = FLAGSHIP_ASSET,
                        start: str = START, as_of: str = AS_OF) -> DataFrame:
    f = Feeds(spark, root)
    mcd = parity.market_cap_daily(f.caps, f.instruments, start, as_of)
    return parity.equity_parity_price(mcd, f.dense, asset)


def missing_tickers(spark: SparkSession, root: str, start: str = START) -> DataFrame:
    """Catalogue tickers with no non-null close dated on or after ``start``."""
    f = Feeds(spark, root)
    priced = f.raw("price_bars").where(
        F.col("close").isNotNull() & ~F.isnan("close") & (F.col("date") >= F.lit(start).cast("date"))
    ).select("ticker").distinct()
    return f.instruments.join(priced, "ticker", "left_anti").select("ticker", "category")


# ------------------------------------------------------------------ chains and epochs


def chain_tip(spark: SparkSession, root: str) -> DataFrame:
    return epochs.chain_tip(Feeds(spark, root).canonical)


def last_retarget(spark: SparkSession, root: str, cutoff: str | None = None) -> DataFrame:
    return epochs.last_retarget(Feeds(spark, root).canonical, cutoff)


def difficulty_change(spark: SparkSession, root: str) -> DataFrame:
    return Feeds(spark, root).difficulty


def retarget_history(spark: SparkSession, root: str) -> DataFrame:
    return epochs.retarget_history(Feeds(spark, root).canonical)


def epoch_change(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return epochs.epoch_change(f.dense, f.difficulty)


def epoch_change_history(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return epochs.epoch_change_history(f.dense, f.canonical)


def next_retarget_forecast(spark: SparkSession, root: str) -> DataFrame:
    """When each mined asset's next difficulty retarget comes, and the change to expect."""
    return epochs.next_retarget_forecast(Feeds(spark, root).canonical)


def epoch_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """The network summary at the end of every completed difficulty period."""
    f = Feeds(spark, root)
    return epochs.epoch_summary_history(f.dense, f.canonical)


# ------------------------------------------------------------------ valuation and reports


def enrich(spark: SparkSession, root: str, start: str = START, as_of: str = AS_OF) -> DataFrame:
    """Every metric and valuation model of each asset and day in one wide table, gaps filled with the latest value."""
    from tidemark.plans.reports import EQUITY_TICKERS

    return panel.enriched(Feeds(spark, root).daily_models(start, as_of, EQUITY_TICKERS), as_of)


def leading_indicators(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """How well the level and the changes of every metric and model foretold each asset's later price."""
    return screening.leading_indicators(enrich(spark, root, as_of=as_of))


def valuation_backtest(spark: SparkSession, root: str) -> DataFrame:
    """How each asset's price moved after days in the models' buy, hold and sell zones."""
    return valuation.backtest(Feeds(spark, root).asset_models)


def valuation_targets(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    from tidemark.plans import reports

    return reports.valuation_targets_all(Feeds(spark, root), as_of)


def scenario_values(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    from tidemark.plans import reports

    return reports.scenarios(Feeds(spark, root, FLAGSHIP_ASSET), as_of)


def network_summary_report(spark: SparkSession, root: str, as_of: str = AS_OF, folder: str | None = None) -> DataFrame:
    from tidemark.plans import reports

    df = reports.network_summary(Feeds(spark, root), as_of)
    return reports.publish(spark, df, "network_summary", as_of, folder)


def headline_metrics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    from tidemark.plans import reports

    return reports.headline_metrics(reports.network_summary(Feeds(spark, root), as_of))


def performance_report(spark: SparkSession, root: str, as_of: str = AS_OF, folder: str | None = None) -> DataFrame:
    from tidemark.plans import reports

    return reports.publish(spark, reports.performance(Feeds(spark, root), as_of), "performance", as_of, folder)


def fundamentals_report(spark: SparkSession, root: str, as_of: str = AS_OF, folder: str | None = None) -> DataFrame:
    from tidemark.plans import reports

    return reports.publish(spark, reports.fundamentals(Feeds(spark, root), as_of), "fundamentals", as_of, folder)


def performance_report_text(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The performance table rendered as display text with sign colours."""
    from tidemark.plans import reports

    return reports.performance_text(reports.performance(Feeds(spark, root), as_of))


def fundamentals_report_text(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The fundamentals table rendered as display text with per-metric level formats."""
    from tidemark.plans import reports

    return reports.fundamentals_text(reports.fundamentals(Feeds(spark, root), as_of))


def valuation_report(spark: SparkSession, root: str, as_of: str = AS_OF, folder: str | None = None) -> DataFrame:
    from tidemark.plans import reports

    return reports.publish(spark, reports.valuation_table(Feeds(spark, root, FLAGSHIP_ASSET), as_of), "valuation", as_of, folder)


def model_report(spark: SparkSession, root: str, as_of: str = AS_OF, folder: str | None = None) -> DataFrame:
    from tidemark.plans import reports

    return reports.publish(spark, reports.model_table(Feeds(spark, root, FLAGSHIP_ASSET), as_of), "model", as_of, folder)


def valuation_report_text(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The valuation table as display text: dollars, percentages and sign colours."""
    from tidemark.plans import reports

    return reports.valuation_text(reports.valuation_table(Feeds(spark, root, FLAGSHIP_ASSET), as_of))


def model_report_text(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """The model table as display text: every value a grouped whole number."""
    from tidemark.plans import reports

    table = reports.model_table(Feeds(spark, root, FLAGSHIP_ASSET), as_of)
    return table.select("position", "model", formatting.as_float("value").alias("text")).orderBy("position")


def _numbers(report: DataFrame, name: str) -> DataFrame:
    """(report, line, field, value): every numeric cell of a report table."""
    fields = [f.name for f in report.schema if isinstance(f.dataType, NumericType) and f.name != "position"]
    line = F.col("position" if "position" in report.columns else "asset").cast("string").alias("line")
    cells = report.select(line, *[F.col(c).cast("double") for c in fields]).unpivot("line", fields, "field", "value")
    return cells.select(F.lit(name).alias("report"), "line", "field", "value")


def daily_refresh(
    spark: SparkSession, root: str, as_of: str = AS_OF, store: str | None = None, folder: str | None = None
) -> DataFrame:
    """The daily run: take in new deliveries, publish all five reports, and return their numbers.

    Deliveries under ``root`` are added to ``store``, and the reports are made
    from everything stored there.  With the same ``store`` and ``folder``,
    runs build on each other; a rerun replaces only its own report date.
    """
    from tidemark.plans import reports

    store, folder = store or fresh_dir(spark, "feeds"), folder or fresh_dir(spark, "reports")
    for feed in DELIVERY_KEYS:
        take_in(spark, root, store, feed)
    every, flagship = Feeds(spark, store), Feeds(spark, store, FLAGSHIP_ASSET)
    # The block chains are resolved once for all reports.
    every.difficulty = flagship.difficulty = write_shared(every.difficulty, "difficulty")
    tables = {
        "network_summary": reports.network_summary(every, as_of),
        "performance": reports.performance(every, as_of),
        "fundamentals": reports.fundamentals(every, as_of),
        "valuation": reports.valuation_table(flagship, as_of),
        "model": reports.model_table(flagship, as_of),
    }
    numbers = [_numbers(reports.publish(spark, table, name, as_of, folder), name) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, numbers)


# ------------------------------------------------------------------ streaming maintenance


def _stream_job(spark: SparkSession, root: str, feed: str, name: str, start, read, folder: str | None) -> DataFrame:
    """Take in what is new in the feed since the last run with the same ``folder``, and read the table."""
    table, checkpoint = upserts.run_folders(folder or fresh_dir(spark, name))
    start(spark, table_path(root, feed), table, checkpoint)
    return read(spark, table)


def onchain_stream_upsert(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """On-chain table maintained from the feed read as a stream."""
    return _stream_job(spark, root, "onchain_daily", "onchain-stream",
                       upserts.start_onchain_upsert, upserts.read_onchain_table, folder)


def price_bars_stream_latest(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Latest bar per (ticker, venue, date) maintained from the vendor stream."""
    return _stream_job(spark, root, "price_bars", "price-bars-stream",
                       upserts.start_price_bars_upsert, upserts.read_price_bars_table, folder)


def sentiment_stream_daily(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Daily market-mood table maintained from the API response stream."""
    return _stream_job(spark, root, "sentiment_responses", "sentiment-stream",
                       upserts.start_sentiment_daily, upserts.read_sentiment_table, folder)


def blocks_stream_difficulty(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Latest retarget and its change per asset from block headers read as a stream."""
    return _stream_job(spark, root, "blocks", "blocks-stream",
                       upserts.start_blocks_landing, upserts.read_blocks_difficulty, folder)
