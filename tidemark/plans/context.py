"""Shared, lazily built intermediates of one data folder.

Every property is a lazy DataFrame: nothing runs until a job's result is
written or collected, and Catalyst sees each job's whole plan, so filters
and column pruning reach the parquet scans.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import epochs, panel, parity, timeseries
from tidemark.session import write_shared
from tidemark.sources import feeds

FLAGSHIP_ASSET = "kro"


class Feeds:
    """Raw feeds of one folder and the cleaned tables derived from them."""

    def __init__(self, spark: SparkSession, root: str, asset: str | None = None):
        """With ``asset``, network feeds are read for that asset only; market feeds are read whole."""
        self.spark = spark
        self.root = root
        self.asset = asset

    def raw(self, name: str) -> DataFrame:
        rows = feeds.read_feed(self.spark, self.root, name)
        return rows if self.asset is None or "asset" not in rows.columns else rows.where(F.col("asset") == self.asset)

    # -------------------------------------------------------------- landed tables

    @cached_property
    def instruments(self) -> DataFrame:
        return feeds.clean_instruments(self.raw("instruments"))

    @cached_property
    def onchain(self) -> DataFrame:
        return feeds.clean_onchain(self.raw("onchain_daily"))

    @cached_property
    def price_bars(self) -> DataFrame:
        return feeds.clean_price_bars(self.raw("price_bars"))

    @cached_property
    def miner(self) -> DataFrame:
        return feeds.clean_miner_daily(self.raw("miner_daily"))

    @cached_property
    def sentiment_and_skipped(self) -> tuple[DataFrame, DataFrame]:
        return feeds.clean_sentiment(self.raw("sentiment_responses"))

    @property
    def sentiment(self) -> DataFrame:
        return self.sentiment_and_skipped[0]

    @cached_property
    def caps_and_quarantine(self) -> tuple[DataFrame, DataFrame]:
        return feeds.split_cap_snapshots(self.raw("cap_snapshots"), self.instruments)

    @property
    def caps(self) -> DataFrame:
        return self.caps_and_quarantine[0]

    # -------------------------------------------------------------- daily series

    @cached_property
    def dense(self) -> DataFrame:
        """Wide on-chain rows on each asset's gap-free calendar."""
        return timeseries.dense_onchain(self.onchain)

    @cached_property
    def long(self) -> DataFrame:
        """(asset, series, date, value) for every on-chain measure."""
        return timeseries.long_series(self.onchain)

    @cached_property
    def series(self) -> DataFrame:
        """``long`` for jobs that need whole series."""
        return timeseries.spread(self.long, ["asset", "series"])

    @cached_property
    def closes(self) -> DataFrame:
        return timeseries.daily_close(self.price_bars, self.instruments)

    @cached_property
    def resampled(self) -> DataFrame:
        return timeseries.resample_daily(self.closes.select("ticker", "date", "close"))

    def tickers_with_roles(self, roles: list[str] | None = None) -> list[str]:
        """Catalogue tickers carrying the given roles (any role when None), as literals.

        The catalogue's role list is a handful of rows; turning it into literal
        tickers lets Catalyst push ``ticker IN (...)`` into the price scan, so a
        report reads only its own instruments' bars.
        """
        cond = F.col("role").isNotNull() if roles is None else F.col("role").isin(roles)
        return sorted({r[0] for r in self.instruments.where(cond).select("ticker").collect()})

    def resampled_for(self, tickers: list[str]) -> DataFrame:
        """Daily calendars of the given tickers' closes, reading only their bars."""
        bars = feeds.clean_price_bars(self.raw("price_bars").where(F.col("ticker").isin(tickers)))
        inst = self.instruments.where(F.col("ticker").isin(tickers))
        closes = timeseries.daily_close(bars, inst)
        return timeseries.resample_daily(closes.select("ticker", "date", "close"))

    def role_tickers(self, role: str | None = None) -> DataFrame:
        """Catalogue tickers carrying a role (any role when ``role`` is None)."""
        cond = F.col("role").isNotNull() if role is None else F.col("role") == role
        return self.instruments.where(cond).select("ticker")

    # -------------------------------------------------------------- chains

    @cached_property
    def asset_models(self) -> DataFrame:
        """Per asset and day, every valuation-model column, computed once and written to the shared folder."""
        from tidemark.operators import onchain

        return write_shared(onchain.asset_models(self.dense), "asset-models")

    def market_days(self, start: str, as_of: str, stocks: list[str]) -> DataFrame:
        """One row per date: market caps of the metals and ``stocks``, and the ten-year yield."""
        roles = ["gold", "silver", "ten_year_yield"]
        closes = self.resampled_for(self.tickers_with_roles(roles))
        metals = parity.metal_market_caps(closes, self.instruments)
        yields = closes.join(self.role_tickers("ten_year_yield"), "ticker", "left_semi")
        caps = parity.market_cap_daily(self.caps, self.instruments, start, as_of).where(F.col("ticker").isin(stocks))
        parts = [
            metals.select(F.concat("metal", F.lit("_cap")).alias("series"), "date", F.col("market_cap").alias("value")),
            caps.select(F.concat("ticker", F.lit("_cap")).alias("series"), "date", F.col("market_cap").alias("value")),
            yields.select(F.lit("ten_year_yield").alias("series"), "date", F.col("close").alias("value")),
        ]
        names = [*[f"{m}_cap" for m in panel.METALS], *[f"{s}_cap" for s in stocks], "ten_year_yield"]
        return panel.market_days(reduce(DataFrame.unionByName, parts), names)

    def daily_models(self, start: str, as_of: str, stocks: list[str], means=panel.OTHER_MEANS) -> DataFrame:
        """Every metric and model of each asset and day, unfilled (see ``operators.panel``)."""
        mood = self.sentiment.select("date", F.col("value").cast("double").alias("sentiment"))
        market = write_shared(self.market_days(start, as_of, stocks).join(mood, "date", "full"), "market-days")
        return panel.daily_models(self.onchain, self.miner, market, stocks, means)

    @cached_property
    def canonical(self) -> DataFrame:
        return epochs.canonical_blocks(self.raw("blocks"))

    @cached_property
    def difficulty(self) -> DataFrame:
        return epochs.difficulty_change(self.canonical)
