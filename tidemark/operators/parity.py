"""Market values of metals, fiat money and stocks, and the coin prices that match them.

Fixed quantities (stated once, here):

* Above-ground metal: gold 5.63e9 troy ounces, silver 2.84e10 troy ounces.
* Uses of gold, percent of its market value: jewellery 47, private
  investment 22, official holdings 17, other 14.
* Base money supply in USD trillion: United States 5.41, China 4.81,
  Eurozone 6.16, Japan 4.50, United Kingdom 1.16, Switzerland 0.71, India
  0.50, Australia 0.36, Russia 0.35, Hong Kong 0.25, Global Fiat Supply 26.77.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.operators.timeseries import spread
from tidemark.sources.feeds import normalise_ticker

# (metal, catalogue role of its futures ticker, troy ounces above ground)
METAL_SUPPLY = [("gold", "gold", 5.63e9), ("silver", "silver", 2.84e10)]

# (use of gold, percent of its market value)
GOLD_USES = [("jewellery", 47.0), ("private_investment", 22.0), ("official_holdings", 17.0), ("other", 14.0)]

# (money supply, USD trillion)
FIAT_SUPPLY = [
    ("United States", 5.41),
    ("China", 4.81),
    ("Eurozone", 6.16),
    ("Japan", 4.50),
    ("United Kingdom", 1.16),
    ("Switzerland", 0.71),
    ("India", 0.50),
    ("Australia", 0.36),
    ("Russia", 0.35),
    ("Hong Kong", 0.25),
    ("Global Fiat Supply", 26.77),
]


def metal_market_caps(resampled: DataFrame, instruments: DataFrame) -> DataFrame:
    """(metal, date, close, market_cap) over each metal ticker's daily calendar."""
    spark = resampled.sparkSession
    metals = spark.createDataFrame(METAL_SUPPLY, "metal string, role string, ounces double")
    tickers = instruments.select("ticker", "role").join(F.broadcast(metals), "role")
    return resampled.join(tickers, "ticker").select(
        "metal", "date", "close", (F.col("ounces") * F.col("close")).alias("market_cap")
    )


def cap_on_last_date(metal_caps: DataFrame, metal: str) -> Column:
    """Scalar: the metal's market cap on its last date (NULL if NULL there)."""
    return (
        metal_caps.where(F.col("metal") == metal)
        .agg(F.max_by("market_cap", "date").alias("cap"))
        .select("cap")
        .scalar()
    )


def cap_breakdown(metal_caps: DataFrame) -> DataFrame:
    """(category, share_pct, market_cap) of the latest gold market value."""
    spark = metal_caps.sparkSession
    gold = cap_on_last_date(metal_caps, "gold")
    uses = spark.createDataFrame(GOLD_USES, "category string, share_pct double")
    return uses.select("category", "share_pct", (gold * F.col("share_pct") / F.lit(100.0)).alias("market_cap"))


def metal_categories(metal_caps: DataFrame) -> Column:
    """Array of (category, market_cap) for silver, gold and each use of gold."""
    gold = cap_on_last_date(metal_caps, "gold")
    silver = cap_on_last_date(metal_caps, "silver")
    items = [F.struct(F.lit("silver").alias("category"), silver.alias("market_cap")),
             F.struct(F.lit("gold").alias("category"), gold.alias("market_cap"))]
    items += [
        F.struct(F.lit(name).alias("category"), (gold * F.lit(pct) / F.lit(100.0)).alias("market_cap"))
        for name, pct in GOLD_USES
    ]
    return F.array(*items)


def last_filled(dense: DataFrame, value: str, keys=("asset",)) -> DataFrame:
    """(keys, value): the latest non-null value of each key, i.e. its forward fill on the last date."""
    return (
        dense.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(value, "date").alias(value))
    )


def metal_parity_price(dense: DataFrame, metal_caps: DataFrame) -> DataFrame:
    """(asset, category, market_cap, parity_price) against the asset's expected future supply."""
    future = last_filled(dense, "SplyExpFut10yr").where(F.col("SplyExpFut10yr") != 0)
    rows = future.select("asset", "SplyExpFut10yr", F.explode(metal_categories(metal_caps)).alias("_c"))
    return rows.select(
        "asset",
        F.col("_c.category").alias("category"),
        F.col("_c.market_cap").alias("market_cap"),
        safe_div(F.col("_c.market_cap"), F.col("SplyExpFut10yr")).alias("parity_price"),
    )


def fiat_parity_price(dense: DataFrame) -> DataFrame:
    """(asset, date, country, fiat_cap, parity_price): base money over the day's supply."""
    items = F.array(
        *[F.struct(F.lit(c).alias("country"), F.lit(t * 1e12).alias("fiat_cap")) for c, t in FIAT_SUPPLY]
    )
    rows = dense.select("asset", "date", "SplyCur", F.explode(items).alias("_f"))
    return rows.select(
        "asset",
        "date",
        F.col("_f.country").alias("country"),
        F.col("_f.fiat_cap").alias("fiat_cap"),
        safe_div(F.col("_f.fiat_cap"), F.col("SplyCur")).alias("parity_price"),
    )


def market_cap_daily(clean_caps: DataFrame, instruments: DataFrame, start: str, as_of: str) -> DataFrame:
    """(ticker, date, market_cap): each stock's current cap repeated from start to as_of.

    The current cap is the latest non-null snapshot captured before the end of
    as_of (UTC); history is deliberately replaced by that one value.

    The snapshots are dealt out by ticker before the latest is taken.  One row a
    ticker is so little that Spark would merge them all into one task, which
    would then hold every day of every stock.
    """
    stocks = instruments.where(F.col("category") == "stock").select("ticker")
    end = F.timestamp_seconds((F.unix_date(F.lit(as_of).cast("date")) + 1).cast("long") * 86400)
    usable = (
        clean_caps.select(normalise_ticker("ticker").alias("ticker"), "captured_at", "market_cap")
        .where(F.col("market_cap").isNotNull() & (F.col("captured_at") < end))
    )
    latest = spread(usable, ["ticker"]).groupBy("ticker").agg(F.max_by("market_cap", "captured_at").alias("market_cap"))
    latest = latest.join(stocks, "ticker", "left_semi")
    days = F.sequence(F.lit(start).cast("date"), F.lit(as_of).cast("date"))
    return latest.select("ticker", F.explode(days).alias("date"), "market_cap")


def equity_parity_price(mcap_daily: DataFrame, dense: DataFrame, asset: str) -> DataFrame:
    """(ticker, date, parity_price): stock cap over the asset's supply, forward-filled per ticker."""
    supply = dense.where(F.col("asset") == asset).select("date", "SplyCur")
    # A row per calendar day, whatever the size of the feeds; the stocks stay where they are.
    raw = mcap_daily.join(F.broadcast(supply), "date").select(
        "ticker", "date", safe_div(F.col("market_cap"), F.col("SplyCur")).alias("_raw")
    )
    w = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return raw.select("ticker", "date", F.last("_raw", ignorenulls=True).over(w).alias("parity_price"))
