"""On-chain valuation indicators per asset and calendar day (wide form).

Inputs are the dense daily on-chain rows (``asset``, ``date`` and the feed's
measures).  Formulas use that day's unfilled values unless stated; every
division is NULL on a NULL input or a zero divisor.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.operators.timeseries import spread
from tidemark.operators.windows import window_means, with_rolling_medians, with_window_mean

KEYS = ["asset"]

# Fixed stock-to-flow power law: ln(market value) = 14.6 + 3.3 * ln(stock / flow).
S2F_INTERCEPT = 14.6
S2F_SLOPE = 3.3


def realized_value_columns() -> list[Column]:
    mcap, rcap, supply = F.col("CapMrktCurUSD"), F.col("CapRealUSD"), F.col("SplyCur")
    return [
        safe_div(mcap, rcap).alias("mvrv"),
        safe_div(rcap, supply).alias("realised_price"),
        safe_div(mcap - rcap, mcap).alias("nupl"),
    ]


def realized_value(dense: DataFrame) -> DataFrame:
    return dense.select("asset", "date", *realized_value_columns())


def nvt_price_columns(median_730: str, median_365: str) -> list[Column]:
    volume, supply = F.col("TxTfrValAdjUSD"), F.col("SplyCur")
    price = safe_div(F.col(median_730) * volume, supply)
    return [
        price.alias("nvt_price"),
        safe_div(F.col(median_365) * volume, supply).alias("nvt_price_adj"),
        safe_div(F.col("PriceUSD"), price).alias("nvt_price_multiple"),
    ]


def nvt_price(dense: DataFrame) -> DataFrame:
    """NVT fair price from the 730-row median of NVTAdj, the adjusted form from the
    365-row median of NVTAdj90, and the price multiple."""
    inputs = dense.select("asset", "date", "PriceUSD", "TxTfrValAdjUSD", "SplyCur", "NVTAdj", "NVTAdj90")
    med = with_rolling_medians(inputs, KEYS, [("NVTAdj", 730, "_m730"), ("NVTAdj90", 365, "_m365")])
    return med.select("asset", "date", *nvt_price_columns("_m730", "_m365"))


PRICE_TREND_WINDOWS = (7, 50, 100, 200, 1400)


def price_trend(dense: DataFrame) -> DataFrame:
    means = window_means(dense.select("asset", "date", "PriceUSD"), KEYS, ["PriceUSD"], list(PRICE_TREND_WINDOWS))
    step = means.groupBy("asset", "date").agg(
        F.first("PriceUSD").alias("PriceUSD"),
        *[F.max(F.when(F.col("window") == n, F.col("mean_PriceUSD"))).alias(f"ma_{n}") for n in PRICE_TREND_WINDOWS],
    )
    return step.select(
        "asset",
        "date",
        *[f"ma_{n}" for n in PRICE_TREND_WINDOWS],
        safe_div(F.col("PriceUSD"), F.col("ma_200")).alias("ma200_multiple"),
    )


THERMOCAP_BANDS = (4, 8, 16, 32)


def thermocap_columns() -> list[Column]:
    rev, supply = F.col("RevAllTimeUSD"), F.col("SplyCur")
    return [
        safe_div(F.col("CapMrktCurUSD"), rev).alias("thermocap_multiple"),
        *[safe_div(F.lit(float(k)) * rev, supply).alias(f"band_{k}") for k in THERMOCAP_BANDS],
    ]


def thermocap(dense: DataFrame) -> DataFrame:
    return dense.select("asset", "date", *thermocap_columns())


REALIZED_BANDS = (3, 5, 7)


def realized_band_columns(prefix: str = "") -> list[Column]:
    rcap, supply = F.col("CapRealUSD"), F.col("SplyCur")
    return [safe_div(F.lit(float(k)) * rcap, supply).alias(f"{prefix}band_{k}") for k in REALIZED_BANDS]


def realized_cap_bands(dense: DataFrame) -> DataFrame:
    return dense.select("asset", "date", *realized_band_columns())


def liquidity_columns() -> list[Column]:
    held = F.lit(100.0) - F.col("SplyActPct1yr")
    illiquid = held / F.lit(100.0) * F.col("SplyCur")
    return [held.alias("held_pct"), illiquid.alias("illiquid_supply"), (F.col("SplyCur") - illiquid).alias("liquid_supply")]


def supply_liquidity(dense: DataFrame) -> DataFrame:
    return dense.select("asset", "date", *liquidity_columns())


def with_stock_to_flow_price(df: DataFrame) -> DataFrame:
    """Add the stock-to-flow model price to daily rows holding SplyCur and PriceUSD.

    supply and price are forward-filled; flow = 12 * (supply - supply 31 rows
    back); sf = supply / flow; model_value = exp(14.6) * sf^3.3 (NULL for
    sf < 0); model_price = model_value / supply.
    """
    w = Window.partitionBy("asset").orderBy("date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    step = df.select(
        "*",
        F.last("SplyCur", ignorenulls=True).over(run).alias("supply"),
        F.last("PriceUSD", ignorenulls=True).over(run).alias("price"),
    )
    step = step.withColumn("flow", F.lit(12.0) * (F.col("supply") - F.lag("supply", 31).over(w)))
    step = step.withColumn("sf", safe_div(F.col("supply"), F.col("flow")))
    model_value = F.when(F.col("sf") >= 0, F.lit(math.exp(S2F_INTERCEPT)) * F.pow(F.col("sf"), F.lit(S2F_SLOPE)))
    return step.withColumn("model_value", model_value).withColumn(
        "model_price", safe_div(F.col("model_value"), F.col("supply"))
    )


def with_stock_to_flow(df: DataFrame) -> DataFrame:
    """Add the model price, its full 365-row mean (model_ma365) and s2f_multiple = price / model_ma365."""
    step = with_stock_to_flow_price(df)
    step = with_window_mean(step, KEYS, "model_price", 365, "model_ma365")
    return step.withColumn("s2f_multiple", safe_div(F.col("price"), F.col("model_ma365")))


def stock_to_flow(dense: DataFrame) -> DataFrame:
    """Fixed-coefficient stock-to-flow model price and multiple per asset and day (see ``with_stock_to_flow``)."""
    step = with_stock_to_flow(dense.select("asset", "date", "SplyCur", "PriceUSD"))
    return step.select(
        "asset", "date", "flow", "sf", "model_value", "model_price", "model_ma365", "s2f_multiple", "supply"
    )


MODEL_COLUMNS = [
    "PriceUSD", "SplyCur", "SplyExpFut10yr", "RevAllTimeUSD", "cagr_4y", "ma_200", "ma200_multiple", "nvt_price",
    "mvrv", "realised_price", "thermocap_multiple", "band_8", "s2f_model_price", "model_ma365", "s2f_multiple",
]


def asset_models(dense: DataFrame) -> DataFrame:
    """Per asset and day, every model input and output the valuation reports use, in one pass.

    The columns are added by one chain of projections over a single
    partitioning by asset (plus one grouped NumPy step for the NVT median),
    instead of joining separately computed model tables on (asset, date).
    """
    from tidemark.operators.changes import cagr_col

    base = dense.select(
        "asset", "date", "PriceUSD", "SplyCur", "SplyExpFut10yr", "RevAllTimeUSD", "CapMrktCurUSD", "CapRealUSD",
        "TxTfrValAdjUSD", "NVTAdj",
    )
    step = spread(with_rolling_medians(base, KEYS, [("NVTAdj", 730, "_m730")]), KEYS)
    step = with_window_mean(step, KEYS, "PriceUSD", 200, "ma_200")
    step = with_stock_to_flow(step)
    w = Window.partitionBy("asset").orderBy("date")
    price, mcap, rcap, supply = F.col("PriceUSD"), F.col("CapMrktCurUSD"), F.col("CapRealUSD"), F.col("SplyCur")
    return step.select(
        "asset",
        "date",
        "PriceUSD",
        "SplyCur",
        "SplyExpFut10yr",
        "RevAllTimeUSD",
        cagr_col("PriceUSD", 4, w).alias("cagr_4y"),
        "ma_200",
        safe_div(price, F.col("ma_200")).alias("ma200_multiple"),
        safe_div(F.col("_m730") * F.col("TxTfrValAdjUSD"), supply).alias("nvt_price"),
        safe_div(mcap, rcap).alias("mvrv"),
        safe_div(rcap, supply).alias("realised_price"),
        safe_div(mcap, F.col("RevAllTimeUSD")).alias("thermocap_multiple"),
        safe_div(F.lit(8.0) * F.col("RevAllTimeUSD"), supply).alias("band_8"),
        F.col("model_price").alias("s2f_model_price"),
        "model_ma365",
        "s2f_multiple",
    )


def stock_to_flow_refit(s2f: DataFrame, clean_onchain: DataFrame, min_points: int = 100) -> DataFrame:
    """Least-squares refit of ln(market cap) = intercept + slope * ln(sf), per asset.

    Sample: dates where the model's sf > 0 and the landed market cap > 0.
    One grouped aggregate per asset (the regression moments combine
    map-side), with the implied price taken at the sample's last date.
    """
    caps = clean_onchain.select("asset", F.col("time").alias("date"), "CapMrktCurUSD")
    sample = (
        s2f.select("asset", "date", "sf", "supply")
        .join(caps, ["asset", "date"])
        .where((F.col("sf") > 0) & (F.col("CapMrktCurUSD") > 0))
        .withColumn("x", F.log(F.col("sf")))
        .withColumn("y", F.log(F.col("CapMrktCurUSD")))
    )
    fit = sample.groupBy("asset").agg(
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_r2("y", "x").alias("r2"),
        F.count("*").alias("n"),
        F.max_by(F.struct("sf", "supply"), "date").alias("_last"),
    )
    implied = safe_div(
        F.exp(F.col("intercept")) * F.pow(F.col("_last.sf"), F.col("slope")), F.col("_last.supply")
    )
    return fit.where(F.col("n") >= min_points).select(
        "asset", "intercept", "slope", "r2", F.col("n").cast("long").alias("n"), implied.alias("implied_price")
    )
