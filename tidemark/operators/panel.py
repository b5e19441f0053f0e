"""Every metric and valuation model of each asset and day side by side, in one wide table.

All models of an asset are windows and expressions over its own days, so one
exchange by asset serves them all.  Market series (metals, stocks, yields)
have one value a day; they come as one small table with a row per date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div
from tidemark.operators import mining, onchain, parity, rolling
from tidemark.operators.changes import cagr_col
from tidemark.operators.timeseries import dense_daily, spread
from tidemark.operators.windows import window_means, with_rolling_medians
from tidemark.sources.schemas import MINER_MEASURES, ONCHAIN_MEASURES

KEYS = ["asset"]
#: Moving averages (series, days, name) that the models need, and all others of the panel.
MODEL_MEANS = [("PriceUSD", 200, "ma_200"), ("model_price", 365, "model_ma365")]
OTHER_MEANS = [("PriceUSD", n, f"ma_{n}") for n in onchain.PRICE_TREND_WINDOWS if n != 200] + [
    (s, n, f"{s}_ma{n}") for s in rolling.ACTIVITY_MA_SERIES for n in rolling.ACTIVITY_MA_WINDOWS
]
METALS = [metal for metal, *_ in parity.METAL_SUPPLY]


def label(name: str) -> str:
    return name.lower().replace(" ", "_")


def market_days(series: DataFrame, names: list[str]) -> DataFrame:
    """(date, one column per name) from (series, date, value): at most one row per calendar day."""
    return series.groupBy("date").pivot("series", names).agg(F.first("value", ignorenulls=True))


def _with_means(days: DataFrame, wanted: list[tuple[str, int, str]]) -> DataFrame:
    """Add moving averages (series, days, name): each day once per window size, and back to one row."""
    values, sizes = list(dict.fromkeys(v for v, *_ in wanted)), sorted({n for _, n, _ in wanted})
    rows = days.select("asset", "date", *values, F.struct(*[c for c in days.columns if c not in ("asset", "date")]).alias("day"))
    means = [F.max(F.when(F.col("window") == n, F.col(f"mean_{v}"))).alias(out) for v, n, out in wanted]
    rows = window_means(rows, KEYS, values, sizes, once="day")
    together = rows.groupBy("asset", "date").agg(F.first("day", ignorenulls=True).alias("day"), *means)
    return together.select("asset", "date", "day.*", *[out for *_, out in wanted])


def daily_models(
    clean_onchain: DataFrame, clean_miner: DataFrame, market: DataFrame, stocks: list[str], means=OTHER_MEANS
) -> DataFrame:
    """One row per asset and calendar day: the day's measures and every model on them, nothing filled.

    ``market`` has a row per date with the market caps ``gold_cap`` and
    ``silver_cap`` and ``<stock>_cap`` for each of ``stocks``; its other columns are
    passed through.  ``means`` lists the moving averages besides those of the
    models.  Models have the names and values that their own jobs give.
    """
    inputs = clean_onchain.select("asset", "time", *ONCHAIN_MEASURES).join(clean_miner, ["asset", "time"], "left")
    days = dense_daily(inputs, KEYS, "time", [*ONCHAIN_MEASURES, *MINER_MEASURES])
    # A row per calendar day, whatever the size of the feeds.
    days = days.join(F.broadcast(market), "date", "left")
    days = with_rolling_medians(days, KEYS, [("NVTAdj", 730, "_m730"), ("NVTAdj90", 365, "_m365")])
    days = _with_means(onchain.with_stock_to_flow_price(spread(days, KEYS)), [*MODEL_MEANS, *means])
    order = Window.partitionBy(*KEYS).orderBy("date")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    supply, future = F.col("SplyCur"), F.col("SplyExpFut10yr")
    uses = {f"gold_{use}": F.col("gold_cap") * F.lit(share) / F.lit(100.0) for use, share in parity.GOLD_USES}
    return days.select(
        "asset",
        "date",
        *ONCHAIN_MEASURES,
        *MINER_MEASURES,
        *[c for c in market.columns if c != "date"],
        *onchain.realized_value_columns(),
        *onchain.nvt_price_columns("_m730", "_m365"),
        "ma_200",
        *[out for *_, out in means],
        safe_div(F.col("PriceUSD"), F.col("ma_200")).alias("ma200_multiple"),
        *onchain.thermocap_columns(),
        *onchain.realized_band_columns("realized_"),
        *onchain.liquidity_columns(),
        *[safe_div(F.lit(cap * 1e12), supply).alias(f"parity_{label(name)}") for name, cap in parity.FIAT_SUPPLY],
        *[cap.alias(f"{name}_cap") for name, cap in uses.items()],
        *[safe_div(F.col(f"{metal}_cap"), future).alias(f"parity_{metal}") for metal in METALS],
        *[safe_div(cap, future).alias(f"parity_{name}") for name, cap in uses.items()],
        *[F.last(safe_div(F.col(f"{s}_cap"), supply), ignorenulls=True).over(so_far).alias(f"parity_{s}") for s in stocks],
        "flow",
        "sf",
        F.col("model_value").alias("s2f_model_value"),
        F.col("model_price").alias("s2f_model_price"),
        "model_ma365",
        safe_div(F.col("price"), F.col("model_ma365")).alias("s2f_multiple"),
        cagr_col("PriceUSD", 4, order).alias("cagr_4y"),
        *mining.mining_columns(),
    )


def enriched(models: DataFrame, as_of: str) -> DataFrame:
    """``models`` up to ``as_of`` with the latest known value in every gap.

    Values are carried over, not computed anew: an average or price model
    that a gap leaves empty keeps its last value.  Only the mining models are
    recomputed from the filled inputs, and then filled themselves.
    """
    so_far = Window.partitionBy(*KEYS).orderBy("date").rowsBetween(Window.unboundedPreceding, 0)

    def fill(names: list[str]) -> list:
        return [F.last(c, ignorenulls=True).over(so_far).alias(c) for c in names]

    fixed = [c for c in models.columns if c not in ("asset", "date", *mining.MINING_COLUMNS)]
    filled = models.where(F.col("date") <= F.lit(as_of).cast("date")).select("asset", "date", *fill(fixed))
    return filled.select("*", *mining.mining_columns()).select("asset", "date", *fixed, *fill(mining.MINING_COLUMNS))
