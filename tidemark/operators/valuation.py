"""Valuation targets and probability-weighted scenario values.

Fixed values (stated once, here):

* Buy / sell multiples of each model's base price: 200-day average
  0.6969 / 2.1659, realized (MVRV) 0.884 / 3.183, NVT 0.54 / 2.08, thermocap
  5 / 25.422, stock-to-flow 0.29 / 3.1.
* Scenario probabilities bull / base / bear, independent weights that do
  not sum to 1: silver .95 / .80 / .50, United Kingdom money .65 / .35 /
  .10, the largest stock (ORBT) .55 / .25 / .10, United States money .35 /
  .15 / .05, gold .20 / .10 / .05.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div

# (model, buy multiple, sell multiple)
THRESHOLDS = [
    ("ma200", 0.6969, 2.1659),
    ("mvrv", 0.884, 3.183),
    ("nvt", 0.54, 2.08),
    ("thermocap", 5.0, 25.422),
    ("stock_to_flow", 0.29, 3.1),
]

# (benchmark, bull, base, bear)
SCENARIOS = [
    ("silver", 0.95, 0.80, 0.50),
    ("united_kingdom", 0.65, 0.35, 0.10),
    ("ORBT", 0.55, 0.25, 0.10),
    ("united_states", 0.35, 0.15, 0.05),
    ("gold", 0.20, 0.10, 0.05),
]
SCENARIO_NAMES = ("bull", "base", "bear")

DISCOUNT_YEARS = 10


def value_at(df: DataFrame, keys: list[str], cols: list[str], as_of: str, date_col: str = "date") -> DataFrame:
    """(keys, cols...): each column's forward-filled value at ``as_of``.

    The forward fill of a series at a date is its latest non-null value on or
    before that date, so this is one grouped aggregate (``max_by`` skips rows
    whose ordering is NULL) rather than a fill over the whole history.
    """
    upto = df.where(F.col(date_col) <= F.lit(as_of).cast("date"))
    return upto.groupBy(*keys).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(date_col))).alias(c) for c in cols]
    )


def gaps(price: Column, targets: dict[str, Column]) -> list[Column]:
    return [safe_div(t - price, price).alias(name) for name, t in targets.items()]


def valuation_targets(base_prices: DataFrame) -> DataFrame:
    """Buy and sell targets for each (asset, model).

    ``base_prices`` holds (asset, model, base_price, price) at the report
    date; thresholds come from a five-row table joined by model.
    """
    spark = base_prices.sparkSession
    th = spark.createDataFrame(THRESHOLDS, "model string, buy double, sell double")
    rows = base_prices.join(F.broadcast(th), "model")
    buy = F.col("buy") * F.col("base_price")
    sell = F.col("sell") * F.col("base_price")
    price = F.col("price")
    return rows.select(
        "asset",
        "model",
        "base_price",
        buy.alias("buy_target"),
        sell.alias("sell_target"),
        "price",
        *gaps(price, {"gap_to_buy": buy, "gap_to_model": F.col("base_price"), "gap_to_sell": sell}),
    )


def scenario_table(spark) -> DataFrame:
    rows = []
    for name, *probs in SCENARIOS:
        for scenario, p in zip(SCENARIO_NAMES, probs):
            rows.append((name, scenario, p))
    return spark.createDataFrame(rows, "benchmark string, scenario string, probability double")


def scenario_values(caps: DataFrame, future_supply: Column, ten_year_yield: Column) -> DataFrame:
    """(benchmark, scenario, probability, future_price, present_value).

    ``caps`` holds (benchmark, cap) for the five benchmarks; the future
    supply and the ten-year yield (percent) are scalar columns.
    present_value = cap / future_supply / (1 + y / 100)^10 * probability.
    """
    spark = caps.sparkSession
    table = scenario_table(spark).join(caps, "benchmark", "left")
    future_price = safe_div(F.col("cap"), future_supply)
    discount = F.pow(F.lit(1.0) + ten_year_yield / F.lit(100.0), F.lit(float(DISCOUNT_YEARS)))
    bench_order = F.array_position(F.array(*[F.lit(b) for b, *_ in SCENARIOS]), F.col("benchmark"))
    scen_order = F.array_position(F.array(*[F.lit(s) for s in SCENARIO_NAMES]), F.col("scenario"))
    return table.orderBy(bench_order, scen_order).select(
        "benchmark",
        "scenario",
        "probability",
        future_price.alias("future_price"),
        (safe_div(future_price, discount) * F.col("probability")).alias("present_value"),
    )


def model_bases() -> Column:
    """Array of (model, base_price) from the model columns of a row."""
    bases = {
        "ma200": F.col("ma_200"),
        "mvrv": F.col("realised_price"),
        "nvt": F.col("nvt_price"),
        "thermocap": safe_div(F.col("RevAllTimeUSD"), F.col("SplyCur")),
        "stock_to_flow": F.col("model_ma365"),
    }
    return F.array(*[F.struct(F.lit(model).alias("model"), base.alias("base_price")) for model, base in bases.items()])


def backtest(models: DataFrame, horizons: tuple[int, ...] = (90, 365)) -> DataFrame:
    """How prices moved after days in each model's buy, hold and sell zone.

    ``models`` has every asset's model columns on a gap-free calendar, so a
    price ``h`` days later is ``h`` rows later.  Days without a price, a base
    price or a later price do not count.
    """
    days = Window.partitionBy("asset").orderBy("date")
    later = [F.struct(F.lit(h).alias("horizon_days"), F.lead("PriceUSD", h).over(days).alias("price")) for h in horizons]
    rows = models.select("asset", F.col("PriceUSD").alias("price"), model_bases().alias("bases"), F.array(*later).alias("later"))
    rows = rows.where(F.col("price") != 0).select("asset", "price", F.explode("bases").alias("b"), "later")
    rows = rows.where(F.col("b.base_price").isNotNull()).select("asset", "price", "b.*", F.explode("later").alias("l"))
    rows = rows.where(F.col("l.price").isNotNull())
    limits = models.sparkSession.createDataFrame(THRESHOLDS, "model string, buy double, sell double")
    zone = (
        F.when(F.col("price") <= F.col("buy") * F.col("base_price"), "buy")
        .when(F.col("price") >= F.col("sell") * F.col("base_price"), "sell")
        .otherwise("hold")
    )
    moved = F.col("l.price") / F.col("price") - 1
    return (
        rows.join(F.broadcast(limits), "model")
        .select("asset", "model", zone.alias("zone"), "l.horizon_days", moved.alias("moved"))
        .groupBy("asset", "model", "zone", "horizon_days")
        .agg(
            F.count("*").alias("days"),
            F.avg("moved").alias("mean_return"),
            F.avg((F.col("moved") > 0).cast("double")).alias("positive_share"),
        )
    )
