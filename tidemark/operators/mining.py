"""Mining cost and energy models per mined asset and day.

Constants: electricity tariff 0.05 USD/kWh, power usage effectiveness 1.1,
electricity share of total cost 0.6.  Every result is NULL when an input is
NULL or a divisor is 0; all formulas are plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.columns import safe_div

TARIFF_USD_PER_KWH = 0.05
PUE = 1.1
ELECTRICITY_SHARE = 0.6
SECONDS_PER_YEAR = 31557600.0
HASHES_PER_DIFFICULTY_HOUR = 24 * 2**32 / 3600


def lit(x: float):
    return F.lit(float(x))


def mining_columns() -> list[Column]:
    """Electricity use, production cost, marginal-cost price and energy value of a day."""
    hashrate, eff = F.col("HashRate"), F.col("lagged_efficiency_j_gh")
    kwh = hashrate * eff * lit(1000) * lit(86400) / lit(3.6e6)
    production_cost = safe_div(kwh * lit(TARIFF_USD_PER_KWH) * lit(PUE), F.col("IssContNtv")) / lit(ELECTRICITY_SHARE)
    electricity_cost = production_cost * lit(ELECTRICITY_SHARE)
    h = hashrate / lit(1e12)
    cost = lit(TARIFF_USD_PER_KWH) * lit(24) * eff * h
    coins = safe_div(lit(HASHES_PER_DIFFICULTY_HOUR) * F.col("block_reward") * h, F.col("DiffLast"))
    hayes = safe_div(cost, coins)
    issuance_per_second = F.col("IssContPctAnn") / lit(100) / lit(SECONDS_PER_YEAR)

    def energy_value(efficiency):
        return safe_div(hashrate * efficiency * lit(1000), issuance_per_second) * lit(2e-15)

    ev = energy_value(eff)
    return [
        kwh.alias("kwh"),
        production_cost.alias("production_cost"),
        electricity_cost.alias("electricity_cost"),
        hayes.alias("hayes_price"),
        ev.alias("energy_value"),
        energy_value(F.col("cm_efficiency_j_gh")).alias("energy_value_cm"),
        safe_div(F.col("PriceUSD"), ev).alias("energy_value_multiple"),
    ]


MINING_COLUMNS = [
    "kwh", "production_cost", "electricity_cost", "hayes_price", "energy_value", "energy_value_cm", "energy_value_multiple",
]


def mining_models(clean_onchain: DataFrame, clean_miner: DataFrame) -> DataFrame:
    """The mining columns of every landed on-chain (asset, date).

    Miner inputs of the same asset and day are joined on the key (NULL if absent).
    """
    miner = clean_miner.withColumnRenamed("time", "date")
    rows = clean_onchain.withColumnRenamed("time", "date").join(miner, ["asset", "date"], "left")
    return rows.select("asset", "date", *mining_columns())
