"""Risk statistics against brute-force pandas, and model formulas against hand-computed values."""

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidemark.operators import mining, onchain, parity, valuation

D0 = dt.date(2020, 1, 1)


def closes_frame(spark, data):
    rows = [(t, D0 + dt.timedelta(days=i), v) for t, vals in data.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, "ticker string, date date, close double")


def random_walk(n, seed, start=100.0):
    rnd = random.Random(seed)
    out, v = [], start
    for _ in range(n):
        v = max(0.5, v * (1 + rnd.gauss(0, 0.02)))
        out.append(round(v, 2))
    return out


def test_valuation_target_identities(spark):
    # Identities that hold between cells of a published report.
    base = spark.createDataFrame(
        [("kro", "ma200", 69787.78077559322, 100469.770656926), ("kro", "nvt", 123530.78883096162, 100469.770656926),
         ("kro", "mvrv", 39652.333255759, 100469.770656926)],
        "asset string, model string, base_price double, price double",
    )
    out = {r["model"]: r for r in valuation.valuation_targets(base).collect()}
    assert out["ma200"]["buy_target"] == pytest.approx(48635.10442251091, rel=1e-12)
    assert out["nvt"]["buy_target"] == pytest.approx(66706.62596871928, rel=1e-12)
    assert out["mvrv"]["sell_target"] == pytest.approx(126213.37675308088, rel=1e-12)
    assert out["ma200"]["gap_to_buy"] == pytest.approx(-0.5159230074428542, rel=1e-12)


def test_scenario_present_value_identity(spark):
    caps = spark.createDataFrame([("united_states", 5.41e12)], "benchmark string, cap double")
    rows = valuation.scenario_values(caps, F.lit(20782006.25), F.lit(4.493999958038))
    bull = [r for r in rows.collect() if r["benchmark"] == "united_states" and r["scenario"] == "bull"][0]
    assert bull["present_value"] == pytest.approx(58703.54096989628, rel=1e-9)
    assert rows.count() == 15


def test_fiat_parity_identity(spark):
    dense = spark.createDataFrame([("kro", D0, 19797804.73223539)], "asset string, date date, SplyCur double")
    out = {r["country"]: r["parity_price"] for r in parity.fiat_parity_price(dense).collect()}
    assert out["United States"] == pytest.approx(273262.6204354502, rel=1e-12)
    assert out["United Kingdom"] == pytest.approx(58592.35484383036, rel=1e-12)
    assert len(out) == 11


def test_mining_models_formulas(spark):
    onc = spark.createDataFrame(
        [("kro", D0, 50000.0, 7.5e8, 1e14, 450.0, 0.8)],
        "asset string, time date, PriceUSD double, HashRate double, DiffLast double, IssContNtv double, "
        "IssContPctAnn double",
    )
    miner = spark.createDataFrame([("kro", D0, 25.0, 17.0, 3.125)],
                                  "asset string, time date, lagged_efficiency_j_gh double, "
                                  "cm_efficiency_j_gh double, block_reward double")
    r = mining.mining_models(onc, miner).collect()[0]
    kwh = 7.5e8 * 25.0 * 1000 * 86400 / 3.6e6
    assert r["kwh"] == pytest.approx(kwh)
    assert r["production_cost"] == pytest.approx(kwh * 0.05 * 1.1 / 450.0 / 0.6)
    ev = 7.5e8 * 25.0 * 1000 / (0.8 / 100 / 31557600) * 2e-15
    assert r["energy_value"] == pytest.approx(ev)
    assert r["energy_value_multiple"] == pytest.approx(50000.0 / ev)
    h = 7.5e8 / 1e12
    assert r["hayes_price"] == pytest.approx((0.05 * 24 * 25.0 * h) / ((24 * 2**32 / 3600) * 3.125 * h / 1e14))
    zero = spark.createDataFrame([("kro", D0, 1.0, 0.0, 1e14, 0.0, 0.0)], onc.schema)
    z = mining.mining_models(zero, miner).collect()[0]
    assert z["production_cost"] is None and z["hayes_price"] is None and z["energy_value"] is None


def test_stock_to_flow_refit_matches_least_squares(spark):
    n = 400
    supply = [1e6 + 1000.0 * i - 0.5 * i * i / 10 for i in range(n)]
    rnd = random.Random(3)
    rows = []
    for i in range(n):
        rows.append(("kro", D0 + dt.timedelta(days=i), 10.0, supply[i], 1e9 * (1 + 0.2 * rnd.random()) * (1 + i / 50)))
    dense = spark.createDataFrame(rows, "asset string, date date, PriceUSD double, SplyCur double, CapMrktCurUSD double")
    clean = dense.withColumnRenamed("date", "time")
    s2f = onchain.stock_to_flow(dense)
    fit = onchain.stock_to_flow_refit(s2f, clean).collect()[0]
    pdf = s2f.toPandas().merge(clean.toPandas(), left_on=["asset", "date"], right_on=["asset", "time"])
    pdf = pdf[(pdf.sf > 0) & (pdf.CapMrktCurUSD > 0)]
    slope, intercept = np.polyfit(np.log(pdf.sf), np.log(pdf.CapMrktCurUSD), 1)
    assert fit["n"] == len(pdf)
    assert fit["slope"] == pytest.approx(slope, rel=1e-8)
    assert fit["intercept"] == pytest.approx(intercept, rel=1e-8)
