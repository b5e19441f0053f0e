"""The enriched panel against the jobs whose models it gathers, filled by pandas."""

import math

import pandas as pd

from tidemark.plans import jobs

#: Job and the panel's names of its columns, where they differ.
SOURCES = {
    "realized_value": {},
    "nvt_price": {},
    "price_trend": {},
    "thermocap": {},
    "supply_liquidity": {},
    "stock_to_flow": {"model_value": "s2f_model_value", "model_price": "s2f_model_price"},
}


def test_panel_carries_the_values_of_each_model_and_refills_mining_inputs(spark, sf0001):
    as_of = "2024-06-30"
    got = jobs.enrich(spark, sf0001, as_of=as_of).toPandas().sort_values(["asset", "date"]).set_index(["asset", "date"])
    assert str(got.index.get_level_values("date").max()) <= as_of

    def matches(name, want):
        want = want.reindex(got.index).astype("float64")
        pd.testing.assert_series_equal(got[name].astype("float64"), want, check_names=False, rtol=1e-9, atol=1e-12)

    for job, names in SOURCES.items():
        table = getattr(jobs, job)(spark, sf0001).toPandas().sort_values(["asset", "date"]).set_index(["asset", "date"])
        filled = table.astype("float64").groupby(level="asset").ffill().rename(columns=names)
        for name in filled.columns:
            matches(name, filled[name])

    last = got.xs(pd.Timestamp(as_of).date(), level="date")
    for row in last[last["block_reward"].notna()].itertuples():
        per_second = row.IssContPctAnn / 100 / 31557600
        energy_value = row.HashRate * row.lagged_efficiency_j_gh * 1000 / per_second * 2e-15
        assert math.isclose(row.energy_value_multiple, row.PriceUSD / energy_value, rel_tol=1e-9)
    flagship = last.loc["kro"]
    assert math.isclose(flagship.parity_gold_jewellery, 0.47 * flagship.gold_cap / flagship.SplyExpFut10yr, rel_tol=1e-12)
    assert math.isclose(flagship.parity_japan, 4.5e12 / flagship.SplyCur, rel_tol=1e-12)
    assert math.isclose(flagship.parity_ORBT, flagship.ORBT_cap / flagship.SplyCur, rel_tol=1e-12)
