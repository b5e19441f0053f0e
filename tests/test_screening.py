import datetime as dt
import random

import pytest

from tidemark.operators.screening import leading_indicators


def test_rank_correlations_equal_those_of_pandas(spark):
    rng = random.Random(8)
    first = dt.date(2024, 1, 1)
    rows = []
    for asset, days in (("a", 60), ("b", 12), ("c", 2)):
        for i in range(days):
            price = rng.choice([None, 0.0, 5.0]) if rng.random() < 0.1 else rng.uniform(1, 9)
            rows.append((asset, first + dt.timedelta(days=i), price, float(rng.randrange(4)), 3.0, None))
    names = ["PriceUSD", "few", "flat", "empty"]
    frame = spark.createDataFrame(rows, "asset string, date date, " + ", ".join(f"{n} double" for n in names))
    got = {(r.asset, r.series, r.horizon_days): r for r in leading_indicators(frame, horizons=(1, 10)).collect()}
    assert len(got) == 3 * len(names) * 2
    table = frame.toPandas().sort_values("date")
    for (asset, name, h), row in got.items():
        own = table[table.asset == asset].reset_index(drop=True)
        price, series = own["PriceUSD"].astype("float64"), own[name].astype("float64")
        later = (price.shift(-h) / price.replace(0, float("nan"))) - 1
        past = series / series.shift(h).replace(0, float("nan")) - 1
        for side, days, corr in ((series, row.level_days, row.level_corr), (past, row.change_days, row.change_corr)):
            pair = side.to_frame("x").assign(y=later).dropna()
            assert days == len(pair)
            if len(pair) < 2 or pair.nunique().min() < 2:
                assert corr is None
            else:
                assert corr == pytest.approx(pair.rank().corr().loc["x", "y"], abs=1e-12)
