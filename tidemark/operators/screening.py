"""Which metrics moved ahead of the price: rank correlations with later returns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

HORIZONS = (30, 90)


def rank_correlation(x: pd.Series, y: pd.Series) -> tuple[int, float | None]:
    """(pairs, correlation of ascending ranks with ties averaged) over the rows where both have a value.

    None for fewer than two pairs and if a side is constant.
    """
    both = x.notna() & y.notna()
    n = int(both.sum())
    if n < 2:
        return n, None
    a, b = (side[both].rank().to_numpy() - (n + 1) / 2 for side in (x, y))
    spread = np.sqrt((a @ a) * (b @ b))
    return n, float(np.clip(a @ b / spread, -1, 1)) if spread else None


def _growth(later: pd.Series, earlier: pd.Series) -> pd.Series:
    return later / earlier.where(earlier != 0) - 1


def leading_indicators(panel: DataFrame, price: str = "PriceUSD", horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """(asset, series, horizon_days, level_days, level_corr, change_days, change_corr).

    ``panel`` holds a row per asset and calendar day.  For every numeric
    series, its level on a day, and its change over the last ``horizon_days``,
    are correlated by rank with the price's change over the next ones.  Each asset is one
    group, bounded by the length of the calendar.
    """
    series = [f.name for f in panel.schema if isinstance(f.dataType, DoubleType)]

    def rows(days: pd.DataFrame) -> Iterator[tuple]:
        for horizon in horizons:
            later = _growth(days[price].shift(-horizon), days[price])
            for name in series:
                past = _growth(days[name], days[name].shift(horizon))
                yield days["asset"].iat[0], name, horizon, *rank_correlation(days[name], later), *rank_correlation(past, later)

    names = ["asset", "series", "horizon_days", "level_days", "level_corr", "change_days", "change_corr"]
    return panel.groupBy("asset").applyInPandas(
        lambda days: pd.DataFrame(rows(days.sort_values("date", ignore_index=True)), columns=names),
        "asset string, series string, horizon_days int, level_days long, level_corr double, change_days long, change_corr double",
    )
