"""Report tables at a report date.

Each report is driven by a small spec (rows in output order and where each
cell comes from).  The heavy lifting happens once per report: the series a
report needs are computed over their whole history with windows partitioned
by series, the report date is picked with a filter or a forward-fill
aggregate (``value_at``), and the spec rows are then filled by joins on
series name.  Reports are tens of rows; every input grows with the feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import formatting
from tidemark.functions.columns import safe_div, sign_color
from tidemark.operators import changes, epochs, parity, risk, rolling, timeseries, valuation
from tidemark.operators.valuation import value_at
from tidemark.operators.windows import with_window_range
from tidemark.plans.context import FLAGSHIP_ASSET, Feeds
from tidemark.session import fresh_dir, write_shared
from tidemark.sources.tables import write_csv_report

AS_OF = "2024-12-31"
START = "2011-01-01"
SERIES_KEYS = ["series"]

# Performance rows after the flagship, by catalogue role, with the growth horizon in years.
PERFORMANCE_ROLES = [
    ("equity_composite", 4),
    ("equity_broad", 4),
    ("financials_etf", 4),
    ("commodity_index", 4),
    ("tech_leaders_etf", 2),
    ("chain_equity_etf", 2),
    ("gold", 4),
    ("dollar_index", 4),
    ("long_bond_etf", 4),
]

# Fundamentals rows: (metric, smoothed value and range, smoothed changes, smoothed epoch change).
FUNDAMENTAL_ROWS = [
    ("HashRate", True, False, True),
    ("TxCnt", True, False, False),
    ("TxTfrValAdjUSD", True, False, False),
    ("TxTfrValMeanUSD", True, True, True),
    ("AdrActCnt", False, False, False),
    ("AdrBalUSD10Cnt", False, False, False),
    ("RevUSD", False, False, False),
    ("FeeTotUSD", False, False, False),
    ("held_pct", False, False, False),
    ("VelCur1yr", False, False, False),
]
SMOOTHING_ROWS = 7

# Stocks whose market caps give equity parity prices, in report order.
EQUITY_TICKERS = ["ORBT", "QNTM", "HLIX", "VRDA", "NOVK"]
SCENARIO_STOCK = "ORBT"

# Fiat parity rows of the model report: (label, money supply name).
MODEL_FIAT_ROWS = [
    ("united_kingdom", "United Kingdom"),
    ("japan", "Japan"),
    ("china", "China"),
    ("united_states", "United States"),
    ("eurozone", "Eurozone"),
]


def _fiat_cap(name: str) -> float:
    return dict(parity.FIAT_SUPPLY)[name] * 1e12


def _date(d: str) -> Column:
    return F.lit(d).cast("date")


# ------------------------------------------------------------------ per-series statistics at a date


def series_stats_at(series_long: DataFrame, as_of: str) -> DataFrame:
    """Per series: forward-filled value, changes, CAGR and 52-week range at ``as_of``.

    ``series_long`` holds (series, date, value) on gap-free calendars.
    """
    filled = changes.with_filled(series_long, SERIES_KEYS)
    filled = with_window_range(filled, SERIES_KEYS, "value", 365, "low_52w", "high_52w")
    w = changes.series_window(SERIES_KEYS)
    stats_ = filled.select(
        "series",
        "date",
        changes.period_change_col("_filled", 7, w).alias("change_7d"),
        changes.period_change_col("_filled", 90, w).alias("change_90d"),
        changes.mtd_change_col("value", w).alias("mtd_change"),
        changes.ytd_change_col("value", w).alias("ytd_change"),
        changes.cagr_col("value", 2, w).alias("cagr_2y"),
        changes.cagr_col("value", 4, w).alias("cagr_4y"),
        "low_52w",
        "high_52w",
    ).where(F.col("date") == _date(as_of)).drop("date")
    price = value_at(series_long, SERIES_KEYS, ["value"], as_of)
    return price.join(stats_, "series", "left")


def epoch_stats(series_long: DataFrame, dchange: DataFrame, asset: str) -> DataFrame:
    """(series, epoch_change_pct) over the asset's last difficulty period."""
    rows = series_long.withColumn("asset", F.lit(asset))
    own = dchange.where(F.col("asset") == asset)
    return epochs.epoch_change(rows, own).select("series", F.col("change_pct").alias("epoch_change_pct"))


# ------------------------------------------------------------------ network summary


def network_summary(f: Feeds, as_of: str = AS_OF) -> DataFrame:
    """One row per mined asset with a retarget and ``as_of`` in its calendar."""
    dense = f.dense.withColumn("hashrate_7d", rolling.rolling_mean_col("HashRate", SMOOTHING_ROWS, ["asset"]))
    bounds = f.dense.groupBy("asset").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    covered = bounds.where((F.col("_lo") <= _date(as_of)) & (F.col("_hi") >= _date(as_of))).select("asset")
    vals = value_at(dense, ["asset"], ["SplyCur", "PriceUSD", "CapMrktCurUSD", "hashrate_7d"], as_of)
    epoch_price = epochs.epoch_change(f.long.where(F.col("series") == "PriceUSD"), f.difficulty).select(
        "asset", F.col("change_pct").alias("epoch_price_change_pct")
    )
    rows = f.difficulty.join(covered, "asset", "left_semi").join(vals, "asset", "left").join(
        epoch_price, "asset", "left"
    )
    return rows.select(
        "asset",
        _date(as_of).alias("report_date"),
        F.col("SplyCur").alias("supply"),
        "hashrate_7d",
        "difficulty",
        F.col("height").alias("retarget_height"),
        F.col("change_pct").alias("difficulty_change_pct"),
        F.col("PriceUSD").alias("price"),
        F.col("CapMrktCurUSD").alias("market_cap"),
        safe_div(F.lit(1e8), F.col("PriceUSD")).alias("sats_per_dollar"),
        "epoch_price_change_pct",
    )


HEADLINE_FORMATS = [
    ("report_date", "date"),
    ("supply", "integer"),
    ("hashrate_7d", "float"),
    ("difficulty", "float"),
    ("retarget_height", "float"),
    ("difficulty_change_pct", "percentage"),
    ("price", "currency"),
    ("market_cap", "currency"),
    ("sats_per_dollar", "float"),
]


def headline_metrics(summary: DataFrame) -> DataFrame:
    """Nine (asset, position, heading, text) display rows per network summary row."""
    render = {
        "date": formatting.as_date_text,
        "integer": formatting.as_integer,
        "float": formatting.as_float,
        "percentage": formatting.as_percentage,
        "currency": formatting.as_currency,
    }
    items = []
    for pos, (column, kind) in enumerate(HEADLINE_FORMATS, start=1):
        value = F.col(column) if kind == "date" else F.col(column).cast("double")
        items.append(
            F.struct(F.lit(pos).alias("position"), F.lit(column).alias("heading"), render[kind](value).alias("text"))
        )
    return summary.select("asset", F.explode(F.array(*items)).alias("_h")).select(
        "asset", F.col("_h.position").cast("int").alias("position"), "_h.heading", "_h.text"
    )


# ------------------------------------------------------------------ performance


def _catalogue_slice(f: Feeds, roles: list[str]) -> dict[str, list[tuple[str, int]]]:
    """role -> [(ticker, periods_per_year)] for a handful of roles (a bounded catalogue lookup)."""
    rows = f.instruments.where(F.col("role").isin(roles)).select("role", "ticker", "periods_per_year").collect()
    out: dict[str, list[tuple[str, int]]] = {}
    for r in sorted(rows, key=lambda r: (r["role"], r["ticker"])):
        out.setdefault(r["role"], []).append((r["ticker"], r["periods_per_year"]))
    return out


def performance(f: Feeds, as_of: str = AS_OF) -> DataFrame:
    """Ten rows: the flagship's price series and nine benchmark closes at ``as_of``.

    The ten series (and the risk-free yield) are resampled once, reading only
    their own bars, and written to the shared folder; every statistic is then
    computed from that small table.
    """
    spark = f.spark
    roles = ["flagship", "risk_free_yield"] + [role for role, _ in PERFORMANCE_ROLES]
    cat = _catalogue_slice(f, roles)
    first = {role: items[0] for role, items in cat.items()}
    flag_ticker, flag_ppy = first.get("flagship", ("KRO-USD", 365))
    spec_rows = [(1, flag_ticker, 4)] + [
        (i + 2, first[role][0] if role in first else None, years) for i, (role, years) in enumerate(PERFORMANCE_ROLES)
    ]
    spec = spark.createDataFrame(spec_rows, "position int, series string, horizon_years int")
    bench = [t for _, t, _ in spec_rows[1:] if t]
    rf_tickers = [t for t, _ in cat.get("risk_free_yield", [])]
    ppy_rows = [(flag_ticker, flag_ppy)] + [first[r] for r, _ in PERFORMANCE_ROLES if r in first]
    ppy = spark.createDataFrame(ppy_rows, "ticker string, periods_per_year int")

    kro = f.dense.where(F.col("asset") == FLAGSHIP_ASSET).select(
        F.lit(flag_ticker).alias("series"), "date", F.col("PriceUSD").alias("value")
    )
    closes_all = f.resampled_for(bench + rf_tickers).select(
        F.col("ticker").alias("series"), "date", F.col("close").alias("value")
    )
    stored = write_shared(kro.unionByName(closes_all), "performance-series")
    series_long = stored.where(F.col("series").isin([flag_ticker, *bench]))
    rf_rows = stored.where(F.col("series").isin(rf_tickers)).select(
        F.col("series").alias("ticker"), "date", F.col("value").alias("close")
    )

    at = series_stats_at(series_long, as_of)
    ep = epoch_stats(series_long, f.difficulty, FLAGSHIP_ASSET)

    closes = series_long.select(F.col("series").alias("ticker"), "date", F.col("value").alias("close"))
    rets = risk.daily_returns(closes, ppy)
    hstats = risk.horizon_stats(rets, ppy, years=(2, 4))
    rf = risk.risk_free_rate(rf_rows, rf_rows.select("ticker").distinct())
    sharpe = risk.sharpe_ratio(hstats, rf).where(F.col("date") == _date(as_of)).select(
        F.col("ticker").alias("series"), "years", "sharpe"
    )

    usable = timeseries.complete_cases(closes, closes.select("ticker").distinct())
    corr = risk.benchmark_correlation(
        usable, spark.createDataFrame([(flag_ticker,)], "ticker string"), as_of, windows=(90,)
    ).select(F.col("ticker").alias("series"), F.col("corr").alias("corr_90d"))

    rows = (
        spec.join(at, "series", "left")
        .join(ep, "series", "left")
        .join(sharpe, (spec["series"] == sharpe["series"]) & (spec["horizon_years"] == sharpe["years"]), "left")
        .drop(sharpe["series"])
        .join(corr, "series", "left")
    )
    cagr = F.when(F.col("horizon_years") == 2, F.col("cagr_2y")).otherwise(F.col("cagr_4y"))
    corr90 = F.when(F.col("position") == 1, F.lit(1.0)).otherwise(F.col("corr_90d"))
    return rows.select(
        F.col("position").cast("int").alias("position"),
        "series",
        F.col("value").alias("price"),
        "change_7d",
        "epoch_change_pct",
        "mtd_change",
        "change_90d",
        "ytd_change",
        F.col("horizon_years").cast("int").alias("horizon_years"),
        cagr.alias("cagr"),
        "sharpe",
        corr90.alias("corr_90d"),
        "low_52w",
        "high_52w",
    ).orderBy("position")


# ------------------------------------------------------------------ fundamentals


def fundamentals(f: Feeds, as_of: str = AS_OF) -> DataFrame:
    spark = f.spark
    kro = f.dense.where(F.col("asset") == FLAGSHIP_ASSET).withColumn(
        "held_pct", F.lit(100.0) - F.col("SplyActPct1yr")
    )
    metrics = [m for m, *_ in FUNDAMENTAL_ROWS]
    smoothed = [m for m, smooth_value, smooth_change, smooth_epoch in FUNDAMENTAL_ROWS
                if smooth_value or smooth_change or smooth_epoch]
    wide = kro.select(
        "asset",
        "date",
        *metrics,
        *[rolling.rolling_mean_col(m, SMOOTHING_ROWS, ["asset"]).alias(f"{m}_ma7") for m in smoothed],
    )
    series_long = timeseries.to_long(wide, ["asset"], [*metrics, *[f"{m}_ma7" for m in smoothed]]).drop("asset")
    series_long = write_shared(series_long, "fundamentals-series")
    at = series_stats_at(series_long, as_of)
    ep = epoch_stats(series_long, f.difficulty, FLAGSHIP_ASSET)
    stats_ = write_shared(at.join(ep, "series", "left"), "fundamentals-stats")

    spec_rows = []
    for pos, (m, sv, sc, se) in enumerate(FUNDAMENTAL_ROWS, start=1):
        spec_rows.append((pos, m, f"{m}_ma7" if sv else m, f"{m}_ma7" if sc else m, f"{m}_ma7" if se else m, m))
    spec = spark.createDataFrame(
        spec_rows, "position int, metric string, level_src string, change_src string, epoch_src string, cagr_src string"
    )

    def pick(src: str, cols: list[str], prefix: str) -> DataFrame:
        return stats_.select(F.col("series").alias(src), *[F.col(c).alias(f"{prefix}{c}") for c in cols])

    rows = (
        spec.join(pick("level_src", ["value", "low_52w", "high_52w"], "l_"), "level_src", "left")
        .join(pick("change_src", ["change_7d", "change_90d", "mtd_change", "ytd_change"], "c_"), "change_src", "left")
        .join(pick("epoch_src", ["epoch_change_pct"], "e_"), "epoch_src", "left")
        .join(pick("cagr_src", ["cagr_4y"], "g_"), "cagr_src", "left")
    )
    return rows.select(
        F.col("position").cast("int").alias("position"),
        "metric",
        F.col("l_value").alias("value"),
        F.col("c_change_7d").alias("change_7d"),
        F.col("e_epoch_change_pct").alias("epoch_change_pct"),
        F.col("c_mtd_change").alias("mtd_change"),
        F.col("c_change_90d").alias("change_90d"),
        F.col("c_ytd_change").alias("ytd_change"),
        F.col("g_cagr_4y").alias("cagr_4y"),
        F.col("l_low_52w").alias("low_52w"),
        F.col("l_high_52w").alias("high_52w"),
    ).orderBy("position")


# ------------------------------------------------------------------ model panel of one asset


def model_panel(f: Feeds, start: str = START, as_of: str = AS_OF) -> DataFrame:
    """The flagship's metrics, models and benchmark values on each of its days."""
    models = f.daily_models(start, as_of, EQUITY_TICKERS, means=[]).where(F.col("asset") == FLAGSHIP_ASSET)
    return write_shared(models.select("date", *PANEL_VALUES), "model-panel")


PANEL_VALUES = [
    "PriceUSD", "SplyCur", "SplyExpFut10yr", "RevAllTimeUSD", "cagr_4y", "ma_200", "ma200_multiple", "nvt_price",
    "mvrv", "realised_price", "thermocap_multiple", "band_8", "s2f_model_price", "model_ma365", "s2f_multiple",
    "energy_value_multiple", "gold_cap", "silver_cap", "ten_year_yield",
    *[f"parity_{t}" for t in EQUITY_TICKERS], *[f"parity_{label}" for label, _ in MODEL_FIAT_ROWS], f"{SCENARIO_STOCK}_cap",
]
SCENARIO_VALUES = ["gold_cap", "silver_cap", f"{SCENARIO_STOCK}_cap", "ten_year_yield"]


def panel_at(panel: DataFrame, as_of: str) -> DataFrame:
    """One row: every panel column forward-filled to ``as_of``."""
    return value_at(panel.withColumn("_k", F.lit(0)), ["_k"], PANEL_VALUES, as_of).drop("_k")


def scenario_caps(at: DataFrame) -> DataFrame:
    """(benchmark, cap) rows of the five scenario benchmarks, from one row with the metals' and the stock's caps."""
    items = [
        ("silver", F.col("silver_cap")),
        ("united_kingdom", F.lit(_fiat_cap("United Kingdom"))),
        (SCENARIO_STOCK, F.col(f"{SCENARIO_STOCK}_cap")),
        ("united_states", F.lit(_fiat_cap("United States"))),
        ("gold", F.col("gold_cap")),
    ]
    arr = F.array(*[F.struct(F.lit(n).alias("benchmark"), c.cast("double").alias("cap")) for n, c in items])
    return at.select(F.explode(arr).alias("_b")).select("_b.benchmark", "_b.cap")


def scenario_inputs(f: Feeds, as_of: str) -> DataFrame:
    """One row: the five values that the scenarios need, each the latest known at ``as_of``; no model is computed."""
    market = value_at(f.market_days(START, as_of, [SCENARIO_STOCK]), [], SCENARIO_VALUES, as_of)
    supply = f.dense.where(F.col("asset") == FLAGSHIP_ASSET).select("date", "SplyExpFut10yr")
    return write_shared(market.withColumn("SplyExpFut10yr", value_at(supply, [], ["SplyExpFut10yr"], as_of).scalar()), "scenario-inputs")


def _scenarios(at: DataFrame) -> DataFrame:
    return valuation.scenario_values(scenario_caps(at), at.select("SplyExpFut10yr").scalar(), at.select("ten_year_yield").scalar())


def scenarios(f: Feeds, as_of: str = AS_OF) -> DataFrame:
    return _scenarios(scenario_inputs(f, as_of))


def valuation_targets_all(f: Feeds, as_of: str = AS_OF) -> DataFrame:
    """Targets of the five models for every asset with ``as_of`` in its calendar."""
    dense = f.dense
    panel = f.asset_models
    bounds = dense.groupBy("asset").agg(F.min("date").alias("_lo"), F.max("date").alias("_hi"))
    covered = bounds.where((F.col("_lo") <= _date(as_of)) & (F.col("_hi") >= _date(as_of))).select("asset")
    cols = ["PriceUSD", "RevAllTimeUSD", "SplyCur", "ma_200", "nvt_price", "realised_price", "model_ma365"]
    vals = value_at(panel, ["asset"], cols, as_of).join(covered, "asset", "left_semi")
    base = vals.select("asset", F.col("PriceUSD").alias("price"), F.explode(valuation.model_bases()).alias("_m")).select(
        "asset", "_m.model", "_m.base_price", "price"
    )
    order = F.array_position(F.array(*[F.lit(m) for m, *_ in valuation.THRESHOLDS]), F.col("model"))
    return valuation.valuation_targets(base).orderBy("asset", order)


VALUATION_MODEL_ROWS = [
    # (model, model price column, epoch series column, targets model)
    ("ma200", "ma_200", "ma200_multiple", "ma200"),
    ("nvt", "nvt_price", "nvt_price", "nvt"),
    ("realized", "realised_price", "realised_price", "mvrv"),
    ("thermocap", "band_8", "band_8", "thermocap"),
    ("stock_to_flow", "s2f_model_price", "s2f_model_price", "stock_to_flow"),
]
VALUATION_SCENARIO_ROWS = [
    # (model, epoch series column, sell target expression kind)
    ("silver", "silver_cap", "metal"),
    ("united_kingdom", "parity_united_kingdom", "parity"),
    (SCENARIO_STOCK, f"parity_{SCENARIO_STOCK}", "parity"),
    ("united_states", "parity_united_states", "parity"),
    ("gold", "gold_cap", "metal"),
]


def valuation_table(f: Feeds, as_of: str = AS_OF) -> DataFrame:
    panel = model_panel(f, as_of=as_of)
    at = write_shared(panel_at(panel, as_of), "valuation-at")
    targets = valuation_targets_all(f, as_of).where(F.col("asset") == FLAGSHIP_ASSET)
    scen = _scenarios(at)
    epoch_cols = sorted({e for _, _, e, _ in VALUATION_MODEL_ROWS} | {e for _, e, _ in VALUATION_SCENARIO_ROWS})
    series_long = timeseries.to_long(panel.withColumn("asset", F.lit(FLAGSHIP_ASSET)), ["asset"], epoch_cols).drop(
        "asset"
    )
    ep = epoch_stats(series_long, f.difficulty, FLAGSHIP_ASSET)

    items = []
    for model, price_col, epoch_col, tmodel in VALUATION_MODEL_ROWS:
        items.append(
            F.struct(
                F.lit(model).alias("model"),
                F.col(price_col).cast("double").alias("model_price"),
                F.lit(epoch_col).alias("epoch_series"),
                F.lit(tmodel).alias("target_model"),
                F.lit(None).cast("double").alias("sell_direct"),
            )
        )
    for model, epoch_col, kind in VALUATION_SCENARIO_ROWS:
        sell = safe_div(F.col(epoch_col), F.col("SplyExpFut10yr")) if kind == "metal" else F.col(epoch_col)
        items.append(
            F.struct(
                F.lit(model).alias("model"),
                F.lit(None).cast("double").alias("model_price"),
                F.lit(epoch_col).alias("epoch_series"),
                F.lit(None).cast("string").alias("target_model"),
                sell.cast("double").alias("sell_direct"),
            )
        )
    rows = at.select(
        F.col("PriceUSD").alias("price"), F.posexplode(F.array(*items)).alias("_pos", "_r")
    ).select((F.col("_pos") + 1).alias("position"), "price", "_r.*")
    bull = scen.where(F.col("scenario") == "bull").select(F.col("benchmark").alias("model"), F.col("present_value").alias("_bull"))
    base_pv = scen.where(F.col("scenario") == "base").select(F.col("benchmark").alias("model"), F.col("present_value").alias("_base"))
    tg = targets.select(F.col("model").alias("target_model"), F.col("buy_target").alias("_buy"), F.col("sell_target").alias("_sell"))
    joined = (
        rows.join(tg, "target_model", "left")
        .join(bull, "model", "left")
        .join(base_pv, "model", "left")
        .join(ep.select(F.col("series").alias("epoch_series"), "epoch_change_pct"), "epoch_series", "left")
    )
    model_price = F.coalesce(F.col("model_price"), F.col("_bull"))
    buy = F.coalesce(F.col("_buy"), F.col("_base"))
    sell = F.coalesce(F.col("_sell"), F.col("sell_direct"))
    price = F.col("price")
    return joined.select(
        F.col("position").cast("int").alias("position"),
        "model",
        model_price.alias("model_price"),
        "epoch_change_pct",
        "price",
        buy.alias("buy_target"),
        sell.alias("sell_target"),
        safe_div(buy - price, price).alias("gap_to_buy"),
        safe_div(model_price - price, price).alias("gap_to_model"),
        safe_div(sell - price, price).alias("gap_to_sell"),
    ).orderBy("position")


def model_table(f: Feeds, as_of: str = AS_OF) -> DataFrame:
    at = panel_at(model_panel(f, as_of=as_of), as_of)
    metals = [t for items in _catalogue_slice(f, ["gold", "silver"]).values() for t, _ in items]
    metal_caps = parity.metal_market_caps(f.resampled_for(metals), f.instruments)
    mpp = parity.metal_parity_price(f.dense.where(F.col("asset") == FLAGSHIP_ASSET), metal_caps)
    gold_uses = mpp.groupBy().pivot("category", ["official_holdings", "private_investment"]).agg(
        F.first("parity_price")
    )
    official = gold_uses.select("official_holdings").scalar()
    private = gold_uses.select("private_investment").scalar()
    future = F.col("SplyExpFut10yr")
    items = [
        ("price", F.col("PriceUSD")),
        ("cagr_4y", F.col("cagr_4y")),
        ("s2f_multiple", F.col("s2f_multiple")),
        ("ma200_multiple", F.col("ma200_multiple")),
        ("mvrv", F.col("mvrv")),
        ("thermocap_multiple", F.col("thermocap_multiple")),
        ("energy_value_multiple", F.col("energy_value_multiple")),
        ("parity_silver", safe_div(F.col("silver_cap"), future)),
        ("parity_gold_all", safe_div(F.col("gold_cap"), future)),
        ("parity_gold_official", official),
        ("parity_gold_private", private),
        *[(f"parity_{t}", F.col(f"parity_{t}")) for t in EQUITY_TICKERS],
        *[(f"parity_{label}", F.col(f"parity_{label}")) for label, _ in MODEL_FIAT_ROWS],
    ]
    arr = F.array(*[F.struct(F.lit(m).alias("model"), c.cast("double").alias("value")) for m, c in items])
    return at.select(F.posexplode(arr).alias("_pos", "_r")).select(
        (F.col("_pos") + 1).cast("int").alias("position"), "_r.model", "_r.value"
    )


# ------------------------------------------------------------------ display text

# Performance table cell formats: price and levels grouped with 2 decimals,
# returns and growth as percentages of fractions, the epoch change already in percent.
PERFORMANCE_FORMATS = {
    "series": "text",
    "price": "grouped_2",
    "change_7d": "fraction_pct",
    "epoch_change_pct": "pct",
    "mtd_change": "fraction_pct",
    "change_90d": "fraction_pct",
    "ytd_change": "fraction_pct",
    "cagr": "fraction_pct",
    "sharpe": "grouped_2",
    "corr_90d": "grouped_2",
    "low_52w": "grouped_2",
    "high_52w": "grouped_2",
}
PERFORMANCE_SIGNED = ["change_7d", "epoch_change_pct", "mtd_change", "change_90d", "ytd_change", "cagr", "sharpe",
                      "corr_90d"]

# Fundamentals: level formats per metric; changes as percentages of fractions.
FUNDAMENTAL_LEVEL_FORMATS = [
    ("HashRate", "grouped_0"),
    ("TxCnt", "grouped_0"),
    ("TxTfrValAdjUSD", "currency_0"),
    ("TxTfrValMeanUSD", "currency_0"),
    ("AdrActCnt", "grouped_0"),
    ("AdrBalUSD10Cnt", "grouped_0"),
    ("RevUSD", "currency_0"),
    ("FeeTotUSD", "currency_0"),
    ("held_pct", "pct"),
    ("VelCur1yr", "grouped_2"),
]
FUNDAMENTAL_CHANGE_FORMATS = {
    "change_7d": "fraction_pct",
    "epoch_change_pct": "pct",
    "mtd_change": "fraction_pct",
    "change_90d": "fraction_pct",
    "ytd_change": "fraction_pct",
    "cagr_4y": "fraction_pct",
}


def performance_text(table: DataFrame) -> DataFrame:
    """The performance table as display text, with a sign colour per change column."""
    return table.select(
        "position",
        *[formatting.render(c, kind).alias(c) for c, kind in PERFORMANCE_FORMATS.items()],
        *[sign_color(c).alias(f"{c}_color") for c in PERFORMANCE_SIGNED],
    ).orderBy("position")


def fundamentals_text(table: DataFrame) -> DataFrame:
    """The fundamentals table as display text: level cells use each metric's own format."""
    spark = table.sparkSession
    kinds = spark.createDataFrame(FUNDAMENTAL_LEVEL_FORMATS, "metric string, level_format string")
    rows = table.join(F.broadcast(kinds), "metric", "left").withColumn(
        "level_format", F.coalesce(F.col("level_format"), F.lit("grouped_2"))
    )
    return rows.select(
        "position",
        "metric",
        *[formatting.render_by(c, "level_format").alias(c) for c in ("value", "low_52w", "high_52w")],
        *[formatting.render(c, kind).alias(c) for c, kind in FUNDAMENTAL_CHANGE_FORMATS.items()],
        *[sign_color(c).alias(f"{c}_color") for c in FUNDAMENTAL_CHANGE_FORMATS],
    ).orderBy("position")


def valuation_text(table: DataFrame) -> DataFrame:
    """The valuation table as display text, with a sign colour for each change and gap."""
    gaps = ["gap_to_buy", "gap_to_model", "gap_to_sell"]
    prices = ["price", "buy_target", "sell_target"]
    return table.select(
        "position",
        "model",
        formatting.as_currency("model_price").alias("model_price"),
        formatting.as_percentage("epoch_change_pct").alias("epoch_change_pct"),
        *[formatting.as_currency(c).alias(c) for c in prices],
        *[formatting.as_fraction_percentage(c).alias(c) for c in gaps],
        *[sign_color(c).alias(f"{c}_color") for c in ["epoch_change_pct", *gaps]],
    ).orderBy("position")


# ------------------------------------------------------------------ publishing


def publish(spark: SparkSession, df: DataFrame, name: str, as_of: str, folder: str | None = None) -> DataFrame:
    """Write a report as CSV (header, one folder per report date) under ``folder`` and return it.

    The report is stored first, so writing it and handing it back compute it once.
    """
    order = [c for c in ("position", "asset") if c in df.columns]
    df = write_shared(df, name).orderBy(*order)
    out = df if "report_date" in df.columns else df.withColumn("report_date", _date(as_of))
    write_csv_report(out, f"{folder}/{name}" if folder else fresh_dir(spark, f"report-{name}"))
    return df
