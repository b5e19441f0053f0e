"""DuckDB statements that state what some jobs return, for testing the Spark plans.

Each statement runs over the raw feeds registered as views under their
table names (``instruments``, ``price_bars``, ``onchain_daily``, ...).  The
SQL lives in ``.sql`` files beside the code it checks: landing rules in
``tidemark/sources/sql``, operators in ``tidemark/operators/sql``, text formats in
``tidemark/functions``.  A
statement is a chain of those files as common table expressions.
"""

from __future__ import annotations

from importlib import resources

SOURCES = "tidemark.sources.sql"
OPERATORS = "tidemark.operators.sql"
FUNCTIONS = "tidemark.functions"

# Intermediate tables and the files (package, name) that define them, in dependency order.
CTES = {
    "onchain_latest": (SOURCES, "onchain_latest"),
    "onchain_dense": (SOURCES, "onchain_dense"),
    "onchain_long": (SOURCES, "onchain_long"),
    "bars_latest": (SOURCES, "bars_latest"),
    "miner_clean": (SOURCES, "miner_clean"),
    "caps_clean": (SOURCES, "caps_clean"),
    "sentiment_daily": (SOURCES, "sentiment_daily"),
    "daily_close": (OPERATORS, "daily_close"),
    "resampled": (OPERATORS, "resampled"),
    "canonical_chain": (OPERATORS, "canonical_chain"),
    "daily_returns": (OPERATORS, "daily_returns"),
    "horizon_stats": (OPERATORS, "horizon_stats"),
    "complete_rows": (OPERATORS, "complete_rows"),
    "change_rows": (OPERATORS, "change_rows"),
    "market_cap_rows": (OPERATORS, "market_cap_rows"),
    "metal_caps_last": (OPERATORS, "metal_caps_last"),
    "difficulty_rows": (OPERATORS, "difficulty_change"),
    "epoch_rows": (OPERATORS, "epoch_change"),
    "epoch_history": (OPERATORS, "epoch_change_history"),
    "trend_rows": (OPERATORS, "price_trend"),
    "nvt_rows": (OPERATORS, "nvt_price"),
    "s2f_rows": (OPERATORS, "stock_to_flow"),
    "format_rows": (FUNCTIONS, "format_values"),
    "summary_rows": (OPERATORS, "network_summary"),
    "headline_rows": (FUNCTIONS, "headline_rows"),
}
ONCHAIN = ["onchain_latest", "onchain_dense", "onchain_long"]
CLOSES = ["bars_latest", "daily_close", "resampled"]

# Job name -> (intermediate tables needed, final statement file or intermediate table).
STATEMENTS = {
    "ingest_onchain": (["onchain_latest"], "onchain_latest"),
    "ingest_price_bars": (["bars_latest"], "bars_latest"),
    "ingest_miner_daily": (["miner_clean"], "miner_clean"),
    "ingest_cap_snapshots": (["caps_clean"], "caps_clean"),
    "ingest_sentiment": (["sentiment_daily"], "sentiment_daily"),
    "daily_close": (["bars_latest", "daily_close"], "daily_close"),
    "resample_daily": (CLOSES, "resampled"),
    "align_to_anchor": (CLOSES, "align_to_anchor"),
    "complete_cases": (CLOSES, "complete_cases"),
    "long_series": (ONCHAIN, "onchain_long"),
    "forward_fill": (ONCHAIN, "forward_fill"),
    "snapshot_as_of": (ONCHAIN, "snapshot_as_of"),
    "boundary_values": (ONCHAIN, "boundary_values"),
    "daily_panel": (["onchain_latest", "miner_clean", "sentiment_daily"], "daily_panel"),
    "lag_diff": (ONCHAIN, "lag_diff"),
    "period_change": (ONCHAIN, "period_change"),
    "ytd_change": (ONCHAIN, "ytd_change"),
    "mtd_change": (ONCHAIN, "mtd_change"),
    "yoy_change": (ONCHAIN, "yoy_change"),
    "rolling_cagr": (ONCHAIN, "rolling_cagr"),
    "moving_average": (ONCHAIN, "moving_average"),
    "rolling_median": (ONCHAIN, "rolling_median"),
    "high_low_52w": (ONCHAIN, "high_low_52w"),
    "percentile_rank": (ONCHAIN, "percentile_rank"),
    "zscore": (ONCHAIN, "zscore"),
    "realized_value": (ONCHAIN[:2], "realized_value"),
    "thermocap": (ONCHAIN[:2], "thermocap"),
    "realized_cap_bands": (ONCHAIN[:2], "realized_cap_bands"),
    "supply_liquidity": (ONCHAIN[:2], "supply_liquidity"),
    "fiat_parity_price": (ONCHAIN[:2], "fiat_parity_price"),
    "mining_models": (["onchain_latest", "miner_clean"], "mining_models"),
    "metal_market_caps": (CLOSES, "metal_market_caps"),
    "market_cap_daily": (["caps_clean", "market_cap_rows"], "market_cap_rows"),
    "missing_tickers": ([], "missing_tickers"),
    "canonical_blocks": (["canonical_chain"], "canonical_chain"),
    "chain_tip": (["canonical_chain"], "chain_tip"),
    "last_retarget": (["canonical_chain"], "last_retarget"),
    "difficulty_change": (["canonical_chain"], "difficulty_change"),
    "retarget_history": (["canonical_chain"], "retarget_history"),
    "epoch_change_history": (["canonical_chain", *ONCHAIN], "epoch_change_history"),
    "epoch_change": (["canonical_chain", *ONCHAIN], "epoch_change"),
    "next_retarget_forecast": (["canonical_chain"], "next_retarget_forecast"),
    "epoch_summary_history": (["canonical_chain", *ONCHAIN, "epoch_history"], "epoch_summary_history"),
    "valuation_backtest": ([*ONCHAIN[:2], "trend_rows", "nvt_rows", "s2f_rows"], "valuation_backtest"),
    "volatility": ([*CLOSES, "daily_returns"], "volatility"),
    "expected_return": ([*CLOSES, "daily_returns", "horizon_stats"], "expected_return"),
    "return_stddev": ([*CLOSES, "daily_returns", "horizon_stats"], "return_stddev"),
    "sharpe_ratio": ([*CLOSES, "daily_returns", "horizon_stats"], "sharpe_ratio"),
    "benchmark_correlation": ([*CLOSES, "complete_rows"], "benchmark_correlation"),
    "rolling_correlation_matrix": ([*CLOSES, "complete_rows"], "rolling_correlation_matrix"),
    "change_panel": ([*ONCHAIN, "change_rows"], "change_panel"),
    "price_trend": (ONCHAIN[:2], "price_trend"),
    "format_values": ([*ONCHAIN, "format_rows"], "format_rows"),
    "headline_metrics": (["canonical_chain", *ONCHAIN, "difficulty_rows", "epoch_rows", "summary_rows",
                          "headline_rows"], "headline_rows"),
    "valuation_targets": ([*ONCHAIN[:2], "trend_rows", "nvt_rows", "s2f_rows"], "valuation_targets"),
    "network_summary_report": (["canonical_chain", *ONCHAIN, "difficulty_rows", "epoch_rows"], "network_summary"),
    "stock_to_flow_refit": (ONCHAIN[:2], "stock_to_flow_refit"),
    "onchain_stream_upsert": (["onchain_latest"], "onchain_latest"),
    "price_bars_stream_latest": (["bars_latest"], "bars_latest"),
    "sentiment_stream_daily": (["sentiment_daily"], "sentiment_daily"),
    "blocks_stream_difficulty": (["canonical_chain"], "difficulty_change"),
    "nvt_price": (ONCHAIN[:2], "nvt_price"),
    "stock_to_flow": (ONCHAIN[:2], "stock_to_flow"),
    "sign_class": (ONCHAIN, "sign_class"),
    "equity_parity_price": ([*ONCHAIN[:2], "caps_clean", "market_cap_rows"], "equity_parity_price"),
    "cap_breakdown": ([*CLOSES, "metal_caps_last"], "cap_breakdown"),
    "metal_parity_price": ([*ONCHAIN[:2], *CLOSES, "metal_caps_last"], "metal_parity_price"),
    "analysis_panel": ([*ONCHAIN, "change_rows"], "analysis_panel"),
}


def read_sql(package: str, name: str) -> str:
    text = resources.files(package).joinpath(f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def statement(job: str) -> str:
    """The full DuckDB statement of one job."""
    ctes, final = STATEMENTS[job]
    parts = [f"{name} AS (\n{read_sql(*CTES[name])}\n)" for name in ctes]
    body = f"SELECT * FROM {final}" if final in CTES else f"SELECT * FROM (\n{read_sql(OPERATORS, final)}\n)"
    return (f"WITH RECURSIVE {', '.join(parts)}\n{body}" if parts else body)


def oracle_statements() -> dict[str, str]:
    return {job: statement(job) for job in STATEMENTS}
