"""tidemark: daily market and blockchain analytics on Spark DataFrames.

The library lands raw market feeds (vendor price bars, an on-chain metrics
feed, miner inputs, block headers, a sentiment API and market-cap
snapshots), aligns them on daily calendars, and derives rolling statistics,
growth rates, risk measures, valuation models, per-difficulty-epoch changes
and report tables.  Every operator is a keyed DataFrame transformation, so
one job covers every asset, series and date at once.
"""

__version__ = "0.1.0"
