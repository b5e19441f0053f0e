"""Declared schemas of the raw feeds.

Every reader passes one of these schemas, so a file whose columns drift
fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Measures of the on-chain feed, with the feed's own column names, in file order.
ONCHAIN_MEASURES = [
    "PriceUSD",
    "CapMrktCurUSD",
    "CapRealUSD",
    "SplyCur",
    "SplyExpFut10yr",
    "SplyActPct1yr",
    "NVTAdj",
    "NVTAdj90",
    "NVTAdjFF",
    "TxCnt",
    "TxTfrValAdjUSD",
    "TxTfrValMeanUSD",
    "AdrActCnt",
    "AdrBalUSD10Cnt",
    "FeeMeanUSD",
    "FeeMeanNtv",
    "FeeTotUSD",
    "RevUSD",
    "RevAllTimeUSD",
    "RevHashRateUSD",
    "HashRate",
    "DiffLast",
    "IssContNtv",
    "IssContPctAnn",
    "VelCur1yr",
]

MINER_MEASURES = ["lagged_efficiency_j_gh", "cm_efficiency_j_gh", "block_reward"]


def _fields(*pairs):
    return StructType([StructField(name, dtype, True) for name, dtype in pairs])


INSTRUMENTS_SCHEMA = _fields(
    ("ticker", StringType()),
    ("name", StringType()),
    ("category", StringType()),
    ("periods_per_year", IntegerType()),
    ("currency", StringType()),
    ("primary_venue", StringType()),
    ("listed_on", DateType()),
    ("role", StringType()),
)

PRICE_BARS_SCHEMA = _fields(
    ("ticker", StringType()),
    ("venue", StringType()),
    ("date", DateType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("loaded_at", TimestampType()),
)

ONCHAIN_SCHEMA = _fields(
    ("asset", StringType()),
    ("time", DateType()),
    *[(m, DoubleType()) for m in ONCHAIN_MEASURES],
    ("loaded_at", TimestampType()),
)

MINER_SCHEMA = _fields(
    ("asset", StringType()),
    ("time", DateType()),
    *[(m, DoubleType()) for m in MINER_MEASURES],
)

BLOCKS_SCHEMA = _fields(
    ("asset", StringType()),
    ("height", LongType()),
    ("block_hash", StringType()),
    ("prev_hash", StringType()),
    ("timestamp", LongType()),
    ("difficulty", DoubleType()),
    ("tx_count", IntegerType()),
    ("seen_at", TimestampType()),
)

SENTIMENT_SCHEMA = _fields(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

CAP_SNAPSHOTS_SCHEMA = _fields(
    ("ticker", StringType()),
    ("captured_at", TimestampType()),
    ("market_cap", DoubleType()),
)

# Schema of one sentiment response body; value and timestamp arrive either as
# JSON strings or numbers, and a string field keeps the token text of both.
SENTIMENT_BODY_SCHEMA = StructType(
    [
        StructField("name", StringType(), True),
        StructField(
            "data",
            ArrayType(
                _fields(
                    ("value", StringType()),
                    ("value_classification", StringType()),
                    ("timestamp", StringType()),
                )
            ),
            True,
        ),
    ]
)

SCHEMAS = {
    "instruments": INSTRUMENTS_SCHEMA,
    "price_bars": PRICE_BARS_SCHEMA,
    "onchain_daily": ONCHAIN_SCHEMA,
    "miner_daily": MINER_SCHEMA,
    "blocks": BLOCKS_SCHEMA,
    "sentiment_responses": SENTIMENT_SCHEMA,
    "cap_snapshots": CAP_SNAPSHOTS_SCHEMA,
}
