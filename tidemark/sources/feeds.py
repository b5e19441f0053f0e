"""Readers and cleaners of the raw feeds.

Each feed lands as files under one folder per table (``<root>/<table>.parquet``).
Readers always pass the declared schema.  Cleaners turn delivery logs into
keyed tables: one current row per key, the greatest ``loaded_at`` winning, so
the result depends only on the data and never on file or arrival order.

All cleaners are single aggregations on the table key.  Spark combines them
map-side before the shuffle, and the key (a day of one series) never holds
more than a handful of deliveries, so a hot ticker or asset spreads over as
many reducers as it has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.columns import null_if_nan
from tidemark.session import path_exists
from tidemark.sources.schemas import (
    MINER_MEASURES,
    ONCHAIN_MEASURES,
    SCHEMAS,
    SENTIMENT_BODY_SCHEMA,
)


def table_path(root: str, name: str) -> str:
    """Location of a landed feed under a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema, without the columns of its folders' names."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name)).select(*SCHEMAS[name].fieldNames())


def latest_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row with the greatest ``order`` tuple.

    ``max_by`` over a struct is a partial aggregate, so duplicates and stale
    versions collapse on the map side before anything is shuffled.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in payload]), order_key).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in payload])


# ---------------------------------------------------------------- on-chain feed


def clean_onchain(raw: DataFrame) -> DataFrame:
    """Current on-chain row per (asset, time): latest delivery wins, NaN becomes NULL."""
    latest = latest_by(raw, ["asset", "time"], ["loaded_at"], [*ONCHAIN_MEASURES, "loaded_at"])
    return latest.select(
        "asset", "time", *[null_if_nan(m).alias(m) for m in ONCHAIN_MEASURES], "loaded_at"
    )


# ---------------------------------------------------------------- price bars


def clean_price_bars(raw: DataFrame) -> DataFrame:
    """Current bar per (ticker, venue, date): latest delivery wins, NaN becomes NULL.

    A NULL close in the latest delivery stays NULL; a close of 0 is a value.
    """
    latest = latest_by(raw, ["ticker", "venue", "date"], ["loaded_at"], ["close", "volume", "loaded_at"])
    return latest.select(
        "ticker",
        "venue",
        "date",
        null_if_nan("close").alias("close"),
        null_if_nan("volume").alias("volume"),
        "loaded_at",
    )


# ---------------------------------------------------------------- miner sheet


def clean_miner_daily(raw: DataFrame) -> DataFrame:
    """One row per (asset, time); rows sharing the key are copies."""
    return (
        raw.groupBy("asset", "time")
        .agg(*[F.first(m).alias(m) for m in MINER_MEASURES])
        .select("asset", "time", *[null_if_nan(m).alias(m) for m in MINER_MEASURES])
    )


# ---------------------------------------------------------------- cap snapshots


def normalise_ticker(c) -> F.Column:
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def split_cap_snapshots(raw: DataFrame, instruments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise tickers and split snapshots into (clean, quarantine).

    Clean: one row per (ticker, captured_at) for catalogue tickers; market_cap
    is the non-null value of the rows sharing the pair, the largest if they
    differ, NULL if none.  Quarantine: rows whose ticker is not catalogued,
    with the raw ticker kept for inspection.
    """
    norm = raw.withColumn("norm_ticker", normalise_ticker("ticker"))
    catalogue = instruments.select(F.col("ticker").alias("norm_ticker")).distinct()
    known = norm.join(catalogue, "norm_ticker", "left_semi")
    quarantine = norm.join(catalogue, "norm_ticker", "left_anti").select(
        F.col("ticker").alias("raw_ticker"),
        F.col("norm_ticker").alias("ticker"),
        "captured_at",
        "market_cap",
        F.lit("unknown ticker").alias("reason"),
    )
    clean = known.groupBy(F.col("norm_ticker").alias("ticker"), "captured_at").agg(
        F.max(null_if_nan("market_cap")).alias("market_cap")
    )
    return clean, quarantine


# ---------------------------------------------------------------- sentiment API


#: Accepted timestamps (years 1970 to 9999) and values; the comparison also drops NaN and infinities.
SENTIMENT_SECONDS = (0.0, 253402300799.0)
SENTIMENT_VALUES = (-2147483648.0, 2147483647.0)


def parse_sentiment_records(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse API responses into daily records and a list of skipped responses.

    A response is used when its status is 200 and its body parses as JSON with
    a ``data`` array; every other response is recorded with the reason.  Each
    record gives the UTC day of its Unix-seconds timestamp, the integer value
    and the class in title case; records lacking a parsable day or value are
    dropped.  Returns (records, skipped) where records carry the response's
    ``fetched_at`` and ``response_id`` for later latest-wins resolution.
    """
    parsed = raw.withColumn("_doc", F.from_json("body", SENTIMENT_BODY_SCHEMA))
    reason = (
        F.when(F.col("status") != 200, F.concat(F.lit("status "), F.col("status").cast("string")))
        .when(F.col("body").isNull(), F.lit("empty body"))
        .when(F.col("_doc").isNull() | F.col("_doc.data").isNull(), F.lit("unparsable body"))
    )
    tagged = parsed.withColumn("_reason", reason)
    skipped = tagged.where(F.col("_reason").isNotNull()).select(
        "response_id", "fetched_at", "status", F.col("_reason").alias("reason")
    )
    records = (
        tagged.where(F.col("_reason").isNull())
        .select("response_id", "fetched_at", F.explode("_doc.data").alias("rec"))
        .select(
            "response_id",
            "fetched_at",
            F.trim("rec.timestamp").try_cast("double").alias("_ts"),
            F.trim("rec.value").try_cast("double").alias("_value"),
            F.initcap(F.lower(F.trim("rec.value_classification"))).alias("classification"),
        )
        .where(F.col("_ts").between(*SENTIMENT_SECONDS) & F.col("_value").between(*SENTIMENT_VALUES))
        .select(
            F.date_from_unix_date(F.floor(F.col("_ts") / 86400).cast("int")).alias("date"),
            F.col("_value").cast("int").alias("value"),
            "classification",
            "response_id",
            "fetched_at",
        )
    )
    return records, skipped


def latest_sentiment(records: DataFrame) -> DataFrame:
    """One row per day from the latest-fetched response (ties: greater response_id)."""
    return latest_by(
        records,
        ["date"],
        ["fetched_at", "response_id", "value", "classification"],
        ["value", "classification", "response_id"],
    )


def clean_sentiment(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(daily index, skipped responses) from raw API responses."""
    records, skipped = parse_sentiment_records(raw)
    return latest_sentiment(records), skipped


# ---------------------------------------------------------------- instruments


def clean_instruments(raw: DataFrame) -> DataFrame:
    """The ticker catalogue; tickers are unique."""
    return raw


# ---------------------------------------------------------------- stored deliveries


#: What tells the deliveries of a feed apart; rows equal in it are copies.
DELIVERY_KEYS = {
    "instruments": ["ticker"],
    "price_bars": ["ticker", "venue", "date", "loaded_at"],
    "onchain_daily": ["asset", "time", "loaded_at"],
    "miner_daily": ["asset", "time"],
    "blocks": ["asset", "block_hash"],
    "sentiment_responses": ["response_id"],
    "cap_snapshots": ["ticker", "captured_at"],
}


#: Stored deliveries lie in one folder for each value of this expression; equal deliveries have equal values.
DELIVERY_PERIODS = {
    "instruments": "'all'",
    "price_bars": "date_format(date, 'yyyy-MM')",
    "onchain_daily": "date_format(time, 'yyyy-MM')",
    "miner_daily": "date_format(time, 'yyyy-MM')",
    "blocks": "timestamp div (30 * 86400)",
    "sentiment_responses": "date_format(fetched_at, 'yyyy-MM')",
    "cap_snapshots": "date_format(captured_at, 'yyyy-MM')",
}


def stored_in(spark: SparkSession, store: str, name: str, periods: list[str]) -> DataFrame:
    """The stored deliveries of the given periods; other periods' folders are not read."""
    schema = StructType([*SCHEMAS[name].fields, StructField("period", StringType())])
    return spark.read.schema(schema).parquet(table_path(store, name)).where(F.col("period").isin(periods))


def take_in(spark: SparkSession, root: str, store: str, name: str) -> None:
    """Add to ``store`` the deliveries of a feed that it lacks.

    A store is read like a folder of landed feeds.  All deliveries stay, and
    the cleaners pick the current ones, so neither the order of arrival nor a
    repeated or resumed run changes what is read.  New deliveries are compared
    only with the stored ones of their own periods, so the work of a run grows
    with what arrives, not with the store.
    """
    keys = DELIVERY_KEYS[name]
    period = F.coalesce(F.expr(DELIVERY_PERIODS[name]).cast("string"), F.lit("none"))
    rows = read_feed(spark, root, name).dropDuplicates(keys).withColumn("period", period)
    if path_exists(spark, table_path(store, name)):
        # At most one value for each month on the calendar.
        periods = [r[0] for r in rows.select("period").distinct().collect()]
        rows = rows.join(stored_in(spark, store, name, periods), keys, "left_anti")
    rows.hint("rebalance", F.col("period")).write.mode("append").partitionBy("period").parquet(table_path(store, name))
