"""Streaming maintenance of the keyed tables.

Each job reads a feed as a file stream, cleans every micro-batch with the
same function the batch landing uses, and appends it to a keyed table
(``tidemark.sources.tables``) as the load named by the batch id.  Progress
lives in the query's checkpoint; a micro-batch replayed after a failure
rewrites the same load, so effects are neither lost nor repeated.  Because
the table's read rule (latest ``loaded_at`` per key, or latest fetch per
day) is associative and idempotent, the maintained table never depends on
where batch boundaries fell, on late deliveries, or on stops and restarts:
a late row replaces the stored one exactly when its ordering value is
greater, and nothing is dropped as too late.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemark.operators import epochs
from tidemark.sources import feeds, tables
from tidemark.sources.schemas import (
    BLOCKS_SCHEMA,
    ONCHAIN_SCHEMA,
    PRICE_BARS_SCHEMA,
    SENTIMENT_SCHEMA,
)

RECORDS_SCHEMA = StructType.fromJson(
    {
        "type": "struct",
        "fields": [
            {"name": "date", "type": "date", "nullable": True, "metadata": {}},
            {"name": "value", "type": "integer", "nullable": True, "metadata": {}},
            {"name": "classification", "type": "string", "nullable": True, "metadata": {}},
            {"name": "response_id", "type": "long", "nullable": True, "metadata": {}},
            {"name": "fetched_at", "type": "timestamp", "nullable": True, "metadata": {}},
        ],
    }
)


def read_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None):
    """A file stream over a landing folder, or over one landed file.

    A file stream watches a folder; a single file is read as the folder
    holding it, filtered to the file's name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = source.replace("file:", "", 1)
    if source.endswith(".parquet") and os.path.isfile(local):
        folder, name = os.path.split(source.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def _load_id(batch_id: int) -> str:
    return f"{batch_id:012d}"


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True, processing_time: str | None = None):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ on-chain feed


def start_onchain_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the on-chain table (asset, time) current from a delivery stream."""
    stream = read_stream(spark, source, ONCHAIN_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_load(feeds.clean_onchain(batch), table, _load_id(batch_id))

    return _run(stream, handle, checkpoint, available_now)


def read_onchain_table(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_latest(spark, table, ONCHAIN_SCHEMA, ["asset", "time"], ["loaded_at"])


# ------------------------------------------------------------------ price bars


def start_price_bars_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the latest bar per (ticker, venue, date) from a delivery stream."""
    stream = read_stream(spark, source, PRICE_BARS_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_load(feeds.clean_price_bars(batch), table, _load_id(batch_id))

    return _run(stream, handle, checkpoint, available_now)


def read_price_bars_table(spark: SparkSession, table: str) -> DataFrame:
    return tables.read_latest(spark, table, PRICE_BARS_SCHEMA, ["ticker", "venue", "date"], ["loaded_at"])


# ------------------------------------------------------------------ sentiment API


def start_sentiment_daily(spark: SparkSession, source: str, table: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    """Keep the daily market-mood table from a stream of API responses.

    Every batch's parsed records go to ``<table>/records`` and its skipped
    responses (with the reason) to ``<table>/skipped``.
    """
    stream = read_stream(spark, source, SENTIMENT_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records, skipped = feeds.parse_sentiment_records(batch)
        tables.write_load(records.select(*RECORDS_SCHEMA.fieldNames()), f"{table}/records", _load_id(batch_id))
        tables.write_load(skipped, f"{table}/skipped", _load_id(batch_id))

    return _run(stream, handle, checkpoint, available_now)


def read_sentiment_table(spark: SparkSession, table: str) -> DataFrame:
    records = tables.read_loads(spark, f"{table}/records", RECORDS_SCHEMA)
    return feeds.latest_sentiment(records).select("date", "value", "classification", "response_id")


def read_sentiment_skipped(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(f"{table}/skipped").drop(tables.LOAD_COLUMN)


# ------------------------------------------------------------------ block headers


def start_blocks_landing(spark: SparkSession, source: str, table: str, checkpoint: str,
                         max_files_per_trigger: int | None = None, available_now: bool = True):
    """Land block headers as they arrive; repeats collapse on ``block_hash``."""
    stream = read_stream(spark, source, BLOCKS_SCHEMA, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write_load(batch.dropDuplicates(["asset", "block_hash"]), table, _load_id(batch_id))

    return _run(stream, handle, checkpoint, available_now)


def read_blocks_difficulty(spark: SparkSession, table: str) -> DataFrame:
    """Difficulty change at each asset's last retarget over every landed header.

    The canonical chain is re-resolved from all landed headers, so a stale
    block seen late changes nothing unless the chain rule makes it canonical.
    """
    blocks = tables.read_loads(spark, table, BLOCKS_SCHEMA)
    return epochs.difficulty_change(epochs.canonical_blocks(blocks))


# ------------------------------------------------------------------ run folders


def run_folders(base: str) -> tuple[str, str]:
    """(table, checkpoint) folders of one maintained table under ``base``."""
    return f"{base}/table", f"{base}/_checkpoint"


def distinct_loads(spark: SparkSession, table: str) -> int:
    """Number of loads written so far (one per micro-batch)."""
    return spark.read.parquet(table).select(tables.LOAD_COLUMN).distinct().count()


__all__ = [
    "read_blocks_difficulty",
    "read_onchain_table",
    "read_price_bars_table",
    "read_sentiment_skipped",
    "read_sentiment_table",
    "read_stream",
    "run_folders",
    "start_blocks_landing",
    "start_onchain_upsert",
    "start_price_bars_upsert",
    "start_sentiment_daily",
]
