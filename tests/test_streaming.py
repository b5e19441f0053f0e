"""Streaming maintenance: any split into batches, and a stop and restart, give the batch result."""

import glob
import json
import os
import shutil

from pyspark.sql import functions as F

from tidemark.operators import epochs
from tidemark.sources import feeds
from tidemark.sources.schemas import BLOCKS_SCHEMA, ONCHAIN_SCHEMA, SENTIMENT_SCHEMA
from tidemark.streaming import upserts


def split_into_files(spark, path, schema, out_dir, parts):
    """Deliveries as several files, rows in shuffled order."""
    df = spark.read.schema(schema).parquet(path)
    df.withColumn("_r", F.rand(11)).orderBy("_r").drop("_r").repartition(parts).write.parquet(out_dir)
    return sorted(glob.glob(os.path.join(out_dir, "part-*.parquet")))


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_onchain_stream_restart_equals_batch(spark, sf0001, tmp_path):
    src = os.path.join(sf0001, "onchain_daily.parquet")
    files = split_into_files(spark, src, ONCHAIN_SCHEMA, str(tmp_path / "split"), 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    table, checkpoint = upserts.run_folders(str(tmp_path / "run"))
    for f in files[:2]:
        shutil.copy(f, landing)
    upserts.start_onchain_upsert(spark, str(landing), table, checkpoint, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, landing)
    upserts.start_onchain_upsert(spark, str(landing), table, checkpoint, max_files_per_trigger=1)
    assert upserts.distinct_loads(spark, table) == 4
    expected = feeds.clean_onchain(spark.read.schema(ONCHAIN_SCHEMA).parquet(src))
    assert sorted_rows(upserts.read_onchain_table(spark, table)) == sorted_rows(expected)


def test_sentiment_stream_equals_batch(spark, sf0001, tmp_path):
    src = os.path.join(sf0001, "sentiment_responses.parquet")
    files = split_into_files(spark, src, SENTIMENT_SCHEMA, str(tmp_path / "split"), 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    for f in files:
        shutil.copy(f, landing)
    table, checkpoint = upserts.run_folders(str(tmp_path / "run"))
    upserts.start_sentiment_daily(spark, str(landing), table, checkpoint, max_files_per_trigger=1)
    daily, skipped = feeds.clean_sentiment(spark.read.schema(SENTIMENT_SCHEMA).parquet(src))
    assert sorted_rows(upserts.read_sentiment_table(spark, table)) == sorted_rows(daily)
    assert upserts.read_sentiment_skipped(spark, table).count() == skipped.count()


def test_blocks_stream_equals_batch(spark, sf0001, tmp_path):
    src = os.path.join(sf0001, "blocks.parquet")
    files = split_into_files(spark, src, BLOCKS_SCHEMA, str(tmp_path / "split"), 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    table, checkpoint = upserts.run_folders(str(tmp_path / "run"))
    shutil.copy(files[0], landing)
    upserts.start_blocks_landing(spark, str(landing), table, checkpoint)
    for f in files[1:]:
        shutil.copy(f, landing)
    upserts.start_blocks_landing(spark, str(landing), table, checkpoint)
    expected = epochs.difficulty_change(epochs.canonical_blocks(spark.read.schema(BLOCKS_SCHEMA).parquet(src)))
    assert sorted_rows(upserts.read_blocks_difficulty(spark, table)) == sorted_rows(expected)
