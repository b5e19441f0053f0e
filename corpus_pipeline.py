"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, root)``, works on everything the stage before
it kept, and returns documents in the same columns; the last returns the
pieces of the packed sequences.  Between stages the documents are written as
Parquet to the shared folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import decontamination, line_dedup, packing, quality, simhash
from tidemark.session import write_shared


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are too short, repetitive or far from what is usual in their language and source."""
    return quality.drop_low_quality(docs)


def line_deduplication(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete lines that repeat an earlier document; drop documents of which nothing is left."""
    left = line_dedup.delete_repeated_lines(docs, count_col="_deleted")
    left = left.where((F.col("_deleted") == 0) | (F.trim("text") != ""))
    length = F.when(F.col("_deleted") == 0, F.col("n_chars")).otherwise(F.char_length("text"))
    return left.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group with nearly equal SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def sequence_packing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut the documents into pieces that fill sequences of 1024 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_deduplication),
    ("near duplicates", near_duplicates),
    ("decontamination", benchmark_decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = write_shared(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
