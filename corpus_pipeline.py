"""Prepare a corpus for training: filter, deduplicate, redact, mix and pack its documents.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents.  All stages
but the last return the columns of `documents`.

Documents without text, or with few words, fail the quality rules and go there.
Of rows that repeat an id and its text one stays; rows without an id are kept,
as they cannot be told from others by it.  Extra columns stay to the last but
one stage, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import mixing, near_duplicates, packing, quality, secrets
from ordermill.llm.queries import table, tokenizer_path
from ordermill.session import new_run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that every quality rule accepts."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, in an order that interleaves the sources by weight."""
    return mixing.arrange(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids, cut into sequences in the order of the mixed stream."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the `documents` table, each written to the working folder."""
    docs, folder = table(spark, tables_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
