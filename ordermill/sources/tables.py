"""Reading the intake tables and stored lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import SERVING_SCHEMA


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def order_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed order documents, one row per file, already parsed with the fixed schema."""
    return read_table(spark, tables_dir, "order_docs")


def serving_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table as earlier loads left it, conformed to its twelve columns."""
    df = read_table(spark, tables_dir, "serving_report")
    return df.select([F.col(f.name).cast("string").alias(f.name) for f in SERVING_SCHEMA.fields])


def daily_batch(docs: DataFrame, run_date: str) -> DataFrame:
    """Documents of one daily folder; the filter is pushed into the Parquet scan."""
    return docs.where(F.col("folder_date") == F.lit(run_date))


def latest_folder_date(docs: DataFrame) -> str | None:
    """The newest folder date, the day a scheduled run processes by default."""
    row = docs.agg(F.max("folder_date").alias("d")).first()
    return row["d"] if row else None
