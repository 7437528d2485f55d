"""Incremental catch-up: process every order file not processed yet, then stop.

A durable log of processed files (Parquet, one row per file with its folder
date and run id) is the checkpoint.  A run takes the files of the document
table that the log does not hold, merges them in merge mode grouped by their
own folder date (a late file in a past folder is merged under that date),
then appends their names to the log.  The merge of all new folder dates is
one set-based pass equal to running them in ascending date order, and the
stored report rows of these dates then reach the serving table in one upsert,
equal to one per date since each report key enters on exactly one date.  Merges
and upserts change nothing when repeated, and the log is written last, so a
run that stopped anywhere is completed by the next one; a run with no new
files writes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.plans import pipelines as pl
from ordermill.operators.lake import read_lake_table
from ordermill.session import new_run_dir, path_exists, remove_own_dir

LOG_COLUMNS = "file_key string, folder_date string, run_id string"


def processed_files(spark: SparkSession, log_path: str) -> DataFrame:
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], LOG_COLUMNS)
    return spark.read.schema(LOG_COLUMNS).parquet(log_path)


def catch_up(spark: SparkSession, docs: DataFrame, lake: str, log_path: str,
             serving_path: str | None = None) -> int:
    """Merge all unprocessed documents; returns the number of files processed."""
    run_id = uuid.uuid4().hex
    done = processed_files(spark, log_path).select("file_key")
    new = docs.join(done, "file_key", "left_anti")
    new_files = new.select("file_key", "folder_date")
    staged_log = new_run_dir(spark, "pending-files")
    new_files.withColumn("run_id", F.lit(run_id)).write.mode("overwrite").parquet(staged_log)
    pending = spark.read.schema(LOG_COLUMNS).parquet(staged_log)
    n = pending.count()
    if n == 0:
        return 0
    batch = docs.join(pending.select("file_key"), "file_key", "left_semi")
    pl.backfill_merge(spark, batch, lake, with_report=True)
    if serving_path is not None:
        dates = pending.select(F.col("folder_date").alias("date")).distinct()
        pl.upsert_merged_days(spark, read_lake_table(spark, lake, "report").join(dates, "date", "left_semi"), serving_path)
    pending.write.mode("append").parquet(log_path)
    remove_own_dir(spark, staged_log)
    return n
