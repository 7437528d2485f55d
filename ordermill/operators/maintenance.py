"""Table maintenance: compacting a lake partition into few large files.

Frequent appends leave a partition as many small files, which slows every
later scan.  Compaction rewrites one partition's rows into about
``bytes / target_file_bytes`` files.  The new files are written completely
to a hidden folder of the table first and then take the partition's place
with directory renames, so a reader lists either the old complete set of
files or the new one, never a half-written partition.  The replaced files are
moved under the table's hidden ``_superseded`` folder rather than deleted;
purging them after any running reader has finished is left to retention.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from ordermill.operators.lake import table_path
from ordermill.schemas import lake_schema
from ordermill.session import list_data_files, path_exists, rename

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact_partition(spark: SparkSession, lake: str, table: str, run_date: str,
                      target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Rewrite partition `run_date` of a lake table into fewer files; returns the new file count."""
    base = table_path(lake, table)
    part = f"{base}/date={run_date}"
    files = list_data_files(spark, part)
    if len(files) <= 1:
        return len(files)
    n_files = max(1, math.ceil(sum(b for _, b in files) / target_file_bytes))
    if n_files >= len(files):
        return len(files)
    schema = lake_schema(table)
    data_cols = [f for f in schema.fields if f.name != "date"]
    token = uuid.uuid4().hex[:12]
    staged = f"{base}/_compacting-{token}"
    (spark.read.schema(T.StructType(data_cols)).parquet(part)
     .repartition(n_files).write.mode("overwrite").parquet(staged))
    superseded = f"{base}/_superseded/{token}/date={run_date}"
    rename(spark, part, superseded)
    rename(spark, staged, part)
    return len(list_data_files(spark, part)) if path_exists(spark, part) else 0


def partition_file_stats(spark: SparkSession, lake: str, table: str):
    """Files, rows and bytes per date partition of a lake table, from the scan's file metadata.

    Only the hidden ``_metadata`` columns and ``date`` are read, so no data
    column is decoded; rows are first counted per file, then per partition.
    """
    from pyspark.sql import functions as F
    path = table_path(lake, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], "table_name string, date string, n_files bigint, n_rows bigint, "
                                         "total_bytes bigint")
    files = (spark.read.schema(lake_schema(table)).parquet(path)
             .select("date", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.file_size").alias("bytes"))
             .groupBy("date", "file").agg(F.count(F.lit(1)).alias("rows"), F.max("bytes").alias("bytes")))
    return (files.groupBy("date")
            .agg(F.count(F.lit(1)).alias("n_files"), F.sum("rows").alias("n_rows"),
                 F.sum("bytes").alias("total_bytes"))
            .select(F.lit(table).alias("table_name"), "date", "n_files", "n_rows", "total_bytes"))
