"""Streaming sources over landed tables and folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (one file or a folder of files) read as a file stream.

    New files appearing in a folder are picked up by later micro-batches.  A
    single-file table is matched through a one-file glob with its folder as
    the base path, since the file source lists folders.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet") and not _is_dir(spark, path):
        parent, name = os.path.split(path.rstrip("/"))
        glob = f"{parent}/{name[:-1]}[{name[-1]}]"
        return reader.option("basePath", parent).parquet(glob)
    return reader.parquet(path)


def _is_dir(spark: SparkSession, path: str) -> bool:
    from ordermill.session import hadoop_fs
    fs, p = hadoop_fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
