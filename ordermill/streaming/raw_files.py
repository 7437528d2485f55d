"""Append mode on every raw JSON file as it lands under a prefix.

Files come as a stream of (file_key, landed_at, body) rows, either read from a
folder or from a table of landed files.  Every file is a batch of its own, even
if a micro-batch brings many: its documents give its own rows of the six entity
tables and its own distinct report, dated by the UTC day it landed.

The stream remembers each file in its checkpoint.  All that a micro-batch writes
to the lake lies in partitions named after it, which a repeated micro-batch
replaces, and a repeated serving load changes nothing.  So a stream that stopped
anywhere goes on without losing or repeating a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import normalize, report, serving
from ordermill.operators.lake import table_path
from ordermill.plans.pipelines import last_loadable_rows
from ordermill.schemas import lake_schema
from ordermill.session import hadoop_fs, new_run_dir, path_exists, remove_own_dir
from ordermill.sources.landed import stage_documents

#: Length of the landing time at the head of a file's batch name.
_TIME = len("2022-03-01T00:00:00.000000")


def json_file_stream(spark: SparkSession, prefix: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every file under `prefix`, with its key there, as it lands; folders below the prefix count too."""
    fs, folder = hadoop_fs(spark, prefix.rstrip("/"))
    root = fs.makeQualified(folder).toString()
    reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
              .schema("path string, modificationTime timestamp, length long, content binary"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(prefix).select(
        F.expr(f"substring(path, {len(root) + 2})").alias("file_key"), F.lit(None).cast("string").alias("bucket"),
        F.col("modificationTime").alias("landed_at"), F.col("length").alias("size_bytes"), F.decode("content", "UTF-8").alias("body"))


def write_replacing(df: DataFrame, path: str, batch_id: int, *partitions: str) -> None:
    """Write the rows of a micro-batch; a repeated micro-batch replaces what it wrote before."""
    (df.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", *partitions)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "batch_id").parquet(path))


def ingest_files(files: DataFrame, batch_id: int, lake: str, serving_path: str, quarantine: str) -> None:
    """Run append mode for each of some landed files.

    All files are computed together: a file's batch name, its landing time and key, takes the place of the date, so
    that no rows of two files ever meet, and sorts in landing order for the serving table.
    """
    spark, scratch = files.sparkSession, new_run_dir(files.sparkSession, "landed")
    landed = F.date_format(F.to_utc_timestamp("landed_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    docs, set_aside = stage_documents(files.withColumn("batch", F.concat(landed, "file_key")), f"{scratch}/documents")
    write_replacing(set_aside, quarantine, batch_id)
    outputs = normalize.normalize_batch(docs, F.col("batch")).as_dict()
    found = report.distinct_report_by_date(normalize.report_inputs(docs, F.col("batch")))
    found.write.parquet(f"{scratch}/report")
    outputs["report"] = found = spark.read.schema(lake_schema("report")).parquet(f"{scratch}/report")
    for name, df in outputs.items():
        dated = df.withColumn("file_key", F.expr(f"substring(date, {_TIME + 1})")).withColumn("date", F.substring("date", 1, 10))
        write_replacing(dated, table_path(lake, name), batch_id, "date")
    serving.upsert_delete_insert(spark, last_loadable_rows(found, "date"), serving_path, null_safe=True)
    remove_own_dir(spark, scratch)


def ingest_stream(files: DataFrame, run: str) -> None:
    """Ingest all files that have landed since the last run with this folder, then stop."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            ingest_files(batch, batch_id, f"{run}/lake", f"{run}/serving", f"{run}/quarantine")

    query = (files.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, run: str, table: str) -> DataFrame:
    """The rows of a lake table with the key of the file they came from."""
    schema = lake_schema(table).add("file_key", "string").add("batch_id", "long")
    path = table_path(f"{run}/lake", table)
    rows = spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)
    return rows.select("file_key", *lake_schema(table).names)
