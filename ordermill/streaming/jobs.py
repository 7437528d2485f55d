"""Streaming jobs over the landed order documents and arrival notifications.

Each job starts a stream in a new folder under the session's checkpoint
directory, runs it until all landed input is processed and returns what its
sink holds, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.functions.tags import norm_status, order_instant, value
from ordermill.operators import normalize, report, serving
from ordermill.operators.lake import table_path
from ordermill.operators.spreading import distinct_by_date
from ordermill.plans.pipelines import upsert_days_at_once
from ordermill.schemas import lake_schema
from ordermill.session import new_run_dir, path_exists
from ordermill.sources import events as ev
from ordermill.sources.tables import serving_report
from ordermill.streaming.raw_files import ingest_stream, read_ingested
from ordermill.streaming.sources import table_stream
from ordermill.streaming.stateful import first_per_key


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _read_sink(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A sink folder read with its schema; empty when no micro-batch has written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _pass_firsts(spark: SparkSession, firsts: DataFrame, run: str, schema: str | StructType) -> DataFrame:
    """Append what each micro-batch passes to the run's ``passed`` folder, replacing a retried batch's rows; returns all of it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/passed/batch_id={batch_id}")

    _run(firsts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    return _read_sink(spark, f"{run}/passed", schema).drop("batch_id")


def latest_order_status_stream(docs: DataFrame) -> DataFrame:
    """Per order: document count and the status of its latest document, kept in state."""
    rows = docs.where(value("order.id").isNotNull()).select(
        value("order.id").alias("order_id"), norm_status(value("status")).alias("status"),
        "landed_at", "file_key")
    return rows.groupBy("order_id").agg(
        F.max_by(F.struct("status", "landed_at"), F.struct("landed_at", "file_key")).alias("_l"),
        F.count(F.lit(1)).alias("n_docs"))


def stream_latest_order_status(spark: SparkSession, tables_dir: str, docs_path: str | None = None,
                               run: str | None = None) -> DataFrame:
    """Each order's current status, kept up to date from the document stream.

    Update mode appends only the orders that changed in a micro-batch to a
    changelog partitioned by batch id (rewritten whole if a batch is
    retried); the current table is the last change of every order.
    """
    run = run or new_run_dir(spark, "stream-status")
    docs = table_stream(spark, docs_path or f"{tables_dir.rstrip('/')}/order_docs.parquet")
    changes = latest_order_status_stream(docs)

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select("order_id", F.col("_l.status").alias("status"),
                      F.col("_l.landed_at").alias("last_landed_at"), "n_docs",
                      F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{run}/changelog"))

    _run(changes.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    log = _read_sink(spark, f"{run}/changelog",
                     "order_id string, status string, last_landed_at timestamp, n_docs bigint, batch_id long")
    latest = log.groupBy("order_id").agg(
        F.max_by(F.struct("status", "last_landed_at", "n_docs"), "batch_id").alias("_c"))
    return latest.select("order_id", "_c.status", "_c.last_landed_at", "_c.n_docs")


def stream_merchant_hourly_counts(spark: SparkSession, tables_dir: str, docs_path: str | None = None,
                                  run: str | None = None) -> DataFrame:
    """Documents per merchant in one-hour windows of order time.

    Order times say nothing about how far the landing has come (one wrong time
    in the future would close every window), so no watermark drops late rows.
    Each micro-batch adds the windows it changed to a changelog; a window's
    last entry is its count, final once the landed input has passed.  The state
    holds one count per merchant and hour.
    """
    run = run or new_run_dir(spark, "stream-hourly")
    docs = table_stream(spark, docs_path or f"{tables_dir.rstrip('/')}/order_docs.parquet")
    timed = docs.select(order_instant(value("order.timestamp")).alias("event_time"),
                        value("merchantId").alias("merchant_id")).where(F.col("event_time").isNotNull())
    counts = (timed.groupBy(F.window("event_time", "1 hour").alias("window"), "merchant_id")
              .agg(F.count(F.lit(1)).alias("n_docs")))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.select(F.col("window.start").alias("window_start"), "merchant_id", "n_docs", F.lit(batch_id).alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(f"{run}/changelog"))

    _run(counts.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    log = _read_sink(spark, f"{run}/changelog", "window_start timestamp, merchant_id string, n_docs bigint, batch_id long")
    return log.groupBy("window_start", "merchant_id").agg(F.max_by("n_docs", "batch_id").alias("n_docs"))


def stream_dedupe_documents(spark: SparkSession, tables_dir: str, docs_path: str | None = None,
                            run: str | None = None) -> DataFrame:
    """Each (order id, normalized status) passed once, at its first document."""
    run = run or new_run_dir(spark, "stream-dedupe")
    docs = table_stream(spark, docs_path or f"{tables_dir.rstrip('/')}/order_docs.parquet")
    rows = docs.where(value("order.id").isNotNull()).select(
        value("order.id").alias("order_id"), norm_status(value("status")).alias("status"),
        "file_key", "landed_at")
    schema = "order_id string, status string, file_key string, landed_at timestamp"
    return _pass_firsts(spark, first_per_key(rows, ["order_id", "status"], ["landed_at", "file_key"]), run, schema)


def stream_arrival_manifest(spark: SparkSession, tables_dir: str, events_path: str | None = None,
                            run: str | None = None) -> DataFrame:
    """The arrival manifest built from the notification stream, each event id handled once."""
    run = run or new_run_dir(spark, "stream-manifest")
    events = table_stream(spark, events_path or f"{tables_dir.rstrip('/')}/arrival_events.parquet")
    # A delivery is identified by its content; redeliveries differ in received_at.
    delivered = events.withColumn(
        "delivery", F.sha2(F.to_json(F.struct("event_id", "received_at", "Records")), 256))
    # Deliveries without records name no object and are none.
    filled = delivered.where(F.size("Records") > 0)
    passed = _pass_firsts(spark, first_per_key(filled, ["event_id"], ["received_at", "delivery"], ["Records"]), run,
                          filled.select("event_id", "received_at", "Records").schema)
    return ev.arrival_manifest(passed)


def arrival_stream_ingest(spark: SparkSession, tables_dir: str, docs_path: str | None = None,
                          run: str | None = None) -> DataFrame:
    """Append mode per micro-batch of landed documents; returns the lake's report rows.

    Each micro-batch normalizes its documents by folder date and writes the
    six tables and the distinct report under ``date=<folder>/batch_id=<n>``
    with a dynamic partition overwrite, so a retried batch replaces its own
    output instead of duplicating it, then upserts its report rows into the
    serving table, but for folder dates that hold a value too wide for it.  The stream has its own lake, tied to its checkpoint.
    """
    run = run or new_run_dir(spark, "stream-ingest")
    lake, serving_path = f"{run}/lake", f"{run}/serving"
    docs = table_stream(spark, docs_path or f"{tables_dir.rstrip('/')}/order_docs.parquet")

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        tables = normalize.normalize_batch(batch, F.col("folder_date"), distinct_by_date)
        narrow = normalize.report_inputs(batch, F.col("folder_date"))
        outputs = dict(tables.as_dict(), report=report.distinct_report_by_date(narrow))
        for name, df in outputs.items():
            (df.withColumn("batch_id", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("date", "batch_id").parquet(table_path(lake, name)))
        rows = (spark.read.schema(lake_schema("report").add("batch_id", "long"))
                .parquet(table_path(lake, "report")).where(F.col("batch_id") == batch_id))
        upsert_days_at_once(spark, rows.drop("batch_id"), serving_path)

    _run(docs.writeStream.foreachBatch(write).option("checkpointLocation", f"{run}/checkpoint")
         .trigger(availableNow=True).start())
    if not path_exists(spark, table_path(lake, "report")):
        return spark.createDataFrame([], lake_schema("report"))
    return (spark.read.schema(lake_schema("report").add("batch_id", "long"))
            .parquet(table_path(lake, "report")).drop("batch_id"))


def json_stream_ingest(spark: SparkSession, tables_dir: str, files: DataFrame | None = None, run: str | None = None) -> DataFrame:
    """Append mode on every raw file of the landed-file stream; returns the lake's report rows with their file's key.

    `files` takes the place of the table of landed files, such as `raw_files.json_file_stream` over a folder.
    """
    run = run or new_run_dir(spark, "stream-json")
    if not path_exists(spark, f"{run}/serving"):
        serving.create_serving_table(spark, serving_report(spark, tables_dir), f"{run}/serving")
    ingest_stream(files if files is not None else table_stream(spark, f"{tables_dir.rstrip('/')}/landed_files.parquet"), run)
    return read_ingested(spark, run, "report")
