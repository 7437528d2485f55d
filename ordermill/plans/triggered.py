"""Event-driven intake: one append-mode run per landed file named by a notification.

Notifications are taken in order of delivery (received_at, then event id);
each event id counts once, at its first delivery.  Every ObjectCreated
record whose decoded key names a landed file starts one run on that file's
documents, dated by the UTC day the notification arrived.  Folder markers,
removals and keys naming no landed file are skipped; a file that cannot be
parsed is quarantined and the other runs go on.

All runs are computed together.  Each run is a batch key (delivery time,
event id, record position, which sorts in run order): the six tables and
the distinct report are formed per batch key in one pass, appended to the
lake under each run's date, and the serving table receives, for every
report key, the rows of the last run that produced it, since each run's
delete-then-insert replaces whatever earlier runs left for its keys.  Runs
with a value too wide for the serving table change nothing there.  The
result equals running the notifications one after another, with one
staged serving commit instead of one per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators import normalize, report, serving
from ordermill.plans.pipelines import last_loadable_rows
from ordermill.session import new_run_dir
from ordermill.sources import events as ev
from ordermill.sources import landed
from ordermill.sources.tables import read_table, serving_report


def notification_runs(events: DataFrame, files: DataFrame) -> DataFrame:
    """One row per run: batch key, run date, bucket and file key of the landed file."""
    manifest = ev.created_objects(ev.arrival_manifest(ev.first_deliveries(events)))
    named = files.select(F.col("bucket").alias("_b"), F.col("file_key").alias("_k"))
    runs = manifest.join(named, (F.col("bucket") == F.col("_b")) & (F.col("key") == F.col("_k")))
    received = F.to_utc_timestamp("received_at", F.current_timezone())
    # A space sorts before every character of an event id, so evt1 comes before evt10.
    batch = F.concat_ws(" ", F.date_format(received, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
                        F.col("event_id"), F.lpad(F.col("record_index").cast("string"), 6, "0"))
    return runs.select(batch.alias("batch"), F.date_format(received, "yyyy-MM-dd").alias("run_date"),
                       "bucket", F.col("key").alias("file_key"))


def triggered_runs(spark: SparkSession, events: DataFrame, files: DataFrame, lake: str,
                   serving_path: str, quarantine_path: str, scratch: str) -> None:
    runs = notification_runs(events, files)
    runs.write.mode("overwrite").parquet(f"{scratch}/runs")
    runs = spark.read.parquet(f"{scratch}/runs")
    named_files = files.join(runs.select("bucket", "file_key").distinct(), ["bucket", "file_key"], "left_semi")
    landed.quarantined_files(named_files).write.mode("append").parquet(quarantine_path)
    # Parse each named file once; the seven lake writes below read the staged documents.
    landed.landed_document_rows(named_files).write.mode("overwrite").parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    run_docs = runs.join(docs, ["bucket", "file_key"])
    tables = normalize.normalize_batch(run_docs, F.col("batch"))
    # The lake and the serving table both take the reports.
    report.distinct_report_by_date(normalize.report_inputs(run_docs, F.col("batch"))).write.mode("overwrite").parquet(f"{scratch}/reports")
    day_reports = spark.read.schema(lk.lake_schema("report")).parquet(f"{scratch}/reports")
    dates = runs.select(F.col("batch").alias("date"), "run_date").distinct()

    def dated(df: DataFrame) -> DataFrame:
        return df.join(dates, "date").withColumn("date", F.col("run_date")).drop("run_date")

    lk.append_tables(spark, {name: dated(df) for name, df in (tables.as_dict() | {"report": day_reports}).items()}, lake)
    serving.upsert_delete_insert(spark, last_loadable_rows(day_reports, "date"), serving_path, null_safe=True)


def file_triggered_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after one append-mode run per notified landed file, in delivery order."""
    run = new_run_dir(spark, "triggered")
    path = f"{run}/serving"
    serving.create_serving_table(spark, serving_report(spark, tables_dir), path)
    triggered_runs(spark, read_table(spark, tables_dir, "arrival_events"),
                   read_table(spark, tables_dir, "landed_files"), f"{run}/lake", path, f"{run}/quarantine",
                   f"{run}/scratch")
    return serving.read_serving(spark, path)
