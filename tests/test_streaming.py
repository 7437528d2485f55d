"""Streams fed in several files and runs: restarts resume from the checkpoint without double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ordermill.plans import reference_sql
from ordermill.streaming import jobs
from ordermill.streaming.stateful import first_per_key
from tests.helpers import assert_same_rows


def _feed(spark, tables, name, parts):
    """Split a table into `parts` files by landing order, returning (folder, list of chunk frames)."""
    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    order = "landed_at" if "landed_at" in df.columns else "received_at"
    ranked = df.withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order, df.columns[0])))
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(parts)]


def _run_in_steps(spark, tables, name, job, path_arg):
    feed = tempfile.mkdtemp(prefix="feed-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    out = None
    for chunk in _feed(spark, tables, name, 3):
        chunk.coalesce(1).write.mode("append").parquet(feed)
        # Each call is a separate run of the same query: it must resume from the checkpoint.
        out = job(spark, tables, **{path_arg: feed, "run": run})
    return out


def test_latest_status_resumes_without_double_counting(spark, odd):
    out = _run_in_steps(spark, odd, "order_docs", jobs.stream_latest_order_status, "docs_path")
    assert_same_rows(out, reference_sql("stream_latest_order_status"), odd)


def test_dedupe_passes_each_key_once_across_runs(spark, odd):
    out = _run_in_steps(spark, odd, "order_docs", jobs.stream_dedupe_documents, "docs_path")
    assert_same_rows(out, reference_sql("stream_dedupe_documents"), odd)


def test_hourly_windows_complete_across_runs(spark, odd):
    out = _run_in_steps(spark, odd, "order_docs", jobs.stream_merchant_hourly_counts, "docs_path")
    assert_same_rows(out, reference_sql("stream_merchant_hourly_counts"), odd)


def test_ingest_reports_every_order_head_and_reruns_add_nothing(spark, odd):
    feed = tempfile.mkdtemp(prefix="feed-")
    run = tempfile.mkdtemp(prefix="stream-run-")
    for chunk in _feed(spark, odd, "order_docs", 3):
        chunk.coalesce(1).write.mode("append").parquet(feed)
        out = jobs.arrival_stream_ingest(spark, odd, docs_path=feed, run=run)
    first = out.count()
    again = jobs.arrival_stream_ingest(spark, odd, docs_path=feed, run=run).count()
    assert again == first
    docs = spark.read.parquet(os.path.join(odd, "order_docs.parquet"))
    heads = docs.select(F.col("customerId.S").alias("customer_id"), F.col("order.M.id.S").alias("order_id"),
                        F.col("merchantId.S").alias("merchant_id"), F.col("status.S").alias("status"),
                        F.col("folder_date").alias("date")).distinct()
    cols = ["customer_id", "order_id", "merchant_id", "status", "date"]
    missing = heads.join(out.select(*cols).distinct(),
                         [heads[c].eqNullSafe(out[c]) for c in cols], "left_anti")
    assert missing.count() == 0


def test_streams_over_an_empty_folder_return_empty_results(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "order_docs.parquet")).limit(0)
    events = spark.read.parquet(os.path.join(odd, "arrival_events.parquet")).limit(0)
    feed_docs, feed_events = tempfile.mkdtemp(prefix="feed-"), tempfile.mkdtemp(prefix="feed-")
    docs.write.mode("append").parquet(feed_docs)
    events.write.mode("append").parquet(feed_events)
    for job in (jobs.stream_latest_order_status, jobs.stream_merchant_hourly_counts,
                jobs.stream_dedupe_documents, jobs.arrival_stream_ingest):
        assert job(spark, odd, docs_path=feed_docs, run=tempfile.mkdtemp(prefix="stream-run-")).count() == 0
    assert jobs.stream_arrival_manifest(spark, odd, events_path=feed_events,
                                        run=tempfile.mkdtemp(prefix="stream-run-")).count() == 0


def test_first_rows_are_found_without_python_for_each_key(spark):
    """Streams have about as many keys as rows, so a Python call for each of them takes most of the time."""
    stream = spark.readStream.format("rate").load()
    firsts = first_per_key(stream.selectExpr("value % 3 as key", "value"), ["key"], ["value"])
    plan = firsts._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan
