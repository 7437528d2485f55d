"""Notification-driven runs computed together equal the same runs done one after another."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ordermill.operators import serving
from ordermill.plans import pipelines as pl
from ordermill.plans.triggered import notification_runs, triggered_runs
from ordermill.sources import landed


def test_set_based_runs_equal_sequential_runs(spark, odd):
    events = spark.read.parquet(os.path.join(odd, "arrival_events.parquet"))
    files = spark.read.parquet(os.path.join(odd, "landed_files.parquet"))
    # The 15 earliest deliveries keep the one-run-at-a-time version quick.
    first = events.orderBy("received_at", "event_id").limit(15)
    seed = spark.read.parquet(os.path.join(odd, "serving_report.parquet"))
    run = tempfile.mkdtemp(prefix="triggered-")

    serving.create_serving_table(spark, seed, f"{run}/together")
    triggered_runs(spark, first, files, f"{run}/lake_together", f"{run}/together", f"{run}/q", f"{run}/scratch")

    serving.create_serving_table(spark, seed, f"{run}/one_by_one")
    runs = notification_runs(first, files).orderBy("batch").collect()
    assert runs
    for r in runs:
        one = files.where((F.col("bucket") == r.bucket) & (F.col("file_key") == r.file_key))
        batch = landed.landed_document_rows(one)
        pl.run_append_day(spark, batch, f"{run}/lake_seq_{r.batch.replace('|', '_').replace(':', '')}",
                          f"{run}/one_by_one", r.run_date)

    def rows(path):
        return sorted(map(repr, serving.read_serving(spark, path).collect()))
    assert rows(f"{run}/together") == rows(f"{run}/one_by_one")
