"""Compaction, clustering and catch-up, checked on the files they leave."""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators import normalize, serving
from ordermill.operators.maintenance import compact_partition
from ordermill.plans.catch_up import catch_up, processed_files


def _files(folder):
    return [p for p in glob.glob(os.path.join(folder, "*.parquet"))]


def test_compaction_lowers_file_count_and_keeps_rows(spark, sf001):
    lake = tempfile.mkdtemp(prefix="lake-")
    docs = spark.read.parquet(os.path.join(sf001, "order_docs.parquet"))
    items = normalize.extract_order_items(docs, F.col("folder_date"))
    items.repartition(12).write.mode("append").partitionBy("date").parquet(lk.table_path(lake, "order_items"))
    day = sorted(r[0] for r in docs.select("folder_date").distinct().collect())[-1]
    part = os.path.join(lake, "order_items", f"date={day}")
    before_files = len(_files(part))
    before = sorted(map(repr, lk.scan_table_by_date(spark, lake, "order_items", day).collect()))
    compact_partition(spark, lake, "order_items", day)
    assert 1 <= len(_files(part)) < before_files
    after = sorted(map(repr, lk.scan_table_by_date(spark, lake, "order_items", day).collect()))
    assert after == before
    other = sorted(r[0] for r in docs.select("folder_date").distinct().collect())[0]
    assert len(_files(os.path.join(lake, "order_items", f"date={other}"))) > 1


def test_clustered_files_hold_whole_customers_sorted(spark, sf001):
    out = tempfile.mkdtemp(prefix="clustered-")
    rows = spark.read.parquet(os.path.join(sf001, "serving_report.parquet"))
    serving.cluster_by_keys(rows, 4).write.mode("overwrite").parquet(out)
    seen = {}
    total = 0
    for path in _files(out):
        t = pq.read_table(path).to_pylist()
        total += len(t)
        keys = [(r["customer_id"] is not None, r["customer_id"] or "", r["order_id"] is not None,
                 r["order_id"] or "", r["merchant_id"] is not None, r["merchant_id"] or "") for r in t]
        assert keys == sorted(keys)
        for r in t:
            assert seen.setdefault(r["customer_id"], path) == path
    assert total == rows.count()


def test_catch_up_resumes_and_takes_late_files_under_their_folder(spark, sf001):
    run = tempfile.mkdtemp(prefix="catch-up-")
    docs = spark.read.parquet(os.path.join(sf001, "order_docs.parquet"))
    dates = sorted(r[0] for r in docs.select("folder_date").distinct().collect())
    early = docs.where(F.col("folder_date") <= dates[2])
    late_file = docs.where(F.col("folder_date") == dates[1]).limit(1)
    first_part = early.join(late_file.select("file_key"), "file_key", "left_anti")
    lake, log = f"{run}/lake", f"{run}/log"
    assert catch_up(spark, first_part, lake, log) == first_part.count()
    assert catch_up(spark, first_part, lake, log) == 0
    # The late file now lands in its past folder and is taken by the next run.
    assert catch_up(spark, early, lake, log) == 1
    done = processed_files(spark, log)
    assert done.count() == early.count() == done.select("file_key").distinct().count()
    late_key = late_file.first().file_key
    assert done.where(F.col("file_key") == late_key).first().folder_date == dates[1]


def test_partition_file_stats_agree_with_catalog_counts(spark, sf001):
    from ordermill.plans import lake_jobs
    stats = {(r.table_name, r.date): r for r in lake_jobs.lake_partition_file_stats(spark, sf001).collect()}
    counts = {(r.table_name, r.date): r.n_rows for r in lake_jobs.register_lake_tables(spark, sf001).collect()}
    assert stats.keys() == counts.keys()
    for k, r in stats.items():
        assert r.n_rows == counts[k] and r.n_files >= 1 and r.total_bytes > 0
