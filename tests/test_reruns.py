"""Runs that stopped halfway are completed by running them again, and scans read only the line fields they need."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators import serving
from ordermill.plans import daily, lake_jobs, metrics, reference_sql
from ordermill.plans import pipelines as pl
from ordermill.plans.catch_up import catch_up
from ordermill.schemas import LAKE_TABLES
from ordermill.session import new_run_dir
from ordermill.sources.tables import daily_batch, latest_folder_date, order_docs
from tests.helpers import assert_same_rows


class Stopped(Exception):
    """Stands for a lost job; raised by the tests only."""


def state(spark, run):
    rows = {t: sorted(map(str, lk.read_lake_table(spark, f"{run}/lake", t).collect())) for t in LAKE_TABLES}
    return rows | {"serving": sorted(map(str, serving.read_serving(spark, f"{run}/serving").collect()))}


def stop_at(monkeypatch, module, name, call):
    """Make the given call of a function fail before it does anything."""
    real, calls = getattr(module, name), []

    def failing(*args, **kwargs):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        return real(*args, **kwargs)

    monkeypatch.setattr(module, name, failing)


def merge_day(spark, docs, day, run):
    pl.run_merge_day(spark, daily_batch(docs, day), f"{run}/lake", f"{run}/serving", day)


def append_day(spark, docs, day, run):
    pl.run_append_day(spark, daily_batch(docs, day), f"{run}/lake", f"{run}/serving", day, skip_existing=True)


def catch_up_all(spark, docs, day, run):
    catch_up(spark, daily_batch(docs, day), f"{run}/lake", f"{run}/log", serving_path=f"{run}/serving")


@pytest.mark.parametrize("job", [merge_day, append_day, catch_up_all])
@pytest.mark.parametrize("module, name, call", [(lk, "write_partitioned", 3), (lk, "write_partitioned", 7),
                                                (serving, "upsert_delete_insert", 1)])
def test_a_stopped_run_is_completed_by_the_next(spark, sf001, monkeypatch, job, module, name, call):
    docs = order_docs(spark, sf001)
    day = latest_folder_date(docs)
    whole, broken = new_run_dir(spark, "whole"), new_run_dir(spark, "broken")
    job(spark, docs, day, whole)
    with monkeypatch.context() as patch:
        stop_at(patch, module, name, call)
        with pytest.raises(Stopped):
            job(spark, docs, day, broken)
    job(spark, docs, day, broken)
    expected = state(spark, whole)
    assert expected["serving"] and state(spark, broken) == expected


def test_stored_report_load_can_be_repeated(spark, sf001):
    docs = order_docs(spark, sf001)
    day, run = latest_folder_date(docs), new_run_dir(spark, "stored")
    merge_day(spark, docs, day, run)
    before = state(spark, run)
    assert pl.load_stored_report(spark, f"{run}/lake", f"{run}/serving", day).status == "done"
    assert pl.load_stored_report(spark, f"{run}/lake", f"{run}/serving", "1999-01-01").status == "empty"
    assert state(spark, run) == before


def test_stored_report_of_the_newest_day_gives_the_table_of_its_run(spark, sf001):
    assert_same_rows(lake_jobs.stored_report_load(spark, sf001), reference_sql("merge_mode_daily_run"), sf001)


def test_touched_buckets(spark, sf001):
    found = lake_jobs.serving_bucket_touch_rate(spark, sf001, buckets=4).collect()
    assert len(found) == order_docs(spark, sf001).select("folder_date").distinct().count()
    for r in found:
        assert r.n_buckets == 4 and 1 <= r.touched_buckets <= min(r.n_customers, 4) and r.share == r.touched_buckets / 4


@pytest.mark.parametrize("query", [
    daily.order_report_distinct, daily.extract_order_items, metrics.approx_top_products, metrics.top_products_per_merchant,
    metrics.basket_cooccurrence_pairs, metrics.basket_size_distribution
    
    ])
def test_scans_leave_images_and_urls_of_lines_out(spark, sf001, query):
    plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    fields = set(re.findall(r"\b(image|url|sku)\b", plan))
    assert not fields


def test_a_wrong_order_time_closes_no_window(spark, sf001):
    from ordermill.streaming import jobs
    run, docs = new_run_dir(spark, "future"), order_docs(spark, sf001)
    day = docs.where("order.M.timestamp.S like '2022-%'").limit(2).cache()
    # An order time ten years ahead, made up for the test.
    wrong = day.limit(1).withColumn("order", F.col("order").withField("M.timestamp.S", F.lit("2032-01-01T00:00:00.000Z")))
    wrong.write.parquet(f"{run}/in/a.parquet")
    path = f"{run}/in/*.parquet"
    jobs.stream_merchant_hourly_counts(spark, sf001, docs_path=path, run=run)
    day.write.parquet(f"{run}/in/b.parquet")
    found = jobs.stream_merchant_hourly_counts(spark, sf001, docs_path=path, run=run)
    assert found.agg(F.sum("n_docs")).first()[0] == 3
