"""The serving table's versions: loads appear whole, stopped loads change nothing, earlier versions come back."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermill.operators import serving
from ordermill.operators.lake import read_lake_table
from ordermill.plans import pipelines as pl
from ordermill.plans.catch_up import catch_up
from ordermill.schemas import REPORT_COLUMNS, REPORT_KEY, SERVING_COLUMNS
from ordermill.session import new_run_dir
from ordermill.sources.tables import order_docs
from tests.helpers import spark_rows


@pytest.fixture
def rows(spark):
    return spark.range(60).select(*[F.concat(F.lit(c), F.col("id").cast("string")).alias(c) for c in SERVING_COLUMNS])


def changed(rows):
    return rows.withColumn("description", F.when(F.col("customer_id").endswith("5"), "new").otherwise(F.col("description")))


def test_a_load_that_stops_changes_nothing_and_can_be_repeated(spark, rows, monkeypatch):
    path = f"{new_run_dir(spark, 'stopped')}/serving"
    serving.create_serving_table(spark, rows, path, buckets=4)
    before, batch = spark_rows(rows), changed(rows).where("customer_id like '%5'")

    def stopped(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(serving, "publish", stopped)
        with pytest.raises(InterruptedError):
            serving.upsert_delete_insert(spark, batch, path)
    assert spark_rows(serving.read_serving(spark, path)) == before
    reader = serving.read_serving(spark, path)
    serving.upsert_delete_insert(spark, batch, path)
    assert spark_rows(serving.read_serving(spark, path)) == spark_rows(changed(rows))
    assert spark_rows(reader) == before  # who began to read before the load still sees the table from before it


def test_loads_keep_to_the_number_of_buckets_of_the_table(spark, rows):
    path = f"{new_run_dir(spark, 'buckets')}/serving"
    serving.create_serving_table(spark, rows, path, buckets=5)
    for _ in range(2):
        serving.upsert_delete_insert(spark, changed(rows), path)
    assert serving.read_version(spark, path).buckets == 5
    assert spark_rows(serving.read_serving(spark, path)) == spark_rows(changed(rows))


def test_earlier_versions_come_back(spark, rows):
    path = f"{new_run_dir(spark, 'restore')}/serving"
    serving.create_serving_table(spark, rows, path)
    serving.upsert_delete_insert(spark, changed(rows), path)
    serving.upsert_delete_insert(spark, rows.limit(3).withColumn("status", F.lit("x")), path)
    for _ in range(2):
        serving.restore_version(spark, path, 1)
        assert spark_rows(serving.read_serving(spark, path)) == spark_rows(rows)
    assert serving.versions(spark, path) == [1, 2, 3, 4]
    assert spark_rows(serving.read_serving(spark, path, 2)) == spark_rows(changed(rows))


def test_several_days_at_once_equal_one_load_per_day(spark):
    # Keys on several dates, null key parts, repeated rows and a day with a value that is too wide.
    data = [("2022-01-01", "a", "1", "m", "s", "x"), ("2022-01-01", "a", "1", "m", "s", "y"), ("2022-01-02", "a", "1", "m", "s", "z"),
            ("2022-01-02", "b", "2", None, "s", "x"), ("2022-01-03", "b", "2", None, "s", "y"), ("2022-01-03", "b", "2", None, "s", "y"),
            ("2022-01-04", "a", "1", "m", "s", "w" * 300), ("2022-01-04", "c", "3", "m", "s", "x"), ("2022-01-01", None, None, None, None, None)]
    days = spark.createDataFrame(data, "date string, customer_id string, order_id string, merchant_id string, status string, description string")
    days = days.withColumns({c: F.lit(None).cast("string") for c in SERVING_COLUMNS if c not in days.columns})
    run = new_run_dir(spark, "days")
    pl.upsert_days_at_once(spark, days, f"{run}/together")
    pl.upsert_by_day(spark, days, f"{run}/by_day")
    found = spark_rows(serving.read_serving(spark, f"{run}/together"))
    assert found == spark_rows(serving.read_serving(spark, f"{run}/by_day")) and sum(found.values()) == 4


def test_feed_of_changes_equals_the_differences_between_versions(spark):
    # Copies, a key that comes back unchanged or with fewer copies, null key parts and stored rows that nothing replaces.
    schema = "date string, customer_id string, order_id string, merchant_id string, status string, description string"
    batches = [("2022-01-01", "a", "1", "m", "s", "x"), ("2022-01-01", "a", "1", "m", "s", "y"), ("2022-01-02", "a", "1", "m", "s", "x"),
               ("2022-01-03", "a", "1", "m", "s", "x"), ("2022-01-03", None, "2", None, "s", "y"), ("2022-01-04", None, "2", None, "s", "z")]
    stored = [("", "a", "1", "m", "s", "x"), ("", "a", "1", "m", "s", "x"), ("", None, "2", None, "s", "y"), ("", "b", None, "m", "s", "y")]
    empty = {c: F.lit(None).cast("string") for c in SERVING_COLUMNS if c not in schema}
    days, stored = (spark.createDataFrame(rows, schema).withColumns(empty) for rows in (batches, stored))
    path = f"{new_run_dir(spark, 'feed')}/serving"
    serving.create_serving_table(spark, stored, path, buckets=3)
    pl.upsert_by_day(spark, days, path)
    feed = serving.upsert_changes(stored.select(*SERVING_COLUMNS), days, "date")
    for version in (1, 2, 3, 4):
        day = feed.where(F.col("date") == f"2022-01-0{version}").drop("date")
        assert spark_rows(day) == spark_rows(serving.version_changes(spark, path, version, version + 1))
    assert feed.where("date = '2022-01-01'").count() == 2
    assert serving.version_changes(spark, path, 3, 3).isEmpty()


def test_an_order_is_replaced_under_every_customer(spark, rows):
    path = f"{new_run_dir(spark, 'orders')}/serving"
    stored = rows.withColumn("order_id", F.when(~F.col("customer_id").endswith("7"), F.substring("customer_id", -1, 1)))
    serving.create_serving_table(spark, stored, path, buckets=7)
    batch = stored.where("order_id = '5'").limit(1).withColumn("customer_id", F.lit("someone else"))
    for _ in range(2):
        serving.replace_orders(spark, batch, path)
        expected = stored.where("order_id is null or order_id != '5'").unionByName(batch)
        assert spark_rows(serving.read_serving(spark, path)) == spark_rows(expected)
    serving.replace_orders(spark, batch.limit(0), path)
    assert serving.read_serving(spark, path).where("order_id is null").count() == 6


def test_a_load_writes_its_own_rows_only(spark, rows, monkeypatch):
    path = f"{new_run_dir(spark, 'own-rows')}/serving"
    serving.create_serving_table(spark, rows, path, buckets=2)
    monkeypatch.setattr(serving, "MOST_LOADS", 4)
    expected, written = rows, []
    for day in range(6):
        batch = rows.where(F.col("customer_id").endswith(str(day))).limit(2).withColumn("description", F.lit(f"day {day}"))
        before = spark.read.parquet(f"{path}/data").count()
        serving.upsert_delete_insert(spark, batch, path, null_safe=day % 2 == 0)
        written.append(spark.read.parquet(f"{path}/data").count() - before)
        expected = expected.join(batch, "order_id", "left_anti").select(*SERVING_COLUMNS).unionByName(batch)
        assert spark_rows(serving.read_serving(spark, path)) == spark_rows(expected)
    # The fifth load finds four others, and all are worked into the buckets.
    assert written == [2, 2, 2, 2, 62, 2]


def test_catch_up_loads_merged_rows_as_they_are(spark, odd, monkeypatch):
    """A merge-mode report has a key on one date only, so the last date of each key is not worked out again."""
    run, loads = new_run_dir(spark, "caught-up"), []

    def load(spark, batch, path, null_safe):
        loads.append((batch._jdf.queryExecution().analyzed().toString(), spark_rows(batch.select(*REPORT_COLUMNS))))

    monkeypatch.setattr(serving, "upsert_delete_insert", load)
    catch_up(spark, order_docs(spark, odd), f"{run}/lake", f"{run}/log", f"{run}/serving")
    stored = pl.loadable_batches(read_lake_table(spark, f"{run}/lake", "report"), "date")
    plan, found = loads[0]
    assert "max(date" not in plan and found == spark_rows(stored.select(*REPORT_COLUMNS))
    assert stored.select("date", *REPORT_KEY).distinct().count() == stored.select(*REPORT_KEY).distinct().count()
