"""Repairing a lake rewrites the partitions that differ from their documents, and only these."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators.repair import expected_tables, repair_lake
from ordermill.plans import lake_jobs
from ordermill.plans import pipelines as pl
from ordermill.schemas import LAKE_TABLES, lake_schema
from ordermill.session import new_run_dir
from tests.helpers import spark_rows


def files(lake):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{lake}/*/date=*/*.parquet")}


def test_wrong_partitions_are_rewritten_once(spark, odd):
    docs = spark.read.parquet(f"{odd}/order_docs.parquet")
    days = [r[0] for r in docs.select("folder_date").distinct().orderBy("folder_date").limit(6).collect()]
    docs, lake = docs.where(F.col("folder_date") <= days[5]).cache(), new_run_dir(spark, "repair-test").removeprefix("file:")
    want = {name: rows.cache() for name, rows in expected_tables(docs).items() if name in ("order_items", "shopper", "report")}
    day = F.col("date")
    for name, rows in want.items():
        lk.append_partitioned(rows.where(~day.isin(days[3:5])), lake, name)
        lk.append_partitioned(rows.where(day == days[1]), lake, name)  # replayed
        lk.append_partitioned(rows.where(day == days[3]).limit(1), lake, name)  # stopped halfway; days[4] is missing
    # As many rows as there should be, but a value has moved to another column; and a date without documents.
    lk.append_partitioned(want["shopper"].where(day == days[0]).withColumn("date", F.lit("2021-01-01")), lake, "shopper")
    swapped = want["shopper"].where(day == days[4]).withColumns({"phone": F.col("email"), "email": F.col("phone")})
    lk.append_partitioned(swapped, lake, "shopper")

    before = files(lake)
    found = {(r.table_name, r.date): r for r in repair_lake(spark, docs, lake, want).collect()}
    assert {key for key, r in found.items() if r.rewritten} == {(t, days[i]) for t in want for i in (1, 3, 4)} | {("shopper", "2021-01-01")}
    for name, rows in want.items():
        assert spark_rows(lk.read_lake_table(spark, lake, name)) == spark_rows(rows.select(*lake_schema(name).names))
        for r in rows.groupBy("date").count().collect():
            assert found[name, r.date].rows_after == r["count"]
    assert found["report", days[1]].rows_before == 2 * found["report", days[1]].rows_after and found["report", days[4]].rows_before == 0
    after = files(lake)
    assert {f for f in before if f in after} == {f for f in before if f"date={days[0]}" in f or f"date={days[2]}" in f or f"date={days[5]}" in f}
    assert not repair_lake(spark, docs, lake, want).where("rewritten").count() and files(lake) == after


def test_a_lake_with_replays_moves_to_merge_mode(spark, odd):
    docs = spark.read.parquet(f"{odd}/order_docs.parquet")
    days = [r[0] for r in docs.select("folder_date").distinct().orderBy("folder_date").limit(6).collect()]
    docs, run = docs.where(F.col("folder_date") <= days[5]).cache(), new_run_dir(spark, "to-merge-test")
    pl.append_all_days(spark, docs, f"{run}/old")
    pl.append_all_days(spark, docs.where(F.col("folder_date") == days[2]), f"{run}/old")
    pl.backfill_merge(spark, docs, f"{run}/want")
    for _ in range(2):
        lake_jobs.append_lake_to_merge(spark, f"{run}/old", f"{run}/new")
    for table in LAKE_TABLES:
        assert spark_rows(lk.read_lake_table(spark, f"{run}/new", table)) == spark_rows(lk.read_lake_table(spark, f"{run}/want", table)), table
