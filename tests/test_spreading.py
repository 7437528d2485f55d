"""Rows spread by date are grouped, joined and written where they are."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators import normalize, report, serving
from ordermill.operators.spreading import pack_ids, unpack_ids
from ordermill.plans import gaps, lake_jobs
from ordermill.schemas import SERVING_SCHEMA
from tests.test_golden import D1, D2, GOLDEN, docs


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def plan_above_joins(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Join", 1)[0]


def test_report_rows_are_not_shuffled(spark):
    several = docs(spark, (GOLDEN, D1), (GOLDEN, D1), (GOLDEN, D2))
    found = report.distinct_report_by_date(normalize.report_inputs(several, F.col("folder_date")))
    assert "Exchange" not in plan_above_joins(found)
    days = [report.order_report_distinct(normalize.normalize_batch(several.where(F.col("folder_date") == d), d), d) for d in (D1, D2)]
    assert sorted(map(str, found.collect())) == sorted(map(str, days[0].unionByName(days[1]).collect()))


def test_first_dates_shuffle_the_rows_once(spark):
    rows = spark.createDataFrame([("a", "x", D2), ("a", "y", D1), ("a", "y", D1), (None, "z", D2), (None, "z", D1), ("b", None, D2)],
                                 "id string, name string, date string")
    found = lk.first_date_rows(rows, ["id"], distinct=True)
    assert "Exchange" not in plan_above_joins(found) and shuffles(found) == 3
    assert {tuple(r) for r in found.collect()} == {("a", "y", D1), (None, "z", D1), ("b", None, D2)} and found.count() == 3


def test_packed_ids_come_back(spark):
    uuid = "0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9"
    texts = [uuid, uuid.upper(), uuid + "\n", uuid.replace("-", ""), "", "ã-1", None]
    packed = pack_ids(spark.createDataFrame([(t,) for t in texts], "id string"))
    assert packed.distinct().count() == len(texts) and len(packed.first().id) == 17
    assert [r.id for r in unpack_ids(packed).collect()] == texts


def test_rows_on_many_dates_count_on_their_first(spark):
    rows = spark.createDataFrame([("a", "x", D2), ("a", "x", D1), ("a", "y", D2), ("b", None, D2), ("b", None, D2)], "id string, name string, date string")
    assert {tuple(r) for r in lk.first_copies(rows).collect()} == {("a", "x", D1), ("a", "y", D2), ("b", None, D2)}
    found = lk.first_date_rows(lk.first_copies(rows), ["id"], distinct=True)
    assert sorted(tuple(r) for r in found.collect()) == [("a", "x", D1), ("b", None, D2)]


def test_changes_of_a_key_are_counted_where_they_are_joined(spark):
    stored = spark.createDataFrame([], SERVING_SCHEMA)
    feed = serving.upsert_changes(stored, stored.withColumn("date", F.lit(D1)).union(spark.createDataFrame([("x",) * 12 + (D2,)], [*SERVING_SCHEMA.names, "date"])), "date")
    assert "Exchange" not in plan_above_joins(feed) and feed.count() == 1


def test_lines_of_an_order_stay_together_when_reports_are_reconciled(spark, sf001):
    plan = lake_jobs.serving_report_reconciliation(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(customer_id#\d+, order_id#\d+, merchant_id#\d+, status#\d+, \d+\)", plan)


def test_lookup_gaps_read_merged_tables(spark, sf001):
    assert not any("order_docs" in file for file in gaps.report_lookup_gaps(spark, sf001).inputFiles())
