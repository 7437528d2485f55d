"""Inputs that are valid but unusual, with results written by hand; all rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from ordermill.functions.tags import decimal_text, norm_status, order_instant
from ordermill.operators import serving
from ordermill.operators.components import connected_components
from ordermill.plans import daily, intake
from ordermill.session import new_run_dir
from ordermill.sources.landed import with_document_texts
from ordermill.sources.tables import order_docs


def test_white_space_and_line_ends(spark):
    rows = spark.createDataFrame([("SHIPPED\t", "12.5\n", "2022-03-01T00:00:00.000Z\n")], "s string, a string, t string")
    assert tuple(rows.select(norm_status(F.col("s")), decimal_text(F.col("a")), order_instant(F.col("t"))).first()) == ("SHIPPED", None, None)


def test_only_standard_json_is_read(spark):
    files = spark.createDataFrame([("a", '{"x": 1}'), ("b", "{'x': 1}"), ("c", '{"x": NaN}')], "file_key string, body string")
    assert [r.texts is not None for r in with_document_texts(files).orderBy("file_key").collect()] == [True, False, False]


def test_times_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    row = spark.range(1).select(F.timestamp_seconds(F.lit(1_646_175_600)).alias("t"), F.lit("2022-03-01").alias("d"))
    try:
        for name in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found = row.select(F.unix_timestamp(intake.last_run_start(F.col("d"))), F.unix_timestamp(intake.utc_hour(F.col("t")))).first()
            assert tuple(found) == (1_646_175_600, 1_646_175_600)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_no_documents_and_no_serving_rows(spark, sf001):
    folder = new_run_dir(spark, "empty")
    order_docs(spark, sf001).limit(0).write.parquet(f"{folder}/order_docs.parquet")
    assert daily.extract_order_head(spark, folder).count() == 0
    row = spark.createDataFrame([tuple("x" for _ in serving.SERVING_COLUMNS)], serving.SERVING_SCHEMA)
    serving.create_serving_table(spark, row.limit(0), f"{folder}/serving")
    assert serving.read_serving(spark, f"{folder}/serving").count() == 0
    serving.upsert_delete_insert(spark, row, f"{folder}/serving")
    assert serving.read_serving(spark, f"{folder}/serving").count() == 1


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).select("id", (F.col("id") + 1).alias("next"))
    assert {r.component for r in connected_components(links).collect()} == {0}
