"""Runs from raw JSON folders, attributes the schema does not know, and demand forecasts."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ordermill.operators import serving
from ordermill.plans import drift, forecast, lake_jobs
from ordermill.session import new_run_dir


def document(order: str, quantity: object = "2", status: str = "PAID", **more) -> dict:
    """An order document made up for the tests."""
    line = {"M": {"id": {"S": f"b-{order}"}, "reference": {"S": "p1"}, "quantity": {"N": quantity}, "name": {"S": "pen"}, "sku": {"S": "s"}}}
    return {"merchantId": {"S": "m"}, "customerId": {"S": "c"}, "status": {"S": status},
            "shopper": {"M": {"id": {"S": "s1"}, "email": {"S": "a@example.com"}, "billingAddress": {"M": {"id": {"S": "a1"}, "phoneNumber": {"S": "1"}}}}},
            "order": {"M": {"id": {"S": order}, "reference": {"S": order}, "orderAmount": {"N": "9"}, "items": {"L": [line]}}}} | more


def tables(spark, files: dict[str, str]) -> str:
    folder = new_run_dir(spark, "tables")
    rows = [(key, "inbox", body, len(body)) for key, body in files.items()]
    (spark.createDataFrame(rows, "file_key string, bucket string, body string, size_bytes long")
     .withColumn("landed_at", F.lit("2024-01-02 03:00:00").cast("timestamp")).write.parquet(f"{folder}/landed_files.parquet"))
    old = [("c", "o2", "m", "PAID", "old"), ("c", None, "m", "PAID", "kept")]
    (spark.createDataFrame(old, "customer_id string, order_id string, merchant_id string, status string, description string")
     .select(*[F.col(c) if c in ("customer_id", "order_id", "merchant_id", "status", "description") else F.lit(None).cast("string").alias(c)
               for c in serving.SERVING_COLUMNS]).write.parquet(f"{folder}/serving_report.parquet"))
    return folder


def test_a_folder_of_raw_files_is_merged_and_served(spark):
    folder = tables(spark, {
        "inbox/orders/2024-01-01/a.json": json.dumps(document("o1")), "inbox/orders/2024-01-02/b.json": json.dumps(document("o2", 1.5)).replace("1.5", "1.50"),
        "inbox/orders/2024-01-02/broken.json": "{", "elsewhere/2024-01-03/c.json": json.dumps(document("o3"))})
    found = {(r.order_id, r.description, r.quantity) for r in lake_jobs.json_folder_daily_run(spark, folder).collect()}
    # A bare number is kept as written.
    assert found == {(None, "kept", None), ("o2", None, "1.50")}
    unchanged = lake_jobs.json_folder_daily_run(spark, folder, run_date="2023-12-31")
    assert {r.description for r in unchanged.collect()} == {"old", "kept"}


def test_unknown_attributes_are_listed(spark):
    folder = tables(spark, {
        "f1": json.dumps([document("o1"), document("o2", 3, coupon=[{"code": True}, None])]),
        "f0": json.dumps(document("o3", status=None)), "f2": "not json"})
    found = {(r.path, r.kind): (r.n_docs, r.first_file_key, r.known) for r in drift.schema_drift_report(spark, folder).collect()}
    quantity = "order.M.items.L.[].M.quantity"
    assert found[quantity, "object"] == (3, "f0", True)
    assert found[f"{quantity}.N", "string"] == (2, "f0", True) and found[f"{quantity}.N", "number"] == (1, "f1", False)
    assert found["coupon", "array"] == found["coupon.[]", "object"] == found["coupon.[]", "null"] == (1, "f1", False)
    assert found["coupon.[].code", "boolean"] == (1, "f1", False) and found["status.S", "null"] == (1, "f0", True)


def test_forecast_is_no_worse_than_the_mean(spark, sf01):
    rows = forecast.product_demand_forecast(spark, sf01)
    assert rows.where("forecast is null or forecast < 0").isEmpty() and rows.groupBy("product_ref").count().where("count != 7").isEmpty()
    docs = spark.read.parquet(f"{sf01}/order_docs.parquet")
    first, last = docs.agg(F.min("folder_date"), F.max("folder_date")).first()
    start = F.date_sub(F.lit(last).cast("date"), 6)
    demand = forecast.product_demand(docs)
    assert rows.agg(F.sum("actual")).first()[0] == (
        demand.where(F.col("date") >= start).join(demand.where(F.col("date") < start).select("product_ref").distinct(), "product_ref")
        .agg(F.sum("demand")).first()[0])
    means = demand.where(F.col("date") < start).groupBy("product_ref").agg((F.sum("demand") / F.datediff(start, F.lit(first).cast("date"))).alias("mean"))
    own, plain = rows.join(means, "product_ref").agg(F.sum((F.col("forecast") - F.col("actual")) ** 2), F.sum((F.col("mean") - F.col("actual")) ** 2)).first()
    assert own <= 1.05 * plain
