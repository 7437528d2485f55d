"""Erased shoppers leave no value behind in any stored file, and all else stays."""

from __future__ import annotations

import glob
import os

import pyarrow.dataset as ds
from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators import serving
from ordermill.operators.erasure import ADDRESS, SHOPPER, erase_shoppers, erased_counts
from ordermill.plans.pipelines import append_all_days
from ordermill.session import new_run_dir
from tests.helpers import spark_rows


def test_no_file_holds_an_erased_value(spark, odd):
    docs = spark.read.parquet(f"{odd}/order_docs.parquet")
    days = [r[0] for r in docs.select("folder_date").distinct().orderBy("folder_date").limit(4).collect()]
    docs, run = docs.where(F.col("folder_date") <= days[3]), new_run_dir(spark, "erasure-test").removeprefix("file:")
    docs.write.partitionBy("folder_date").parquet(f"{run}/docs")
    append_all_days(spark, docs, f"{run}/lake")
    report = lk.read_lake_table(spark, f"{run}/lake", "report")
    serving.create_serving_table(spark, report, f"{run}/serving")
    serving.upsert_delete_insert(spark, report.limit(5), f"{run}/serving")

    heads = lk.read_lake_table(spark, f"{run}/lake", "order_head").collect()
    # All shoppers of the first day whose id has an even first digit: the other days keep some files without them.
    asked = {r.shopper_id for r in heads if r.date == days[0] and r.shopper_id and r.shopper_id[0] in "02468"}
    orders, customers = ({r[c] for r in heads if r.shopper_id in asked} - {None} for c in ("order_id", "customer_id"))
    people = lk.read_lake_table(spark, f"{run}/lake", "shopper").collect()
    addresses = {r.billingAddress_id for r in people if r.id in asked} - {r.billingAddress_id for r in people if r.id not in asked} - {None}

    def blanked(rows, hit, columns):
        return sorted(str({k: None if hit(r) and k in columns else v for k, v in r.asDict().items()}) for r in rows)

    def by_report(r):
        return r.order_id in orders or r.customer_id in customers

    tables = {t: lk.read_lake_table(spark, f"{run}/lake", t).collect() for t in ("shopper", "billing_address", "report", "orders")}
    want = {"shopper": blanked(tables["shopper"], lambda r: r.id in asked, SHOPPER),
            "billing_address": blanked(tables["billing_address"], lambda r: r.id in addresses, ADDRESS),
            "report": blanked(tables["report"], by_report, ["email", "phoneNumber"]), "orders": blanked(tables["orders"], lambda r: False, [])}
    served = blanked(serving.read_serving(spark, f"{run}/serving").collect(), by_report, ["email", "phonenumber"])

    requests = spark.createDataFrame([(i,) for i in [*asked, None, "no such id"]], "shopper string")
    erase_shoppers(spark, requests, f"{run}/lake", f"{run}/serving", f"{run}/docs")
    for table, rows in want.items():
        assert sorted(str(r.asDict()) for r in lk.read_lake_table(spark, f"{run}/lake", table).collect()) == rows, table
    assert sorted(str(r.asDict()) for r in serving.read_serving(spark, f"{run}/serving").collect()) == served
    left = spark.read.parquet(f"{run}/docs")
    assert spark_rows(left.drop("shopper").select(F.to_json(F.struct("*")))) == spark_rows(
        docs.select(*[c for c in left.columns if c != "shopper"]).withColumn("folder_date", F.col("folder_date").cast("date")).select(F.to_json(F.struct("*"))))
    assert left.where(F.col("shopper.M.id.S").isin(list(asked)) & F.coalesce("shopper.M.email.S", "shopper.M.billingAddress.M.city.S").isNotNull()).isEmpty()

    # Every stored file, also those of earlier versions of the serving table.
    emails = {r.email for r in people if r.id in asked and r.email} - {r.email for r in people if r.id not in asked}
    for folder, column in ((f"{run}/lake/shopper", "email"), (f"{run}/lake/report", "email"), (f"{run}/serving/data", "email")):
        assert not emails & set(ds.dataset(folder, format="parquet").to_table(columns=[column])[column].to_pylist()) and emails
    files = {f: os.path.getmtime(f) for f in glob.glob(f"{run}/**/*.parquet", recursive=True)}
    erase_shoppers(spark, requests, f"{run}/lake", f"{run}/serving", f"{run}/docs")
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{run}/**/*.parquet", recursive=True)} == files
    counts = {(r.table_name, r.date): r for r in erased_counts(spark, f"{run}/lake", serving.read_serving(spark, f"{run}/serving"), left).collect()}
    assert counts["serving_report", None].n_rows == len(served) and counts["shopper", days[0]].n_blank >= 1
