"""Erase the personal data of shoppers from every stored table, keeping their orders.

Erased values become null; no row is removed.  Only partitions that still hold a
value to erase are written anew, from a stage, and replace their old files, so a
stopped erasure is completed by the next, and one that is repeated writes
nothing.  Of the serving table every stored version is cleaned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import value
from ordermill.operators.lake import read_lake_table, table_path
from ordermill.schemas import SERVING_SCHEMA
from ordermill.session import new_run_dir, path_exists, remove_own_dir

SHOPPER = ["firstName", "lastName", "phone", "birthDate", "email"]
ADDRESS = ["number", "zipCode", "phoneNumber", "city", "street", "state"]


def _marked(rows: DataFrame, column: str, keys: DataFrame, mark: str) -> DataFrame:
    """`rows` with whether the value of `column` is among the distinct, non-null `keys`."""
    known = keys.toDF(f"{mark}_key").withColumn(mark, F.lit(True))
    return rows.join(known, F.col(column) == F.col(f"{mark}_key"), "left").withColumn(mark, F.coalesce(mark, F.lit(False))).drop(f"{mark}_key")


def _rewrite(spark: SparkSession, path: str, rows: DataFrame, hit: Column, filled: Column, erased: dict[str, Column], partitions: list[str]) -> None:
    """Replace `erased` columns in hit rows, in those partitions of the table at `path` that have any such row to change."""
    columns = [c for c in rows.columns if not c.startswith("_")]
    affected = rows.where(hit & filled).select(*partitions).distinct()
    stage = new_run_dir(spark, "erasure")
    cleaned = rows.join(affected, partitions, "left_semi").withColumns({c: F.when(hit, new).otherwise(F.col(c)) for c, new in erased.items()})
    cleaned.select(*columns).write.parquet(stage)
    staged = spark.read.schema(rows.select(*columns).schema).parquet(stage)
    (staged.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions).parquet(path))
    remove_own_dir(spark, stage)


def _any_filled(columns: list[str]) -> Column:
    return F.coalesce(*[F.when(F.col(c).isNotNull(), F.lit(True)) for c in columns], F.lit(False))


def erase_from_documents(spark: SparkSession, path: str, requests: DataFrame) -> None:
    """Blank the shopper's and the address's values in documents stored by `folder_date`; `requests` holds distinct shopper ids."""
    docs = spark.read.parquet(path).withColumn("folder_date", F.col("folder_date").cast("string"))
    person = [f"M.{c}.S" for c in SHOPPER] + [f"M.billingAddress.M.{c}.S" for c in ADDRESS]

    def blank(record: str, fields: list[str]) -> Column:
        out = F.col(record)
        for name in fields:
            out = out.withField(name, F.col(f"{record}.{name}").withField("S", F.lit(None).cast("string")))
        return out

    address = F.col("shopper.M.billingAddress").withField("M", blank("shopper.M.billingAddress.M", ADDRESS))
    erased = F.col("shopper").withField("M", blank("shopper.M", SHOPPER).withField("billingAddress", address))
    marked = _marked(docs.withColumn("_id", value("shopper.id")), "_id", requests, "_hit")
    _rewrite(spark, path, marked, F.col("_hit"), _any_filled([f"shopper.{name}" for name in person]), {"shopper": erased}, ["folder_date"])


def erase_shoppers(spark: SparkSession, requests: DataFrame, lake: str, serving_path: str | None = None, docs_path: str | None = None) -> None:
    """Erase the shoppers whose ids `requests` holds from the lake, and from the serving table and the documents if given.

    An address goes if it belongs to requested shoppers only.  Email and phone number go from the report rows of every
    order and customer that an order of a requested shopper names.
    """
    stage = new_run_dir(spark, "erasure-keys")
    requests = requests.toDF("id").where("id is not null").distinct()
    heads = read_lake_table(spark, lake, "order_head").join(requests, F.col("shopper_id") == F.col("id"), "left_semi")
    owners = _marked(read_lake_table(spark, lake, "shopper"), "id", requests, "_hit").where("billingAddress_id is not null")
    keys = {"requests": requests, "orders": heads.select("order_id"), "customers": heads.select("customer_id"),
            "addresses": owners.groupBy("billingAddress_id").agg(F.every("_hit").alias("own")).where("own").select("billingAddress_id")}
    for name, ids in keys.items():
        ids.toDF("id").where("id is not null").distinct().write.parquet(f"{stage}/{name}")
    requests, orders, customers, addresses = (spark.read.schema("id string").parquet(f"{stage}/{name}") for name in keys)

    nothing = F.lit(None).cast("string")
    for table, ids, columns in (("shopper", requests, SHOPPER), ("billing_address", addresses, ADDRESS)):
        rows = _marked(read_lake_table(spark, lake, table), "id", ids, "_hit")
        _rewrite(spark, table_path(lake, table), rows, F.col("_hit"), _any_filled(columns), dict.fromkeys(columns, nothing), ["date"])
    reports = [(table_path(lake, "report"), read_lake_table(spark, lake, "report"), ["email", "phoneNumber"], ["date"])]
    if serving_path and path_exists(spark, f"{serving_path}/data"):
        columns = ", ".join(f"{c} string" for c in SERVING_SCHEMA.names)
        stored = spark.read.schema(f"{columns}, load string, bucket int").parquet(f"{serving_path}/data")
        reports.append((f"{serving_path}/data", stored, ["email", "phonenumber"], ["load", "bucket"]))
    for path, rows, columns, partitions in reports:
        rows = _marked(_marked(rows, "order_id", orders, "_by_order"), "customer_id", customers, "_by_customer")
        _rewrite(spark, path, rows, F.col("_by_order") | F.col("_by_customer"), _any_filled(columns), dict.fromkeys(columns, nothing), partitions)
    if docs_path:
        erase_from_documents(spark, docs_path, requests)
    remove_own_dir(spark, stage)


def blank_counts(rows: DataFrame, table: str, date: Column, columns: list[str]) -> DataFrame:
    """For each date the rows of a table, and those in which all `columns` are null."""
    return (rows.groupBy(date.cast("string").alias("date")).agg(F.count("*").alias("n_rows"), F.count_if(~_any_filled(columns)).alias("n_blank"))
            .select(F.lit(table).alias("table_name"), "date", "n_rows", "n_blank"))


def erased_counts(spark: SparkSession, lake: str, serving: DataFrame, docs: DataFrame) -> DataFrame:
    """Blank rows in the five tables that hold personal data, by date."""
    person = [f"shopper.M.{c}.S" for c in SHOPPER] + [f"shopper.M.billingAddress.M.{c}.S" for c in ADDRESS]
    found = blank_counts(docs, "order_docs", F.col("folder_date"), person)
    for table, columns in (("shopper", SHOPPER), ("billing_address", ADDRESS), ("report", ["email", "phoneNumber"])):
        found = found.unionByName(blank_counts(read_lake_table(spark, lake, table), table, F.col("date"), columns))
    return found.unionByName(blank_counts(serving, "serving_report", F.lit(None), ["email", "phonenumber"]))
