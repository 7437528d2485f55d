"""Jobs on the serving table beyond the daily upsert: one version of each order, a feed of changes, files for two lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import item_value, items_list, value
from ordermill.operators import clustering, normalize, report, serving
from ordermill.operators.versions import latest_versions
from ordermill.plans.pipelines import loadable_batches
from ordermill.schemas import SERVING_COLUMNS, SERVING_SCHEMA
from ordermill.session import new_run_dir
from ordermill.sources.tables import order_docs, serving_report


def _report_lines(lines: Column) -> Column:
    """The distinct (quantity, item_name) that the report gives for one document's lines.

    Only lines with the basket id of the first one count, and a line has one row for each name that its product has
    in the document.
    """
    basket = item_value(F.get(lines, 0), "id")

    def named(line: Column) -> Column:
        same = F.filter(lines, lambda other: item_value(other, "reference") == item_value(line, "reference"))
        rows = F.transform(same, lambda other: F.struct(item_value(line, "quantity").alias("quantity"), item_value(other, "name").alias("item_name")))
        unnamed = F.struct(item_value(line, "quantity").alias("quantity"), F.lit(None).cast("string").alias("item_name"))
        return F.when(item_value(line, "reference").isNull(), F.array(unnamed)).otherwise(rows)

    return F.array_distinct(F.flatten(F.transform(F.filter(lines, lambda line: item_value(line, "id") == basket), named)))


def current_reports(docs: DataFrame) -> DataFrame:
    """The distinct report rows of every order's latest document, in serving columns.

    All that the report joins lies in the one document, so its rows are made from it without a join.
    """
    shopper, address = value("shopper.id").isNotNull(), value("shopper.billingAddress.id").isNotNull()
    latest = latest_versions(docs, {
        "customer_id": value("customerId"), "merchant_id": value("merchantId"), "status": value("status"),
        "order_mount": value("order.orderAmount"), "description": value("order.description"), "tax_amount": value("order.taxAmount"),
        "timestamp": value("order.timestamp"), "email": F.when(shopper, value("shopper.email")),
        "phonenumber": F.when(shopper & address, value("shopper.billingAddress.phoneNumber")),
        "lines": items_list("id", "reference", "quantity", "name")})
    rows = latest.withColumn("_line", F.explode_outer(_report_lines(F.col("lines"))))
    return rows.select("*", "_line.quantity", "_line.item_name").select(*SERVING_COLUMNS)


def load_current_reports(spark: SparkSession, docs: DataFrame, serving_path: str, set_aside: str) -> None:
    """Load every order's latest version into the serving table in place of all its older rows.

    An order with a value too wide for the table keeps its stored rows; `set_aside` gets the order, the column and the
    value's size.  Loading again changes nothing.
    """
    staged = f"{new_run_dir(spark, 'current-reports')}/rows"
    current_reports(docs).write.parquet(staged)
    rows = spark.read.schema(SERVING_SCHEMA).parquet(staged)
    wide = serving.width_violations(rows, keep=[F.col("order_id").alias("_order_id")])
    (wide.groupBy(F.col("_order_id").alias("order_id"), "column_name").agg(F.max("bytes").alias("bytes")).write.parquet(set_aside))
    rejected = spark.read.schema("order_id string").parquet(set_aside).distinct()
    serving.replace_orders(spark, rows.join(rejected, "order_id", "left_anti"), serving_path)


def current_report_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table with the latest version of every order only, so that sums count an order once."""
    run = new_run_dir(spark, "current-load")
    serving.create_serving_table(spark, serving_report(spark, tables_dir), f"{run}/serving")
    load_current_reports(spark, order_docs(spark, tables_dir), f"{run}/serving", f"{run}/set_aside")
    return serving.read_serving(spark, f"{run}/serving")


def serving_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows that the append-mode load of each folder date inserts into the serving table and deletes from it.

    A copy of the table elsewhere follows by applying the feed date by date.
    """
    docs, staged = order_docs(spark, tables_dir), f"{new_run_dir(spark, 'change-feed')}/reports"
    report.distinct_report_by_date(normalize.report_inputs(docs, F.col("folder_date"))).write.option("compression", "zstd").parquet(staged)
    reports = loadable_batches(spark.read.parquet(staged), "date").withColumnsRenamed({"date": "folder_date", "phoneNumber": "phonenumber"})
    return serving.upsert_changes(serving_report(spark, tables_dir), reports, "folder_date")


def serving_two_key_clustering(spark: SparkSession, tables_dir: str, files: int = 64) -> DataFrame:
    """The serving table rewritten so that a lookup of a customer or a merchant reads few of its files; rows unchanged."""
    run = new_run_dir(spark, "two-keys")
    rows = clustering.two_key_files(spark, serving_report(spark, tables_dir), "customer_id", "merchant_id", files, run)
    clustering.write_files(rows, f"{run}/serving")
    return spark.read.schema(rows.schema).parquet(f"{run}/serving")
