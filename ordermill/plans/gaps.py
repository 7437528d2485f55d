"""Where the merge-mode pipeline loses information.

Merge mode stores each row once, dated by the day it first arrived, and
builds a day's report from rows of that day only.  A returning shopper,
product or order therefore leaves report cells empty that a lookup over
every stored day would fill; and a product whose price changes keeps its
first price in the lake.  These jobs measure both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.tags import decimal_text, item_value, items_list
from ordermill.operators import report
from ordermill.plans.pipelines import backfill_merge, lake_tables
from ordermill.session import new_run_dir
from ordermill.sources.tables import order_docs

INTEGER_PATTERN = r"^-?[0-9]+\z"


def report_lookup_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: report rows and empty cells with a same-day lookup versus a lookup of all days so far."""
    # Merged and stored once, as both reports read the tables.
    lake = f"{new_run_dir(spark, 'lookup-gaps')}/lake"
    backfill_merge(spark, order_docs(spark, tables_dir), lake, with_report=False)
    stored = lake_tables(spark, lake)

    def summary(rows: DataFrame, tag: str) -> DataFrame:
        return rows.groupBy("date").agg(
            F.count(F.lit(1)).alias(f"rows_{tag}"),
            F.count(F.when(F.col("order_mount").isNull(), 1)).alias(f"no_order_{tag}"),
            F.count(F.when(F.col("item_name").isNull(), 1)).alias(f"no_item_{tag}"),
            F.count(F.when(F.col("email").isNull(), 1)).alias(f"no_email_{tag}"),
            F.count(F.when(F.col("phoneNumber").isNull(), 1)).alias(f"no_phone_{tag}"))

    same = summary(report.order_report_by_date(stored, report.SAME_DAY), "same_day")
    to_date = summary(report.order_report_by_date(stored, report.TO_DATE), "to_date")
    return same.join(to_date, "date").withColumnRenamed("date", "folder_date")


def product_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose lowest unit price on a folder date differs from the previous date it was sold.

    Unit price = line amount / quantity for lines with a positive integer
    quantity and a decimal amount.  Prices are reduced to one row per
    product and date before the window, so the window sees at most one row
    per day of a product.
    """
    docs = order_docs(spark, tables_dir)
    line = F.col("line")
    q = item_value(line, "quantity")
    lines = docs.select("folder_date", F.explode(items_list("reference", "quantity", "price")).alias("line")).select(
        "folder_date", item_value(line, "reference").alias("product_ref"),
        decimal_text(item_value(line, "price")).alias("amount"),
        F.when(q.rlike(INTEGER_PATTERN), q.try_cast("bigint")).alias("quantity"))
    unit = (F.col("amount") / F.col("quantity")).cast("decimal(38,4)")
    daily = (lines.where(F.col("product_ref").isNotNull() & F.col("amount").isNotNull()
                         & (F.col("quantity") > 0))
             .groupBy("product_ref", "folder_date").agg(F.min(unit).alias("unit_price")))
    w = Window.partitionBy("product_ref").orderBy("folder_date")
    changes = daily.withColumn("previous_date", F.lag("folder_date").over(w)) \
        .withColumn("previous_unit_price", F.lag("unit_price").over(w))
    return (changes.where(F.col("previous_unit_price").isNotNull()
                          & (F.col("previous_unit_price") != F.col("unit_price")))
            .select("product_ref", "folder_date", "previous_date", "previous_unit_price", "unit_price",
                    F.try_divide("unit_price", "previous_unit_price").cast("double").alias("ratio")))
