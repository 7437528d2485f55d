"""One folder date: the six normalized tables and the order reports.

`run_date` defaults to the newest folder date, which is the day a scheduled
run processes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators import normalize, report
from ordermill.schemas import REPORT_COLUMNS
from ordermill.sources.tables import daily_batch, latest_folder_date, order_docs


def _batch(spark: SparkSession, tables_dir: str, run_date: str | None):
    docs = order_docs(spark, tables_dir)
    d = run_date or latest_folder_date(docs) or ""  # no documents: the batch of no day, which is empty
    return daily_batch(docs, d), d


def extract_order_head(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """order_head of one day: customer, merchant, order, shopper, status."""
    batch, d = _batch(spark, tables_dir, run_date)
    return normalize.extract_order_head(batch, d)


def extract_orders(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """orders of one day: order attributes and the first line's basket id."""
    batch, d = _batch(spark, tables_dir, run_date)
    return normalize.extract_orders(batch, d)


def extract_order_items(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """order_items of one day: distinct basket id, product reference, quantity."""
    batch, d = _batch(spark, tables_dir, run_date)
    return normalize.extract_order_items(batch, d)


def extract_items(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """items of one day: distinct product attribute sets seen on lines."""
    batch, d = _batch(spark, tables_dir, run_date)
    return normalize.extract_items(batch, d)


def extract_shopper(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """shopper of one day, one row per version of a shopper's attributes."""
    batch, d = _batch(spark, tables_dir, run_date)
    return normalize.extract_shopper(batch, d)


def extract_billing_address(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """billing_address of one day, as nested in each shopper."""
    batch, d = _batch(spark, tables_dir, run_date)
    return normalize.extract_billing_address(batch, d)


def order_report(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The day's report from the batch alone, duplicates kept."""
    batch, d = _batch(spark, tables_dir, run_date)
    return report.order_report(normalize.normalize_batch(batch, d), d)


def order_report_distinct(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The flagship report of one day from the batch alone, duplicates removed."""
    batch, d = _batch(spark, tables_dir, run_date)
    return report.order_report_distinct(normalize.report_inputs(batch, d), d)


def report_distinct_fusion_audit(spark: SparkSession, tables_dir: str,
                                 run_date: str | None = None) -> DataFrame:
    """Report rows that the distinct report fuses, with how many copies each had."""
    batch, d = _batch(spark, tables_dir, run_date)
    rows = report.order_report(normalize.normalize_batch(batch, d), d)
    return report.repeated_rows(rows, REPORT_COLUMNS)
