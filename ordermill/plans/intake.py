"""Intake monitoring: daily batch sizes, late files, hourly intake and landing delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import order_instant, value
from ordermill.operators.stats import kth_smallest, nearest_rank
from ordermill.sources.tables import order_docs

# The last scheduled run of a folder date starts at this UTC time on that date.
LAST_RUN_TIME = "23:00:00"


def last_run_start(folder_date: Column) -> Column:
    return F.to_timestamp(F.concat(folder_date, F.lit(f" {LAST_RUN_TIME}Z")), "yyyy-MM-dd HH:mm:ssX")


def utc_hour(t: Column) -> Column:
    """The start of the UTC hour that holds `t`, whatever the session's time zone."""
    micros = F.unix_micros(t)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def _seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def daily_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per calendar day from the first to the last folder date, gaps included.

    A day with no documents has ``proceed = false``: a run for it ends before
    any write.  The calendar is generated from the date range, not the data.
    """
    docs = order_docs(spark, tables_dir)
    counts = docs.groupBy("folder_date").agg(F.count(F.lit(1)).alias("n_docs"))
    bounds = docs.agg(F.min("folder_date").alias("lo"), F.max("folder_date").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence(
        F.to_date("lo"), F.to_date("hi"), F.expr("INTERVAL 1 DAY"))).alias("d"))
    calendar = calendar.select(F.date_format("d", "yyyy-MM-dd").alias("folder_date"))
    return (calendar.join(counts, "folder_date", "left")
            .select("folder_date", F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"))
            .withColumn("proceed", F.col("n_docs") > 0))


def late_file_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that landed after their folder's last scheduled run had started."""
    docs = order_docs(spark, tables_dir)
    cutoff = last_run_start(F.col("folder_date"))
    return (docs.where(F.col("landed_at") >= cutoff)
            .select("file_key", "folder_date", "landed_at",
                    (_seconds_between(F.col("landed_at"), cutoff) / 3600.0).alias("hours_late")))


def hourly_order_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, distinct orders and late files per UTC hour of landing."""
    docs = order_docs(spark, tables_dir)
    late = F.col("landed_at") >= last_run_start(F.col("folder_date"))
    return (docs.groupBy(utc_hour(F.col("landed_at")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n_files"),
                 F.count_distinct(value("order.id")).alias("n_orders"),
                 F.count(F.when(late, 1)).alias("n_late")))


def arrival_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds from order time to landing per folder date: nearest-rank median, p95 and max."""
    docs = order_docs(spark, tables_dir)
    lat = docs.select("folder_date", _seconds_between(
        F.col("landed_at"), order_instant(value("order.timestamp"))).alias("latency"))
    lat = lat.where(F.col("latency").isNotNull())
    ranks = kth_smallest(lat, ["folder_date"], "latency",
                         {"p50": nearest_rank(0.5), "p95": nearest_rank(0.95)})
    top = lat.groupBy("folder_date").agg(F.max("latency").alias("max_latency"))
    return ranks.join(top, "folder_date").select("folder_date", "n", "p50", "p95", "max_latency")
