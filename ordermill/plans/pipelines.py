"""The two daily pipelines and the multi-day runs built on them.

Append mode (one day, from the batch alone):
    normalize -> append six tables -> distinct report of the batch -> append
    report -> upsert it into the serving table (nulls equal in the key).
Merge mode (one day, against the whole lake):
    normalize -> insert-only merge of six tables -> report from stored rows
    of the day -> insert-only merge of the report -> upsert the day's
    stored report rows into the serving table -> register tables in the catalog.

An empty batch ends a run before any write.  A value wider than 256 bytes
fails the serving load before it changes anything; lake writes of that day
stay, as they would have in a run that stopped there.

`backfill_merge` runs many folder dates at once with the result of running
them one after another: the insert-only merge keeps, per key, only the rows
of the earliest new date, and the report is built for all dates with joins
that also match on date.  One pass replaces a loop whose every step scans
the whole lake.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators import normalize, report, serving
from ordermill.operators.spreading import distinct_by_date
from ordermill.schemas import ENTITY_TABLES, LAKE_TABLES, REPORT_KEY, Tables, lake_schema
from ordermill.session import new_run_dir, remove_own_dir


@dataclass
class RunResult:
    run_date: str
    status: str  # "empty", "done", "serving_rejected", "skipped"
    detail: str = ""


def lake_tables(spark: SparkSession, lake: str) -> Tables:
    return Tables(**{t: lk.read_lake_table(spark, lake, t) for t in ENTITY_TABLES})


def _upsert(spark, rows, serving_path, null_safe, run_date) -> RunResult:
    try:
        serving.upsert_delete_insert(spark, rows, serving_path, null_safe=null_safe)
    except serving.ServingWidthError as e:
        return RunResult(run_date, "serving_rejected", str(e))
    return RunResult(run_date, "done")


def load_stored_report(spark: SparkSession, lake: str, serving_path: str, run_date: str) -> RunResult:
    """Load a day's report rows, as the lake holds them, into the serving table (nulls equal in the key).

    Nothing depends on the run that stored them, so a failed or stopped load is simply repeated.
    """
    stored = lk.scan_table_by_date(spark, lake, "report", run_date)
    if stored.isEmpty():
        return RunResult(run_date, "empty")
    return _upsert(spark, stored, serving_path, True, run_date)


def run_append_day(spark: SparkSession, batch: DataFrame, lake: str, serving_path: str, run_date: str,
                   skip_existing: bool = False) -> RunResult:
    """Append-mode run of one day's documents.

    With `skip_existing`, tables that already hold the day are not written
    again, so a day can be replayed, also after a run that stopped halfway,
    and never has its lake rows twice.  The serving load is repeated from the
    stored report.
    """
    if batch.isEmpty():
        return RunResult(run_date, "empty")
    if skip_existing and lk.partition_exists(spark, lake, "report", run_date):
        loaded = load_stored_report(spark, lake, serving_path, run_date)
        return loaded if loaded.status == "serving_rejected" else RunResult(run_date, "skipped", "partition already written")
    tables = normalize.normalize_batch(batch, run_date)
    lk.append_tables(spark, {name: df for name, df in tables.as_dict().items()
                             if not (skip_existing and lk.partition_exists(spark, lake, name, run_date))}, lake)
    # The run's report is staged once: the lake append and the serving load
    # both read the stage, and the report partition, written last, marks a
    # complete day.
    run = new_run_dir(spark, f"append-{run_date}")
    report.order_report_distinct(normalize.report_inputs(batch, run_date), run_date) \
        .write.mode("overwrite").parquet(f"{run}/report")
    staged = spark.read.schema(lake_schema("report")).parquet(f"{run}/report")
    lk.append_partitioned(staged, lake, "report")
    result = _upsert(spark, staged, serving_path, True, run_date)
    remove_own_dir(spark, run)
    return result


def run_merge_day(spark: SparkSession, batch: DataFrame, lake: str, serving_path: str | None,
                  run_date: str, database: str | None = None) -> RunResult:
    """Merge-mode run of one day's documents against the stored lake.

    Merges add nothing twice and the serving table is loaded from the stored
    report, so a run that stopped anywhere is completed by running it again.
    """
    if batch.isEmpty():
        return RunResult(run_date, "empty")
    tables = normalize.normalize_batch(batch, run_date)
    lk.merge_entities(spark, tables.as_dict(), lake, null_safe=True, single_date=True)
    day_report = report.order_report(lake_tables(spark, lake), run_date, report.SAME_DAY)
    lk.merge_report(spark, day_report, lake, null_safe=True, single_date=True)
    result = RunResult(run_date, "done")
    if serving_path is not None:
        loaded = load_stored_report(spark, lake, serving_path, run_date)
        result = result if loaded.status == "empty" else loaded
    if database:
        register_lake_tables(spark, lake, database)
    return result


def backfill_merge(spark: SparkSession, docs: DataFrame, lake: str, date_col: Column | None = None,
                   with_report: bool = True, new_report_path: str | None = None) -> None:
    """Merge many daily batches at once, equal to merging them day by day in date order.

    `docs` holds the documents of every day to merge; `date_col` (default
    ``folder_date``) gives each document's processing date.  When
    `new_report_path` is given, the report rows this merge adds are written
    there first (dated, readable as a report table) and appended from there.
    """
    date_col = date_col if date_col is not None else F.col("folder_date")
    # The merges take out repeated rows, where they have shuffled them anyway.
    tables = normalize.normalize_batch(docs, date_col, distinct=lambda rows: rows)
    lk.merge_entities(spark, tables.as_dict(), lake, null_safe=True, single_date=False)
    if not with_report:
        return
    # Reports of the merged dates only, each from stored rows of its own date; the list lets scans leave out other dates.
    dates = [row.date for row in docs.select(date_col.cast("string").alias("date")).distinct().collect()]
    stored = Tables(**{n: df.where(F.col("date").isin(dates)) for n, df in lake_tables(spark, lake).as_dict().items()})
    # A report row has its key from its head row, so the first dates of keys are found before the report is joined.
    day_reports = report.order_report_by_date(replace(stored, order_head=lk.first_date_rows(stored.order_head, REPORT_KEY)))
    if new_report_path is None:
        lk.merge_report(spark, day_reports, lake, null_safe=True, single_date=True, spread_by_date=True)
        return
    lk.rows_to_merge(spark, day_reports, lake, "report", REPORT_KEY, null_safe=True,
                     single_date=True).hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(new_report_path)
    lk.append_partitioned(spark.read.schema(lake_schema("report")).parquet(new_report_path), lake, "report")


def upsert_days_at_once(spark: SparkSession, rows: DataFrame, serving_path: str) -> RunResult:
    """Report rows of several days upserted in one commit, with the result of one upsert per day in date order.

    Of each report key, the rows of its last day count, since every upsert replaces what earlier ones left.  A day
    holding a value too wide for the serving table is left out whole, as its own upsert would have failed.
    """
    return _upsert(spark, last_loadable_rows(rows, "date"), serving_path, True, "several days")


def upsert_merged_days(spark: SparkSession, rows: DataFrame, serving_path: str) -> RunResult:
    """The same for rows of a merge-mode report, which holds each report key on one date only, so none has to be looked for."""
    return _upsert(spark, loadable_batches(rows, "date"), serving_path, True, "several days")


def loadable_batches(rows: DataFrame, batch: str) -> DataFrame:
    """The report rows of batches in which no value is too wide for the serving table."""
    too_wide = F.lit(False)
    for c in rows.columns:
        if c.lower() in serving.SERVING_COLUMNS:
            too_wide = too_wide | (F.octet_length(c) > serving.SERVING_WIDTH_BYTES)
    return rows.join(rows.where(too_wide).select(batch).distinct(), batch, "left_anti")


def last_loadable_rows(rows: DataFrame, batch: str) -> DataFrame:
    """The report rows that a key has in its last batch (nulls equal), without batches that hold a value too wide to load."""
    keyed = loadable_batches(rows, batch).withColumn("_key", F.struct(*REPORT_KEY))
    # One row for each key and task reaches the shuffle, however many lines and batches a key has.
    last = keyed.groupBy("_key").agg(F.max(batch).alias(batch))
    return keyed.join(last, ["_key", batch], "left_semi").drop("_key")


def upsert_by_day(spark: SparkSession, rows: DataFrame, serving_path: str) -> list[RunResult]:
    """One serving upsert per date of `rows`, in ascending date order (nulls equal in keys)."""
    dates = sorted(r["date"] for r in rows.select("date").distinct().collect())
    results = []
    for d in dates:
        day = rows.where(F.col("date") == F.lit(d))
        results.append(_upsert(spark, day, serving_path, True, d))
    return results


def append_all_days(spark: SparkSession, docs: DataFrame, lake: str) -> None:
    """Append mode for every folder date at once: six tables and the distinct report per date."""
    tables = normalize.normalize_batch(docs, F.col("folder_date"), distinct_by_date).as_dict()
    narrow = normalize.report_inputs(docs, F.col("folder_date"))
    lk.append_tables(spark, tables | {"report": report.distinct_report_by_date(narrow)}, lake, spread_by_date=True)


def register_lake_tables(spark: SparkSession, lake: str, database: str) -> list[str]:
    """Name the seven lake tables in the catalog over their files and pick up new partitions.

    Registering again changes nothing; partitions written since are added.
    """
    # A new database is placed beside the lake, not in the session's warehouse folder.
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{lake.rstrip('/')}/_catalog'")
    names = []
    for table in LAKE_TABLES:
        cols = ", ".join(f"`{c}` STRING" for c in lk.lake_schema(table).fieldNames())
        name = f"`{database}`.`{table}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
                  f"PARTITIONED BY (`date`) LOCATION '{lk.table_path(lake, table)}'")
        spark.catalog.recoverPartitions(f"{database}.{table}")
        names.append(f"{database}.{table}")
    return names
