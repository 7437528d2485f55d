"""Lake, serving and pipeline jobs over the intake tables.

Every job works in a new folder under the session's checkpoint directory:
it builds the lake there from ``order_docs``, seeds the serving table from
``serving_report`` where it needs one, runs, and returns what it left,
read back from storage.  `run_date` defaults to the newest folder date.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators import normalize, report, serving
from ordermill.operators.maintenance import compact_partition, partition_file_stats
from ordermill.operators.spreading import gather, pack_ids, unpack_ids
from ordermill.plans import pipelines as pl
from ordermill.schemas import LAKE_TABLES, REPORT_KEY, SERVING_COLUMNS, lake_schema
from ordermill.session import new_run_dir
from ordermill.sources.landed import stage_documents
from ordermill.sources.tables import daily_batch, latest_folder_date, order_docs, read_table, serving_report


def _setup(spark: SparkSession, tables_dir: str, name: str, run_date: str | None = None):
    docs = order_docs(spark, tables_dir)
    d = run_date or latest_folder_date(docs)
    return docs, d, new_run_dir(spark, name)


def _seed_serving(spark: SparkSession, tables_dir: str, run: str) -> str:
    path = f"{run}/serving"
    serving.create_serving_table(spark, serving_report(spark, tables_dir), path)
    return path


def stored_counts(spark: SparkSession, lake: str, tables: list[str]) -> DataFrame:
    parts = [lk.read_lake_table(spark, lake, t).groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), "date", "n_rows") for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_entity_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and date after insert-only merges of every folder date in order."""
    docs, _, run = _setup(spark, tables_dir, "merge-entities")
    lake = f"{run}/lake"
    pl.backfill_merge(spark, docs, lake, with_report=False)
    return stored_counts(spark, lake, list(lk.MERGE_KEYS))


def merge_report_insert_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored report after merging every day's report insert-only on its four-column key."""
    docs, _, run = _setup(spark, tables_dir, "merge-report")
    lake = f"{run}/lake"
    pl.backfill_merge(spark, docs, lake, with_report=True)
    return lk.read_lake_table(spark, lake, "report")


def order_report_to_date(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Merge-mode report of a day that finds returning rows stored on any date up to it."""
    docs, d, run = _setup(spark, tables_dir, "report-to-date", run_date)
    lake = f"{run}/lake"
    pl.backfill_merge(spark, docs.where(F.col("folder_date") <= F.lit(d)), lake, with_report=False)
    return report.order_report(pl.lake_tables(spark, lake), d, report.TO_DATE)


def order_report_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge-mode report of all dates in which each order finds the details last stored by its date."""
    docs, _, run = _setup(spark, tables_dir, "report-as-of")
    pl.backfill_merge(spark, docs, f"{run}/lake", with_report=False)
    return report.order_report_as_of(pl.lake_tables(spark, f"{run}/lake"))


def serving_version_restore(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The serving table after append-mode loads of every folder date and going back to before the load of `run_date`."""
    docs, d, run = _setup(spark, tables_dir, "restore", run_date)
    path, before = _seed_serving(spark, tables_dir, run), {}
    reports = report.distinct_report_by_date(normalize.report_inputs(docs, F.col("folder_date")))
    reports.write.option("compression", "zstd").partitionBy("date").parquet(f"{run}/reports")
    reports = spark.read.schema(reports.schema).parquet(f"{run}/reports")
    for day in sorted(r[0] for r in docs.select("folder_date").distinct().collect()):
        before[day] = serving.versions(spark, path)[-1]
        pl.upsert_by_day(spark, reports.where(F.col("date") == day), path)
    if d:
        serving.restore_version(spark, path, before[d])
    return serving.read_serving(spark, path)


def append_lake_to_merge(spark: SparkSession, lake: str, merged: str) -> None:
    """Make a merge-mode lake of an append-mode lake's stored tables; the old lake stays as it is.

    Append mode stores what merge mode would have read, so insert-only merges of its rows keep what merge mode would
    have kept, and replayed copies fall together.  The report is built anew from the merged tables.  Moving a lake
    again changes nothing.
    """
    rows = {table: lk.read_lake_table(spark, lake, table) for table in lk.MERGE_KEYS}
    lk.merge_entities(spark, rows, merged, single_date=False)
    stored = pl.lake_tables(spark, merged)
    stored = replace(stored, order_head=lk.first_date_rows(stored.order_head, REPORT_KEY))
    lk.merge_report(spark, report.order_report_by_date(stored), merged, single_date=True, spread_by_date=True)


def serving_upsert_load(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Load one day's report (duplicates kept) into the serving table by delete-then-insert.

    Keys compare with SQL equality, so serving rows with a null key part are
    never removed.  A value over 256 bytes leaves the table unchanged.
    """
    docs, d, run = _setup(spark, tables_dir, "serving-load", run_date)
    path = _seed_serving(spark, tables_dir, run)
    stage = report.order_report(normalize.normalize_batch(daily_batch(docs, d), d), d)
    try:
        serving.upsert_delete_insert(spark, stage, path, null_safe=False)
    except serving.ServingWidthError:
        pass
    return serving.read_serving(spark, path)


def stored_report_load(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The serving table after loading one day's report as the lake holds it, without its documents."""
    docs, d, run = _setup(spark, tables_dir, "stored-report", run_date)
    lake, path = f"{run}/lake", _seed_serving(spark, tables_dir, run)
    pl.backfill_merge(spark, docs, lake, with_report=True)
    pl.load_stored_report(spark, lake, path, d)
    return serving.read_serving(spark, path)


def serving_bucket_touch_rate(spark: SparkSession, tables_dir: str, buckets: int = serving.DEFAULT_BUCKETS) -> DataFrame:
    """The share of the serving table's buckets that the load of each folder date rewrites, to choose their number."""
    dates = order_docs(spark, tables_dir).select("folder_date")
    docs = order_docs(spark, tables_dir)
    staged = report.distinct_report_by_date(normalize.report_inputs(docs, F.col("folder_date")))
    customers = staged.select(F.col("date").alias("folder_date"), "customer_id").distinct()
    touched = customers.groupBy("folder_date").agg(
        F.count("*").alias("n_customers"), F.count_distinct(serving.bucket_of(F.col("customer_id"), buckets)).alias("touched_buckets"))
    return (dates.distinct().join(touched, "folder_date", "left").na.fill(0, ["n_customers", "touched_buckets"])
            .select("folder_date", F.lit(buckets).cast("long").alias("n_buckets"), "n_customers", "touched_buckets",
                    (F.col("touched_buckets") / buckets).alias("share")))


def append_mode_daily_run(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The serving table after an append-mode run of one day."""
    docs, d, run = _setup(spark, tables_dir, "append-day", run_date)
    path = _seed_serving(spark, tables_dir, run)
    pl.run_append_day(spark, daily_batch(docs, d), f"{run}/lake", path, d)
    return serving.read_serving(spark, path)


def replay_day_idempotent(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The lake report of a day after running append mode for it twice with the replay guard."""
    docs, d, run = _setup(spark, tables_dir, "replay-day", run_date)
    lake, path = f"{run}/lake", f"{run}/serving"
    batch = daily_batch(docs, d)
    pl.run_append_day(spark, batch, lake, path, d, skip_existing=True)
    pl.run_append_day(spark, batch, lake, path, d, skip_existing=True)
    return lk.scan_table_by_date(spark, lake, "report", d)


def merge_mode_daily_run(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The serving table after a merge-mode run of one day on the lake earlier days left."""
    docs, d, run = _setup(spark, tables_dir, "merge-day", run_date)
    return _merge_day(spark, tables_dir, docs, d, run)


def json_folder_daily_run(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The serving table after a merge-mode run of one daily folder of raw JSON files.

    Every file is parsed once, and all tables are made from the stored result.  Files that give no document are
    listed with the reason in the run's `quarantine` folder.
    """
    run = new_run_dir(spark, "json-day")
    folder = F.regexp_extract("file_key", r"^inbox/orders/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    files = read_table(spark, tables_dir, "landed_files").withColumn("folder_date", folder).where("folder_date != ''")
    d = run_date or latest_folder_date(files)
    docs, set_aside = stage_documents(files.where(F.col("folder_date") <= F.lit(d)), f"{run}/parsed")
    set_aside.write.parquet(f"{run}/quarantine")
    return _merge_day(spark, tables_dir, docs, d, run)


def _merge_day(spark: SparkSession, tables_dir: str, docs: DataFrame, d: str | None, run: str) -> DataFrame:
    lake = f"{run}/lake"
    earlier = docs.where(F.col("folder_date") < F.lit(d))
    if not earlier.isEmpty():
        pl.backfill_merge(spark, earlier, lake, with_report=True)
    path = _seed_serving(spark, tables_dir, run)
    pl.run_merge_day(spark, daily_batch(docs, d), lake, path, d,
                     database=f"lake_{uuid.uuid4().hex[:8]}")
    return serving.read_serving(spark, path)


def multi_day_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table after merge mode for every folder date in order from an empty lake.

    The lake is merged for all days in one set-based pass (equal to the daily
    sequence); the serving table then takes one upsert per day, in date
    order, of the rows that day newly merged into the report.  A day with a
    value over 256 bytes leaves the serving table unchanged and later days
    still load.
    """
    docs, _, run = _setup(spark, tables_dir, "backfill")
    lake, new_rows = f"{run}/lake", f"{run}/new_report_rows"
    pl.backfill_merge(spark, docs, lake, with_report=True, new_report_path=new_rows)
    path = _seed_serving(spark, tables_dir, run)
    pl.upsert_by_day(spark, spark.read.schema(lake_schema("report")).parquet(new_rows), path)
    return serving.read_serving(spark, path)


def register_lake_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per table and date partition as seen through the catalog after append mode for all days."""
    docs, _, run = _setup(spark, tables_dir, "register")
    lake = f"{run}/lake"
    pl.append_all_days(spark, docs, lake)
    database = f"lake_{uuid.uuid4().hex[:8]}"
    pl.register_lake_tables(spark, lake, database)
    pl.register_lake_tables(spark, lake, database)
    parts = [spark.table(f"`{database}`.`{t}`").groupBy("date").agg(F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(t).alias("table_name"), F.col("date").cast("string").alias("date"), "n_rows")
             for t in LAKE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact_lake_partition(spark: SparkSession, tables_dir: str, run_date: str | None = None,
                           small_files: int = 16) -> DataFrame:
    """One order_items partition rewritten into few files; its rows, read back, are unchanged."""
    docs, d, run = _setup(spark, tables_dir, "compact", run_date)
    lake = f"{run}/lake"
    items = normalize.extract_order_items(docs, F.col("folder_date"))
    # Land every day as many small files, the way frequent appends leave a table.
    (items.repartition(small_files).write.mode("append").partitionBy("date")
     .parquet(lk.table_path(lake, "order_items")))
    compact_partition(spark, lake, "order_items", d)
    return lk.scan_table_by_date(spark, lake, "order_items", d)


def cluster_serving_files(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    """The serving table rewritten clustered by customer and sorted within files; rows unchanged."""
    run = new_run_dir(spark, "cluster-serving")
    path = f"{run}/serving_clustered"
    (serving.cluster_by_keys(serving_report(spark, tables_dir), partitions)
     .write.mode("overwrite").option("maxRecordsPerFile", 0).parquet(path))
    return spark.read.parquet(path).select(*SERVING_COLUMNS)


def serving_width_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report values of any folder date that would not fit the serving table's 256-byte columns."""
    docs = order_docs(spark, tables_dir)
    tables = normalize.report_inputs(docs, F.col("folder_date"))
    distinct_rows = report.distinct_report_by_date(tables)
    cand = distinct_rows.select(F.col("date").alias("folder_date"),
                                *[F.col("phoneNumber" if c == "phonenumber" else c).alias(c)
                                  for c in SERVING_COLUMNS])
    v = serving.width_violations(cand, keep=["folder_date", F.col("order_id").alias("_oid")])
    return (v.groupBy("folder_date", F.col("_oid").alias("order_id"), "column_name")
            .agg(F.max("bytes").cast("int").alias("max_bytes")))


def serving_report_reconciliation(spark: SparkSession, tables_dir: str, first_date: str | None = None,
                                  last_date: str | None = None) -> DataFrame:
    """Rows whose counts differ between the serving table and the lake's reports of a date range.

    Both sides are tagged and counted in one grouped aggregate over all
    twelve columns (nulls equal), so the comparison is a single shuffle.  It
    keeps the lines of an order together, which repeat most of its values.
    """
    docs = order_docs(spark, tables_dir)
    lo = first_date or docs.agg(F.min("folder_date")).first()[0]
    hi = last_date or latest_folder_date(docs)
    in_range = docs.where((F.col("folder_date") >= F.lit(lo)) & (F.col("folder_date") <= F.lit(hi)))
    tables = normalize.report_inputs(in_range, F.col("folder_date"))
    lake_side = serving.conform_serving_schema(report.distinct_report_by_date(tables))
    both = (serving_report(spark, tables_dir).select(*SERVING_COLUMNS, F.lit(1).alias("_s"), F.lit(0).alias("_l"))
            .unionByName(lake_side.select(*SERVING_COLUMNS, F.lit(0).alias("_s"), F.lit(1).alias("_l"))))
    return (unpack_ids(gather(pack_ids(both), *REPORT_KEY).groupBy(*SERVING_COLUMNS)
            .agg(F.sum("_s").cast("bigint").alias("serving_count"),
                 F.sum("_l").cast("bigint").alias("lake_count"))
            .where(F.col("serving_count") != F.col("lake_count"))))


def incremental_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files processed by merge-mode catch-up from an empty lake and checkpoint, one row each."""
    docs, _, run = _setup(spark, tables_dir, "catch-up")
    from ordermill.plans.catch_up import catch_up
    path = _seed_serving(spark, tables_dir, run)
    catch_up(spark, docs, f"{run}/lake", f"{run}/processed_files", serving_path=path)
    catch_up(spark, docs, f"{run}/lake", f"{run}/processed_files", serving_path=path)
    return spark.read.parquet(f"{run}/processed_files").select("file_key", "folder_date")



def lake_partition_file_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files, rows and bytes per table and date partition of the append-mode lake of every day.

    Partitions with many small files are the ones worth compacting.
    """
    docs, _, run = _setup(spark, tables_dir, "file-stats")
    lake = f"{run}/lake"
    pl.append_all_days(spark, docs, lake)
    parts = [partition_file_stats(spark, lake, t) for t in LAKE_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
