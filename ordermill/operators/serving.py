"""The serving table: twelve text columns of at most 256 bytes, loaded by upsert.

The table is plain Parquet, hash-partitioned on ``customer_id`` into buckets
(``bucket = pmod(xxhash64(customer_id), n)``).  All rows of one report key share
a customer id and so a bucket.  Their number follows the table's size when it is
created and is kept with it; `create_serving_table` over the stored rows deals
them out anew.

Data files are never changed.  A version is a small file that names the folder
of every bucket and the loads since these were written, and readers take the
newest version, so they see a load whole or not at all, and what they have begun
to read stays.  An upsert:

1. writes the batch, in the table's twelve columns, to a new folder and fails if
   a value is wider than 256 bytes in UTF-8;
2. publishes a version with this load added.

A load costs as much as its batch, whatever the table's size.  Readers leave out
the rows whose key a later load holds.  When the loads have more rows than the
buckets, or are many, they are worked into the buckets, so each row is rewritten
a few times at most.  A load that stops before step 2 has changed nothing and can
be repeated.  Earlier versions stay readable and can be restored; purging the
folders that only old versions name is left to retention.  One writer at a time
per table.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.operators.spreading import gather, pack_ids, unpack_ids
from ordermill.schemas import REPORT_KEY, SERVING_COLUMNS, SERVING_SCHEMA, SERVING_WIDTH_BYTES
from ordermill.session import hadoop_fs, list_folders, new_run_dir, read_text, remove_own_dir, write_text

#: The least number of buckets, and the rows for which a new table gets one more.
DEFAULT_BUCKETS, BUCKET_ROWS = 16, 1_000_000
#: The loads that readers put together at most.
MOST_LOADS = 100


class ServingWidthError(ValueError):
    """A value does not fit the serving table's 256-byte text columns."""


def conform_serving_schema(report: DataFrame) -> DataFrame:
    """Twelve text columns in serving order: the report without date, phoneNumber as phonenumber."""
    src = {c.lower(): c for c in report.columns}
    return report.select(*[F.col(src[c.lower()]).cast("string").alias(c) for c in SERVING_COLUMNS])


def width_violations(rows: DataFrame, keep: list[str] | None = None,
                     limit: int = SERVING_WIDTH_BYTES) -> DataFrame:
    """`keep` columns plus (column_name, bytes) of every value wider than `limit` UTF-8 bytes."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.octet_length(c).cast("int").alias("bytes"))
        for c in SERVING_COLUMNS]))
    keep = keep or []
    selected = rows.select(*keep, cells.alias("_c"))
    out_keep = [c for c in selected.columns if c != "_c"]
    return (selected.select(*out_keep, "_c.column_name", "_c.bytes")
            .where(F.col("bytes") > limit))


def check_widths(conformed: DataFrame, limit: int = SERVING_WIDTH_BYTES) -> None:
    too_wide = F.lit(False)
    for c in SERVING_COLUMNS:
        too_wide = too_wide | (F.octet_length(c) > limit)
    bad = conformed.where(too_wide).limit(1).count()
    if bad:
        raise ServingWidthError(f"a value exceeds {limit} bytes; the serving table is unchanged")


def bucket_of(customer_id: Column, n: int) -> Column:
    return F.pmod(F.xxhash64(customer_id), F.lit(n)).cast("int")


@dataclass(frozen=True)
class Load:
    """An upsert that is not worked into the buckets yet: its folder, its number of rows, and whether nulls are equal in its keys."""

    name: str
    rows: int
    null_safe: bool


@dataclass(frozen=True)
class Version:
    """One state of the table: its number of buckets, the folder of each bucket that has rows, their rows, and the loads since."""

    number: int
    buckets: int
    folders: dict[int, str]
    rows: int
    loads: tuple[Load, ...] = ()


def versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all published versions, ascending."""
    fs, folder = hadoop_fs(spark, f"{path}/versions")
    return sorted(int(f.getPath().getName()) for f in fs.listStatus(folder) if f.getPath().getName().isdigit()) if fs.exists(folder) else []


def read_version(spark: SparkSession, path: str, number: int | None = None) -> Version | None:
    """A published version, by default the newest; None if the table does not exist."""
    known = versions(spark, path)
    if not known:
        return None
    number = known[-1] if number is None else number
    found = json.loads(read_text(spark, f"{path}/versions/{number}"))
    folders = {int(b): folder for b, folder in found["folders"].items()}
    return Version(number, found["buckets"], folders, found.get("rows", 0), tuple(Load(**load) for load in found.get("loads", [])))


def _next_number(spark: SparkSession, path: str) -> int:
    return max(versions(spark, path), default=0) + 1


def publish(spark: SparkSession, path: str, version: Version) -> None:
    """Make a state the newest version of the table, in one step."""
    number = _next_number(spark, path)
    write_text(spark, f"{path}/versions/{number}", json.dumps(asdict(replace(version, number=number)), indent=0))


def restore_version(spark: SparkSession, path: str, number: int) -> None:
    """Publish an earlier version again, undoing all loads since; nothing happens if it is the newest state already."""
    old, now = read_version(spark, path, number), read_version(spark, path)
    if replace(old, number=now.number) != now:
        publish(spark, path, old)


def _rows(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    reader = spark.read.schema(SERVING_SCHEMA)
    return reader.parquet(*(f"{path}/data/{f}" for f in sorted(folders))) if folders else spark.createDataFrame([], SERVING_SCHEMA)


def read_serving(spark: SparkSession, path: str, number: int | None = None) -> DataFrame:
    """The serving table's twelve columns, by default in the newest version; empty when it does not exist yet."""
    version = read_version(spark, path, number)
    return _table(spark, path, version) if version else _rows(spark, path, [])


def _table(spark: SparkSession, path: str, version: Version) -> DataFrame:
    """The rows of the buckets and loads, without those whose key a later load holds."""
    stored = _rows(spark, path, list(version.folders.values()))
    if not version.loads:
        return stored
    columns = ", ".join(f"{c} string" for c in SERVING_COLUMNS)
    loaded = (spark.read.schema(f"{columns}, load string, bucket int").option("basePath", f"{path}/data")
              .parquet(*(f"{path}/data/load={load.name}" for load in version.loads)).drop("bucket"))
    # Names of loads ascend; the buckets' rows are before all of them.
    loaded = pack_ids(loaded)
    rows = pack_ids(stored.withColumn("load", F.lit(""))).unionByName(loaded)
    replaces = F.col("load").isin([load.name for load in version.loads if load.null_safe])
    filled = F.lit(True)
    for k in REPORT_KEY:
        filled = filled & F.col(k).isNotNull()
    last = loaded.where(replaces | filled).groupBy(*[F.col(k).alias(f"_{k}") for k in REPORT_KEY]).agg(F.max("load").alias("_last"))
    replaced = F.col("load") < F.col("_last")
    for k in REPORT_KEY:
        replaced = replaced & F.col(k).eqNullSafe(F.col(f"_{k}"))
    # Nothing replaces the newest load, which may have most of the rows, so they are not shuffled for the join.
    newest = F.col("load") == version.loads[-1].name
    return unpack_ids(rows.where(~newest).join(last, replaced, "left_anti").unionByName(loaded.where(newest)).select(*SERVING_COLUMNS))


def _write_buckets(spark: SparkSession, rows: DataFrame, path: str, buckets: int) -> tuple[str, dict[int, str]]:
    """Write rows to a new folder of the table; returns its name and the folder of each bucket that got any."""
    name = f"{_next_number(spark, path):010d}-{uuid.uuid4().hex[:12]}"
    dealt = pack_ids(rows.withColumn("bucket", bucket_of(F.col("customer_id"), buckets))).hint("rebalance", "bucket")
    unpack_ids(dealt).write.option("compression", "zstd").partitionBy("bucket").parquet(f"{path}/data/load={name}")
    found = [folder for folder in list_folders(spark, f"{path}/data/load={name}") if folder.startswith("bucket=")]
    return name, {int(folder.split("=")[1]): f"load={name}/{folder}" for folder in found}


def _in_buckets(spark: SparkSession, path: str, buckets: int, folders: dict[int, str]) -> Version:
    """A state without loads, not published yet."""
    return Version(0, buckets, folders, _rows(spark, path, list(folders.values())).count())


def create_serving_table(spark: SparkSession, rows: DataFrame, path: str, buckets: int | None = None) -> None:
    """Publish rows already in serving layout as the whole table, in `buckets` or as many as their number asks for."""
    buckets = buckets or max(DEFAULT_BUCKETS, rows.count() // BUCKET_ROWS)
    publish(spark, path, _in_buckets(spark, path, buckets, _write_buckets(spark, conform_serving_schema(rows), path, buckets)[1]))


def _without_loads(spark: SparkSession, path: str, version: Version) -> Version:
    """The same rows with all loads worked into the buckets."""
    if not version.loads:
        return version
    return _in_buckets(spark, path, version.buckets, _write_buckets(spark, _table(spark, path, version), path, version.buckets)[1])


def upsert_delete_insert(spark: SparkSession, batch: DataFrame, path: str, null_safe: bool = False) -> None:
    """Replace the serving rows whose key is staged, then insert every staged row.

    `null_safe=False` keeps SQL equality: a stored row with a null key part
    is never deleted.  Duplicates in the batch are all inserted; the key is
    not unique and nothing is deduplicated.
    """
    table = read_version(spark, path)
    buckets = table.buckets if table else DEFAULT_BUCKETS
    name, folders = _write_buckets(spark, conform_serving_schema(batch), path, buckets)
    try:
        staged = _rows(spark, path, list(folders.values()))
        check_widths(staged)
        if folders and table is None:
            create_serving_table(spark, staged, path)
        elif folders:
            now = replace(table, loads=(*table.loads, Load(name, staged.count(), null_safe)))
            full = sum(load.rows for load in now.loads) > now.rows or len(now.loads) > MOST_LOADS
            publish(spark, path, _without_loads(spark, path, now) if full else now)
            return
    except BaseException:
        remove_own_dir(spark, f"{path}/data/load={name}")
        raise
    remove_own_dir(spark, f"{path}/data/load={name}")


def _stage(spark: SparkSession, batch: DataFrame, table: Version | None, run: str) -> tuple[DataFrame | None, list[int]]:
    """The batch as written to the folder `run`, and the buckets of the table that its rows fall in; None if it has no rows."""
    (conform_serving_schema(batch).withColumn("bucket", bucket_of(F.col("customer_id"), table.buckets if table else 1))
     .write.partitionBy("bucket").parquet(run))
    touched = [int(name.split("=")[1]) for name in list_folders(spark, run) if name.startswith("bucket=")]
    if not touched:
        return None, []
    stage = spark.read.schema(SERVING_SCHEMA).parquet(*(f"{run}/bucket={b}" for b in touched))
    check_widths(stage)
    return stage, touched


def replace_orders(spark: SparkSession, batch: DataFrame, path: str) -> None:
    """Replace all serving rows of the staged orders, whatever their customer, merchant or status, in one commit.

    Rows without an order id are never deleted.  An order's older rows may lie under other customers, so the order ids
    of the whole table are read, but only buckets that hold some of these orders are rewritten.
    """
    table, run = read_version(spark, path), new_run_dir(spark, "serving-stage")
    try:
        stage, touched = _stage(spark, batch, table, run)
        if stage is None:
            return
        if table is None:
            create_serving_table(spark, stage, path)
            return
        orders = stage.select("order_id").distinct()
        table = _without_loads(spark, path, table)
        held = _table(spark, path, table).join(orders, "order_id", "left_semi")
        held = held.select(bucket_of(F.col("customer_id"), table.buckets).alias("bucket")).distinct()
        touched = {*touched, *(row.bucket for row in held.collect())}
        kept = _rows(spark, path, [table.folders[b] for b in touched if b in table.folders]).join(orders, "order_id", "left_anti")
        others = {b: folder for b, folder in table.folders.items() if b not in touched}
        _, written = _write_buckets(spark, kept.unionByName(stage), path, table.buckets)
        publish(spark, path, _in_buckets(spark, path, table.buckets, others | written))
    finally:
        remove_own_dir(spark, run)


def counted_changes(signed: DataFrame, by: list[str]) -> DataFrame:
    """The rows whose number changed, for each value of `by`: `change` (insert or delete) and `n_copies`, from rows with a `sign`."""
    return (signed.groupBy(*by, *SERVING_COLUMNS).agg(F.sum("sign").alias("_n")).where("_n != 0")
            .select(*by, F.when(F.col("_n") > 0, "insert").otherwise("delete").alias("change"), *SERVING_COLUMNS, F.abs("_n").alias("n_copies")))


def version_changes(spark: SparkSession, path: str, old: int, new: int) -> DataFrame:
    """The rows by which two versions of the table differ."""
    gone, came = (read_serving(spark, path, number) for number in (old, new))
    return counted_changes(came.withColumn("sign", F.lit(1)).unionByName(gone.withColumn("sign", F.lit(-1))), [])


def upsert_changes(stored: DataFrame, batches: DataFrame, batch: str) -> DataFrame:
    """What one upsert for each value of `batch`, in ascending order, changes in a table that holds the rows `stored`.

    Nulls are equal in keys.  No load is run: the rows of a key stay from their own batch until the key's next one, so
    they count once when they come and once when they go.  A row that is deleted and inserted again cancels out.
    """
    # Stored rows are a batch before all others.
    rows = pack_ids(batches.select(F.col(batch), *SERVING_COLUMNS).unionByName(stored.select(F.lit("").alias(batch), *SERVING_COLUMNS)))
    rows = rows.withColumn("_key", F.struct(*REPORT_KEY))
    # A key has one row for each of its batches here, however many rows it has in them.
    following = F.lead(batch).over(Window.partitionBy("_key").orderBy(batch))
    spans = gather(rows.select("_key", batch), "_key").distinct().withColumn("_next", following)
    steps = F.explode(F.array(F.struct(F.col(batch).alias("at"), F.lit(1).alias("sign")), F.struct(F.col("_next").alias("at"), F.lit(-1).alias("sign"))))
    # All rows of a key are in one task from here on, so they are joined and counted where they are.
    signed = gather(rows, "_key").join(spans, ["_key", batch]).select("_key", *SERVING_COLUMNS, steps.alias("_step")).where("_step.at != ''")
    changes = counted_changes(signed.select("_key", F.col("_step.at").alias(batch), *SERVING_COLUMNS, "_step.sign"), ["_key", batch])
    return unpack_ids(changes.drop("_key"))


def cluster_by_keys(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rows distributed by customer and sorted by customer, order and merchant within each part.

    Without a number of `partitions`, adaptive execution joins parts until they have its advisory size.
    """
    dealt = rows.repartition(partitions, "customer_id") if partitions else rows.repartition("customer_id")
    return dealt.sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in ("customer_id", "order_id", "merchant_id")])
