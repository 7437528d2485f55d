"""Product sales per order date, kept current as each day's folder of orders arrives.

The summary covers the latest version of every order that is not cancelled.  A
load reads the day's documents and, of the stored orders, those in the buckets
that the day's orders fall in.  Where an order has a newer version, what the old
one added is taken off and what the new one adds is put on.  Under the store's
folder lie:

* ``orders/load=<n>/bucket=<b>``: the versions that load n brought, with the
  sums that each adds to the summary and those that its forerunner had added
* ``changes/load=<n>/slice=<order date>``: by how much load n changed each sum
* ``summary/slice=<order date>``: the summary, rewritten for the order dates that
  a load changed, from all changes of these dates
* ``loads/<n>``: written last, when load n is done

A load that stopped before is repeated under the same number, which replaces all
that it had written.  Loading a date again finds no newer version and changes
nothing.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import decimal_text, item_value, items_list, norm_status, value
from ordermill.session import list_data_files, list_folders, new_run_dir, path_exists, remove_own_dir, write_text
from ordermill.sources.tables import order_docs

BUCKETS = 4
#: Sums that an order, a change and the summary have for each order date and product.
SUMS = ["n_orders", "quantity", "amount"]
_LINE = "order_date string, product_ref string, n_orders bigint, quantity bigint, amount decimal(38,2)"
_LINES = "array<struct<order_date: string, product_ref: string, n_orders: bigint, quantity: bigint, amount: decimal(38,2)>>"
_ORDERS = f"order_id string, version struct<landed_at: timestamp, file_key: string>, lines {_LINES}"


def latest_versions(docs: DataFrame) -> DataFrame:
    """The latest document of every order, with the sums of its lines by product; a cancelled order has no lines."""
    rows = docs.where(value("order.id").isNotNull()).select(
        value("order.id").alias("order_id"), F.struct("landed_at", "file_key").alias("version"),
        F.substring(value("order.timestamp"), 1, 10).alias("order_date"), norm_status(value("status")).eqNullSafe("CANCELLED").alias("cancelled"),
        items_list("reference", "quantity", "price").alias("lines"))
    latest = rows.groupBy("order_id").agg(F.max_by(F.struct("version", "order_date", "cancelled", "lines"), "version").alias("v"))

    def line(item: Column) -> Column:
        amount = F.coalesce(decimal_text(item_value(item, "price")), F.lit(0).cast("decimal(38,2)"))
        count = F.when(item_value(item, "quantity").rlike(r"^-?[0-9]+\z"), item_value(item, "quantity").try_cast("bigint"))
        return F.struct(item_value(item, "reference").alias("product_ref"), F.coalesce(count, F.lit(0)).alias("quantity"), amount.alias("amount"))

    # The lines of one order are few; equal products are joined within the row.
    lines = F.when(~F.col("v.cancelled"), F.transform("v.lines", line))
    products = F.array_distinct(F.transform("_lines", lambda x: x.product_ref))

    def summed(product: Column) -> Column:
        own = F.filter("_lines", lambda x: x.product_ref.eqNullSafe(product))
        return F.struct(F.col("v.order_date").alias("order_date"), product.alias("product_ref"), F.lit(1).cast("bigint").alias("n_orders"),
                        F.aggregate(own, F.lit(0).cast("bigint"), lambda a, x: a + x.quantity).alias("quantity"),
                        F.aggregate(own, F.lit(0).cast("decimal(38,2)"), lambda a, x: (a + x.amount).cast("decimal(38,2)")).alias("amount"))

    return (latest.withColumn("_lines", F.coalesce(lines, F.array().cast("array<struct<product_ref: string, quantity: bigint, amount: decimal(38,2)>>")))
            .select("order_id", "v.version", F.transform(products, summed).alias("lines")))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _sum(column: Column, name: str) -> Column:
    return F.sum(column).cast("decimal(38,2)" if name == "amount" else "bigint").alias(name)


def load_day(spark: SparkSession, docs: DataFrame, store: str, day: str) -> None:
    """Bring the summary up to date with the documents of one folder date."""
    load, scratch = len(list_data_files(spark, f"{store}/loads")), new_run_dir(spark, "sales")
    bucket = F.pmod(F.xxhash64("order_id"), F.lit(BUCKETS)).cast("int")
    latest_versions(docs).withColumn("bucket", bucket).write.partitionBy("bucket").parquet(scratch)
    touched = [int(name.split("=")[1]) for name in list_folders(spark, scratch)]
    came = spark.read.schema(f"{_ORDERS}, bucket int").parquet(scratch)
    known = (_stored(spark, f"{store}/orders", f"{_ORDERS}, load int, bucket int")
             .where(F.col("bucket").isin(touched) & (F.col("load") < load)).join(came.select("order_id"), "order_id", "left_semi")
             .groupBy("order_id").agg(F.max_by(F.struct("version", "lines"), "version").alias("old")))
    newer = (came.join(known, "order_id", "left").where(F.col("old").isNull() | (F.col("version") > F.col("old.version")))
             .select("order_id", "version", "lines", F.col("old.lines").alias("old_lines"), "bucket"))
    newer.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/orders/load={load}")
    newer = spark.read.schema(newer.schema).parquet(f"{store}/orders/load={load}")

    added = newer.select(F.explode("lines").alias("x")).select("x.*", F.lit(1).alias("sign"))
    taken = newer.select(F.explode("old_lines").alias("x")).select("x.*", F.lit(-1).alias("sign"))
    changes = (added.unionByName(taken).groupBy("order_date", "product_ref").agg(*[_sum(F.col(c) * F.col("sign"), c) for c in SUMS])
               .where("n_orders != 0 or quantity != 0 or amount != 0").withColumn("changed_on", F.lit(day)))
    (changes.withColumn("slice", F.concat(F.lit("d"), F.coalesce("order_date", F.lit("")))).hint("rebalance", "slice")
     .write.mode("overwrite").partitionBy("slice").parquet(f"{store}/changes/load={load}"))
    slices = [unquote(name.split("=", 1)[1]) for name in list_folders(spark, f"{store}/changes/load={load}")]
    if slices:
        log = _stored(spark, f"{store}/changes", f"{_LINE}, changed_on string, load int, slice string")
        sums = (log.where(F.col("slice").isin(slices) & (F.col("load") <= load)).groupBy("order_date", "product_ref", "slice")
                .agg(*[_sum(F.col(c), c) for c in SUMS], F.max_by("changed_on", "load").alias("changed_on")))
        # Sums of no order stay as empty rows, so that every changed slice has rows to be replaced by.
        (sums.hint("rebalance", "slice").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("slice").parquet(f"{store}/summary"))
    write_text(spark, f"{store}/loads/{load}", day)
    remove_own_dir(spark, scratch)


def read_summary(spark: SparkSession, store: str) -> DataFrame:
    """One row per order date and product: orders, quantity, amount and the last folder date that changed one of them."""
    return _stored(spark, f"{store}/summary", f"{_LINE}, changed_on string, slice string").where("n_orders > 0").drop("slice")


def product_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales summary after loading every folder date in order."""
    docs, store = order_docs(spark, tables_dir), f"{new_run_dir(spark, 'product-sales')}/store"
    for row in docs.select("folder_date").distinct().orderBy("folder_date").collect():
        load_day(spark, docs.where(F.col("folder_date") == row.folder_date), store, row.folder_date)
    return read_summary(spark, store)
