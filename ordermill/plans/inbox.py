"""The event-driven inbox: raw landed files and their arrival notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import items_list, value
from ordermill.sources import events as ev
from ordermill.sources import landed
from ordermill.sources.tables import read_table


def read_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files parsed into order documents, one row per document."""
    docs = landed.landed_document_rows(read_table(spark, tables_dir, "landed_files"))
    items = items_list()
    return docs.select(
        "file_key", "doc_index",
        value("merchantId").alias("merchant_id"), value("customerId").alias("customer_id"),
        value("status").alias("status"), value("order.id").alias("order_id"),
        value("shopper.id").alias("shopper_id"),
        F.when(items.isNotNull(), F.size(items)).cast("int").alias("n_items"))


def quarantine_bad_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files that give no order document, with the reason."""
    return landed.quarantined_files(read_table(spark, tables_dir, "landed_files"))


def detect_miscased_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed documents whose top-level keys match the schema only when case is ignored."""
    return landed.miscased_keys(read_table(spark, tables_dir, "landed_files"))


def arrival_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every arrival notification, with its decoded key."""
    return ev.arrival_manifest(read_table(spark, tables_dir, "arrival_events"))


def dedupe_arrival_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per created object with delivery count and whether it landed in the inbox."""
    manifest = ev.created_objects(ev.arrival_manifest(read_table(spark, tables_dir, "arrival_events")))
    objects = (manifest.groupBy("bucket", "key")
               .agg(F.min("received_at").alias("first_received_at"),
                    F.count(F.lit(1)).alias("deliveries")))
    files = read_table(spark, tables_dir, "landed_files").select(
        F.col("bucket").alias("_b"), F.col("file_key").alias("_k"), F.lit(True).alias("_landed"))
    return (objects.join(files, (F.col("bucket") == F.col("_b")) & (F.col("key") == F.col("_k")), "left")
            .select("bucket", "key", "first_received_at", "deliveries",
                    F.coalesce("_landed", F.lit(False)).alias("landed")))
