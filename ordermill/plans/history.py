"""Order and shopper histories across deliveries.

Documents of one order arrive several times: exact redeliveries and later
status updates.  These jobs keep the whole history and derive the current
state, status timelines and versioned shopper details from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import norm_status, trimmed, value
from ordermill.operators.components import connected_components
from ordermill.operators.sequences import versions
from ordermill.operators.versions import version_order
from ordermill.sources.tables import order_docs


def current_order_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's status from its latest document, with version count and first folder date.

    One grouped aggregate: the latest document is picked with ``max_by`` over
    (landed_at, file_key) alongside the count and the first folder date, so
    the documents are shuffled once, by order id, after partial aggregation.
    """
    docs = order_docs(spark, tables_dir)
    latest = F.max_by(F.struct(norm_status(value("status")).alias("status"),
                               value("merchantId").alias("merchant_id"),
                               F.col("landed_at").alias("last_landed_at")),
                      version_order())
    return (docs.where(value("order.id").isNotNull())
            .groupBy(value("order.id").alias("order_id"))
            .agg(latest.alias("_l"), F.min("folder_date").alias("first_folder_date"),
                 F.count(F.lit(1)).alias("n_docs"))
            .select("order_id", "_l.status", "_l.merchant_id", "_l.last_landed_at", "first_folder_date",
                    "n_docs"))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each order was first and last seen in each status."""
    docs = order_docs(spark, tables_dir)
    rows = docs.select(value("order.id").alias("order_id"),
                       norm_status(value("status")).alias("status"), "landed_at")
    return (rows.where(F.col("order_id").isNotNull() & F.col("status").isNotNull())
            .groupBy("order_id", "status")
            .agg(F.min("landed_at").alias("first_seen_at"), F.max("landed_at").alias("last_seen_at"),
                 F.count(F.lit(1)).alias("n_docs")))


def status_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status transitions across deliveries, counted over all orders.

    Statuses of one order in delivery order, nulls skipped and runs of equal
    statuses collapsed; each change is a transition, i.e. each version of the
    status after the first, built on minute slices of landing time.
    """
    docs = order_docs(spark, tables_dir)
    rows = (docs.select(value("order.id").alias("order_id"),
                        norm_status(value("status")).alias("status"), "landed_at", "file_key")
            .where(F.col("order_id").isNotNull() & F.col("status").isNotNull()))
    steps = versions(rows, "order_id", ["landed_at", "file_key"], F.col("status"),
                     slice_of=F.date_trunc("minute", "landed_at")).where(F.col("version") > 1)
    return (steps.groupBy(F.col("previous").alias("from_status"), F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("n_transitions"),
                 F.count_distinct("order_id").alias("n_orders")))


_CONTACT = ["first_name", "last_name", "phone", "email", "billing_address_id"]


def shopper_history_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing history of shopper contact details, one row per version.

    A new version starts at a shopper's first document and wherever the
    contact details differ from the previous document's (nulls equal).
    Built with `operators.sequences.versions` on minute slices of landing
    time, so one shopper's documents are spread over many tasks.
    """
    docs = order_docs(spark, tables_dir)
    rows = docs.select(
        value("shopper.id").alias("shopper_id"), "landed_at", "file_key",
        value("shopper.firstName").alias("first_name"),
        value("shopper.lastName").alias("last_name"),
        value("shopper.phone").alias("phone"),
        value("shopper.email").alias("email"),
        value("shopper.billingAddress.id").alias("billing_address_id"),
    ).where(F.col("shopper_id").isNotNull())
    starts = versions(rows, "shopper_id", ["landed_at", "file_key"], F.struct(*_CONTACT),
                      slice_of=F.date_trunc("minute", "landed_at"))
    return starts.select("shopper_id", "version", F.col("landed_at").alias("valid_from"),
                         F.col("next_start").alias("valid_to"),
                         F.col("next_start").isNull().alias("is_current"), *_CONTACT)


def shopper_identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shopper ids grouped into people: linked by a shared email or billing address, transitively."""
    docs = order_docs(spark, tables_dir)
    rows = docs.select(value("shopper.id").alias("shopper_id"),
                       F.lower(trimmed(value("shopper.email"))).alias("email"),
                       value("shopper.billingAddress.id").alias("address"))
    rows = rows.where(F.col("shopper_id").isNotNull())
    nodes = rows.select(F.col("shopper_id").alias("node")).distinct()
    links = (rows.where(F.col("email").isNotNull() & (F.col("email") != ""))
             .select(F.col("shopper_id").alias("node"), F.concat(F.lit("e:"), "email").alias("via"))
             .unionByName(rows.where(F.col("address").isNotNull())
                          .select(F.col("shopper_id").alias("node"),
                                  F.concat(F.lit("a:"), "address").alias("via")))
             .distinct())
    hubs = links.groupBy("via").agg(F.min("node").alias("hub"))
    people = connected_components(links.join(hubs, "via").select("node", "hub"))
    labels = nodes.join(people, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("shopper_id"), F.col("component").alias("cluster_id"), "cluster_size")
