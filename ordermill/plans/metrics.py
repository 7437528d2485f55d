"""Merchant, product and shopper metrics over the order history.

Metrics that count orders use each order's latest version, so that
redeliveries and status updates count once.  Approximate variants trade a
stated error for one pass with small per-group state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.tags import decimal_text, item_value, items_list, norm_status, value
from ordermill.operators.stats import kth_smallest
from ordermill.operators.versions import latest_versions
from ordermill.session import new_run_dir
from ordermill.sources.tables import order_docs

INTEGER_PATTERN = r"^-?[0-9]+\z"


def daily_merchant_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per merchant and order date from latest versions, with cancellation counts."""
    latest = latest_versions(order_docs(spark, tables_dir), {
        "merchant_id": value("merchantId"),
        "order_date": F.substring(value("order.timestamp"), 1, 10),
        "status": norm_status(value("status")),
        "amount": decimal_text(value("order.orderAmount")),
        "tax": decimal_text(value("order.taxAmount")),
    })
    live = F.coalesce(F.col("status") != "CANCELLED", F.lit(True))
    dec = "decimal(38,2)"
    return (latest.groupBy("merchant_id", "order_date")
            .agg(F.count(F.lit(1)).alias("n_orders"),
                 F.count(F.when(~live, 1)).alias("cancelled_orders"),
                 F.coalesce(F.sum(F.when(live, F.col("amount"))), F.lit(0)).cast(dec).alias("gross_amount"),
                 F.coalesce(F.sum(F.when(live, F.col("tax"))), F.lit(0)).cast(dec).alias("tax_amount")))


def top_products_per_merchant(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each merchant's `k` best-selling products by quantity over latest versions.

    Quantities are summed per (merchant, product) with partial aggregation
    first, so the ranking window only sees one row per product of a merchant.
    """
    latest = latest_versions(order_docs(spark, tables_dir), {
        "merchant_id": value("merchantId"), "items": items_list("reference", "quantity")})
    lines = latest.select("merchant_id", "order_id", F.explode("items").alias("line"))
    q = item_value(F.col("line"), "quantity")
    lines = lines.select("merchant_id", "order_id",
                         item_value(F.col("line"), "reference").alias("product_ref"),
                         F.when(q.rlike(INTEGER_PATTERN), q.try_cast("bigint")).alias("q"))
    totals = (lines.where(F.col("product_ref").isNotNull())
              .groupBy("merchant_id", "product_ref")
              .agg(F.coalesce(F.sum("q"), F.lit(0)).cast("bigint").alias("total_quantity"),
                   F.count_distinct("order_id").alias("n_orders")))
    w = Window.partitionBy("merchant_id").orderBy(F.col("total_quantity").desc(), "product_ref")
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("merchant_id", "rank", "product_ref", "total_quantity", "n_orders"))


def shopper_order_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per shopper: orders, merchants, first and last order dates."""
    docs = order_docs(spark, tables_dir)
    rows = docs.select(value("shopper.id").alias("shopper_id"), value("order.id").alias("order_id"),
                       value("merchantId").alias("merchant_id"),
                       F.substring(value("order.timestamp"), 1, 10).alias("order_date"))
    return (rows.where(F.col("shopper_id").isNotNull() & F.col("order_id").isNotNull())
            .groupBy("shopper_id")
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count_distinct("merchant_id").alias("n_merchants"),
                 F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))


def repeat_purchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each merchant's shoppers with two or more orders there."""
    docs = order_docs(spark, tables_dir)
    rows = (docs.select(value("merchantId").alias("merchant_id"), value("shopper.id").alias("shopper_id"),
                        value("order.id").alias("order_id"))
            .where(F.col("merchant_id").isNotNull() & F.col("shopper_id").isNotNull()
                   & F.col("order_id").isNotNull()))
    per_shopper = rows.groupBy("merchant_id", "shopper_id").agg(
        F.count_distinct("order_id").alias("n"))
    return (per_shopper.groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("n_shoppers"),
                 F.count(F.when(F.col("n") >= 2, 1)).alias("n_repeat"))
            .withColumn("repeat_rate", F.col("n_repeat").cast("double") / F.col("n_shoppers")))


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many orders have each number of lines, over latest versions."""
    latest = latest_versions(order_docs(spark, tables_dir), {
        "n_lines": F.coalesce(F.size(items_list()), F.lit(0)).cast("int")})
    return latest.groupBy("n_lines").agg(F.count(F.lit(1)).alias("n_orders"))


def merchant_daily_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents and orders per folder date, merchant and status."""
    docs = order_docs(spark, tables_dir)
    return (docs.groupBy("folder_date", value("merchantId").alias("merchant_id"),
                         norm_status(value("status")).alias("status"))
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 F.count_distinct(value("order.id")).alias("n_orders")))


def approx_distinct_shoppers_per_merchant_day(spark: SparkSession, tables_dir: str,
                                              lg_k: int = 16) -> DataFrame:
    """Sketch estimate of distinct shoppers per merchant and folder date.

    Uses mergeable HLL sketches (Apache DataSketches, ``hll_sketch_agg``):
    partial sketches are built per task and merged after the shuffle, so a
    huge merchant costs one fixed-size sketch per task.  Small groups stay in
    the sketch's exact coupon-list mode; with lg_k = 16 the relative standard
    error of large groups is about 0.4%, far inside a 5% bound.
    """
    docs = order_docs(spark, tables_dir)
    sketch = F.hll_sketch_agg(value("shopper.id"), lg_k)
    return (docs.where(value("merchantId").isNotNull())
            .groupBy("folder_date", value("merchantId").alias("merchant_id"))
            .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("est_shoppers")))


def approx_order_amount_quantiles(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 1000) -> DataFrame:
    """Sketch-based median, 90th and 99th percentile order amount per merchant."""
    latest = latest_versions(order_docs(spark, tables_dir), {
        "merchant_id": value("merchantId"), "amount": decimal_text(value("order.orderAmount"))})
    dec = "decimal(38,2)"
    qs = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (latest.where(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
            .groupBy("merchant_id")
            .agg(F.count(F.lit(1)).alias("n"), qs.alias("_q"))
            .select("merchant_id", "n", F.col("_q")[0].cast(dec).alias("q50"),
                    F.col("_q")[1].cast(dec).alias("q90"), F.col("_q")[2].cast(dec).alias("q99")))


def approx_top_products(spark: SparkSession, tables_dir: str, support: float = 0.01) -> DataFrame:
    """Products on at least `support` of all order lines, with their line counts.

    Counting per product with partial aggregation is exact and as cheap as
    a sketch here: one shuffle of one row per product per task.
    """
    docs = order_docs(spark, tables_dir)
    refs = (docs.select(F.explode(items_list("reference")).alias("line"))
            .select(item_value(F.col("line"), "reference").alias("product_ref"))
            .where(F.col("product_ref").isNotNull()))
    total = refs.select(F.count(F.lit(1))).scalar()
    return (refs.groupBy("product_ref").agg(F.count(F.lit(1)).alias("est_lines"))
            .where(F.col("est_lines") >= F.lit(support) * total))


def order_amount_outliers(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Orders far from their merchant's median amount, in median absolute deviations.

    Medians are exact (mean of the two middle values for an even count) and
    come from `kth_smallest`, which never sorts a whole merchant in one task.
    Amounts and medians are stored between the steps, so that no task holds
    the sorts of all of them at once.
    """
    latest = latest_versions(order_docs(spark, tables_dir), {
        "merchant_id": value("merchantId"), "amount": decimal_text(value("order.orderAmount"))})
    amounts = latest.where(F.col("merchant_id").isNotNull() & F.col("amount").isNotNull())
    amounts = _stored(amounts)
    med = _stored(_median(amounts, "amount", "m"))
    dev = (amounts.join(med, "merchant_id")
           .withColumn("dev", F.abs(F.col("amount") - F.col("m"))))
    mad = _stored(_median(dev, "dev", "s"))
    dec4 = "decimal(38,4)"
    return (dev.join(mad, "merchant_id")
            .where((F.col("s") > 0) & (F.col("dev") > F.lit(threshold) * F.col("s")))
            .select("merchant_id", "order_id", F.col("amount").cast("decimal(38,2)").alias("order_amount"),
                    F.col("m").cast(dec4).alias("median_amount"), F.col("s").cast(dec4).alias("mad")))


def _stored(df: DataFrame) -> DataFrame:
    path = new_run_dir(df.sparkSession, "amounts")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _median(df: DataFrame, col: str, name: str) -> DataFrame:
    lower = F.floor((F.col("n") + 1) / 2).cast("long")
    upper = F.floor(F.col("n") / 2 + 1).cast("long")
    ranks = kth_smallest(df, ["merchant_id"], col, {"_lo": (0.5, lower), "_hi": (0.5, upper)})
    return ranks.select("merchant_id",
                        ((F.col("_lo") + F.col("_hi")).cast("decimal(38,6)") / 2).alias(name))


def basket_cooccurrence_pairs(spark: SparkSession, tables_dir: str, min_orders: int = 20) -> DataFrame:
    """Product pairs bought together in at least `min_orders` orders (latest versions).

    A pair can only be frequent if both products are, so products in fewer
    than `min_orders` orders are dropped before pairs are formed (the
    a-priori rule); the result is exact.
    """
    latest = latest_versions(order_docs(spark, tables_dir), {"items": items_list("reference")})
    baskets = (latest.select("order_id", F.explode("items").alias("line"))
               .select("order_id", item_value(F.col("line"), "reference").alias("ref"))
               .where(F.col("ref").isNotNull()).distinct())
    frequent = (baskets.groupBy("ref").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") >= min_orders).select("ref"))
    kept = baskets.join(frequent, "ref", "left_semi")
    a, b = kept.alias("a"), kept.alias("b")
    pairs = (a.join(b, (F.col("a.order_id") == F.col("b.order_id")) & (F.col("a.ref") < F.col("b.ref")))
             .select(F.col("a.ref").alias("product_a"), F.col("b.ref").alias("product_b")))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders"))
            .where(F.col("n_orders") >= min_orders))
