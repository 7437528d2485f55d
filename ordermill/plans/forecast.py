"""Forecasts of each product's daily demand, set against what was ordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import items_list, value
from ordermill.operators.versions import version_order
from ordermill.plans.metrics import INTEGER_PATTERN
from ordermill.sources.tables import order_docs

WEEK = 7
#: A weekday's share of demand is drawn towards the average by as much as this many more weeks of average demand.
PRIOR_WEEKS = 4


def product_demand(docs: DataFrame) -> DataFrame:
    """Ordered quantity per product and folder date; each order counts once, by its first document."""
    order = F.struct("folder_date", *[version_order().getField(c) for c in ("landed_at", "file_key")])
    firsts = (docs.where(value("order.id").isNotNull()).groupBy(value("order.id").alias("order_id"))
              .agg(F.min_by(F.struct("folder_date", items_list("reference", "quantity").alias("items")), order).alias("first")))
    lines = firsts.select(F.to_date("first.folder_date").alias("date"), F.explode("first.items").alias("line"))
    quantity = F.when(F.col("line.quantity").rlike(INTEGER_PATTERN), F.col("line.quantity").try_cast("bigint"))
    return (lines.where("line.reference is not null").groupBy(F.col("line.reference").alias("product_ref"), "date")
            .agg(F.coalesce(F.sum(quantity), F.lit(0)).alias("demand")))


def product_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's demand on the last seven dates, with a forecast made from the dates before them.

    The forecast is the product's mean daily demand times the weekday's share, which all products have in common:
    single products sell too rarely for a pattern of their own.
    """
    docs = order_docs(spark, tables_dir)
    span = docs.agg(F.min("folder_date").alias("first"), F.max("folder_date").alias("last")).first()
    first, start = F.lit(span["first"]).cast("date"), F.date_sub(F.lit(span["last"]).cast("date"), WEEK - 1)
    demand = product_demand(docs)
    past = demand.where(F.col("date") < start)
    days = F.datediff(start, first)

    dates = spark.range(1).select(F.explode(F.sequence(first, F.date_add(start, WEEK - 1))).alias("date"))
    by_date = dates.where(F.col("date") < start).join(past.groupBy("date").agg(F.sum("demand").alias("demand")), "date", "left").na.fill(0)
    by_weekday = by_date.groupBy(F.weekday("date").alias("weekday")).agg(F.sum("demand").alias("demand"), F.count("*").alias("n"))
    average = by_date.agg(F.avg("demand").alias("average"))
    share = (F.col("demand") + PRIOR_WEEKS * F.col("average")) / ((F.col("n") + PRIOR_WEEKS) * F.col("average"))
    # One row with the average, seven with the weekdays, seven with the dates.
    shares = by_weekday.join(F.broadcast(average)).select("weekday", F.when(F.col("average") > 0, share).alias("share"))
    week = (dates.where(F.col("date") >= start).withColumn("weekday", F.weekday("date")).join(F.broadcast(shares), "weekday", "left")
            .agg(F.collect_list(F.struct("date", F.coalesce("share", F.lit(1.0)).alias("share"))).alias("week")))

    means = past.groupBy("product_ref").agg((F.sum("demand") / days).alias("mean"))
    rows = means.join(F.broadcast(week)).select("product_ref", "mean", F.inline("week"))
    return (rows.join(demand, ["product_ref", "date"], "left")
            .select("product_ref", F.date_format("date", "yyyy-MM-dd").alias("date"), F.coalesce("demand", F.lit(0)).cast("bigint").alias("actual"),
                    F.greatest(F.col("mean") * F.col("share"), F.lit(0.0)).alias("forecast")))
