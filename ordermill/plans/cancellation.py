"""Predicting from an order's first document whether it will be cancelled.

Only orders whose first document is still open (not CANCELLED or
DELIVERED) are considered: those are the ones a prediction helps.  Training
examples among them are settled orders, whose latest status is CANCELLED
(label 1) or DELIVERED (label 0); features come from each order's first
document only, as known at intake: amounts, line count, whether the amount
adds up, description length, order hour and weekday, landing delay, the
first status and the merchant (hashed).  A logistic regression is fitted
with Spark ML on a deterministic hash split of the order ids and evaluated on
the held-out part.  Orders whose latest status is neither settled state are
scored with the probability of cancellation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import decimal_text, item_value, items_list, norm_status, order_instant, value
from ordermill.operators.versions import latest_versions
from ordermill.sources.tables import order_docs

SETTLED = {"CANCELLED": 1.0, "DELIVERED": 0.0}
NUMERIC = ["amount", "tax_ratio", "n_lines", "amount_mismatch", "description_bytes", "order_hour",
           "order_weekday", "landing_delay_h", "missing_shopper"]
HOLDOUT_BUCKETS = 5  # one bucket in five is held out


def _first_documents(docs: DataFrame) -> DataFrame:
    first = (docs.where(value("order.id").isNotNull())
             .groupBy(value("order.id").alias("order_id"))
             .agg(F.min_by(F.struct(*[c for c in docs.columns]), F.struct("landed_at", "file_key")).alias("_d")))
    return first.select("order_id", "_d.*")


def order_features(docs: DataFrame) -> DataFrame:
    """One row per order: label, first-document features and the latest status."""
    first = _first_documents(docs)
    amount = decimal_text(value("order.orderAmount")).cast("double")
    tax = decimal_text(value("order.taxAmount")).cast("double")
    lines_total = F.aggregate(items_list("price"), F.lit(0.0),
                              lambda acc, it: acc + decimal_text(item_value(it, "price")).cast("double"))
    when = order_instant(value("order.timestamp"))
    feats = first.select(
        "order_id",
        value("merchantId").alias("merchant_id"),
        norm_status(value("status")).alias("first_status"),
        F.coalesce(amount, F.lit(0.0)).alias("amount"),
        F.coalesce(tax / F.when(amount > 0, amount), F.lit(0.0)).alias("tax_ratio"),
        F.coalesce(F.size(items_list("price")), F.lit(0)).cast("double").alias("n_lines"),
        F.coalesce((F.abs(amount - lines_total - tax) > 0.5).cast("double"), F.lit(1.0)).alias("amount_mismatch"),
        F.coalesce(F.octet_length(value("order.description")), F.lit(0)).cast("double").alias("description_bytes"),
        F.coalesce(F.hour(when), F.lit(-1)).cast("double").alias("order_hour"),
        F.coalesce(F.dayofweek(when), F.lit(0)).cast("double").alias("order_weekday"),
        F.coalesce((F.unix_seconds("landed_at") - F.unix_seconds(when)) / 3600.0, F.lit(0.0))
        .alias("landing_delay_h"),
        value("shopper.id").isNull().cast("double").alias("missing_shopper"))
    latest = latest_versions(docs, {"latest_status": norm_status(value("status"))})
    label = F.when(F.col("latest_status") == "CANCELLED", 1.0).when(F.col("latest_status") == "DELIVERED", 0.0)
    # An order whose first document is already settled needs no prediction.
    still_open = ~F.coalesce(F.col("first_status").isin(*SETTLED), F.lit(False))
    return (feats.join(latest, "order_id").where(still_open).withColumn("label", label)
            .withColumn("holdout", F.pmod(F.xxhash64("order_id"), F.lit(HOLDOUT_BUCKETS)) == 0))


def _pipeline() -> Pipeline:
    hashed = FeatureHasher(inputCols=["merchant_id", "first_status"], outputCol="categories",
                           numFeatures=1 << 12, categoricalCols=["merchant_id", "first_status"])
    assembled = VectorAssembler(inputCols=NUMERIC + ["categories"], outputCol="features",
                                handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01,
                               standardization=True)
    return Pipeline(stages=[hashed, assembled, model])


def fit_cancellation_model(features: DataFrame):
    """Fit on settled, non-held-out orders; returns (model, held-out area under ROC)."""
    settled = features.where(F.col("label").isNotNull())
    model = _pipeline().fit(settled.where(~F.col("holdout")))
    scored = model.transform(settled.where(F.col("holdout")))
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored) \
        if scored.limit(1).count() else float("nan")
    return model, auc


def order_cancellation_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open orders scored with their probability of being cancelled, with the model's held-out AUC."""
    features = order_features(order_docs(spark, tables_dir)).persist()
    model, auc = fit_cancellation_model(features)
    open_orders = features.where(F.col("label").isNull())
    return (model.transform(open_orders)
            .select("order_id", "merchant_id", "first_status", "latest_status",
                    vector_to_array("probability")[1].alias("p_cancel"),
                    F.lit(auc).alias("holdout_auc")))
