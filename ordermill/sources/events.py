"""Object-store arrival notifications.

Each notification carries one or more records naming a bucket and an object
key.  Keys are URL-encoded as form values: '+' stands for a space and %XX
for UTF-8 bytes, so '%2B' is a literal '+'.  Every record is kept (not only
the first), and a redelivered notification repeats its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.tags import form_decode


def arrival_manifest(events: DataFrame) -> DataFrame:
    """One row per record of every event: bucket, decoded key, file name, path and size."""
    exploded = events.select("event_id", "received_at",
                             F.posexplode("Records").alias("record_index", "record"))
    return manifest_columns(exploded)


def manifest_columns(exploded: DataFrame) -> DataFrame:
    """Manifest columns of exploded records (``record``, ``record_index``)."""
    rec = F.col("record")
    key = form_decode(rec.getField("s3").getField("object").getField("key"))
    bucket = rec.getField("s3").getField("bucket").getField("name")
    return exploded.select(
        "event_id", "received_at", F.col("record_index").cast("int").alias("record_index"),
        rec.getField("eventName").alias("event_name"),
        bucket.alias("bucket"), key.alias("key"),
        F.substring_index(key, "/", -1).alias("file_name"),
        F.concat(bucket, F.lit("/"), key).alias("path"),
        rec.getField("s3").getField("object").getField("size").alias("size"))


def created_objects(manifest: DataFrame) -> DataFrame:
    """Records announcing a created object (not a folder marker)."""
    return manifest.where(F.col("event_name").startswith("ObjectCreated")
                          & ~F.col("key").endswith("/"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """Each event id once, at its earliest delivery.

    Grouped with ``min_by`` so that partial aggregation keeps one candidate
    per event id per task; redeliveries are the same event with the same
    records, so which copy wins a tie on ``received_at`` does not matter.
    """
    first = (events.groupBy("event_id")
             .agg(F.min_by(F.struct("received_at", "Records"), "received_at").alias("_e")))
    return first.select("event_id", "_e.received_at", "_e.Records")
