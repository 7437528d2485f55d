"""Stateful stream operators kept in the checkpoint's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(stream: DataFrame, keys: list[str], order_by: list[str], payload: list[str] | None = None) -> DataFrame:
    """Pass each key once: the first row of its first micro-batch by `order_by`, with the columns `keys`, `order_by` and `payload`.

    The state of a key is that row and the start of its micro-batch, so that all of it is a grouped aggregate of Spark's
    own; a restarted query reads it back from the checkpoint and passes no key twice.  Write the result in update mode:
    a key is given out whenever it has new rows, and passes only if it had none before the current micro-batch.
    """
    # In a stream this is the start of the micro-batch, also when that is run again.
    rows = stream.withColumn("_batch", F.current_timestamp())
    kept = [*order_by, *(payload or [])]
    firsts = rows.groupBy(*keys).agg(F.min(F.struct("_batch", *kept)).alias("_first"), F.max("_batch").alias("_now"))
    return firsts.where("_first._batch = _now").select(*keys, *[F.col("_first")[c].alias(c) for c in kept])
