"""Splitting long per-key sequences into versions without one task per key.

A history of changes per key (e.g. a shopper's contact details over time)
needs each row compared with the previous row of the same key.  A window
partitioned by key alone would put all rows of a hot key in one task.
Instead rows are cut into slices by (key, slice), where the slice is a
coarse bucket of the ordering (such as the minute a document landed): each
slice is windowed on its own, and slice boundaries are stitched through a
small table with one row per (key, slice), whose windows per key see at
most one row per bucket.  The slicing is deterministic, so every branch of
the plan agrees on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def versions(df: DataFrame, key: str, order: list[str], value: Column, slice_of: Column) -> DataFrame:
    """Rows starting a new version of `value` per `key`, in `order`.

    `slice_of` must not decrease along `order` (a truncated timestamp of the
    first order column, say).  A version starts at a key's first row and
    wherever `value` differs from the previous row's value (nulls equal).
    Returns those rows with ``version`` (1, 2, ... per key), ``previous``
    (the value of the key's previous version, null for the first) and
    ``next_start`` (the first order column of the key's next version, or
    null for the last).
    """
    first_order = order[0]
    rows = df.withColumn("_v", value).withColumn("_s", slice_of)
    w = Window.partitionBy(key, "_s").orderBy(*order)
    local = (rows.withColumn("_prev", F.lag("_v").over(w))
             .withColumn("_rn", F.row_number().over(w)))
    # Per slice: its last value, and the last value of the key's previous slice.
    wk = Window.partitionBy(key).orderBy("_s")
    tails = (local.groupBy(key, "_s").agg(F.max_by("_v", F.struct(*order)).alias("_tail"))
             .withColumn("_prev_tail", F.lag("_tail").over(wk))
             .withColumn("_has_prev_slice", F.lag("_s").over(wk).isNotNull())
             .select(key, "_s", "_prev_tail", "_has_prev_slice"))
    first_in_slice = F.col("_rn") == 1
    stitched = (local.join(tails, [key, "_s"])
                .withColumn("_prev", F.when(first_in_slice, F.col("_prev_tail")).otherwise(F.col("_prev")))
                .withColumn("_has_prev", ~first_in_slice | F.col("_has_prev_slice")))
    starts = stitched.where(~F.col("_has_prev") | ~F.col("_prev").eqNullSafe(F.col("_v")))
    # Version numbers: running count within the slice plus the starts of the
    # key's earlier slices; the next version may begin in a later slice.
    starts = (starts.withColumn("_local", F.row_number().over(w))
              .withColumn("_next_local", F.lead(first_order).over(w)))
    per_slice = (starts.groupBy(key, "_s")
                 .agg(F.count(F.lit(1)).alias("_n"), F.min(first_order).alias("_first"))
                 .withColumn("_before", F.coalesce(F.sum("_n").over(
                     wk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .withColumn("_next_slice_start", F.first("_first", ignorenulls=True).over(
                     wk.rowsBetween(1, Window.unboundedFollowing)))
                 .select(key, "_s", "_before", "_next_slice_start"))
    out = (starts.join(per_slice, [key, "_s"])
           .withColumn("version", (F.col("_local") + F.col("_before")).cast("int"))
           .withColumn("next_start", F.coalesce(F.col("_next_local"), F.col("_next_slice_start")))
           .withColumn("previous", F.when(F.col("version") > 1, F.col("_prev"))))
    return out.drop("_v", "_s", "_prev", "_rn", "_prev_tail", "_has_prev_slice", "_has_prev", "_local",
                    "_next_local", "_before", "_next_slice_start")
