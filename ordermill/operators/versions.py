"""Choosing the latest version of each order.

An order's latest version is its document with the greatest ``landed_at``,
ties broken by the greatest ``file_key``.  It is computed with ``max_by`` in a
grouped aggregate, so partial aggregation keeps one candidate per order per
task before the shuffle, instead of sorting every version in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_order() -> Column:
    return F.struct(F.col("landed_at"), F.col("file_key"))


def latest_versions(docs: DataFrame, columns: dict[str, Column], key: Column | None = None,
                    key_name: str = "order_id") -> DataFrame:
    """One row per non-null order id with `columns` taken from its latest document."""
    key = key if key is not None else F.col("order.M.id.S")
    payload = F.struct(*[c.alias(n) for n, c in columns.items()])
    return (docs.where(key.isNotNull())
            .groupBy(key.alias(key_name))
            .agg(F.max_by(payload, version_order()).alias("_v"))
            .select(key_name, *[F.col(f"_v.{n}").alias(n) for n in columns]))
