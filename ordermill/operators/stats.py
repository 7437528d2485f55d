"""Exact order statistics per group without sorting whole groups in one task.

`kth_smallest` finds, per group, the value at a given 1-based rank.  A
Greenwald-Khanna sketch (``percentile_approx``) first brackets the target
rank: its rank error is at most n / accuracy, so the values at fractions
q - 2/accuracy and q + 2/accuracy enclose the wanted rank.  A second pass
counts the rows below the bracket and ranks only the rows inside it, a slice
of about 4/accuracy of the group even when one group holds most of the data.
Groups whose rank falls outside the bracket (which the sketch's guarantee
rules out, but which is checked) are ranked over all their rows instead.

The sketch keeps at most O(accuracy) entries per group and fewer for small
groups, so memory stays proportional to min(rows, accuracy) per group.
Group keys must be non-null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ACCURACY = 10_000


def kth_smallest(df: DataFrame, keys: list[str], value: str, targets: dict[str, tuple[float, Column]],
                 accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Per group of `keys`: ``n`` and, for each target, the value at its rank.

    `targets` maps an output name to (q, k): q is the approximate fraction of
    the rank, used to bracket it, and k a column expression of ``n`` giving
    the exact 1-based rank.  Targets sharing q share one bracket.  Null values
    are ignored.
    """
    rows = df.select(*keys, F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    delta = 2.0 / accuracy + 1e-9
    qs = sorted({q for q, _ in targets.values()})
    fractions = []
    for q in qs:
        fractions += [max(0.0, q - delta), min(1.0, q + delta)]
    stats = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_x", fractions, accuracy).alias("_b"))
    stats = stats.select(*keys, "n", *[k.alias(f"_k_{name}") for name, (_, k) in targets.items()],
                         "_b")
    out = stats.select(*keys, "n")
    w = Window.partitionBy(*keys).orderBy("_x")
    for i, q in enumerate(qs):
        names = [name for name, (tq, _) in targets.items() if tq == q]
        lo, hi = F.col("_b")[2 * i], F.col("_b")[2 * i + 1]
        bounds = stats.select(*keys, *[f"_k_{n}" for n in names], lo.alias("_lo"), hi.alias("_hi"))
        joined = rows.join(bounds, keys)
        counts = joined.groupBy(*keys, *[f"_k_{n}" for n in names], "_lo", "_hi").agg(
            F.count(F.when(F.col("_x") < F.col("_lo"), 1)).alias("_below"),
            F.count(F.when(F.col("_x").between(F.col("_lo"), F.col("_hi")), 1)).alias("_in"))
        ok = F.lit(True)
        for n in names:
            k = F.col(f"_k_{n}")
            ok = ok & (F.col("_below") < k) & (k <= F.col("_below") + F.col("_in"))
        inside = counts.where(ok).select(*keys, "_below")
        bracketed = (joined.join(inside, keys)
                     .where(F.col("_x").between(F.col("_lo"), F.col("_hi")))
                     .withColumn("_r", F.row_number().over(w) + F.col("_below")))
        outside = counts.join(inside.select(*keys), keys, "left_anti").select(
            *keys, *[f"_k_{n}" for n in names])
        fallback = rows.join(outside, keys).withColumn("_r", F.row_number().over(w))
        ranked = bracketed.select(*keys, "_x", "_r", *[f"_k_{n}" for n in names]).unionByName(
            fallback.select(*keys, "_x", "_r", *[f"_k_{n}" for n in names]))
        picked = ranked.groupBy(*keys).agg(
            *[F.max(F.when(F.col("_r") == F.col(f"_k_{n}"), F.col("_x"))).alias(n) for n in names])
        out = out.join(picked, keys, "left")
    return out


def nearest_rank(q: float) -> tuple[float, Column]:
    """Nearest-rank percentile: the smallest value with at least q of the values at or below it."""
    return q, F.greatest(F.lit(1), F.ceil(F.lit(q) * F.col("n")).cast("long"))
