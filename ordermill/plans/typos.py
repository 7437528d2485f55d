"""Shoppers probably registered twice with a typing error in their name or email.

Two texts are one edit apart if one character is inserted, deleted or replaced.
Every value is indexed under itself and under each form that lacks one of its
characters.  Values one edit apart share such a form, so a join on the forms
finds all of them without comparing all pairs.  Few distinct values can share a
form, as they differ in one character at one place at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.tags import trimmed, value
from ordermill.sources.tables import order_docs


def one_edit_pairs(values: DataFrame) -> DataFrame:
    """Pairs of distinct `value`s of a `field` that are one edit apart, the smaller first, as `value_a` and `value_b`."""
    length = F.length("value")
    forms = F.transform(F.sequence(F.lit(0), length), lambda i: F.concat(
        F.expr("value").substr(F.lit(1), i - 1), F.expr("value").substr(i + 1, length)))
    indexed = values.select("field", "value", F.explode(F.array_distinct(forms)).alias("form"))
    a, b = (indexed.select("field", "form", F.col("value").alias(f"value_{side}")) for side in "ab")
    return (a.join(b, ["field", "form"]).where("value_a < value_b and levenshtein(value_a, value_b) = 1")
            .select("field", "value_a", "value_b").distinct())


def shopper_typo_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and emails one edit apart, with the shoppers seen with each."""
    name = F.concat(value("shopper.firstName"), F.lit(" "), value("shopper.lastName"))
    fields = F.array(F.struct(F.lit("name").alias("field"), F.lower(trimmed(name)).alias("value")),
                     F.struct(F.lit("email").alias("field"), F.lower(trimmed(value("shopper.email"))).alias("value")))
    seen = (order_docs(spark, tables_dir).where(value("shopper.id").isNotNull())
            .select(value("shopper.id").alias("shopper"), F.inline(fields)).where("value != ''").distinct())
    pairs = one_edit_pairs(seen.select("field", "value").distinct())
    # Only values of a pair need their shoppers.
    sides = pairs.select("field", F.explode(F.array("value_a", "value_b")).alias("value")).distinct()
    owners = seen.join(sides, ["field", "value"], "left_semi").groupBy("field", "value").agg(F.array_sort(F.collect_list("shopper")).alias("shoppers"))
    for side in "ab":
        pairs = pairs.join(owners.select("field", F.col("value").alias(f"value_{side}"), F.col("shoppers").alias(f"shoppers_{side}")),
                           ["field", f"value_{side}"])
    return pairs.select("field", "value_a", "value_b", "shoppers_a", "shoppers_b")
