"""Values one edit apart, against comparing all pairs."""

from __future__ import annotations

import random

from ordermill.plans.typos import one_edit_pairs, shopper_typo_matches


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_pairs_equal_comparing_all(spark):
    rng = random.Random(4)
    values = {"".join(rng.choices("abé😀", k=rng.randint(1, 6))) for _ in range(250)}
    rows = [(field, v) for v in values for field in ("name", "email")]
    want = {(f, *sorted((a, b), key=str.encode)) for f in ("name", "email") for a in values for b in values if a < b and one_edit(a, b)}
    found = one_edit_pairs(spark.createDataFrame(rows, "field string, value string")).collect()
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_shoppers_of_each_value(spark, tmp_path):
    # Names and emails made up for the test.
    people = [("1", "Ana", "Lima ", "A@x.org"), ("2", "ana", "lime", "a@x.org"), ("2", "Ana", "Lime", None), ("3", "Ana", "Lima", "ab@x.org"),
              (None, "Ana", "Lim", "a@x.or"), ("4", None, "Lima", " ")]
    spark.createDataFrame([((p,),) for p in people], "shopper struct<M: struct<id: string, firstName: string, lastName: string, email: string>>").selectExpr(
        "struct(struct(struct(shopper.M.id as S) as id, struct(shopper.M.firstName as S) as firstName, struct(shopper.M.lastName as S) as lastName, "
        "struct(shopper.M.email as S) as email) as M) as shopper").write.parquet(f"{tmp_path}/order_docs.parquet")
    assert {tuple(map(str, r)) for r in shopper_typo_matches(spark, str(tmp_path)).collect()} == {
        ("name", "ana lima", "ana lime", "['1', '3']", "['2']"), ("email", "a@x.org", "ab@x.org", "['1', '2']", "['3']")}
