"""Jobs without a SQL statement, checked against brute-force versions or held-out accuracy."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest

from ordermill.plans import cancellation, history, metrics


def _docs(tables):
    return pq.read_table(os.path.join(tables, "order_docs.parquet")).to_pylist()


def _s(d, *path):
    for p in path:
        if d is None:
            return None
        d = d.get(p)
    return d


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_identity_resolution_matches_union_find(spark, request, which):
    tables = request.getfixturevalue(which)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_value = defaultdict(set)
    for d in _docs(tables):
        sid = _s(d, "shopper", "M", "id", "S")
        if sid is None:
            continue
        parent.setdefault(sid, sid)
        email = _s(d, "shopper", "M", "email", "S")
        if email is not None and email.strip().lower():
            by_value["e:" + email.strip().lower()].add(sid)
        addr = _s(d, "shopper", "M", "billingAddress", "M", "id", "S")
        if addr is not None:
            by_value["a:" + addr].add(sid)
    for ids in by_value.values():
        ids = sorted(ids)
        for other in ids[1:]:
            union(ids[0], other)
    size = defaultdict(int)
    for s in parent:
        size[find(s)] += 1
    want = {(s, find(s), size[find(s)]) for s in parent}
    got = {tuple(r) for r in history.shopper_identity_resolution(spark, tables).collect()}
    assert got == want


def _duck(tables, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_docs AS SELECT * FROM '{os.path.join(tables, 'order_docs.parquet')}'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_distinct_shopper_estimates_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    exact = {(d, m): n for d, m, n in _duck(tables, """
        SELECT folder_date, merchantId.S, count(DISTINCT shopper.M.id.S) FROM order_docs
        WHERE merchantId.S IS NOT NULL GROUP BY 1, 2""")}
    got = {(r[0], r[1]): r[2] for r in metrics.approx_distinct_shoppers_per_merchant_day(spark, tables).collect()}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_amount_quantiles_within_rank_error(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = _duck(tables, r"""
        WITH r AS (SELECT merchantId.S AS m, "order".M.orderAmount.N AS a,
                          row_number() OVER (PARTITION BY "order".M.id.S ORDER BY landed_at DESC, file_key DESC) rn
                   FROM order_docs WHERE "order".M.id.S IS NOT NULL)
        SELECT m, CAST(a AS DECIMAL(38,2)) FROM r
        WHERE rn = 1 AND m IS NOT NULL AND regexp_matches(a, '^-?[0-9]+(\.[0-9]+)?$')""")
    amounts = defaultdict(list)
    for m, a in rows:
        amounts[m].append(a)
    got = {r.merchant_id: r for r in metrics.approx_order_amount_quantiles(spark, tables).collect()}
    assert got.keys() == amounts.keys()
    for m, vals in amounts.items():
        n = len(vals)
        assert got[m].n == n
        for q, v in [(0.5, got[m].q50), (0.9, got[m].q90), (0.99, got[m].q99)]:
            assert v in vals
            lo = sum(x < v for x in vals) + 1
            hi = sum(x <= v for x in vals)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1, (m, q, v, lo, hi, n)


def test_cancellation_model_scores_open_orders_with_held_out_auc(spark, sf01):
    out = cancellation.order_cancellation_model(spark, sf01)
    rows = out.collect()
    assert rows, "no open orders scored"
    assert all(0.0 <= r.p_cancel <= 1.0 for r in rows)
    auc = rows[0].holdout_auc
    assert not math.isnan(auc) and auc >= 0.6
    assert all(r.latest_status not in ("CANCELLED", "DELIVERED") for r in rows)
    assert out.select("order_id").distinct().count() == len(rows)


def test_kth_smallest_matches_sorting(spark):
    import random

    from ordermill.operators.stats import kth_smallest, nearest_rank
    rng = random.Random(7)
    # Made-up groups: one hot group holding most rows, several tiny ones, ties included.
    data = [("hot", float(rng.randint(0, 500))) for _ in range(20000)]
    data += [(f"g{i}", float(rng.randint(0, 5))) for i in range(30) for _ in range(rng.randint(1, 4))]
    df = spark.createDataFrame(data, "k string, v double")
    got = {r.k: r for r in kth_smallest(df, ["k"], "v", {"p50": nearest_rank(0.5), "p95": nearest_rank(0.95)},
                                        accuracy=200).collect()}
    groups = defaultdict(list)
    for k, v in data:
        groups[k].append(v)
    for k, vals in groups.items():
        vals.sort()
        n = len(vals)
        assert got[k].n == n
        assert got[k].p50 == vals[max(1, math.ceil(0.5 * n)) - 1]
        assert got[k].p95 == vals[max(1, math.ceil(0.95 * n)) - 1]


def test_versions_split_a_hot_key_across_tasks(spark):
    import random

    from pyspark.sql import functions as F

    from ordermill.operators.sequences import versions
    rng = random.Random(3)
    # Made-up histories: one key holding most rows, values that change and return, ties in order.
    rows = [("hot", i // 3, f"f{i}", rng.choice(["a", "b", None])) for i in range(3000)]
    rows += [(f"k{j}", i, f"f{j}-{i}", rng.choice(["a", "b"])) for j in range(20) for i in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "k string, t long, f string, v string")
    got = {(r.k, r.version): (r.t, r.f, r.v, r.next_start)
           for r in versions(df, "k", ["t", "f"], F.col("v"), F.floor(F.col("t") / 40)).collect()}
    want = {}
    by_key = defaultdict(list)
    for k, t, f, v in rows:
        by_key[k].append((t, f, v))
    for k, seq in by_key.items():
        seq.sort(key=lambda x: (x[0], x[1]))
        starts = [x for i, x in enumerate(seq) if i == 0 or seq[i - 1][2] != x[2]]
        for n, (t, f, v) in enumerate(starts):
            want[(k, n + 1)] = (t, f, v, starts[n + 1][0] if n + 1 < len(starts) else None)
    assert got == want


def test_model_scores_after_serving_loads_in_the_same_session(spark, sf001):
    from ordermill.plans import lake_jobs
    lake_jobs.serving_upsert_load(spark, sf001).count()
    assert cancellation.order_cancellation_model(spark, sf001).count() >= 0
