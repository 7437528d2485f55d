"""The sales summary after every load equals one computed anew from all documents so far."""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.plans import sales
from ordermill.session import new_run_dir


class Stopped(Exception):
    """Stands for a lost job; raised by the tests only."""


def tag(x, *path):
    for name in path:
        x = x and x[name]
    return x


def plain_summary(docs) -> dict:
    latest = {}
    for d in docs:
        order = tag(d, "order", "M", "id", "S")
        if order is not None and (order not in latest or (d.landed_at, d.file_key) > (latest[order].landed_at, latest[order].file_key)):
            latest[order] = d
    sums = defaultdict(lambda: [set(), 0, Decimal(0)])
    for order, d in latest.items():
        if (tag(d, "status", "S") or "").strip().upper() == "CANCELLED":
            continue
        for line in tag(d, "order", "M", "items", "L") or []:
            time = tag(d, "order", "M", "timestamp", "S")
            own = sums[time and time[:10], tag(line, "M", "reference", "S")]
            quantity, price = tag(line, "M", "quantity", "N"), tag(line, "M", "price", "N")
            own[0].add(order)
            own[1] += int(quantity) if quantity and re.fullmatch("-?[0-9]+", quantity) else 0
            own[2] += Decimal(price) if price and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", price) else 0
    return {key: (len(orders), quantity, amount) for key, (orders, quantity, amount) in sums.items()}


def test_summary_after_every_load(spark, odd, monkeypatch):
    docs = spark.read.parquet(f"{odd}/order_docs.parquet")
    days = [r[0] for r in docs.select("folder_date").distinct().orderBy("folder_date").limit(5).collect()]
    # Later documents of the first days' orders: they change or cancel what those days added.
    first = docs.where(F.col("folder_date") <= days[1]).select("order.M.id.S").distinct()
    later = docs.where(F.col("folder_date") > days[4]).join(first, F.col("order.M.id.S") == first["S"], "left_semi").withColumn("folder_date", F.lit(days[4]))
    docs = docs.where(F.col("folder_date") <= days[4]).unionByName(later).cache()
    rows, store, before, changed = docs.collect(), new_run_dir(spark, "sales-test"), {}, {}
    for n, day in enumerate(days):
        with monkeypatch.context() as patch:
            if n == 2:
                def stopped(*args):
                    raise Stopped
                patch.setattr(sales, "write_text", stopped)
                with pytest.raises(Stopped):
                    sales.load_day(spark, docs.where(F.col("folder_date") == day), store, day)
        for _ in range(1 + n % 2):
            sales.load_day(spark, docs.where(F.col("folder_date") == day), store, day)
        now = plain_summary([r for r in rows if r.folder_date <= day])
        changed = {key: changed[key] if before.get(key) == sums else day for key, sums in now.items()}
        before = now
        assert {(r.order_date, r.product_ref): (r.n_orders, r.quantity, r.amount, r.changed_on) for r in sales.read_summary(spark, store).collect()} == {
            key: (*sums, changed[key]) for key, sums in now.items()}
    assert set(changed.values()) > {days[0], days[4]} and before
