"""Hand-worked order documents and the edge cases of the pipeline's semantics.

All documents here are made up for the tests.
"""

from __future__ import annotations

import copy
import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ordermill.operators import lake as lk
from ordermill.operators import normalize, report, serving
from ordermill.plans import pipelines as pl
from ordermill.schemas import DOCUMENT_SCHEMA
from ordermill.sources.json_files import parse_daily_folder, scan_daily_folder

GOLDEN = {
    "merchantId": {"S": "M1"}, "customerId": {"S": "C1"}, "status": {"S": "OPEN"},
    "shopper": {"M": {"id": {"S": "S1"}, "firstName": {"S": "Ari"}, "lastName": {"S": "Vale"},
                      "phone": {"S": "0000000002"}, "birthDate": {"S": "02/02/1980"},
                      "email": {"S": "c1@example.com"}, "timestamp": {"S": "2022-01-01T00:00:00.000Z"},
                      "billingAddress": {"M": {"id": {"S": "A1"}, "number": {"S": "7B"},
                                               "zipCode": {"S": "00042"}, "phoneNumber": {"S": "0000000001"},
                                               "city": {"S": "Northam"}, "street": {"S": "Elm Row"},
                                               "state": {"S": "NH"},
                                               "timestamp": {"S": "2022-01-02T00:00:00.000Z"}}}}},
    "order": {"M": {"id": {"S": "O1"}, "reference": {"S": "R1"}, "orderAmount": {"N": "5500"},
                    "description": {"S": "desk kit"}, "taxAmount": {"N": "500"},
                    "timestamp": {"S": "2022-03-12T09:30:00.000Z"},
                    "items": {"L": [
                        {"M": {"id": {"S": "B1"}, "reference": {"S": "P1"}, "image": {"S": "img/1"},
                               "quantity": {"N": "2"}, "price": {"N": "4000"}, "name": {"S": "lamp"},
                               "sku": {"S": "K1"}, "url": {"S": "p/1"}}},
                        {"M": {"id": {"S": "B1"}, "reference": {"S": "P2"}, "image": {"S": "img/2"},
                               "quantity": {"N": "3"}, "price": {"N": "1000"}, "name": {"S": "pen"},
                               "sku": {"S": "K2"}, "url": {"S": "p/2"}}}]}}},
}
D1, D2 = "2022-03-13", "2022-03-14"
GOLDEN_REPORT = {
    ("C1", "O1", "M1", "OPEN", "5500", "desk kit", "500", "2022-03-12T09:30:00.000Z", "2", "lamp",
     "c1@example.com", "0000000001", D1),
    ("C1", "O1", "M1", "OPEN", "5500", "desk kit", "500", "2022-03-12T09:30:00.000Z", "3", "pen",
     "c1@example.com", "0000000001", D1),
}


def variant(**changes):
    doc = copy.deepcopy(GOLDEN)
    for path, v in changes.items():
        node = doc
        keys = path.split("__")
        for k in keys[:-1]:
            node = node[int(k)] if k.isdigit() else node[k]
        last = keys[-1]
        if v is _DROP:
            del node[last]
        else:
            node[int(last) if last.isdigit() else last] = v
    return doc


_DROP = object()


def docs(spark, *items):
    """Documents as stored rows: (document, folder date) pairs, one file each."""
    rows = [(f"raw/orders/{d}/order-{i}.json", d, dt.datetime(2022, 3, 13, 10, i), json.dumps(doc))
            for i, (doc, d) in enumerate(items)]
    df = spark.createDataFrame(rows, "file_key string, folder_date string, landed_at timestamp, text string")
    parsed = df.withColumn("doc", F.from_json("text", DOCUMENT_SCHEMA))
    return parsed.select("file_key", "folder_date", "landed_at", "doc.*")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_golden_order_tables_and_report(spark):
    t = normalize.normalize_batch(docs(spark, (GOLDEN, D1)), D1)
    counts = {n: d.count() for n, d in t.as_dict().items()}
    assert counts == {"order_head": 1, "orders": 1, "order_items": 2, "items": 2, "shopper": 1,
                      "billing_address": 1}
    assert set(rows(report.order_report(t, D1))) == GOLDEN_REPORT


def test_second_order_same_shopper_and_products(spark):
    o2 = variant(order__M__id={"S": "O2"}, order__M__items__L__0__M__id={"S": "B2"},
                 order__M__items__L__1__M__id={"S": "B2"})
    t = normalize.normalize_batch(docs(spark, (GOLDEN, D1), (o2, D1)), D1)
    assert t.shopper.count() == 1 and t.items.count() == 2
    assert report.order_report(t, D1).count() == 4


def test_line_with_other_basket_id_is_missing_from_report(spark):
    d = variant(order__M__items__L__1__M__id={"S": "B9"})
    t = normalize.normalize_batch(docs(spark, (d, D1)), D1)
    assert t.order_items.count() == 2
    assert [r.item_name for r in report.order_report(t, D1).collect()] == ["lamp"]


def test_repeated_line_and_missing_quantity(spark):
    twice = copy.deepcopy(GOLDEN)
    twice["order"]["M"]["items"]["L"].insert(1, copy.deepcopy(twice["order"]["M"]["items"]["L"][0]))
    assert normalize.extract_order_items(docs(spark, (twice, D1)), D1).count() == 2
    no_q = variant(order__M__items__L__0__M__quantity=_DROP)
    q = [r.quantity for r in normalize.extract_order_items(docs(spark, (no_q, D1)), D1).collect()]
    assert sorted(q, key=str) == sorted([None, "3"], key=str)


def test_order_without_lines_gives_one_report_row(spark):
    for d in (variant(order__M__items__L=[]), variant(order__M__items=_DROP)):
        r = report.order_report(normalize.normalize_batch(docs(spark, (d, D1)), D1), D1).collect()
        assert len(r) == 1 and r[0].quantity is None and r[0].item_name is None


def test_same_name_and_quantity_fuse_only_in_distinct_report(spark):
    d = variant(order__M__items__L__1__M__name={"S": "lamp"}, order__M__items__L__1__M__quantity={"N": "2"})
    t = normalize.normalize_batch(docs(spark, (d, D1)), D1)
    assert report.order_report(t, D1).count() == 2
    assert report.order_report_distinct(t, D1).count() == 1


def _lake():
    return tempfile.mkdtemp(prefix="lake-")


def test_merge_mode_returning_rows_need_to_date_lookup(spark):
    lake = _lake()
    o2 = variant(order__M__id={"S": "O2"}, order__M__items__L__0__M__id={"S": "B2"},
                 order__M__items__L__1__M__id={"S": "B2"})
    for d, batch in ((D1, [(GOLDEN, D1)]), (D2, [(o2, D2)])):
        lk.merge_entities(spark, normalize.normalize_batch(docs(spark, *batch), d).as_dict(), lake)
    stored = pl.lake_tables(spark, lake)
    same = report.order_report(stored, D2, report.SAME_DAY).collect()
    assert len(same) == 2 and all(r.item_name is None and r.email is None and r.phoneNumber is None
                                  for r in same)
    filled = report.order_report(stored, D2, report.TO_DATE).collect()
    assert sorted(r.item_name for r in filled) == ["lamp", "pen"]


def test_next_day_status_change_adds_row_and_keeps_old(spark):
    lake = _lake()
    later = variant(status={"S": "SHIPPED"})
    pl.run_merge_day(spark, docs(spark, (GOLDEN, D1)), lake, None, D1)
    pl.run_merge_day(spark, docs(spark, (later, D2)), lake, None, D2)
    stored = lk.read_lake_table(spark, lake, "report").collect()
    assert len(stored) == 3
    new = [r for r in stored if r.status == "SHIPPED"]
    assert len(new) == 1 and all(new[0][c] is None for c in
                                 ["order_mount", "description", "tax_amount", "timestamp", "quantity",
                                  "item_name", "email", "phoneNumber"])


def test_null_key_merges_again_unless_null_safe(spark):
    no_email = variant(shopper__M__email=_DROP)
    shopper = normalize.extract_shopper(docs(spark, (no_email, D1)), D1)
    for null_safe, want in ((False, 2), (True, 1)):
        lake = _lake()
        for _ in range(2):
            lk.merge_insert_only(spark, shopper, lake, "shopper", lk.MERGE_KEYS["shopper"], null_safe)
        assert lk.read_lake_table(spark, lake, "shopper").count() == want


def test_report_merge_twice_and_price_change_ignored(spark):
    lake = _lake()
    t = normalize.normalize_batch(docs(spark, (GOLDEN, D1)), D1)
    r = report.order_report(t, D1)
    for _ in range(2):
        lk.merge_report(spark, r, lake)
        assert lk.read_lake_table(spark, lake, "report").count() == 2
    pricier = variant(order__M__items__L__0__M__price={"N": "4600"})
    lk.merge_entities(spark, t.as_dict(), lake)
    lk.merge_entities(spark, normalize.normalize_batch(docs(spark, (pricier, D2)), D2).as_dict(), lake)
    prices = {r.price for r in lk.read_lake_table(spark, lake, "items").where("id = 'P1'").collect()}
    assert prices == {"4000"}


def test_upsert_replaces_all_lines_of_a_staged_key(spark):
    path = os.path.join(_lake(), "serving")
    t = normalize.normalize_batch(docs(spark, (GOLDEN, D1)), D1)
    full = report.order_report(t, D1)
    serving.upsert_delete_insert(spark, full, path)
    assert serving.read_serving(spark, path).count() == 2
    serving.upsert_delete_insert(spark, full.where("item_name = 'pen'"), path)
    assert [r.item_name for r in serving.read_serving(spark, path).collect()] == ["pen"]


def test_wide_value_fails_before_any_change(spark):
    path = os.path.join(_lake(), "serving")
    t = normalize.normalize_batch(docs(spark, (GOLDEN, D1)), D1)
    serving.upsert_delete_insert(spark, report.order_report(t, D1), path)
    before = rows(serving.read_serving(spark, path))
    wide = variant(description={"S": "x"}, order__M__description={"S": "é" * 128 + "x"})
    tw = normalize.normalize_batch(docs(spark, (wide, D1)), D1)
    with pytest.raises(serving.ServingWidthError):
        serving.upsert_delete_insert(spark, report.order_report(tw, D1), path)
    assert rows(serving.read_serving(spark, path)) == before


def test_null_key_serving_rows_survive_sql_equality_upsert(spark):
    path = os.path.join(_lake(), "serving")
    no_merchant = variant(merchantId=_DROP)
    t = normalize.normalize_batch(docs(spark, (no_merchant, D1)), D1)
    r = report.order_report(t, D1)
    serving.upsert_delete_insert(spark, r, path, null_safe=False)
    serving.upsert_delete_insert(spark, r, path, null_safe=False)
    assert serving.read_serving(spark, path).count() == 4
    serving.upsert_delete_insert(spark, r, path, null_safe=True)
    assert serving.read_serving(spark, path).count() == 2


def test_append_mode_twice_doubles_lake_not_serving_and_replay_guard(spark):
    run = _lake()
    lake, path = f"{run}/lake", f"{run}/serving"
    batch = docs(spark, (GOLDEN, D1))
    for _ in range(2):
        assert pl.run_append_day(spark, batch, lake, path, D1).status == "done"
    assert lk.read_lake_table(spark, lake, "order_items").count() == 4
    assert serving.read_serving(spark, path).count() == 2
    lake2 = f"{run}/lake2"
    pl.run_append_day(spark, batch, lake2, path, D1, skip_existing=True)
    assert pl.run_append_day(spark, batch, lake2, path, D1, skip_existing=True).status == "skipped"
    assert lk.read_lake_table(spark, lake2, "order_items").count() == 2


def test_empty_or_missing_day_writes_nothing(spark):
    run = _lake()
    empty = scan_daily_folder(spark, f"{run}/raw", D1)
    assert empty.count() == 0
    assert pl.run_append_day(spark, empty, f"{run}/lake", f"{run}/serving", D1).status == "empty"
    assert pl.run_merge_day(spark, empty, f"{run}/lake", f"{run}/serving", D1).status == "empty"
    assert not os.path.exists(f"{run}/lake") and not os.path.exists(f"{run}/serving")


def test_daily_folder_of_json_files_round_trips(spark):
    run = _lake()
    folder = os.path.join(run, "raw", D1)
    os.makedirs(folder)
    with open(os.path.join(folder, "order-1.json"), "w") as f:
        json.dump(GOLDEN, f, indent=2)
    batch = scan_daily_folder(spark, os.path.join(run, "raw"), D1)
    assert set(rows(report.order_report(normalize.normalize_batch(batch, D1), D1))) == GOLDEN_REPORT


def test_a_day_is_parsed_once_and_malformed_files_end_it_first(spark):
    run = _lake()
    folder = os.path.join(run, "raw", D1)
    os.makedirs(folder)
    with open(os.path.join(folder, "order-1.json"), "w") as f:
        json.dump(GOLDEN, f, indent=2)
    batch = parse_daily_folder(spark, f"{run}/raw", D1, f"{run}/parsed")
    assert rows(batch) == rows(scan_daily_folder(spark, f"{run}/raw", D1))
    assert all(path.endswith(".parquet") for path in batch.inputFiles())
    assert parse_daily_folder(spark, f"{run}/raw", "1999-01-01", f"{run}/nothing").isEmpty()
    # Made up for the test: a file that was cut off while it was written.
    with open(os.path.join(folder, "order-2.json"), "w") as f:
        f.write(json.dumps(GOLDEN)[:50])
    with pytest.raises(Exception, match="(?i)malformed"):
        parse_daily_folder(spark, f"{run}/raw", D1, f"{run}/again")


def test_merge_backfill_equals_day_by_day(spark, sf001):
    docs_all = spark.read.parquet(os.path.join(sf001, "order_docs.parquet"))
    dates = sorted(r[0] for r in docs_all.select("folder_date").distinct().collect())[:6]
    subset = docs_all.where(F.col("folder_date").isin(dates))
    daily, bulk = _lake(), _lake()
    for d in dates:
        pl.run_merge_day(spark, subset.where(F.col("folder_date") == d), daily, None, d)
    pl.backfill_merge(spark, subset, bulk)
    for table in lk.MERGE_KEYS.keys() | {"report"}:
        a = lk.read_lake_table(spark, daily, table)
        b = lk.read_lake_table(spark, bulk, table)
        assert rows(a) == rows(b), table

