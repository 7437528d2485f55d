"""Landed-file parsing and arrival events, checked against brute-force Python versions."""

from __future__ import annotations

import json
import os
import urllib.parse
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ordermill.plans import inbox


def _documents(body: str):
    """The parsing rules written plainly with Python's strict json module."""
    b = body[1:] if body.startswith("﻿") else body
    b = b.replace("\r\n", "\n")
    try:
        v = json.loads(b)
        if isinstance(v, dict):
            return [v]
        if isinstance(v, list):
            return v if v and all(isinstance(x, dict) for x in v) else None
        return None
    except ValueError:
        pass
    lines = [x for x in b.split("\n") if x.strip()]
    out = []
    for x in lines:
        try:
            v = json.loads(x)
        except ValueError:
            return None
        if not isinstance(v, dict):
            return None
        out.append(v)
    return out or None


def _s(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d if isinstance(d, str) or d is None else json.dumps(d)


def _expected(tables: str):
    rows, bad = Counter(), Counter()
    for r in pq.read_table(os.path.join(tables, "landed_files.parquet")).to_pylist():
        docs = _documents(r["body"])
        if docs is None:
            reason = "empty" if not r["body"].lstrip("﻿").strip() else "malformed"
            bad[(r["file_key"], r["bucket"], reason, r["size_bytes"])] += 1
            continue
        for i, d in enumerate(docs):
            order = d.get("order", {}).get("M", {}) if isinstance(d.get("order"), dict) else {}
            items = order.get("items")
            lst = items.get("L") if isinstance(items, dict) else None
            rows[(r["file_key"], i, _s(d, "merchantId", "S"), _s(d, "customerId", "S"),
                  _s(d, "status", "S"), _s(order, "id", "S"), _s(d, "shopper", "M", "id", "S"),
                  len(lst) if isinstance(lst, list) else None)] += 1
    return rows, bad


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_landed_files_match_python_parser(spark, request, which):
    tables = request.getfixturevalue(which)
    want_rows, want_bad = _expected(tables)
    got_rows = Counter(tuple(r) for r in inbox.read_landed_files(spark, tables).collect())
    got_bad = Counter(tuple(r) for r in inbox.quarantine_bad_files(spark, tables).collect())
    assert got_rows == want_rows
    assert got_bad == want_bad


def test_miscased_keys_found(spark, odd):
    want = set()
    for r in pq.read_table(os.path.join(odd, "landed_files.parquet")).to_pylist():
        for i, d in enumerate(_documents(r["body"]) or []):
            for k in d:
                for s in ["merchantId", "customerId", "status", "shopper", "order"]:
                    if k.lower() == s.lower() and k != s:
                        want.add((r["file_key"], i, k, s))
    got = {tuple(r) for r in inbox.detect_miscased_keys(spark, odd).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_arrival_manifest_decodes_every_record(spark, request, which):
    tables = request.getfixturevalue(which)
    want = Counter()
    for e in pq.read_table(os.path.join(tables, "arrival_events.parquet")).to_pylist():
        for i, rec in enumerate(e["Records"]):
            key = urllib.parse.unquote_plus(rec["s3"]["object"]["key"], errors="strict")
            bucket = rec["s3"]["bucket"]["name"]
            want[(e["event_id"], i, rec["eventName"], bucket, key, key.rsplit("/", 1)[-1],
                  f"{bucket}/{key}", rec["s3"]["object"]["size"])] += 1
    got = Counter((r.event_id, r.record_index, r.event_name, r.bucket, r.key, r.file_name, r.path, r.size)
                  for r in inbox.arrival_manifest(spark, tables).collect())
    assert got == want


def test_form_decoding_of_plus_and_percent(spark):
    from pyspark.sql import functions as F

    from ordermill.functions.tags import form_decode
    row = spark.createDataFrame([("in/a+b%2B.json",)], "k string").select(
        form_decode(F.col("k")).alias("k"), F.substring_index(form_decode(F.col("k")), "/", -1).alias("f")).first()
    assert (row.k, row.f) == ("in/a b+.json", "a b+.json")
