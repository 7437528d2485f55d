"""Raw JSON files ingested as they land, one batch each, with stops between any two writes."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ordermill.operators import normalize, report, serving
from ordermill.sources.landed import landed_document_rows
from ordermill.streaming import jobs, raw_files
from tests.helpers import spark_rows


class Stopped(Exception):
    """Stands for a lost job; raised by the tests only."""


def one_by_one(spark, files):
    """Each file's distinct report, from a batch of that file alone."""
    docs, found = landed_document_rows(files).cache(), None
    for r in files.select("file_key", F.date_format("landed_at", "yyyy-MM-dd").alias("day")).collect():
        batch = normalize.normalize_batch(docs.where(F.col("file_key") == r.file_key), r.day)
        rows = report.order_report_distinct(batch, r.day).select(F.lit(r.file_key).alias("file_key"), "*")
        found = rows if found is None else found.unionByName(rows)
    return found


def test_every_landed_file_is_a_batch_of_its_own(spark, odd, tmp_path):
    files = spark.read.parquet(f"{odd}/landed_files.parquet").orderBy("landed_at").limit(12)
    files.write.parquet(f"{tmp_path}/files")
    files = spark.read.parquet(f"{tmp_path}/files")
    stream = spark.readStream.schema(files.schema).parquet(f"{tmp_path}/files")
    found = jobs.json_stream_ingest(spark, odd, stream)
    assert spark_rows(found) == spark_rows(one_by_one(spark, files)) and found.count() > 0


def document(order: str, item: str, status: str = "PENDING") -> dict:
    """An order document made up for the test."""
    line = {"M": {"id": {"S": f"b{order}"}, "reference": {"S": item}, "name": {"S": item}, "quantity": {"N": 2}}}
    return {"customerId": {"S": "c"}, "merchantId": {"S": "m"}, "status": {"S": status}, "shopper": {"M": {"id": {"S": "s"}}},
            "order": {"M": {"id": {"S": order}, "orderAmount": {"N": 1.50}, "items": {"L": [line]}}}}


@pytest.mark.parametrize("write", [1, 4, 9, 10])
def test_a_stopped_stream_goes_on_without_losing_or_repeating_a_file(spark, odd, tmp_path, monkeypatch, write):
    folder, run = tmp_path / "in" / "2022 04", f"{tmp_path}/run"
    os.makedirs(folder)
    serving.create_serving_table(spark, spark.createDataFrame([], serving.SERVING_SCHEMA), f"{run}/serving")
    stream = raw_files.json_file_stream(spark, str(tmp_path / "in"))
    (folder / "a b.json").write_text(json.dumps(document("1", "pen"), indent=1))
    (folder / "broken.json").write_text('{"order":')
    jobs.json_stream_ingest(spark, odd, stream, run)
    (folder / "c+.JSON").write_text(json.dumps(document("1", "pen")) + "\r\n" + json.dumps(document("2", "ink")))

    calls = []
    with monkeypatch.context() as patch:
        for module, name in ((raw_files, "write_replacing"), (serving, "publish"), (raw_files, "remove_own_dir")):
            def stopping(*args, real=getattr(module, name)):
                calls.append(1)
                if len(calls) == write:
                    raise Stopped
                return real(*args)

            patch.setattr(module, name, stopping)
        with pytest.raises(Exception, match="Stopped"):
            jobs.json_stream_ingest(spark, odd, stream, run)
    for _ in range(2):
        rows = jobs.json_stream_ingest(spark, odd, stream, run).collect()
        assert sorted((r.file_key, r.order_id, r.item_name, r.order_mount, r.quantity) for r in rows) == [
            ("2022 04/a b.json", "1", "pen", "1.5", "2"), ("2022 04/c+.JSON", "1", "pen", "1.5", "2"), ("2022 04/c+.JSON", "2", "ink", "1.5", "2")]
    assert sorted(r.order_id for r in serving.read_serving(spark, f"{run}/serving").collect()) == ["1", "2"]
    assert [(r.file_key, r.reason) for r in spark.read.parquet(f"{run}/quarantine").collect()] == [("2022 04/broken.json", "malformed")]
    assert raw_files.read_ingested(spark, run, "order_items").count() == 3
