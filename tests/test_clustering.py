"""Files clustered by two keys: even in size, and few of them to read for any value of either key."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ordermill.operators.clustering import two_key_files, write_files
from ordermill.plans.serving_jobs import serving_two_key_clustering
from ordermill.session import list_data_files, new_run_dir
from ordermill.sources.tables import serving_report
from tests.helpers import spark_rows


def assert_clustered(rows, clustered, files):
    assert spark_rows(clustered.drop("file_no")) == spark_rows(rows)
    found = [(r["a"], r["b"], r["file_no"]) for r in clustered.collect()]
    sizes = Counter(file for *_, file in found)
    assert all(0 <= file < files and size <= math.ceil(2 * len(found) / files) for file, size in sizes.items())
    for key in (0, 1):
        held = defaultdict(list)
        for row in found:
            if row[key] is not None:
                held[row[2]].append(row[key].encode())
        ranges = [(min(values), max(values)) for values in held.values()]
        for name, n in Counter(row[key] for row in found if row[key] is not None).items():
            read = sum(low <= name.encode() <= high for low, high in ranges)
            assert read <= 3 * math.sqrt(files) + 2 * files * n / len(found), (key, name, read)


@pytest.mark.parametrize("n, files", [(3000, 64), (3000, 7), (500, 2), (40, 64), (65, 64), (1, 5), (0, 4), (100, 1)])
def test_every_value_lies_in_few_files(spark, n, files):
    # A third of the rows are alike, and some have no value.
    a = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 50 != 1, F.concat(F.lit("é"), (F.xxhash64("id") % 400).cast("string")))
    b = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 70 != 1, (F.xxhash64("id", F.lit(1)) % 30).cast("string"))
    rows, run = spark.range(n).select(a.alias("a"), b.alias("b"), F.lit("x").alias("other")), new_run_dir(spark, "clustered")
    placed = two_key_files(spark, rows, "a", "b", files, run)
    write_files(placed, f"{run}/files")
    clustered = spark.read.schema(placed.schema).parquet(f"{run}/files")
    assert_clustered(rows, clustered, files)
    for row in clustered.select("file_no").distinct().collect():
        assert len(list_data_files(spark, f"{run}/files/file_no={row.file_no}")) == 1


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_serving_table_is_clustered_by_customer_and_merchant(spark, request, which):
    tables = request.getfixturevalue(which)
    names = {"customer_id": "a", "merchant_id": "b"}
    clustered = serving_two_key_clustering(spark, tables).withColumnsRenamed(names)
    assert_clustered(serving_report(spark, tables).withColumnsRenamed(names), clustered, 64)
