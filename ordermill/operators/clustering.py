"""Clustering a table's files by two keys, so that a lookup by either reads few of them.

Sorting by one key leaves the values of the other in every file.  Here the rows
are first cut by the first key into about as many slabs as the square root of
the number of files, and each slab is then cut by the second key into files.
A value of either key lies in about the square root of all files, plus those
that its own rows fill, and the least and greatest values that Parquet keeps for
each file let readers skip the others.

Cuts go by a row's exact place in the order, not by its value, so all files are of
one size even where a value holds a third of the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: `monotonically_increasing_id` holds the task above this bit and the row within the task below.
_TASK_BIT = 33
#: The file of a row by its place in the order.
_FILE = "_place * {} div _total"


def _in_order(spark: SparkSession, rows: DataFrame, keys: list[str], folder: str) -> DataFrame:
    """Rows with their place in the order of `keys`, from 0, as `_place`, and the number of all rows as `_total`.

    Equal rows are told apart by a number, so that tasks share them.  The sorted rows are written to `folder`, as
    places have to stay the same when a task is repeated.
    """
    (rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys, "_tie").sortWithinPartitions(*keys, "_tie")
     .drop("_tie").withColumn("_id", F.monotonically_increasing_id()).write.parquet(folder))
    stored = spark.read.schema(rows.withColumn("_id", F.lit(0).cast("bigint")).schema).parquet(folder)
    stored = stored.withColumn("_task", F.shiftright("_id", _TASK_BIT))
    # One row for each task that wrote, whatever the size of the table.
    tasks = stored.groupBy("_task").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_task")) - F.col("_n")
    tasks = tasks.select("_task", before.alias("_start"), F.sum("_n").over(Window.partitionBy()).alias("_total"))
    place = F.col("_start") + F.col("_id").bitwiseAND(F.lit((1 << _TASK_BIT) - 1))
    return stored.join(F.broadcast(tasks), "_task").withColumn("_place", place).drop("_task", "_start", "_id")


def two_key_files(spark: SparkSession, rows: DataFrame, first: str, second: str, files: int, scratch: str) -> DataFrame:
    """Rows with the number of the file that each belongs to, from 0 to `files` - 1, as `file_no`.

    With N rows, files hold N / `files` of them, rounded down or up.  A value found in r rows lies within the range of
    at most 3 * sqrt(files) + 2 * files * r / N files.  Nulls are placed like a value below all others.  Sorted rows
    are kept in `scratch` until the result has been written.
    """
    slabs = max(1, round(math.sqrt(files)))
    sliced = _in_order(spark, rows, [first], f"{scratch}/first").withColumn("_slab", F.expr(f"({_FILE.format(files)}) * {slabs} div {files}"))
    placed = _in_order(spark, sliced.drop("_place", "_total"), ["_slab", second], f"{scratch}/second")
    return placed.withColumn("file_no", F.expr(_FILE.format(files)).cast("int")).drop("_slab", "_place", "_total")


def write_files(rows: DataFrame, path: str) -> None:
    """Write each `file_no` as one file in a folder of its own."""
    rows.repartition("file_no").write.option("maxRecordsPerFile", 0).partitionBy("file_no").parquet(path)
