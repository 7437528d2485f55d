"""Bring an append-mode lake back to what its documents yield.

A replayed run leaves rows twice, a half-finished one leaves some out.  Each
date's stored rows are compared with the rows that its documents yield by a
fingerprint: their number and two sums of row hashes, which ignore the order of
rows but count copies.  Only partitions whose fingerprints differ are written
anew, so right partitions keep their files and a second repair writes nothing.
A partition without documents is moved aside into the table's hidden
``_superseded`` folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators import normalize, report
from ordermill.operators.lake import read_lake_table, table_path
from ordermill.operators.spreading import distinct_by_date
from ordermill.schemas import lake_schema
from ordermill.session import rename

OUTCOME = "table_name string, date string, rows_before bigint, rows_after bigint, rewritten boolean"


def fingerprints(rows: DataFrame) -> DataFrame:
    """For each date the number of rows and two sums of their hashes."""
    columns = [c for c in rows.columns if c != "date"]
    # Hashes pass over nulls, so which columns are null is hashed too.
    shape = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in columns])

    def total(seed: int):
        return F.sum(F.xxhash64(F.lit(seed), shape, *columns).cast("decimal(38,0)"))

    return rows.groupBy("date").agg(F.count("*").alias("n"), total(1).alias("a"), total(2).alias("b"))


def expected_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The seven lake tables that append mode makes of documents with a folder date, each row once, spread by date."""
    tables = normalize.normalize_batch(docs, F.col("folder_date"), distinct_by_date).as_dict()
    narrow = normalize.report_inputs(docs, F.col("folder_date"))
    return tables | {"report": report.distinct_report_by_date(narrow)}


def repair_table(spark: SparkSession, lake: str, table: str, expected: DataFrame) -> list[tuple]:
    """Rewrite the partitions of a lake table that differ from the `expected` rows; one tuple as in OUTCOME per date."""
    want, have = fingerprints(expected).alias("want"), fingerprints(read_lake_table(spark, lake, table)).alias("have")
    same = F.col("want.n").eqNullSafe(F.col("have.n")) & (F.col("want.a") == F.col("have.a")) & (F.col("want.b") == F.col("have.b"))
    # One row for each partition of the table.
    found = want.join(have, "date", "full").select(
        "date", F.coalesce("have.n", F.lit(0)), F.coalesce("want.n", F.lit(0)), ~F.coalesce(same, F.lit(False))).collect()
    wrong = [date for date, _, after, differs in found if differs and after]
    if wrong:
        columns = lake_schema(table).names
        (expected.where(F.col("date").isin(wrong)).select(*columns).hint("rebalance", "date")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(table_path(lake, table)))
    for date, _, after, _ in found:
        if not after:
            base = table_path(lake, table)
            rename(spark, f"{base}/date={date}", f"{base}/_superseded/{uuid.uuid4().hex[:12]}/date={date}")
    return [(table, *row) for row in found]


def repair_lake(spark: SparkSession, docs: DataFrame, lake: str, expected: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Repair all seven tables; one row per table and date with its rows before and after, and whether it was wrong."""
    outcome = [row for table, rows in (expected or expected_tables(docs)).items() for row in repair_table(spark, lake, table, rows)]
    return spark.createDataFrame(outcome, OUTCOME)
