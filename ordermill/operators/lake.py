"""The date-partitioned Parquet lake: appends, insert-only merges, reads by date.

Each lake table lives at ``<lake>/<table>`` partitioned by ``date`` (text
``yyyy-MM-dd``) and is always read with its schema, so ``date`` stays text
and a missing table reads as empty.

The insert-only merge never updates a stored row: a source row enters only
if no stored row of any date equals it on the merge key.  It is a left-anti
join against the key columns of the whole table, then an append.  Key
equality is null-safe by default so that a row with a null key part is not
inserted again on every run.  A source spanning several dates is merged as
if its dates ran one after another: per key, only rows of its earliest
new date enter, and rows of one date sharing a key all enter.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.spreading import pack_ids, spread, unpack_ids
from ordermill.schemas import MERGE_KEYS, REPORT_KEY, lake_schema
from ordermill.session import path_exists, run_together


def table_path(lake: str, table: str) -> str:
    return f"{lake.rstrip('/')}/{table}"


def read_lake_table(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """A stored lake table with its schema; empty when nothing was written yet."""
    schema = lake_schema(table)
    path = table_path(lake, table)
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_table_by_date(spark: SparkSession, lake: str, table: str, run_date: str) -> DataFrame:
    """One day of a stored table; the filter prunes partitions at planning time."""
    return read_lake_table(spark, lake, table).where(F.col("date") == F.lit(run_date))


def partition_exists(spark: SparkSession, lake: str, table: str, run_date: str) -> bool:
    return path_exists(spark, f"{table_path(lake, table)}/date={run_date}")


def write_partitioned(df: DataFrame, lake: str, table: str, spread_by_date: bool = False) -> None:
    """Append rows to a date-partitioned table (columns in the table's order).

    The rebalance hint lets adaptive execution size the output: small dates
    share a task and give one file, a very large date is split into several
    tasks instead of one, so file count and size follow the data.  Rows that
    are spread by date already are written where they are.
    """
    rows = df.select(*[f.name for f in lake_schema(table).fields])
    ((rows if spread_by_date else unpack_ids(pack_ids(rows).hint("rebalance", "date")))
     .write.mode("append").option("compression", "zstd").partitionBy("date").parquet(table_path(lake, table)))


def append_partitioned(df: DataFrame, lake: str, table: str, spread_by_date: bool = False) -> None:
    """Append rows to a date-partitioned table."""
    write_partitioned(df, lake, table, spread_by_date)


def append_tables(spark: SparkSession, tables: dict[str, DataFrame], lake: str, spread_by_date: bool = False) -> None:
    """Append rows to several tables."""
    run_together(spark, [partial(append_partitioned, df, lake, name, spread_by_date) for name, df in tables.items()])


def key_match(left: DataFrame, right: DataFrame, keys: list[str], null_safe: bool) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k]) if null_safe else (left[k] == right[k])
        cond = c if cond is None else cond & c
    return cond


def first_copies(df: DataFrame) -> DataFrame:
    """Each row once, on its first date; for rows that come on many dates, as products do, few of which are shuffled then.

    The first date of a key is that of its first row, so `first_date_rows` finds the same rows in these.
    """
    return df.groupBy(*[c for c in df.columns if c != "date"]).agg(F.min("date").alias("date"))


def first_date_rows(df: DataFrame, keys: list[str], distinct: bool = False) -> DataFrame:
    """Rows an insert-only merge of all dates in order would store: per key (nulls equal), those of its first date.

    Each key's dates are grouped from the keys alone, so a key that holds a large share of the rows is counted before the
    shuffle.  Only the later dates of keys that return are then matched with the rows, which are spread by date, as is
    the result.  With `distinct`, each row is kept once.
    """
    rows = pack_ids(df)
    if distinct and {*keys, "date"} == {*df.columns}:
        return unpack_ids(spread(rows.groupBy(*keys).agg(F.min("date").alias("date")), "date", keys[:1]).drop("_part"))
    dates = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.collect_set("date").alias("_dates")).where(F.size("_dates") > 1)
    returns = dates.withColumn("_later", F.explode(F.array_except("_dates", F.array(F.array_min("_dates"))))).drop("_dates")
    same = (F.col("date") == F.col("_later")) & (F.col("_part") == F.col("_later_part"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    rows = spread(rows.where("date is not null"), "date", keys[:1])
    returns = spread(returns, "_later", [f"_{keys[0]}"], "_later_part")
    return unpack_ids((rows.distinct() if distinct else rows).join(returns, same, "left_anti").drop("_part"))


def rows_to_merge(spark: SparkSession, source: DataFrame, lake: str, table: str, keys: list[str],
                  null_safe: bool = True, single_date: bool = False, distinct: bool = False) -> DataFrame:
    """Source rows an insert-only merge would add to the stored table.

    Several dates merged at once behave as consecutive daily merges: per key only the rows of its first date count,
    with `distinct` each once.
    """
    fresh = source if single_date else first_date_rows(source, keys, distinct)
    if path_exists(spark, table_path(lake, table)):
        stored = read_lake_table(spark, lake, table).select(*keys)
        fresh = fresh.join(stored, key_match(fresh, stored, keys, null_safe), "left_anti")
    return fresh


def merge_insert_only(spark: SparkSession, source: DataFrame, lake: str, table: str,
                      keys: list[str], null_safe: bool = True, single_date: bool = False, distinct: bool = False,
                      spread_by_date: bool = False) -> None:
    """Insert-only merge of `source` into a stored table on `keys`; a missing table counts as empty.

    The stored files are listed when the plan is made, so the anti-join
    never sees the rows this append adds.
    """
    spread_by_date = (spread_by_date or not single_date) and not path_exists(spark, table_path(lake, table))
    write_partitioned(rows_to_merge(spark, source, lake, table, keys, null_safe, single_date, distinct),
                      lake, table, spread_by_date)


def merge_entities(spark: SparkSession, tables: dict[str, DataFrame], lake: str,
                   null_safe: bool = True, single_date: bool = True) -> None:
    """Insert-only merge of all six entity tables, each on its merge key; of several dates each row counts once."""
    if not single_date:
        tables = tables | {"items": first_copies(tables["items"])}
    run_together(spark, [partial(merge_insert_only, spark, df, lake, name, MERGE_KEYS[name], null_safe, single_date, not single_date)
                         for name, df in tables.items()])


def merge_report(spark: SparkSession, report: DataFrame, lake: str, null_safe: bool = True,
                 single_date: bool = True, spread_by_date: bool = False) -> None:
    """Insert all lines of an unseen (customer, order, merchant, status) key, none of a seen one."""
    merge_insert_only(spark, report, lake, "report", REPORT_KEY, null_safe, single_date, spread_by_date=spread_by_date)
