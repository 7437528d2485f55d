"""Dealing rows to tasks by date, so that what groups, joins and writes them by date needs no shuffle of its own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Of all shuffle partitions, one in so many takes rows of the same date.
DATES_AT_ONCE = 16

_UUID = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed(text: Column) -> Column:
    """Text as bytes for a shuffle: a UUID takes 17 instead of 36, other text stays as it is.

    Equal values stay equal and different ones different, as no text has the byte FF that packed UUIDs begin with.
    """
    return F.when(text.rlike(_UUID), F.unhex(F.concat(F.lit("ff"), F.replace(text, F.lit("-"), F.lit(""))))).otherwise(text.cast("binary"))


def unpacked(data: Column) -> Column:
    """The text that `packed` made the bytes of."""
    digits = F.lower(F.hex(data))
    groups = [F.substring(digits, start, length) for start, length in ((3, 8), (11, 4), (15, 4), (19, 4), (23, 12))]
    return F.when(F.hex(F.substring(data, 1, 1)) == "FF", F.concat_ws("-", *groups)).otherwise(data.cast("string"))


def _ids(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c == "id" or c.endswith("_id")]


def pack_ids(rows: DataFrame) -> DataFrame:
    """The rows with the values of all id columns packed."""
    return rows.withColumns({c: packed(F.col(c)) for c in _ids(rows)})


def unpack_ids(rows: DataFrame) -> DataFrame:
    """The rows with the values of all id columns as text again."""
    return rows.withColumns({c: unpacked(F.col(c)) for c in _ids(rows)})


def spread(rows: DataFrame, date: str, columns: list[str], part: str = "_part") -> DataFrame:
    """The rows shuffled once, by `date` and a new column `part`, which divides a date by the hash of `columns`.

    Grouping by both columns and more, or joining on them with rows spread by equal values, happens in place.  A date
    goes to a few tasks only, which write few files for it.
    """
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // DATES_AT_ONCE)
    return gather(rows.withColumn(part, F.pmod(F.xxhash64(*columns), F.lit(parts))), date, part)


def gather(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows shuffled once by `columns`; grouping by these and more, or joining on them with rows gathered alike, happens in place."""
    # Else Spark shuffles rows again for a join on more columns than these.
    rows.sparkSession.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return rows.repartition(*columns)


def distinct_by_date(rows: DataFrame) -> DataFrame:
    """Distinct rows, spread by their ``date``.

    Rows with the same first column stay together, where its value takes little room in a compressed shuffle.
    """
    return unpack_ids(spread(pack_ids(rows), "date", rows.columns[:1]).distinct().drop("_part"))
