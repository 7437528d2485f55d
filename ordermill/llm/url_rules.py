"""Allow or block URLs by rules on host and path, as a range join that reads both sides in order.

A host is written with its labels reversed (`www.example.net` as
`net.example.www.`), so that a rule's host covers one interval of keys: itself
and its subdomains.  URLs are dealt out by key range, each range in one task;
a rule goes to every range that its interval touches.  A task then reads its
URLs and rules in key order and keeps a stack of the rules whose interval is
open.  Intervals nest, so the stack holds only hosts that contain the current
one, whatever the number of rules.

A rule fits when the URL's path starts with the rule's path.  Of the fitting
rules, the one with the longest host wins, then the longest path, then `block`.

Defined results: null URLs and those without `://` have an empty host and path
and get the default verdict; repeated rows are each judged; an empty table
gives an empty result; extra columns are ignored; so are rules without a host.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

DEFAULT = "allow"
#: URLs in a range, and URLs read to place the borders; neither changes a verdict.
RANGE_ROWS, BORDER_ROWS = 100_000, 20_000
#: Sorts after every key that starts with the text before it.
LAST = "\U0010ffff"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only), and path without query or fragment; both empty without `://`."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def host_key(host: Column) -> Column:
    return F.when(host == "", "").otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def sweep(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(id, host, path, rule, verdict) of each URL of rows sorted by range, key and kind, rules before URLs.

    A row is (range, key, is a URL, id, host, path, verdict of a rule).
    """
    cell, active = None, []
    for now, key, is_url, row_id, host, path, verdict in rows:
        if now != cell:
            cell, active = now, []
        while active and not key.startswith(active[-1][0]):
            active.pop()
        if not is_url:
            if not active or active[-1][0] != key:
                active.append((key, []))
            active[-1][1].append((path, host, verdict))
            continue
        rule = None
        for _, rules in reversed(active):
            fitting = [r for r in rules if path.startswith(r[0])]
            if fitting:
                rule = max(fitting, key=lambda r: (len(r[0]), r[2]))
                break
        yield row_id, host, path, rule and rule[1] + rule[0], rule[2] if rule else None


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = DEFAULT) -> DataFrame:
    """One row per page: host, path, the rule that decides, if any, and the verdict.

    `rules` has the columns host, path and verdict.
    """
    host, path = split_url(F.col("url"))
    urls = (pages.select(F.col(key).alias("id"), F.col(url).cast("string").alias("url"))
            .select("id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
            .withColumn("key", host_key(F.col("host"))))
    # Rows of one key are told apart by a hash, so that a host with very many pages fills several ranges.
    place = F.concat("key", F.lit(" "), F.lpad(F.hex(F.xxhash64("id", "path")), 16, "0"))
    n = pages.count()
    ranges = n // RANGE_ROWS + 1
    drawn = urls.select(place.alias("p")).sample(min(1.0, BORDER_ROWS / max(n, 1)), seed=1).orderBy("p").toArrow()["p"].to_pylist()
    borders = sorted({drawn[len(drawn) * i // ranges] for i in range(1, ranges)}) if drawn else []

    @F.pandas_udf("long")
    def range_of(places):
        return places.map(lambda p: bisect_right(borders, p))

    marked = urls.select(range_of(place).alias("range"), "key", F.lit(True).alias("is_url"), "id", "host", "path",
                         F.lit(None).cast("string").alias("verdict"))
    known = rules.where("host != ''").select(host_key(F.lower("host")).alias("key"), F.lower("host").alias("host"),
                                             F.coalesce("path", F.lit("")).alias("path"), "verdict").distinct()
    spread = known.select(F.explode(F.sequence(range_of("key"), range_of(F.concat("key", F.lit(LAST))))).alias("range"), "key",
                          F.lit(False).alias("is_url"), F.lit(None).cast(pages.schema[key].dataType).alias("id"), "host", "path", "verdict")
    schema = T.StructType([T.StructField(key, pages.schema[key].dataType),
                           *T.StructType.fromDDL("host string, path string, rule string, verdict string")])
    arrow = to_arrow_schema(schema)

    def run(batches):
        def rows():
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        made = []
        for row in sweep(rows()):
            made.append((*row[:4], row[4] or default))
            if len(made) == 10_000:
                yield batch_of(made)
                made = []
        if made:
            yield batch_of(made)

    def batch_of(made):
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*made, strict=True), arrow, strict=True)],
                                          names=arrow.names)

    return (marked.unionByName(spread).repartition(ranges, "range").sortWithinPartitions("range", "key", "is_url")
            .mapInArrow(run, schema))
