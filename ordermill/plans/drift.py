"""Which attributes raw order files hold, and whether the fixed document schema knows them.

A fixed schema silently drops attributes it does not name, so new or changed
ones only show in the raw text.  Each task counts the attributes of its own
documents; only one row per attribute and task is shuffled.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.schemas import DOCUMENT_SCHEMA
from ordermill.sources.landed import landed_documents
from ordermill.sources.tables import read_table


class JsonObject(list):
    """An object's (key, value) pairs; a key may come twice."""


def kind_of(value: object) -> str:
    if value is None:
        return "null"
    kinds = {str: "string", bool: "boolean", float: "number", JsonObject: "object", list: "array"}
    return kinds[type(value)]


def values_inside(text: str) -> set[tuple[str, str]]:
    """(path, kind) of every value inside a JSON document."""
    # Numbers are not needed, only that they are some.
    document = json.loads(text, strict=False, object_pairs_hook=JsonObject, parse_int=lambda _: 0.0, parse_float=lambda _: 0.0)
    found, waiting = set(), [("", document)]
    while waiting:
        prefix, value = waiting.pop()
        for key, inner in value if isinstance(value, JsonObject) else (("[]", v) for v in value):
            found.add((prefix + key, kind_of(inner)))
            if isinstance(inner, list):
                waiting.append((f"{prefix}{key}.", inner))
    return found


def schema_values(fields: T.DataType, prefix: str = "") -> Iterator[tuple[str, str]]:
    """(path, kind) of every value that a schema names."""
    inner = [(f.name, f.dataType) for f in fields] if isinstance(fields, T.StructType) else [("[]", fields.elementType)]
    for name, kind in inner:
        nested = isinstance(kind, (T.StructType, T.ArrayType))
        yield prefix + name, "object" if isinstance(kind, T.StructType) else "array" if nested else "string"
        if nested:
            yield from schema_values(kind, f"{prefix}{name}.")


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attribute path and kind of value in raw files: documents that have it, the first file, and whether it is known."""
    docs = landed_documents(read_table(spark, tables_dir, "landed_files")).select("file_key", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[tuple[str, str], tuple[int, str]] = {}
            for file_key, text in zip(batch["file_key"], batch["text"], strict=True):
                for value in values_inside(text):
                    n, first = seen.get(value, (0, file_key))
                    seen[value] = n + 1, min(first, file_key)
            yield pd.DataFrame([(*value, *counts) for value, counts in seen.items()], columns=["path", "kind", "n_docs", "first_file_key"])

    found = (docs.mapInPandas(count, "path string, kind string, n_docs long, first_file_key string")
             .groupBy("path", "kind").agg(F.sum("n_docs").alias("n_docs"), F.min("first_file_key").alias("first_file_key")))
    schema = spark.createDataFrame(list(schema_values(DOCUMENT_SCHEMA)), "path string, expected string")
    return (found.join(F.broadcast(schema), "path", "left")  # one row for each field of the fixed schema
            .select("path", "kind", "n_docs", "first_file_key",
                    (F.col("expected").isNotNull() & F.col("kind").isin("null") | F.coalesce(F.col("expected") == F.col("kind"), F.lit(False)))
                    .alias("known")))
