"""Run a function over the texts of a DataFrame, a small Arrow slice at a time.

Only the columns named are read; extra columns of any name stay out of the way.
Tasks hold one slice at a time, so memory does not depend on how many rows a
partition has.  Every function is a pure function of its rows, so a lost task
is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.llm.words import chunks


def map_texts(rows: DataFrame, keep: str | list[str], text: str, columns: str,
              work: Callable[..., dict], given: Sequence[Column | str] = ()) -> DataFrame:
    """The column or columns to `keep` and the new `columns` (a DDL list), which `work` computes from a slice of texts.

    `work` also gets the same rows' slice of every column in `given`.
    """
    keep = [keep] if isinstance(keep, str) else keep
    new = T.StructType.fromDDL(columns)
    out = T.StructType([*(T.StructField(c, rows.schema[c].dataType) for c in keep), *new])
    types = to_arrow_schema(out)

    def run(batches):
        for batch in batches:
            for at, texts in chunks(batch.column(len(keep))):
                made = work(texts, *(c.slice(at, len(texts)) for c in batch.columns[len(keep) + 1:]))
                arrays = [batch.column(i).slice(at, len(texts)).cast(types.field(i).type) for i in range(len(keep))]
                arrays += [pa.array(made[f.name], types.field(i).type) for i, f in enumerate(new, len(keep))]
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return rows.select(*keep, F.col(text).cast("string"), *given).mapInArrow(run, out)


def map_rows(rows: DataFrame, text: str, work: Callable[[pa.RecordBatch, pa.Array], pa.RecordBatch]) -> DataFrame:
    """`rows` with the same columns, each slice replaced by what `work` makes of it and its texts."""
    position, types = rows.columns.index(text), to_arrow_schema(rows.schema)

    def run(batches):
        for batch in batches:
            for at, texts in chunks(batch.column(position)):
                made = work(batch.slice(at, len(texts)), texts)
                yield pa.RecordBatch.from_arrays(
                    [made.column(i).cast(t.type) for i, t in enumerate(types)], names=types.names)

    return rows.mapInArrow(run, rows.schema)
