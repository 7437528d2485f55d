"""Pack tokenized documents into as few sequences as possible without cutting those that fit into one.

Only a document longer than a sequence is cut: into whole sequences, which need
no packing, and a rest.  Documents and rests are placed by the sum of squares:
with N(g) open sequences that have g places left, each goes where the sum of
all N(g)² becomes smallest, which keeps gaps of every size at hand.  The
longest are placed first, and a new sequence is opened only when none has room,
so that the short ones fill what the long ones leave.

Documents are dealt into groups of some 16 million tokens by a hash of their
place in the stored token table, and each group is packed by itself.  The
number of groups grows with the corpus, never their size, and a group leaves
about one sequence that is not full.  A group is packed in an order that has no
ties, so a task that runs again gives the same sequences.

Defined results: a null or empty text is its end mark alone; repeated rows and
rows with null ids are packed like any other; an empty table gives no pieces;
extra columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.llm.packing import tokenize

SEQUENCE = 4096
GROUP_TOKENS = 16_000_000


class SumOfSquares:
    """Places pieces in sequences of `length`; only the sequences that are not full are kept."""

    def __init__(self, length: int):
        self.length, self.opened = length, 0
        self.with_gap: list[list[int]] = [[] for _ in range(length)]
        self.count = np.zeros(length, np.int64)

    def open(self) -> int:
        self.opened += 1
        return self.opened - 1

    def place(self, size: int) -> tuple[int, int]:
        """(sequence, offset) of a piece that is shorter than a sequence."""
        gaps = self.count[size:]
        # Moving a sequence from gap g to g - size changes the sum by 2 (N(g - size) - N(g) + 1); a full one leaves it.
        growth = 2 * (self.count[:self.length - size] - gaps + 1)
        growth[0] = 1 - 2 * gaps[0]
        possible = np.flatnonzero(gaps)
        if len(possible):
            gap = size + int(possible[growth[possible].argmin()])
            sequence = self.with_gap[gap].pop()
            self.count[gap] -= 1
        else:
            gap, sequence = self.length, self.open()
        if gap > size:
            self.with_gap[gap - size].append(sequence)
            self.count[gap - size] += 1
        return sequence, self.length - gap


def pack_whole(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE,
               group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """One row per piece: the document, the piece's place in it and in its sequence, and its ids (little-endian, 32 bits)."""
    stored = tokenize(docs, tokenizer, key, text)
    total = stored.agg(F.sum("n_ids")).first()[0] or 0
    place = ["file", "first", "before"]  # no two documents share it
    groups = (stored.repartition(max(1, math.ceil(total / group_tokens)), *place)
              .sortWithinPartitions((F.col("n_ids") % length).desc(), *place)
              .select("key", "ids", F.spark_partition_id().alias("group")))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           *T.StructType.fromDDL("piece int, start long, length long, sequence_id long, offset long, ids binary")])
    arrow = to_arrow_schema(schema)

    def run(batches):
        packer = SumOfSquares(length)
        for batch in batches:
            rows = []
            for i, (ids, group) in enumerate(zip(batch.column(1), batch.column(2).to_pylist(), strict=True)):
                data = memoryview(ids.as_buffer())
                n = len(data) // 4
                for piece, start in enumerate(range(0, n, length)):
                    size = min(length, n - start)
                    sequence, offset = packer.place(size) if size < length else (packer.open(), 0)
                    rows.append((i, piece, start, size, (group << 32) + sequence, offset, data[4 * start:4 * (start + size)].tobytes()))
            if rows:
                at, *values = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at)).cast(arrow.field(0).type),
                     *(pa.array(v, arrow.field(j).type) for j, v in enumerate(values, 1))], names=arrow.names)

    return groups.mapInArrow(run, schema)
