"""Put the documents of several sources into one stream that keeps to target weights.

The text of each source is cut into blocks of equal size.  In the ideal stream
every source with weight w has had w * v blocks at time v, or all it has; when
a source runs out, the others go on with their weights scaled up, so every
document is in the stream exactly once.

The real stream gives whole slots to blocks.  Block k of a source is released
when the source's ideal part reaches k blocks, and due when it reaches k + 1.
Each slot goes to the released block that is due first.  Since the ideal stream
itself gives every block its room between the two, no block is ever late, and a
source is always less than one block away from its share.

The schedule depends on the sources' sizes alone.  It has a million blocks at
most: a block holds 65,536 characters, or a millionth of a larger corpus.

Defined results: rows without a source form a source of their own; null and
empty texts take one character of room; repeated rows each get a place; an
empty table gives an empty result; `arrange` passes all columns through,
whatever their names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_CHARS, MOST_BLOCKS = 65_536, 1_000_000
#: Without given weights, a source's weight is its size to this power, which favours small sources.
TEMPERATURE = 0.7
#: Documents numbered together in one task.
BUCKET_ROWS = 10_000


class Schedule:
    """The slot of every block in the stream, for sources given by their numbers of blocks and their weights."""

    def __init__(self, blocks: Sequence[int], weights: Sequence[float]):
        blocks, weights = np.array(blocks, np.int64), np.array(weights, float)
        self.first = np.cumsum(blocks) - blocks
        source = np.repeat(np.arange(len(blocks)), blocks)
        nth = np.arange(len(source)) - self.first[source]
        ends = blocks / weights
        order = np.argsort(ends)
        # From the end, so that nothing is left of the weights once all sources have run out.
        alive = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0.0)
        times = np.append(0.0, ends[order])
        ideal = np.append(0.0, np.cumsum(blocks[order]) + alive * ends[order])

        def slots_at(k):
            """How many slots have passed when each block's source has had k blocks; whole numbers without rounding errors."""
            found = np.interp(k / weights[source], times, ideal)
            return np.where(abs(found - found.round()) < 1e-6, found.round(), found)

        self.slot = earliest_deadline_first(np.floor(slots_at(nth)).astype(np.int64), np.ceil(slots_at(nth + 1)).astype(np.int64))

    def slots(self, source: np.ndarray, block: np.ndarray) -> np.ndarray:
        """The slot of each given block of the given source."""
        return self.slot[self.first[source] + block]


def earliest_deadline_first(release: np.ndarray, deadline: np.ndarray) -> np.ndarray:
    """A slot for each block: of those released by then, the one due first, and of these the first given."""
    order = np.argsort(release, kind="stable")
    coming, due = list(zip(release[order].tolist(), order.tolist(), strict=True)), deadline.tolist()
    waiting: list[tuple[int, int]] = []
    slots, at = np.empty(len(due), np.int64), 0
    for slot in range(len(due)):
        while at < len(coming) and (coming[at][0] <= slot or not waiting):
            heappush(waiting, (due[coming[at][1]], coming[at][1]))
            at += 1
        slots[heappop(waiting)[1]] = slot
    return slots


def target_weights(sizes: Mapping[str | None, int], weights: Mapping[str | None, float] | None) -> list[float]:
    """The weight of each source; those without a given one share a thousandth of the least."""
    if not weights:
        return [size ** TEMPERATURE for size in sizes.values()]
    given = [max(float(weights.get(name, 0)), 0.0) for name in sizes]
    least = min((w for w in given if w > 0), default=1.0) / 1000 / max(given.count(0.0), 1)
    return [w or least for w in given]


def _placed(rows: DataFrame, weights: Mapping[str | None, float] | None) -> DataFrame:
    """`rows` has source, size and tie, a stable value that orders a source's rows; adds block, slot and at."""
    found = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    found.sort(key=lambda r: (r.source is not None, r.source or ""))
    sizes = {r.source: r.size for r in found}
    number = {name: i for i, name in enumerate(sizes)}
    block_chars = max(BLOCK_CHARS, -(-sum(sizes.values()) // MOST_BLOCKS))
    plan = rows.sparkSession.sparkContext.broadcast(
        (number, Schedule([-(-size // block_chars) for size in sizes.values()], target_weights(sizes, weights))))

    def with_slots(batches):
        number, schedule = plan.value
        for batch in batches:
            start, size = (batch.column(c).to_numpy() for c in ("before", "sum"))
            first = start // block_chars
            counts = (start + size - 1) // block_chars - first + 1
            ends = np.cumsum(counts)
            source = np.repeat([number[name] for name in batch.column("source").to_pylist()], counts)
            block = np.arange(counts.sum()) + np.repeat(first - ends + counts, counts)
            slots = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), schedule.slots(source, block))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("queue", "bucket", "before")), slots],
                                             names=["queue", "bucket", "before", "slots"])

    buckets = sum(r.n for r in found) // BUCKET_ROWS + 1
    dealt = (rows.withColumn("queue", F.coalesce(F.concat(F.lit("="), "source"), F.lit("none")))
             .withColumn("bucket", F.pmod("tie", F.lit(buckets))))
    sums = dealt.groupBy("queue", "bucket").agg(F.sum("size").alias("sum"), F.first("source").alias("source"))
    before = (sums.withColumn("before", F.sum("sum").over(Window.partitionBy("queue").orderBy("bucket")) - F.col("sum"))
              .select("queue", "bucket", "before", "sum", "source")
              .mapInArrow(with_slots, "queue string, bucket long, before long, slots array<long>"))
    running = F.sum("size").over(Window.partitionBy("queue", "bucket").orderBy("tie", "size").rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("running", F.coalesce(running, F.lit(0))).join(before, ["queue", "bucket"])
            .withColumn("start", F.col("before") + F.col("running"))
            .withColumn("block", F.expr(f"start div {block_chars}")).withColumn("at", F.col("start") % block_chars)
            .withColumn("slot", F.expr(f"slots[int(block - before div {block_chars})]")))


def _rows(docs: DataFrame, key: str, text: str, source: str, *more) -> DataFrame:
    # Rows without a key are told apart by their texts, so that no task has to number all of them.
    tie = F.when(F.col(key).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(key, source))
    return docs.select(*more, F.col(source).cast("string").alias("source"), tie.alias("tie"),
                       F.greatest(F.coalesce(F.length(text), F.lit(0)), F.lit(1)).cast("long").alias("size"))


def mix(docs: DataFrame, weights: Mapping[str | None, float] | None = None, key: str = "doc_id", text: str = "text",
        source: str = "source") -> DataFrame:
    """One row per document: its source, its block there, the block's slot in the stream and the characters before it in the block.

    Ordered by slot and `at`, the documents form the mixed stream.  `weights` gives each source's target; sources
    that it leaves out come last, in small shares.
    """
    rows = _rows(docs, key, text, source, F.col(key).alias("id"))
    return _placed(rows, weights).select(F.col("id").alias(key), F.col("source"), "block", "slot", "at")


def arrange(docs: DataFrame, weights: Mapping[str | None, float] | None = None, key: str = "doc_id", text: str = "text",
            source: str = "source") -> DataFrame:
    """The documents with all their columns, sorted into the mixed stream."""
    rows = _rows(docs, key, text, source, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    return _placed(rows, weights).orderBy("slot", "at", "tie").select("row.*")
