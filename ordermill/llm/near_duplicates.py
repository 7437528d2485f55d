"""Near-duplicate documents by min-max hashing of their word shingles.

Two documents are linked when their sets of distinct five-word shingles have a
Jaccard similarity of at least 0.75; groups are all documents reachable by
links.  Each of 64 hash functions gives two signature values, the set's
smallest and its largest hash, so 128 values cost 64 evaluations.  Bands of
four values find candidates: a pair at the threshold shares one of the 32
bands with a probability of 1 - 5e-6.

1. Documents with equal sets form one class; only its smallest id goes on.
2. Within a band's bucket, documents whose signatures agree closely are tied
   together by walking from one to the next, not by listing pairs.
3. The resulting clusters, which are small, are walked again with the full
   shingle sets.  Only links confirmed there count.

Large buckets and clusters are dealt out in blocks, every two of which meet in
one task, so no task holds an unbounded group.

Defined results: texts without words have an empty set and link with nothing;
rows with a null id link with nothing and are kept; repeated rows get equal
results; an empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts
from ordermill.llm.words import LOWER, Words, mix
from ordermill.operators.components import connected_components
from ordermill.session import new_run_dir

HASHES = 64
BAND = 4
#: Signatures of a linked pair agree in 96 of 128 values on average; fewer than 70 are over five deviations away.
LEAST_EQUAL = 70
MIN_PERCENT = 75
#: Documents of a bucket, and shingles of a cluster, that meet in one task.
BUCKET_BLOCK, CLUSTER_BLOCK = 4096, 2_000_000

_random = np.random.default_rng(75)
_FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
_SHIFTS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64)
_BAND_CODES = _random.integers(1, 1 << 63, BAND, dtype=np.uint64) | np.uint64(1)


def signatures(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The smallest and largest value of every hash function over each set; sets begin at `starts` and are not empty."""
    out = np.empty((2 * HASHES, len(starts)), np.uint64)
    for k in range(HASHES):
        values = hashes * _FACTORS[k] + _SHIFTS[k]
        np.minimum.reduceat(values, starts, out=out[2 * k])
        np.maximum.reduceat(values, starts, out=out[2 * k + 1])
    return mix(out)


def _describe(texts: pa.Array) -> dict:
    """Each text's number of shingles, an identity of the whole set, its band keys and its signature, a byte per value."""
    owner, hashes = Words(texts, LOWER).shingles()
    sizes = np.bincount(owner, minlength=len(texts))
    filled = np.flatnonzero(sizes)
    made = {"n_shingles": sizes, "set_a": np.zeros(len(texts), np.int64), "set_b": np.zeros(len(texts), np.int64),
            "bands": [None] * len(texts), "signature": [None] * len(texts)}
    if len(filled):
        starts = (np.cumsum(sizes) - sizes)[filled]
        made["set_a"][filled] = np.add.reduceat(mix(hashes), starts).view(np.int64)
        made["set_b"][filled] = np.add.reduceat(mix(hashes ^ _FACTORS[0]), starts).view(np.int64)
        values = signatures(hashes, starts)
        keys = (values.reshape(-1, BAND, len(filled)) * _BAND_CODES[None, :, None]).sum(1, dtype=np.uint64)
        keys = mix(keys + np.arange(len(keys), dtype=np.uint64)[:, None]).view(np.int64).T
        short = np.ascontiguousarray((values >> np.uint64(56)).astype(np.uint8).T)
        for i, bands, signature in zip(filled.tolist(), keys.tolist(), short, strict=True):
            made["bands"][i], made["signature"][i] = bands, signature.tobytes()
    return made


def walk(group: np.ndarray, close: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """For every row, a row of its component within its group, where close(rows, others) tells which pairs are tied.

    All groups are walked at once.  Each step compares one reached row of a group with the rows not reached yet,
    so a group of near copies takes few comparisons a row, yet no tie that could join two components is missed.
    """
    root = np.full(len(group), -1)
    left, waiting = np.arange(len(group)), np.zeros(0, np.int64)
    hub = np.full(int(group.max(initial=-1)) + 1, -1)
    while len(left):
        hub[:] = -1
        hub[group[left[::-1]]] = left[::-1]
        fresh = hub[hub >= 0]
        waiting = waiting[hub[group[waiting]] >= 0]
        hub[group[waiting]] = waiting
        chosen = hub[hub >= 0]
        begun = fresh[hub[group[fresh]] == fresh]
        root[begun] = begun
        left = left[root[left] < 0]
        waiting = waiting[hub[group[waiting]] != waiting]
        if len(chosen) and len(left):
            met = close(left, hub[group[left]])
            reached = left[met]
            root[reached] = root[hub[group[reached]]]
            waiting, left = np.concatenate([waiting, reached]), left[~met]
    return root


def in_blocks(rows: DataFrame, member: str, blocks: str) -> DataFrame:
    """Each row once for every pair of blocks that its own block is part of; adds `block`, its own, and `low` and `high`, the pair."""
    return (rows.withColumn("block", F.pmod(F.xxhash64(member), F.col(blocks)))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .drop("other", blocks))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int, most: int = 4 << 20) -> Iterator[tuple[np.ndarray, pa.Table]]:
    """Runs of whole groups from batches sorted by their first `keys` columns, with each row's group number.

    A run holds about `most` bytes, or one group if that is larger.
    """
    held: list[pa.RecordBatch] = []

    def numbered(table):
        change = np.zeros(len(table), bool)
        for i in range(keys):
            v = table.column(i).to_numpy()
            change[1:] |= v[1:] != v[:-1]
        return np.cumsum(change)

    def small(batch):
        step = max(1, len(batch) * most // max(1, batch.nbytes))
        return (batch.slice(at, step) for at in range(0, len(batch), step))

    for batch in chain.from_iterable(map(small, batches)):
        held.append(batch)
        if sum(b.nbytes for b in held) < most:
            continue
        table = pa.Table.from_batches(held)
        group = numbered(table)
        cut = int(np.searchsorted(group, group[-1])) if len(group) else 0
        if cut:
            yield group[:cut], table.slice(0, cut).combine_chunks()
            held = table.slice(cut).combine_chunks().to_batches()
    if held and sum(map(len, held)):
        table = pa.Table.from_batches(held).combine_chunks()
        yield numbered(table), table


def _links(ids: pa.ChunkedArray, root: np.ndarray) -> pa.RecordBatch:
    tied = np.flatnonzero(root != np.arange(len(root)))
    table = pa.table({"a": ids.take(pa.array(tied)), "b": ids.take(pa.array(root[tied]))}).combine_chunks()
    return pa.RecordBatch.from_arrays([c.chunk(0) if c.num_chunks else pa.array([], c.type) for c in table.columns], ["a", "b"])


def _similar_signatures(batches):
    for group, table in whole_groups(batches, 3):
        data = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(len(table), -1)
        yield _links(table.column("id"), walk(
            group, lambda rows, others, data=data: (data[rows] == data[others]).sum(1) >= LEAST_EQUAL))


class ShingleSets:
    """The shingle sets of some texts in groups; `similar` compares many texts with one text of each group at once.

    Only shingles that several texts of a group have are kept, numbered by group, as no others can be in an intersection.
    A text with too few of them is like no other, which is known without comparing it.
    """

    def __init__(self, texts: pa.Array, group: np.ndarray):
        owner, hashes = Words(texts, LOWER).shingles()
        self.sizes = np.bincount(owner, minlength=len(texts))
        _, number, count = np.unique(hashes + mix(group[owner].astype(np.uint64)), return_inverse=True, return_counts=True)
        common = count[number] > 1
        self.numbers, self.marked = number[common], np.zeros(len(count), bool)
        self.common = np.bincount(owner[common], minlength=len(texts))
        self.starts = np.cumsum(self.common) - self.common

    def _numbers(self, rows: np.ndarray) -> np.ndarray:
        n = self.common[rows]
        return self.numbers[np.arange(n.sum()) + np.repeat(self.starts[rows] - np.cumsum(n) + n, n)]

    def similar(self, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether each row's set is similar to its other's; rows of one group have the same other."""
        most, least = np.minimum(self.common[rows], self.common[others]), np.maximum(self.sizes[rows], self.sizes[others])
        out = (100 * most >= MIN_PERCENT * least) & (most > 0)
        for part in np.array_split(np.flatnonzero(out), max(1, int(self.common[rows[out]].sum() // 1_000_000))):
            if len(part):
                a, b = rows[part], others[part]
                marks = self._numbers(np.unique(b))
                self.marked[marks] = True
                n = self.common[a]
                both = np.add.reduceat(self.marked[self._numbers(a)], np.cumsum(n) - n, dtype=np.int64)
                self.marked[marks] = False
                out[part] = 100 * both >= MIN_PERCENT * (self.sizes[a] + self.sizes[b] - both)
        return out


def _similar_sets(batches):
    for group, table in whole_groups(batches, 3):
        yield _links(table.column("id"), walk(group, ShingleSets(table.column("text").combine_chunks(), group).similar))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its number of shingles, its group's smallest id, and whether it is the one to keep."""
    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "signatures")
    described = map_texts(docs.select(F.col(key).alias("id"), F.col(text).alias("text")), "id", "text",
                          "n_shingles long, set_a long, set_b long, bands array<long>, signature binary", _describe)
    described.write.parquet(path)
    stored = spark.read.schema(described.schema).parquet(path)
    same = ["set_a", "set_b", "n_shingles"]
    classes = stored.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"))
    first = stored.join(classes.withColumnRenamed("first", "id"), [*same, "id"], "left_semi").dropDuplicates(["id", *same])
    first_path = new_run_dir(spark, "distinct-sets")
    first.write.parquet(first_path)
    first = spark.read.schema(first.schema).parquet(first_path)

    banded = first.select("id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").count().where("count > 1")
    met = (banded.join(shared, "band").withColumn("blocks", F.ceil(F.col("count") / BUCKET_BLOCK))
           .join(first.select("id", "signature"), "id"))
    met = (in_blocks(met, "id", "blocks").select("band", "low", "high", "id", "signature")
           .repartition("band", "low", "high").sortWithinPartitions("band", "low", "high", "id"))
    id_type = docs.schema[key].dataType.simpleString()
    near = connected_components(met.mapInArrow(_similar_signatures, f"a {id_type}, b {id_type}"))

    clusters = near.unionByName(near.select(F.col("component").alias("node"), "component").distinct())
    sized = first.select("id", "n_shingles").join(clusters.withColumnRenamed("node", "id"), "id")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CLUSTER_BLOCK).alias("blocks"))
    texts = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    close = in_blocks(sized.join(blocks, "component").join(texts, "id"), "id", "blocks")
    close = (close.select("component", "low", "high", "id", "text")
             .repartition("component", "low", "high").sortWithinPartitions("component", "low", "high", "id"))
    groups = connected_components(close.mapInArrow(_similar_sets, f"a {id_type}, b {id_type}"))

    found = (classes.join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select(*same, F.coalesce("component", "first").alias("component")))
    return (stored.select("id", *same).join(found, same, "left")
            .select(F.col("id").alias(key), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near duplicates of a smaller id, with all their columns.

    Where ids repeat, each text under an id is judged by itself, and one row of each id and text stays.
    """
    member, repeated = docs[key], bool(docs.groupBy(docs[key]).count().where("count > 1").take(1))
    if repeated:
        member = F.struct(member.alias("id"), F.xxhash64(docs[text]).alias("text"))
    found = near_duplicates(docs.where(docs[key].isNotNull()).select(member.alias("member"), docs[text].alias("text")), "member", "text")
    gone = found.where("not kept").select("member").distinct()
    left = docs.join(gone, member == gone["member"], "left_anti").select(docs.columns)
    return left.dropDuplicates([key, text]) if repeated else left
