"""Near-duplicate vectors: all pairs with a cosine of at least 0.9, exactly.

On unit vectors the cosine is a distance, so this is a range join in a metric
space.  A few vectors serve as pivots, and every vector belongs to the cell of
its nearest pivot.  A vector is also copied to another cell if the cell's border
is within reach, since only then can a partner lie there.  Each cell is joined
on its own, in blocks of bounded size, by matrix products.  Cells and their
number both grow with the square root of the number of vectors.

How much the cells save depends on the data: vectors in clear clusters are
hardly copied, while vectors spread evenly over many dimensions are near every
border, and the join then compares nearly all pairs, each in one cell.  Equal vectors
are joined once and counted, so a vector with very many copies costs no more.

Defined results: vectors that are null, all zeros or hold a null or non-finite
component link with nothing, and vectors only link with others of their length;
rows with a null id link with nothing; repeated rows count as equal vectors; an
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.near_duplicates import in_blocks, whole_groups
from ordermill.operators.components import connected_components
from ordermill.session import new_run_dir

MIN_COSINE = 0.9
#: A cell holds this many times as many vectors as there are cells, on average.
ROWS_PER_CELL = 256
BLOCK_ROWS, TILE_ROWS = 16_384, 256
#: Single precision is off by less than this; closer calls are made in double precision.
DOUBT = 1e-4


def _unit(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit rows in double precision from vectors of one length."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    flat = flat / np.abs(flat).max(1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def cells_of(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) for each vector's own cell, then for those of smaller number whose border is within reach."""
    square = 2 - 2 * (units @ pivots.T)
    home = square.argmin(1)
    between = np.sqrt(np.maximum(2 - 2 * (pivots @ pivots.T), 0))
    # Distance to the plane between two pivots; equal pivots have none, and only the first of them has a cell.
    to_border = square - square[np.arange(len(units)), home][:, None] <= 2 * (reach + 1e-6) * between[home]
    row, cell = np.nonzero(to_border & (np.arange(len(pivots)) < home[:, None]))
    return np.concatenate([np.arange(len(units)), row]), np.concatenate([home, cell])


def link_counts(units: np.ndarray, own: np.ndarray, side: np.ndarray, copies: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Weighted number of links and a row of the same component for each row; the cell's own rows come first.

    Pairs count if one of them is the cell's own and, where there are two sides, if they are on different ones.
    """
    single = units.astype(np.float32)
    links, parent = np.zeros(len(units), np.int64), np.arange(len(units))
    both = side.any() and not side.all()
    mine = int(own.sum())
    for at in range(0, mine, TILE_ROWS):
        cosine = single[at:min(at + TILE_ROWS, mine)] @ single[at:].T
        i, j = np.nonzero(cosine >= least - DOUBT)
        close = np.abs(cosine[i, j] - least) < DOUBT
        i, j = i + at, j + at
        counts = (i < j) & ((side[i] != side[j]) | (not both))
        check = np.flatnonzero(close & counts)
        counts[check] = np.einsum("nd,nd->n", units[i[check]], units[j[check]]) >= least
        i, j = i[counts], j[counts]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        while len(i):
            a, b = parent[i], parent[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(up := parent[parent], parent):
                parent = up
    return links, parent


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector: how many others it links with, its group's smallest id, and whether it is the one to keep."""
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    sound = ("id is not null and vector is not null and exists(vector, x -> x != 0) and "
             "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    classes = rows.where(sound).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    classes.write.parquet(path)
    stored = spark.read.schema(classes.schema).parquet(path)
    id_type = vectors.schema[key].dataType.simpleString()

    wanted = math.isqrt(stored.count() // ROWS_PER_CELL) + 1
    drawn = [r.vector for r in stored.orderBy(F.xxhash64("first")).limit(wanted).select("vector").collect()]
    pivots = _unit(pa.array([v for v in drawn if len(v) == len(drawn[0])])) if drawn else np.zeros((0, 0))
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine))

    def deal(batches):
        for batch in batches:
            lengths = np.array([len(v) for v in batch.column(1)])
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                # Vectors of another length than the pivots' form a cell of their own.
                row, cell = (cells_of(_unit(part.column(1)), pivots, reach) if length == pivots.shape[1]
                             else (np.arange(len(part)), np.full(len(part), len(pivots) + length)))
                out = part.take(pa.array(row))
                own = np.arange(len(row)) < len(part)
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(own), *out.columns], ["cell", "own", "id", "vector", "copies"])

    def join(batches):
        for group, table in whole_groups(batches, 3):
            edges = np.append(np.flatnonzero(np.diff(group, prepend=-1)), len(group))
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                part = table.slice(a, b - a).sort_by([("own", "descending")])
                links, root = link_counts(_unit(part["vector"]), *(part[c].to_numpy() for c in ("own", "side", "copies")), min_cosine)
                some = np.flatnonzero(links)
                ids = part["id"].combine_chunks()
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(some)), pa.array(links[some]), ids.take(pa.array(root[some]))],
                                                 ["first", "links", "root"])

    dealt = stored.select("first", "vector", "copies").mapInArrow(
        deal, f"cell long, own boolean, id {id_type}, vector {vectors.schema[vector].dataType.simpleString()}, copies long")
    sizes = F.broadcast(dealt.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks")))  # a row for each pivot
    met = in_blocks(dealt.join(sizes, "cell"), "id", "blocks").withColumn("side", F.col("block") == F.col("low"))
    found_path = new_run_dir(spark, "vector-links")
    (met.select("cell", "low", "high", "id", "own", "side", "copies", "vector").repartition("cell", "low", "high")
     .sortWithinPartitions("cell", "low", "high").mapInArrow(join, f"first {id_type}, links long, root {id_type}").write.parquet(found_path))
    found = spark.read.schema(f"first {id_type}, links long, root {id_type}").parquet(found_path)

    groups = connected_components(found.select("first", "root")).withColumnRenamed("node", "first")
    judged = (stored.join(found.groupBy("first").agg(F.sum("links").alias("links")), "first", "left").join(groups, "first", "left")
              .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                      F.coalesce("component", "first").alias("component")))
    return (rows.withColumn("match", F.when(F.expr(sound), F.col("vector")))
            .join(judged.withColumnRenamed("vector", "match"), "match", "left")
            .select(F.col("id").alias(key), F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))
