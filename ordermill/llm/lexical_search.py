"""Rank all documents for each of many searches by the terms they share.

A term is a run of ASCII letters and digits and of characters beyond ASCII; only
A-Z lose their case.  A rare term weighs more, and its repeats in a document
count less and less, the longer the document, the less.  All scores are whole
numbers, so they do not depend on the order of additions.

1. Every document is read once and stored as its length and the searched terms
   it holds, with their counts.  Numbers of documents with each term and the
   average length come from this table.
2. Tasks read the table in blocks of documents.  A block has a bitmap of its
   documents for each term.  For one search, the bitmaps of its terms are turned
   into one mask for each document, which tells the terms that it holds, and
   documents with equal masks form a group.  A group scores at most the sum of
   its terms' best contributions in the block.  Groups are scored from the
   highest such maximum down, until no further group can reach the search's best
   documents so far.
3. Each task returns its best documents of each search, and the best of these
   are ranked.

Searches are sent to the tasks in portions of at most about 100,000 pairs of
search and term; with more, the documents are read once for each portion.

Defined results: null and text without a term match nothing; rows of searches
that share an id are one search with the terms of all; repeated documents are
ranked one after another; documents without an id come last among equal scores;
extra columns are ignored; without searches or documents there are no rows.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.llm.batches import map_texts
from ordermill.llm.words import LOWER, Words
from ordermill.session import new_run_dir

BEST = 10
#: How much a document's length counts, of 100, and how soon repeats stop counting, in tenths.
LENGTH_SHARE, SATURATION = 90, 8
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PAIRS_AT_ONCE = 100_000
BLOCK = 4096
#: Documents scored before the first look at whether to go on; the number doubles each time.
FIRST_SCORED = 32

#: Byte table for `Words`: letters in lower case, and every ASCII character that no term holds as a space.
TERMS = LOWER.copy()
TERMS[[b for b in range(128) if not chr(b).isalnum()]] = 32


def search_terms(searches: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct pairs of search and term."""
    lower = F.translate(F.col(text).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return searches.select(F.col(key).alias("search"), F.explode(F.regexp_extract_all(lower, F.lit(TERM_PATTERN), F.lit(0))).alias("term")).distinct()


def count_terms(docs: DataFrame, searched: np.ndarray, key: str, text: str) -> DataFrame:
    """Each document's number of terms, and the positions in `searched` (sorted hashes) of those it holds with their counts."""
    def work(texts: pa.Array) -> dict:
        words = Words(texts, TERMS)
        at = np.minimum(np.searchsorted(searched, words.hash), len(searched) - 1)
        known = searched[at] == words.hash
        pairs, times = np.unique(words.text[known] * len(searched) + at[known], return_counts=True)
        ends = pa.array(np.searchsorted(pairs, np.arange(len(texts) + 1) * len(searched)).astype(np.int32))
        return {"n_terms": words.count, "terms": pa.ListArray.from_arrays(ends, pa.array((pairs % len(searched)).astype(np.int32))),
                "times": pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))}

    return map_texts(docs, key, text, "n_terms long, terms array<int>, times array<int>", work)


class Block:
    """Contributions of terms to the scores of some documents, which all hold a term, and bitmaps of the documents with each."""

    def __init__(self, n_terms: np.ndarray, terms: pa.ListArray, times: pa.ListArray, weights: np.ndarray, n_docs: int, all_terms: int):
        self.size = len(n_terms)
        term, tf = (c.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in (terms, times))
        doc = np.repeat(np.arange(self.size), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
        lengths = 100 - LENGTH_SHARE + LENGTH_SHARE * n_terms * n_docs // all_terms
        worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + SATURATION * lengths[doc]))
        order = np.argsort(term, kind="stable")
        self.worth, self.where = worth[order], (term * self.size + doc)[order]
        self.terms, first = np.unique(term[order], return_index=True)
        self.most = np.maximum.reduceat(self.worth, first)
        width = -(-self.size // 8)
        byte, first = np.unique(np.searchsorted(self.terms, term[order]) * width + doc[order] // 8, return_index=True)
        self.bitmaps = np.zeros((len(self.terms), width), np.uint8)
        self.bitmaps.ravel()[byte] = np.bitwise_or.reduceat((128 >> doc[order] % 8).astype(np.uint8), first)

    def best(self, terms: np.ndarray, enough: int, ranks: np.ndarray, most_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """(documents, scores) of a search's best documents that score `enough`; equal ones by `ranks`."""
        rows = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        rows = rows[self.terms[rows] == terms]
        if not len(rows):
            return rows, rows
        held = np.unpackbits(self.bitmaps[rows], axis=1, count=self.size)
        masks = np.packbits(held, axis=0)
        masks = np.concatenate([masks, np.zeros((-len(masks) % 8, self.size), np.uint8)]).T.copy().view(np.uint64)
        order = np.lexsort(masks.T)
        new = np.ones(self.size, bool)
        new[1:] = (masks[order[1:]] != masks[order[:-1]]).any(axis=1)
        group = np.cumsum(new) - 1
        # Whole numbers far below 2^53, which floating-point products keep exact.
        maximum = (self.most[rows].astype(float) @ held[:, order[new]]).astype(np.int64)
        falling = np.argsort(-maximum[group], kind="stable")
        docs, maximum = order[falling], maximum[group][falling]
        found, scores = docs[:0], maximum[:0]
        at, portion = 0, FIRST_SCORED
        while at < len(docs) and maximum[at] >= enough:
            some = docs[at:at + portion]
            term, doc = np.nonzero(held[:, some])
            place = np.searchsorted(self.where, self.terms[rows[term]] * self.size + some[doc])
            made = np.zeros(len(some), np.int64)
            np.add.at(made, doc, self.worth[place])
            found, scores = np.concatenate([found, some]), np.concatenate([scores, made])
            top = np.lexsort((ranks[found], -scores))[:most_rows]
            found, scores = found[top], scores[top]
            if len(top) == most_rows:
                enough = max(enough, int(scores[-1]))
            at, portion = at + portion, 2 * portion
        return found[scores >= enough], scores[scores >= enough]


def _rank_portion(docs: DataFrame, terms_of: dict, key: str, text: str, best: int, search_type: T.DataType) -> DataFrame:
    """Each task's best documents of every search in `terms_of` (search: its terms)."""
    spark = docs.sparkSession
    names = sorted({t for terms in terms_of.values() for t in terms})
    searched, first = np.unique(Words(pa.array(names), TERMS).hash, return_index=True)
    position = {names[i]: n for n, i in enumerate(first)}
    searches, wanted = list(terms_of), [np.array([position[t] for t in terms if t in position]) for terms in terms_of.values()]

    path = new_run_dir(spark, "terms")
    counted = count_terms(docs, searched, key, text)
    counted.write.parquet(path)
    stored = spark.read.schema(counted.schema).parquet(path)
    n_docs, all_terms = stored.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(searched), np.int64)
    for row in stored.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the searched terms
        holding[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    schema = T.StructType([T.StructField("search", T.IntegerType()), T.StructField("doc", docs.schema[key].dataType),
                           T.StructField("score", T.LongType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        enough = np.ones(len(wanted), np.int64)
        kept = arrow.empty_table()
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.slice(at, BLOCK)
                keys = part.column(0).cast(arrow.field(1).type)
                ranks = np.empty(len(part), np.int64)
                ranks[pc.array_sort_indices(keys)] = np.arange(len(part))
                block = Block(part.column(1).to_numpy(), part.column(2), part.column(3), weights, n_docs, all_terms)
                made = [(i, *block.best(terms, enough[i], ranks, best)) for i, terms in enumerate(wanted)]
                new = pa.table([pa.array(np.repeat([i for i, *_ in made], [len(d) for _, d, _ in made]), pa.int32()),
                                keys.take(pa.array(np.concatenate([d for _, d, _ in made]))),
                                pa.array(np.concatenate([s for *_, s in made]))], schema=arrow)
                if not len(new):
                    continue
                kept = pa.concat_tables([kept, new]).sort_by([("search", "ascending"), ("score", "descending"), ("doc", "ascending")])
                search = kept.column(0).to_numpy()
                nth = np.arange(len(search)) - np.searchsorted(search, search)
                kept = kept.filter(pa.array(nth < best)).combine_chunks()
                last = kept.filter(pa.array(nth[nth < best] == best - 1))
                enough[last.column(0).to_numpy()] = last.column(2).to_numpy()
        yield from kept.to_batches()

    found = stored.where(F.size("terms") > 0).mapInArrow(run, schema)
    ids = spark.createDataFrame(list(enumerate(searches)), T.StructType([T.StructField("search", T.IntegerType()), T.StructField("id", search_type)]))
    ranked = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_last("doc")))
    return (found.withColumn("rank", ranked).where(F.col("rank") <= best)
            .join(ids, "search").select("id", "rank", "doc", "score"))


def rank_documents(docs: DataFrame, searches: DataFrame, key: str = "doc_id", text: str = "text", search_key: str = "item_id",
                   search_text: str = "text", best: int = BEST, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Each search's `best` documents that share a term with it: its id, rank, document and score."""
    path = new_run_dir(docs.sparkSession, "searches")
    pairs = search_terms(searches, search_key, search_text)
    pairs.write.parquet(path)
    pairs = docs.sparkSession.read.schema(pairs.schema).parquet(path)
    portions = math.ceil(pairs.count() / pairs_at_once)
    parts = []
    for i in range(portions):
        terms_of: dict = {}
        for row in pairs.where(F.pmod(F.xxhash64("search"), F.lit(portions)) == i).collect():
            terms_of.setdefault(row["search"], []).append(row["term"])
        if terms_of:
            parts.append(_rank_portion(docs, terms_of, key, text, best, searches.schema[search_key].dataType))
    if not parts:
        return docs.sparkSession.createDataFrame([], T.StructType([
            searches.schema[search_key], T.StructField("rank", T.IntegerType()), docs.schema[key], T.StructField("score", T.LongType())]))
    return reduce(DataFrame.unionByName, parts).toDF(search_key, "rank", key, "score")
