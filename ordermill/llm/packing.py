"""Pack tokenized documents into sequences of equal length: concatenate all, then cut.

Pass one tokenizes every document once and stores its ids with the number of
tokens before it in its section, a stretch of one input file read by one task.
A prefix sum over the sections' totals, one small row each, turns that into the
document's place in the whole stream.  Pass two cuts the stream at every
multiple of the sequence length; a document across a border becomes several
pieces.  Documents keep the order of the files they are read from, nothing is
shuffled but the section totals, and only the very last sequence can be short.

Defined results: a null or empty text is its end mark alone; repeated rows and
rows with null ids are packed like any other; an empty table gives no pieces;
extra columns are ignored.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ordermill.llm.words import chunks
from ordermill.session import new_run_dir

SEQUENCE = 2048
END_ID = 1
#: Words whose ids a worker remembers; rarer words are encoded whenever they come.
REMEMBERED_WORDS = 1_000_000
#: Texts encoded together; larger slices repeat more of their words.
SLICE_BYTES = 8 << 20
#: A character with one id of its own, which parts words that are encoded as one text.
MARK = "\x7f"
WORDS_AT_ONCE = 200
#: Words whose ids are copied in one step, few enough for the processor's cache.
GATHERED_WORDS = 1 << 14
#: A section may skip rows that a filter removed, but not as many as another task could have read.
MAX_GAP = 1000


class WordEncoder:
    """Ids of whole texts from a tokenizer that never joins characters across white space.

    Texts are split into distinct words first, so the tokenizer sees each word once per slice at most.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        (self.mark,) = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        # Word i has sizes[i] ids, which follow those of the words before it in `ids`.
        self.words = pa.array([""])
        self.sizes, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def _encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each word, all ids); many words go to the tokenizer as one text, with marks between them."""
        ends = np.append(np.arange(0, len(words), WORDS_AT_ONCE), len(words)).astype(np.int32)
        texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends), words), f" {MARK} ").to_pylist()
        made = self.tokenizer.encode_batch_fast([f"{text} {MARK}" for text in texts], add_special_tokens=False)
        ids = np.concatenate([np.array(m.ids, np.uint32) for m in made])
        marks = np.flatnonzero(ids == self.mark)
        if len(marks) == len(words):
            return np.diff(marks, prepend=-1) - 1, ids[ids != self.mark]
        # Some word holds the mark itself.
        made = [m.ids for m in self.tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.array([len(m) for m in made]), np.fromiter(chain.from_iterable(made), np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(number of ids of each text, all ids in order)."""
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring(texts, "<|")).as_py():
            # Special tokens count in lower case only, so others are parted before the case is gone.
            texts = pc.replace_substring_regex(texts, r"<\|([a-z]*[A-Z][A-Za-z]*)\|>", r"<| \1 |>")
        # The tokenizer parts letters from full stops and commas anyway; doing so here leaves fewer distinct words.
        words = pc.ascii_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([.,])", r"\1 \2"))
        each = pc.list_value_length(words).to_numpy(zero_copy_only=False)
        coded = words.flatten().dictionary_encode()
        entry = pc.fill_null(pc.index_in(coded.dictionary, self.words), -1).to_numpy(zero_copy_only=False).astype(np.int64)
        unknown = np.flatnonzero(entry < 0)
        sizes, ids = self.sizes, self.ids
        if len(unknown):
            new = coded.dictionary.take(pa.array(unknown))
            entry[unknown] = np.arange(len(new)) + len(sizes)
            more_sizes, more_ids = self._encode(new)
            sizes, ids = np.concatenate([sizes, more_sizes]), np.concatenate([ids, more_ids])
            if len(self.words) < REMEMBERED_WORDS:
                self.words, self.sizes, self.ids = pa.concat_arrays([self.words, new]), sizes, ids
        use = entry[coded.indices.to_numpy(zero_copy_only=False)]
        first = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[use])])
        out = np.empty(ends[-1], np.uint32)
        for at in range(0, len(use), GATHERED_WORDS):
            some = use[at:at + GATHERED_WORDS]
            a, b = ends[at], ends[at + len(some)]
            out[a:b] = ids[np.arange(a, b) + np.repeat(first[some] - ends[at:at + len(some)], sizes[some])]
        return np.diff(ends[np.concatenate([[0], np.cumsum(each)])]), out


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _with_place(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The key, text, file and row of each document; for rows that no file holds, the task that makes them."""
    columns = [F.col(key), F.col(text).cast("string")]
    try:
        return docs.select(*columns, F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    except AnalysisException:
        return docs.select(*columns, F.format_string("%09d", F.spark_partition_id()), F.lit(0).cast("long"))


def tokenize(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Ids of every document with its section and the number of ids before it there, stored in the working folder."""
    schema = T.StructType([T.StructField("key", docs.schema[key].dataType),
                           *T.StructType.fromDDL("file string, first long, before long, n_ids long, ids binary")])
    arrow = to_arrow_schema(schema)

    def run(batches):
        encode = _encoder(tokenizer)
        file, first, last, before = None, 0, 0, 0
        for batch in batches:
            for at, texts in chunks(batch.column(1), SLICE_BYTES):
                counts, ids = encode(texts)
                ends = np.cumsum(counts + 1)
                stream = np.full(ends[-1], END_ID, "<u4")
                mine = np.ones(len(stream), bool)
                mine[ends - 1] = False
                stream[mine] = ids
                rows, data = [], memoryview(stream.tobytes())
                for i, (name, row) in enumerate(zip(batch.column(2).slice(at, len(texts)).to_pylist(),
                                                    batch.column(3).slice(at, len(texts)).to_pylist(), strict=True)):
                    if name != file or not last <= row <= last + MAX_GAP:
                        file, first, before = name, row, 0
                    n = int(counts[i]) + 1
                    rows.append((file, first, before, n, data[4 * (ends[i] - n):4 * ends[i]].tobytes()))
                    last, before = row, before + n
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)).cast(arrow.field(0).type),
                     *(pa.array(c, arrow.field(i + 1).type) for i, c in enumerate(zip(*rows, strict=True)))],
                    names=arrow.names)

    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "tokens")
    _with_place(docs, key, text).mapInArrow(run, schema).write.option("compression", "zstd").parquet(path)
    return spark.read.schema(schema).parquet(path)


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", length: int = SEQUENCE) -> DataFrame:
    """One row per piece: the document, the piece's place in it and in its sequence, and its ids (little-endian, 32 bits)."""
    stored = tokenize(docs, tokenizer, key, text)
    # One row for each stretch of a file that one task read, so the table is small enough to send to every task.
    sections = (stored.groupBy("file", "first").agg(F.sum("n_ids").alias("total"))
                .select("file", "first", (F.sum("total").over(Window.orderBy("file", "first")) - F.col("total")).alias("base")))
    placed = (stored.join(F.broadcast(sections), ["file", "first"])
              .select("key", "ids", "n_ids", (F.col("base") + F.col("before")).alias("at")))
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType),
                           *T.StructType.fromDDL("start long, length long, doc_tokens long, sequence_id long, "
                                                 "offset long, ids binary")])
    arrow = to_arrow_schema(schema)

    def cut(batches):
        for batch in batches:
            sizes, at = (batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))
            pieces = (at + sizes - 1) // length - at // length + 1
            doc = np.repeat(np.arange(len(sizes)), pieces)
            nth = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[doc] // length + nth
            begin = np.maximum(sequence * length, at[doc])
            end = np.minimum((sequence + 1) * length, at[doc] + sizes[doc])
            start = begin - at[doc]
            _, offsets, data = batch.column(1).cast(pa.large_binary()).buffers()
            lead = np.frombuffer(offsets, np.int64)[batch.column(1).offset:][doc]
            ids = [data[a:b].to_pybytes() for a, b in zip((lead + 4 * start).tolist(), (lead + 4 * (end - at[doc])).tolist(), strict=True)]
            values = [start, end - begin, sizes[doc], sequence, begin - sequence * length, ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)).cast(arrow.field(0).type),
                 *(pa.array(v, arrow.field(i + 1).type) for i, v in enumerate(values))], names=arrow.names)

    return placed.mapInArrow(cut, schema)
