"""Parsing raw landed files into order documents.

A file body may hold one JSON object, a top-level array of objects, or one
object per non-blank line.  A leading byte-order mark is dropped and CRLF
counts as a line end.  Anything else (empty, truncated or otherwise
malformed bodies) yields no document and the file is quarantined with a
reason, so one bad file never stops a load.

Spark's JSON reader accepts trailing text after the first value, so every
candidate is checked strictly by parsing it wrapped in ``[`` ... ``]``: any
text after the value then breaks the array and the candidate is rejected.
All of it is built-in expressions evaluated on the executors; documents are
then parsed with the fixed document schema, never inferred.  Keys must match
the schema exactly: a key spelt in another case reads as absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.schemas import DOCUMENT_KEYS, DOCUMENT_SCHEMA

_TEXTS = "array<string>"
# Only JSON by the standard: no single-quoted text, no bare NaN or Infinity.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _one_object(text: Column) -> Column:
    """True when `text` is exactly one JSON object and nothing else."""
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), _TEXTS, _STRICT)
    return (_strip(text).startswith("{") & parsed.isNotNull()
            & (F.coalesce(F.size(parsed), F.lit(0)) == 1))


def _document(text: str) -> Column:
    """The parsed document; a bare number in a tag is quoted first, since parsing would change how it is written."""
    quoted = F.regexp_replace(text, r'("[NS]"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '$1"$2"')
    return F.from_json(quoted, DOCUMENT_SCHEMA, _STRICT)


def spread(files: DataFrame) -> DataFrame:
    """Parsing is CPU-bound: a table scanned as fewer partitions than the cluster
    has cores (one large row group) is spread over the cores first.  A large
    inbox already scans as many partitions and is left as it is."""
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores, "file_key")
    return files


def with_document_texts(files: DataFrame) -> DataFrame:
    """`files` plus ``texts``: the JSON text of each document of the body, null when none can be read.

    Each step is its own column so that the normalized body and every parse
    are computed once per file.
    """
    b = files.withColumn("_b", F.regexp_replace(F.regexp_replace("body", "^\ufeff", ""), "\r\n", "\n"))
    b = b.withColumn("_t", _strip(F.col("_b")))
    t = F.col("_t")
    b = b.withColumn("_single", F.when(t.startswith("{"), F.from_json(
        F.concat(F.lit("["), t, F.lit("]")), _TEXTS, _STRICT)))
    b = b.withColumn("_wrapped", F.when(t.startswith("["), F.from_json(
        F.concat(F.lit("["), t, F.lit("]")), "array<array<string>>", _STRICT)))
    single_ok = F.col("_single").isNotNull() & (F.coalesce(F.size("_single"), F.lit(0)) == 1)
    elements = F.get(F.col("_wrapped"), 0)
    array_ok = (F.col("_wrapped").isNotNull() & (F.size("_wrapped") == 1) & (F.size(elements) >= 1)
                & F.forall(elements, lambda e: _strip(e).startswith("{")))
    b = b.withColumn("_lines", F.when(~single_ok & ~F.coalesce(array_ok, F.lit(False)),
                                      F.filter(F.split("_b", "\n"), lambda x: _strip(x) != "")))
    lines_ok = (F.size("_lines") >= 1) & F.forall("_lines", _one_object)
    texts = (F.when(single_ok, F.array(t))
             .when(array_ok, elements)
             .when(lines_ok, F.col("_lines")))
    return b.withColumn("texts", texts).drop("_single", "_wrapped", "_lines")


def landed_documents(files: DataFrame) -> DataFrame:
    """One row per document: the file's columns (minus body), doc_index, text and parsed ``doc``."""
    keep = [c for c in files.columns if c != "body"]
    # The outer form keeps the optimizer from inferring a filter on ``texts``
    # below the projection, which would evaluate every parse twice.
    return (with_document_texts(spread(files))
            .select(*keep, F.posexplode_outer("texts").alias("doc_index", "text"))
            .where(F.col("text").isNotNull())
            .withColumn("doc_index", F.col("doc_index").cast("int"))
            .withColumn("doc", _document("text")))


def landed_document_rows(files: DataFrame) -> DataFrame:
    """Documents as rows shaped like stored order documents (the five top-level columns)."""
    docs = landed_documents(files)
    keep = [c for c in docs.columns if c not in ("text", "doc")]
    return docs.select(*keep, *[F.col("doc").getField(k).alias(k) for k in DOCUMENT_KEYS])


def stage_documents(files: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """(document rows, files set aside with the reason), from one parse of every file that is stored in `folder`."""
    keep = [c for c in files.columns if c != "body"]
    parsed = (with_document_texts(spread(files))
              .select(*keep, F.when(F.col("_t") == "", "empty").otherwise("malformed").alias("reason"),
                      F.posexplode_outer("texts").alias("doc_index", "text"))
              .withColumn("doc", _document("text"))
              .select(*keep, "reason", "doc_index", *[F.col("doc").getField(k).alias(k) for k in DOCUMENT_KEYS]))
    parsed.write.parquet(folder)
    stored = files.sparkSession.read.schema(parsed.schema).parquet(folder)
    return (stored.where("doc_index is not null").drop("reason", "doc_index"),
            stored.where("doc_index is null").select("file_key", "bucket", "reason", "size_bytes"))


def quarantined_files(files: DataFrame) -> DataFrame:
    """Files giving no document, with the reason: 'empty' for a blank body, else 'malformed'."""
    parsed = with_document_texts(spread(files))
    reason = F.when(F.col("_t") == "", "empty").otherwise("malformed")
    return (parsed.where(F.col("texts").isNull())
            .select("file_key", "bucket", reason.alias("reason"), "size_bytes"))


def miscased_keys(files: DataFrame) -> DataFrame:
    """Top-level keys equal to a schema key only when case is ignored."""
    docs = landed_documents(files)
    lookup = F.create_map(*[x for k in DOCUMENT_KEYS for x in (F.lit(k.lower()), F.lit(k))])
    keys = docs.select("file_key", "doc_index",
                       F.explode(F.json_object_keys("text")).alias("found_key"))
    return (keys.withColumn("schema_key", F.element_at(lookup, F.lower("found_key")))
            .where(F.col("schema_key").isNotNull() & (F.col("schema_key") != F.col("found_key")))
            .select("file_key", "doc_index", "found_key", "schema_key").distinct())
