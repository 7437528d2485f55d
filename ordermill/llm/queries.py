"""The operators applied to the tables of a corpus folder, one function of (spark, tables_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import (
    best_fit, embeddings, infilling, language, lexical_search, main_text, mixing, near_duplicates, packing, quality, secrets,
    toxicity, url_rules,
)

TOKENIZER_FILE = "word_bpe_49k.json"
#: Documents whose id has this remainder are held out, to measure language prediction and toxicity scores.
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
#: Host, path and verdict of each URL rule.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer file in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of every document and whether the rules keep it."""
    return quality.judge_quality(table(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials and random-looking strings in every document."""
    return secrets.scan_secrets(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in training sequences, with a checksum of each piece's token ids."""
    pieces = packing.pack(table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, tables_dir, "documents"))


def mixed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a stream that interleaves the sources by weight."""
    return mixing.mix(table(spark, tables_dir, "documents"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way, whatever their labels."""
    return embeddings.link_vectors(table(spark, tables_dir, "embeddings"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(table(spark, tables_dir, "pages"), rules)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = table(spark, tables_dir, "pages")
    return main_text.extract_main_text(pages, keep=["url"])


def _fold(folds: int, held_out: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == held_out


def _languages(docs: DataFrame, held_out: Column) -> dict[str, bytes]:
    return language.learn_languages(docs.where(~held_out))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs, held_out = table(spark, tables_dir, "documents"), _fold(LANGUAGE_FOLDS, LANGUAGE_HELD_OUT)
    found = language.identify_languages(docs, _languages(docs, held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "doubtful")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from four fifths of the labelled ones."""
    docs, held_out = table(spark, tables_dir, "documents"), _fold(TOXICITY_FOLDS, TOXICITY_HELD_OUT)
    labels = table(spark, tables_dir, "labels").where(~held_out)
    model = toxicity.learn_toxicity(docs.where(~held_out), labels, _languages(docs, held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def infilling_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document is cut for fill-in-the-middle training, with checksums of its sample and of the text restored from it."""
    samples = infilling.fill_in_middle(table(spark, tables_dir, "documents")).withColumn("output_sha256", F.sha2("output", 256))
    keep = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    return infilling.restore(samples, keep).select(*keep, F.sha2("text", 256).alias("restored_sha256"))


def best_fit_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in as few training sequences as possible, with a checksum of each piece's token ids."""
    pieces = best_fit.pack_whole(table(spark, tables_dir, "documents"), tokenizer_path())
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return lexical_search.rank_documents(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
