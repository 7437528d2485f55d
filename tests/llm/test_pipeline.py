"""The corpus pipeline and the queries over whole folders, on small tables made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ordermill.llm import queries

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, rank string"
KEY = "Zk3vQ9xW2mL7pR5tY8bN4c"  # a made-up credential


def made_up_documents() -> list[tuple]:
    rng = random.Random(12)
    words = {"en": "the cat and a dog went to their house with some friend who thought this was right".split(),
             "de": "der hund und die katze gingen in das haus mit einem freund der dachte es sei richtig".split()}
    rows = []
    for i in range(240):
        lang = ("en", "de")[i % 2]
        text = " ".join(rng.choices(words[lang], k=60)).capitalize() + "."
        if i % 4 < 2:
            text += " Blarg! " + text  # a made-up insult
        rows.append((i, text, lang, f"s{i % 3}", len(text), "clash"))
    rows.append((300, rows[6][1] + " More.", "de", None, None, None))
    rows.append((301, f"{rows[10][1]} key {KEY} {rows[11][1]}", "en", "s1", 0, None))
    return [*rows, rows[7], (302, None, None, "s0", None, None), (303, "", "en", None, 0, None), (None, rows[22][1] + rows[31][1], None, None, None, None)]


@pytest.fixture(scope="module", autouse=True)
def tokenizer_dir():
    assert os.environ["TOKENIZER_DIR"]


def written(spark, folder, documents, labels) -> str:
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "The cat"), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, "http://a.net/", "<p>Some text"), (2, None, None)], "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    spark.createDataFrame([(1, [1.0, 0.5]), (2, None)], "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def labels_of(documents):
    return [(d[0], 1, int("Blarg" in (d[1] or ""))) for d in documents if d[0] is not None]


def test_stages_on_documents_with_nulls_and_repeated_rows(spark, tmp_path):
    folder = written(spark, tmp_path / "tables", made_up_documents(), [])
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        after = spark.read.parquet(f"{tmp_path}/{name}")
        assert name == "packing" or after.dtypes == docs.dtypes
        docs = after
        seen.append({r.doc_id for r in docs.collect()})
    good, distinct, clean, mixed, packed = seen
    assert not {302, 303} & good and {None, 7, 300, 301} <= good
    assert 300 not in distinct and 6 in distinct and None in distinct
    assert distinct == clean == mixed == packed
    texts = [r.text for r in spark.read.parquet(f"{tmp_path}/secret_scan").collect()]
    assert len(texts) == len(distinct) and not any(KEY in t for t in texts)
    sizes = [r.n for r in docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).orderBy("sequence_id").collect()]
    assert sizes[:-1] == [2048] * (len(sizes) - 1)


def test_pipeline_without_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path / "tables", [], [])).isEmpty()


def test_held_out_documents_teach_nothing(spark, tmp_path):
    documents = made_up_documents()[:240]
    labels = labels_of(documents)

    def fold(key, n):
        return zlib.crc32(str(key).encode()) % n

    others = [(i, q, 1 - t if fold(i, 5) == 0 else t) for i, q, t in labels]
    renamed = [(d[0], d[1], "xx" if fold(d[0], 4) == 2 else d[2], *d[3:]) for d in documents]
    a = written(spark, tmp_path / "a", documents, labels)
    b = written(spark, tmp_path / "b", documents, others)
    c = written(spark, tmp_path / "c", renamed, labels)
    scores = [{r.doc_id: tuple(r) for r in queries.toxicity_scores(spark, folder).collect()} for folder in (a, b)]
    assert scores[0] == scores[1]
    assert all(held == (fold(i, 5) == 0) for i, held, *_ in scores[0].values())
    truth = {i: t for i, _, t in labels}
    assert sum(predicted == truth[i] for i, held, _, predicted in scores[0].values() if held) >= 0.9 * sum(h for _, h, *_ in scores[0].values())
    found = [{r.doc_id: tuple(r) for r in queries.document_languages(spark, folder).collect()} for folder in (a, c)]
    assert found[0] == found[1]
    assert all(held == (fold(i, 4) == 2) and name == documents[i][2] for i, held, name, *_ in found[0].values())


COLUMNS = {
    queries.secret_spans: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.vector_groups: "vec_id n_links component_id kept",
    queries.url_verdicts: "page_id host path rule verdict",
    queries.page_texts: "page_id url text n_chars",
    queries.near_duplicate_groups: "doc_id n_shingles component_id kept",
    queries.packed_sequences: "doc_id start length ids_crc32 doc_tokens sequence_id offset",
    queries.quality_rules: "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept",
    queries.mixed_stream: "doc_id source block slot at",
    queries.infilling_samples: "doc_id n form prefix_chars middle_chars output_sha256 restored_sha256",
    queries.best_fit_sequences: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.benchmark_matches: "item_id rank doc_id score",
}


def test_queries_over_a_folder(spark, tmp_path):
    folder = written(spark, tmp_path / "tables", made_up_documents(), [])
    for query, columns in COLUMNS.items():
        found = query(spark, folder)
        assert set(columns.split()) <= set(found.columns), query.__name__
        assert found.count() >= (2 if columns.startswith(("vec", "page", "item")) else len(made_up_documents()))
