"""Ranked search, fill-in-the-middle samples and best-fit packing against plain versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm import best_fit, infilling, lexical_search
from ordermill.llm.packing import END_ID

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]")
SCHEMA = "doc_id long, text string, search int, terms string, ids string, output string, form string"


def table(spark, rows):
    return spark.createDataFrame([(i, t, 7, "clash", "clash", "clash", "clash") for i, t in rows], SCHEMA)


def made_up_rows() -> list[tuple[int | None, str | None]]:
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéß中", k=rng.randint(1, 4))) for _ in range(80)]
    weights = [1 / (i + 1) for i in range(80)]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 200]))) for _ in range(400)]
    texts += [None, "", " \n\t", "<P>", "a <S> b", "a<M", "😀é\x00\x7f", "x" * 50_000, "Ab,ab;AB ÄB äb", *texts[:40], *[texts[7]] * 60]
    return [*enumerate(texts), (3, texts[3]), (None, texts[5]), (None, None)]


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_ranking(rows, items):
    docs = [(key, Counter(TERM.findall(lower(text or "")))) for key, text in rows]
    docs = [(key, terms, sum(terms.values())) for key, terms in docs if terms]
    n_docs, total = len(docs), sum(n for *_, n in docs)
    df = Counter(t for _, terms, _ in docs for t in terms)
    out = {}
    for item, texts in items.items():
        scored = []
        for key, terms, n in docs:
            m = 10 + 90 * n * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * terms[t] // (1000 * terms[t] + 8 * m))
                        for t in {t for text in texts for t in TERM.findall(lower(text or ""))} if t in terms)
            if score > 0:
                scored.append((-score, key is None, key or 0, key))
        out |= {(item, rank): (s[3], -s[0]) for rank, s in enumerate(sorted(scored, key=lambda s: s[:3])[:10], 1)}
    return out


@pytest.mark.parametrize("at_once", [100_000, 40])
def test_ranking_equals_scoring_every_document(spark, at_once):
    rows = made_up_rows()
    items = {i: [t] for i, (_, t) in enumerate(rows[::12])} | {900: [None], 901: ["zzz"], 902: [rows[1][1], rows[2][1]], None: [rows[9][1]],
                                                              903: [" ".join(t for _, t in rows[:90])]}
    searches = spark.createDataFrame([(k, t, "clash") for k, texts in items.items() for t in texts], "item_id int, text string, doc_id string")
    found = lexical_search.rank_documents(table(spark, rows).repartition(3), searches, pairs_at_once=at_once)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found.collect()} == plain_ranking(rows, items)


def test_ranking_without_searches_or_documents(spark):
    docs, searches = table(spark, made_up_rows()), spark.createDataFrame([(1, "ab"), (2, None)], "item_id long, text string")
    assert lexical_search.rank_documents(docs, searches.where("item_id = 2")).isEmpty()
    assert lexical_search.rank_documents(docs.limit(0), searches).isEmpty()


def plain_sample(key, text):
    text, drawn = text or "", hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    units, h = UNIT.findall(text), [int(drawn[8 * i:8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    form, sample = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return len(units), form, len(prefix), len(middle), sample


def test_samples_and_their_restored_texts(spark):
    rows = made_up_rows()
    samples = infilling.fill_in_middle(table(spark, rows).repartition(3)).cache()
    got = Counter((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.output) for r in samples.collect())
    assert got == Counter((key, *plain_sample(key, text)) for key, text in rows)
    assert {form for _, _, form, *_ in got} == {"plain", "psm", "spm"}
    restored = infilling.restore(samples, "doc_id").collect()
    assert Counter((r.doc_id, r.text) for r in restored) == Counter((key, text or "") for key, text in rows)
    assert infilling.fill_in_middle(table(spark, rows).limit(0)).isEmpty()


def test_marks_that_only_appear_between_two_samples():
    import numpy as np
    import pyarrow as pa
    texts = pa.array(["ab<P", "> c", "<", "S>", "d<M", ">"])
    for seed in range(20):
        draws = np.random.default_rng(seed).integers(0, 80, (len(texts), 4))
        made = infilling.rearrange(texts, draws)
        assert infilling.original(made["output"], pa.array(made["form"].tolist()))["text"].to_pylist() == texts.to_pylist()


def test_each_piece_goes_where_the_squares_are_smallest():
    rng, length = random.Random(2), 24
    packer, gaps = best_fit.SumOfSquares(length), {}
    for _ in range(300):
        size = rng.randint(1, length - 1)
        sequence, offset = packer.place(size)
        assert offset == length - gaps.get(sequence, length)

        def squares(target, size=size):
            after = gaps | {target: gaps.get(target, length) - size}
            return sum(n * n for n in Counter(g for g in after.values() if g).values())

        fitting = [s for s, gap in gaps.items() if gap >= size]
        assert not fitting and sequence not in gaps or squares(sequence) == min(map(squares, fitting))
        gaps[sequence] = gaps.get(sequence, length) - size


def test_best_fit_sequences_hold_every_document_whole(spark):
    path, length = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 128
    from tokenizers import Tokenizer
    tokenizer, rows = Tokenizer.from_file(path), made_up_rows()
    pieces = best_fit.pack_whole(table(spark, rows).repartition(3), path, length=length).collect()
    want = Counter((key, *tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID) for key, text in rows)

    def ids(piece):
        return [int.from_bytes(piece.ids[i:i + 4], "little") for i in range(0, len(piece.ids), 4)]

    assert all(len(ids(p)) == p.length and p.start == p.piece * length and (p.piece == 0 or p.start > 0) for p in pieces)
    # Documents that share an id are told apart by their first pieces' places.
    by_doc = Counter((p.doc_id, *ids(p)) for p in pieces if p.length < length and p.piece == 0)
    assert by_doc == Counter({doc: n for doc, n in want.items() if len(doc) - 1 < length})
    assert sum(p.length for p in pieces) == sum((len(doc) - 1) * n for doc, n in want.items())
    sequences: dict = {}
    for p in pieces:
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in sequences.values():
        ends = [0]
        for offset, size in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + size)
        assert ends[-1] <= length
    assert len(sequences) <= math.ceil(sum(p.length for p in pieces) / length) + 1
    grouped = best_fit.pack_whole(table(spark, rows), path, length=length, group_tokens=3000)
    assert grouped.agg(F.sum("length")).first()[0] == sum(p.length for p in pieces)
    assert best_fit.pack_whole(table(spark, rows).limit(0), path).isEmpty()
