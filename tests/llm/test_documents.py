"""Document operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql import Window
from pyspark.sql import functions as F

from ordermill.llm import language, mixing, near_duplicates, packing, quality, secrets, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, id string, block string, row string"


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéñ", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([3, 12, 60, 150]))) for _ in range(60)]
    texts: list[str | None] = [None, "", " \n\t", "one", "a b c d", "a b c d e", "x\xa0y z\x1fw \x0b end", "very long " * 30_000, *base]
    for text in base[:25]:
        words = text.split()
        for _ in range(3):
            changed = list(words)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(len(changed))] = rng.choice(vocabulary)
            texts.append(" ".join(changed).upper() if rng.random() < 0.2 else " ".join(changed))
    return texts + [base[3], base[3] + "\n" + base[3], "line\nline\n\nline", "# * $ % & | < > and words of no use at all here"]


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "xx", f"s{n % 3}" if n % 7 else None, len(t or ""), "clash", "clash", "clash", "clash")
                                  for n, (i, t) in enumerate(zip(ids, texts, strict=True))], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, made_up_texts()).repartition(5).cache()


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_quality(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + j for i, w in enumerate(windows) if w in twice for j in range(5)}))


def test_quality_counts_and_verdicts(docs):
    rows, texts = quality.judge_quality(docs).collect(), made_up_texts()
    assert len(rows) == len(texts)
    for r in rows:
        want = plain_quality(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.kept}


def test_rule_order_never_changes_the_verdict():
    texts = pa.array(made_up_texts(), pa.string())
    names = list(quality.RULES)
    assert (quality.passes(texts, names) == quality.passes(texts, names[::-1])).all()


def test_long_runs_of_signs_take_no_time():
    allowed = secrets._allow(())
    assert secrets.find_spans("=" * 5000 + "a1b_", allowed) == []
    assert secrets.find_spans("some-long-and-plain-name_2024", allowed) == []


def test_time_grows_with_the_number_of_keys():
    # Made-up keys.
    rng, allowed = random.Random(1), secrets._allow(())
    keys = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=24)) for _ in range(20_000)]
    began = time.process_time()
    assert len(secrets.find_spans(" ".join(keys), allowed)) > 19_000
    assert time.process_time() - began < 10  # comparing every key with all others took minutes


def test_secret_spans(spark):
    # Made-up credentials.
    texts = ["é password = \"abc123\" x", "secret=token:abcdef12", "AKIA" + "B7" * 8 + " AKIA12", "f0" * 12 + " " + "f0" * 11,
             "key Zk3vQ9xW2mL7pR5tY8bN4c end", "id 123e4567-e89b-42d3-a456-426614174000 ok", None, "", "API_KEY: 'a.b-c/d'",
             "some_long_name_of_a_function_12"]
    rows = {r.doc_id: r for r in secrets.scan_secrets(table(spark, texts)).collect()}
    assert [rows[i].spans for i in range(len(texts))] == [
        "assign:2:20", "", "access:0:20", "hex:0:24", "entropy:4:26", "", "", "", "assign:0:17", ""]
    assert rows[0].base_sha256 == hashlib.sha256(b"assign:2:20").hexdigest() and rows[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    cleaned = {r.doc_id: r for r in secrets.redact(table(spark, texts)).collect()}
    assert cleaned[0].text == f"é {secrets.REPLACEMENT}\" x" and cleaned[0].n_chars == len(cleaned[0].text)
    assert cleaned[6].text is None and cleaned[1].text == texts[1]


def test_secrets_are_found_alike_alone_and_behind_a_name():
    # Made-up keys.
    rng, allowed = random.Random(8), secrets._allow(())
    for letters, least in (("0123456789ABCDEF", 0.98), ("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.85)):
        keys = ["".join(rng.choices(letters, k=32)) for _ in range(500)]
        for before in ("", "key=", "a=b&id=", "some/key-"):
            found = [secrets.find_spans(before + key, allowed) for key in keys]
            assert sum(any(b > len(before) for _, b, _ in spans) for spans in found) >= least * len(keys)
    for path in ("https://example.com/2021/05/how-to-build-a-small-house", "/usr/lib/python3/dist-packages/numpy/core/include",
                 "win32-x64-msvc-release-build-2023", "see /home/me/Projects/web_site_2019/src/main/java"):
        assert secrets.find_spans(path, allowed) == []
    for name in ("AbstractSingletonProxyFactoryBean", "name=getUserNameFromSessionContext", "HTTPServerURLParserFactory", "SOME_CONSTANT_NAME_OF_2024",
                 "Donaudampfschifffahrtsgesellschaft", "id=123e4567-e89b-42d3-a456-426614174000"):
        assert secrets.find_spans(name, allowed) == []


def plain_groups(texts):
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


@pytest.mark.parametrize("block", [4096, 3])
def test_near_duplicate_groups(docs, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BUCKET_BLOCK", block)
    monkeypatch.setattr(near_duplicates, "CLUSTER_BLOCK", block * 500)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    want = plain_groups(made_up_texts())
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == dict(enumerate(want))
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_many_texts_around_one_passage_take_no_time():
    passage = " ".join(f"s{i}" for i in range(180))
    texts = [f"{passage} " + " ".join(f"own{k}x{i}" for i in range(120)) for k in range(1200)]
    texts += [f"{texts[0]} end", "b " + texts[1]]
    group, began = np.zeros(len(texts), np.int64), time.process_time()
    root = near_duplicates.walk(group, near_duplicates.ShingleSets(pa.array(texts), group).similar)
    assert root.tolist() == [*range(1200), 0, 1]
    assert time.process_time() - began < 8


def test_one_of_each_group_stays_and_rows_without_id_too(spark):
    text = "one two three four five six seven eight nine"
    rows = table(spark, [text, text, text, text, "other words", None], [4, 4, 7, None, 9, 9])
    assert sorted(map(str, (r.doc_id for r in near_duplicates.keep_one(rows).collect()))) == ["4", "9", "9", "None"]
    assert near_duplicates.keep_one(table(spark, [text, text], [7, 9])).columns == rows.columns


def test_a_copy_does_not_take_other_texts_under_its_id_along(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = table(spark, [text, text, "a text of its own", text + " more", "and one more text"], [3, 7, 7, 8, 8])
    assert sorted((r.doc_id, r.text) for r in near_duplicates.keep_one(rows).collect()) == [
        (3, text), (7, "a text of its own"), (8, "and one more text")]


def test_packing_round_trip(docs, tokenizer):
    from tokenizers import Tokenizer
    plain, texts = Tokenizer.from_file(tokenizer), made_up_texts()
    pieces = packing.pack(docs, tokenizer, length=64).withColumn("crc", F.crc32("ids")).collect()
    at = 0
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.sequence_id * 64 + p.offset == at and p.offset + p.length <= 64
        at += p.length
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert b"".join(p.ids for p in own) == b"".join(x.to_bytes(4, "little") for x in ids)
        assert all(p.doc_tokens == len(ids) and p.crc == zlib.crc32(p.ids) for p in own)


def plain_deadlines(blocks, weights):
    """(source, block) in each slot, by a loop over exact fractions; no source runs out before the end."""
    total, waiting, out = sum(weights), [(i, k) for i, n in enumerate(blocks) for k in range(n)], []
    for slot in range(len(waiting)):
        due = [(-(-Fraction((k + 1) * total, weights[i]) // 1), i, k) for i, k in waiting if Fraction(k * total, weights[i]) // 1 <= slot]
        out.append(min(due)[1:])
        waiting.remove(out[-1])
    return out


def test_blocks_are_placed_by_release_time_and_deadline():
    rng = random.Random(6)
    for _ in range(30):
        weights = [rng.randint(1, 9) for _ in range(rng.randint(1, 6))]
        blocks = [2 * w for w in weights]
        schedule = mixing.Schedule(blocks, weights)
        want = {place: slot for slot, place in enumerate(plain_deadlines(blocks, weights))}
        assert {(i, k): schedule.slots(np.array([i]), np.array([k]))[0] for i, n in enumerate(blocks) for k in range(n)} == want


def test_sources_stay_within_one_block_of_random_weights():
    rng = np.random.default_rng(9)
    for _ in range(300):
        weights = rng.random(rng.integers(2, 40)) ** 3 + 1e-3
        blocks = rng.integers(1, 400, len(weights))
        source = np.repeat(np.arange(len(weights)), blocks)
        slots = mixing.Schedule(blocks, weights).slots(source, np.concatenate([np.arange(n) for n in blocks]))
        assert sorted(slots) == list(range(sum(blocks)))
        # The ideal stream, slot by slot: time goes on until the sources have had one more block together.
        had, time = np.zeros(len(weights)), 0.0
        real = np.zeros(len(weights))
        for i in source[np.argsort(slots)]:
            left = 1.0
            while left > 1e-12:
                alive = had < blocks - 1e-9
                rate = weights[alive].sum()
                if not rate:
                    break
                step = min(left / rate, ((blocks - had)[alive] / weights[alive]).min())
                had, left, time = np.where(alive, had + weights * step, had), left - rate * step, time + step
            real[i] += 1
            assert (abs(real - had) < 1 + 1e-6).all()


def test_mixing_keeps_to_its_weights(docs, monkeypatch):
    # The last two: one source has half of the weight, and 19 or 499 others share the rest.
    for weights in ([5, 3, 2], [1, 1, 1, 61], [7], [19, *[1] * 19], [499, *[1] * 499]):
        blocks = [60 * w if len(weights) < 500 else 10 * w for w in weights]
        source = np.repeat(np.arange(len(weights)), blocks)
        block = np.concatenate([np.arange(n) for n in blocks])
        slots = mixing.Schedule(blocks, weights).slots(source, block)
        assert sorted(slots) == list(range(sum(blocks)))
        share = np.array(weights)[source] / sum(weights)
        assert (abs(block - slots * share) < 1).all() and (abs(block + 1 - (slots + 1) * share) < 1).all()
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 500)
    rows = mixing.mix(docs, {"s0": 3, "s1": 1}).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(made_up_texts())))
    slots = {}
    for r in rows:
        assert slots.setdefault(r.slot, (r.source, r.block)) == (r.source, r.block)
    assert sorted(map(str, mixing.arrange(docs).collect())) == sorted(map(str, docs.collect()))


def test_every_source_has_its_own_weight(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_CHARS", 10)
    docs = spark.range(7000).selectExpr("id doc_id", "repeat('x', 10) text", "concat('s', id % 700) source")
    weights = {f"s{i}": 3 if i >= 600 else 1 for i in range(700)}
    rows = mixing.mix(docs, weights).collect()
    assert sorted(r.slot for r in rows) == list(range(7000))
    early = Counter(r.source for r in rows if r.slot < 2700)
    assert all(abs(early[name] - 3 * w) <= 1 for name, w in weights.items())
    # By default each source weighs its size to a power, so equal small sources keep up with one large source.
    sizes = {"large": 10_000, **{f"s{i}": 10 for i in range(1000)}}
    assert mixing.target_weights(sizes, None) == [n ** mixing.TEMPERATURE for n in sizes.values()]


ENGLISH = "the cat and the dog went to the house with a friend who thought that this was the right thing to do"
GERMAN = "der hund und die katze gingen in das haus mit einem freund der dachte dass es richtig wäre das zu tun"


def shuffled(text, n, seed):
    rng = random.Random(seed)
    return [" ".join(rng.choices(text.split(), k=30)) for _ in range(n)]


def test_language_and_toxicity(spark):
    texts = shuffled(ENGLISH, 60, 1) + shuffled(GERMAN, 60, 2)
    learnt = spark.createDataFrame([(i, t, "en" if i < 60 else "de") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    names = language.learn_languages(learnt)
    fresh = [*shuffled(ENGLISH, 20, 3), *shuffled(GERMAN, 20, 4), None, "", "12 + 3!"]
    found = [r.lang_pred for r in language.identify_languages(table(spark, fresh), names).orderBy("doc_id").collect()]
    assert found == ["en"] * 20 + ["de"] * 20 + ["und"] * 3
    assert language.identify_languages(table(spark, fresh), {}).where("lang_pred != 'und'").count() == 0

    # "blarg" is a made-up insult.
    labelled = learnt.select("doc_id", F.when(F.col("doc_id") % 2 == 1, F.concat("text", F.lit(" Blarg! "), "text"))
                             .otherwise(F.col("text")).alias("text"), (F.col("doc_id") % 2).alias("toxic"))
    model = toxicity.learn_toxicity(labelled, labelled.drop("text"), names)
    tested = [f"{t} blarg, {t}" if i % 2 else t for i, t in enumerate(fresh[:40])] + [None, ""]
    scores = toxicity.score_toxicity(table(spark, tested), model).orderBy("doc_id").collect()
    assert sum(r.predicted == i % 2 for i, r in enumerate(scores[:40])) >= 38
    assert scores[40].score == scores[41].score < 0.5 and all(0 <= r.score <= 1 for r in scores)
    assert toxicity.learn_toxicity(labelled, labelled.where("toxic = 0"), names) is None


def test_few_trained_copies_are_shuffled(spark, monkeypatch):
    """Copies of the network are added up where they are trained, so that shuffled ones don't grow with the documents."""
    rows = spark.range(120).selectExpr("'a b ' || id as text", "cast(id % 2 as int) as label").repartition(40)
    shuffled, whole = [], RDD.treeAggregate
    monkeypatch.setattr(RDD, "treeAggregate", lambda rdd, *given, **named: shuffled.append(rdd.getNumPartitions()) or whole(rdd, *given, **named))
    filters = [np.ones((width, toxicity.SIZE, toxicity.FILTERS)) for width in toxicity.WIDTHS]
    untrained = toxicity.ToxicityModel(np.ones((toxicity.BUCKETS, toxicity.SIZE)), filters, np.ones(toxicity.FILTERS * len(filters)), np.zeros(1))
    trained = toxicity.train_on_all(rows, untrained, {0: 1.0, 1: 1.0})
    assert shuffled[0] <= spark.sparkContext.defaultParallelism
    assert trained.words.shape == untrained.words.shape and trained.bias[0] != 0


def test_toxicity_learns_from_all_documents(spark):
    # "blarg" and "zonk" are made-up insults; no document that gives the network's first weights has "zonk".
    ids = spark.range(16_000).withColumn("toxic", F.col("id") % 2).withColumn(
        "place", F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("id"))))
    insult = F.when(F.col("toxic") == 0, "").when(F.col("place") <= 4000, "blarg").otherwise("zonk")
    words = [F.element_at(F.array(*map(F.lit, ENGLISH.split()[:20])), (F.abs(F.xxhash64("id", F.lit(i))) % 20 + 1).cast("int")) for i in range(6)]
    docs = ids.select(F.col("id").alias("doc_id"), F.concat_ws(" ", *words, insult).alias("text"), "toxic").cache()
    model = toxicity.learn_toxicity(docs.drop("toxic"), docs.drop("text"), {})
    clean = shuffled(ENGLISH, 20, 3)
    found = toxicity.score_toxicity(table(spark, clean + [f"{text} zonk" for text in clean]), model).orderBy("doc_id").collect()
    assert [r.predicted for r in found] == [0] * 20 + [1] * 20


def test_empty_tables(spark, tokenizer):
    empty = table(spark, [])
    for found in (quality.judge_quality(empty), quality.keep_good(empty), secrets.scan_secrets(empty), secrets.redact(empty),
                  near_duplicates.near_duplicates(empty), near_duplicates.keep_one(empty), packing.pack(empty, tokenizer),
                  mixing.mix(empty), mixing.arrange(empty), language.identify_languages(empty, language.learn_languages(empty)),
                  toxicity.score_toxicity(empty, None)):
        assert found.count() == 0
