"""Score texts for toxicity with a small convolutional network over hashed words.

Words become vectors by hash, filters of one to three words slide over the
whole text, and the strongest answer of every filter decides.  The network is
trained on all labelled documents, by all tasks at once.  A fifth of them is
held back to set a threshold for each language, which the score is shifted
by, so that 0.5 is the threshold everywhere.  The language is told from the
text itself.

Defined results: null and empty texts get the score of a text without
findings; ties do not arise; repeated rows get equal scores; without labelled
documents of both kinds every score is 0; an empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts
from ordermill.llm.language import LanguageModel
from ordermill.llm.words import PLAIN, Words, chunks

#: Documents of each label for the network's first weights, and how many characters they may have together; each is used whole.
FIRST_DOCUMENTS, FIRST_CHARS = 3000, 50_000_000
BUCKETS, SIZE, FILTERS, WIDTHS = 1 << 16, 16, 24, (1, 2, 3)
STEPS, BATCH, RATE, DECAY = 1000, 32, 0.01, 1e-3
#: The size of the steps in which all labelled documents train the network.
RATE_ON_ALL = 0.001
#: Held-back documents of a label that a language needs for a threshold of its own.
MIN_FOR_THRESHOLD = 15


@dataclass
class ToxicityModel:
    words: np.ndarray
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)
    languages: dict[str, bytes] = field(default_factory=dict)


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashed id of every word, number of words in each text); every text begins and ends with padding, id 0."""
    words = Words(texts, PLAIN)
    pad = max(WIDTHS) - 1
    counts = words.count + 2 * pad
    ids = np.zeros(counts.sum(), np.int64)
    ids[np.arange(len(words.text)) + pad * (2 * words.text + 1)] = 1 + (words.hash % np.uint64(BUCKETS - 1)).astype(np.int64)
    return ids, counts


def _answers(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A filter bank's answer at every position; the last positions of a text see only its padding and the next text's."""
    n = len(vectors) - len(weights) + 1
    return sum(vectors[j:n + j] @ weights[j] for j in range(len(weights)))


def _features(model: ToxicityModel, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest answer of every filter in every text, and where it was."""
    vectors, ends = model.words[ids], np.cumsum(counts)
    tops, places = [], []
    for weights in model.filters:
        answers, width = _answers(vectors, weights), len(weights)
        at = np.stack([a + answers[a:b - width + 1].argmax(0) for a, b in zip(ends - counts, ends, strict=True)])
        tops.append(answers[at, np.arange(answers.shape[1])])
        places.append(at)
    return np.concatenate(tops, 1), np.concatenate(places, 1)


def logits(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    if not len(texts):
        return np.zeros(0)
    features, _ = _features(model, *word_ids(texts))
    return np.maximum(features, 0) @ model.out + model.bias[0]


class Learner:
    """Fits a network by Adam, a few texts at a time; only the places that a filter answered strongest at get a gradient."""

    def __init__(self, model: ToxicityModel):
        self.model, self.values = model, [model.words, *model.filters, model.out, model.bias]
        self.means, self.squares, self.steps = [np.zeros_like(v) for v in self.values], [np.zeros_like(v) for v in self.values], 0

    def step(self, ids: np.ndarray, counts: np.ndarray, labels: np.ndarray, rate: float, weights: np.ndarray | float = 1.0) -> None:
        model = self.model
        features, places = _features(model, ids, counts)
        active = np.maximum(features, 0)
        error = weights * (1 / (1 + np.exp(-np.clip(active @ model.out + model.bias[0], -50, 50))) - labels) / len(counts)
        back = error[:, None] * model.out * (features > 0)
        touched, slopes, filters = [], [], []
        for k, bank in enumerate(model.filters):
            at, g = places[:, k * FILTERS:(k + 1) * FILTERS], back[:, k * FILTERS:(k + 1) * FILTERS]
            change = np.empty_like(bank)
            for j in range(len(bank)):
                seen = ids[at + j]
                change[j] = np.einsum("bf,bfd->df", g, model.words[seen])
                touched.append(seen.ravel())
                slopes.append((g[:, :, None] * bank[j].T[None]).reshape(-1, SIZE))
            filters.append(change)
        used, where = np.unique(np.concatenate(touched), return_inverse=True)
        words = np.zeros((len(used), SIZE))
        np.add.at(words, where, np.concatenate(slopes))
        words[used == 0] = 0
        self.steps += 1
        for v, m, s, g, rows in zip(self.values, self.means, self.squares, [words, *filters, active.T @ error, np.array([error.sum()])],
                                    [used, *[slice(None)] * (len(self.values) - 1)], strict=True):
            g = g + DECAY * v[rows]
            m[rows] = 0.9 * m[rows] + 0.1 * g
            s[rows] = 0.99 * s[rows] + 0.01 * g * g
            v[rows] -= rate * (m[rows] / (1 - 0.9 ** self.steps)) / (np.sqrt(s[rows] / (1 - 0.99 ** self.steps)) + 1e-8)


def train(texts: pa.Array, labels: np.ndarray, seed: int = 1) -> ToxicityModel:
    """Fit a new network in ever smaller steps."""
    random = np.random.default_rng(seed)
    model = ToxicityModel(random.normal(0, 0.1, (BUCKETS, SIZE)), [random.normal(0, 0.3, (w, SIZE, FILTERS)) for w in WIDTHS],
                          random.normal(0, 0.3, FILTERS * len(WIDTHS)), np.zeros(1))
    model.words[0] = 0
    ids, counts = word_ids(texts)
    parts = [ids[b - n:b] for n, b in zip(counts, np.cumsum(counts), strict=True)]
    learner = Learner(model)
    while learner.steps < STEPS:
        order = random.permutation(len(parts))
        for batch in np.array_split(order, max(1, len(order) // BATCH)):
            learner.step(np.concatenate([parts[i] for i in batch]), np.array([len(parts[i]) for i in batch]), labels[batch],
                         RATE * max(0.0, 1 - learner.steps / STEPS))
    return model


def train_on_all(rows: DataFrame, model: ToxicityModel, weights: dict[int, float]) -> ToxicityModel:
    """The network after every row's `text` and `label` has trained it further.

    Each partition trains a copy on its rows, and the copies are averaged by their numbers of rows.  Labels count by
    `weights`.  A task adds up the copies of several partitions, one after another, so that only as many are shuffled as
    there are cores, however many rows there are.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def work(batches):
        own, n = copy.deepcopy(shared.value), 0
        learner = Learner(own)
        for batch in batches:
            for at, texts in chunks(batch.column(0)):
                labels = batch.column(1).slice(at, len(texts)).to_numpy(zero_copy_only=False)
                ids, counts = word_ids(texts)
                ends = np.cumsum(counts)
                for a in range(0, len(texts), BATCH):
                    b = min(a + BATCH, len(texts))
                    learner.step(ids[ends[a] - counts[a]:ends[b - 1]], counts[a:b], labels[a:b], RATE_ON_ALL * (b - a) / BATCH,
                                 np.where(labels[a:b] == 1, weights[1], weights[0]))
                n += len(texts)
        if n:
            total = np.concatenate([v.ravel() for v in learner.values]) * n
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([n], pa.int64())], names=["total", "n"])

    trained = rows.select("text", "label").mapInArrow(work, "total binary, n long").coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    copies = trained.rdd.map(lambda r: (np.frombuffer(r.total), r.n))
    total, n = copies.treeAggregate((0.0, 0), *[lambda a, b: (a[0] + b[0], a[1] + b[1])] * 2, depth=4)
    if not n:
        return model
    values, at = [], 0
    for old in (model.words, *model.filters, model.out, model.bias):
        values.append((total[at:at + old.size] / n).reshape(old.shape))
        at += old.size
    return ToxicityModel(values[0], values[1:-2], values[-2], values[-1])


def best_threshold(values: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> float:
    """The logit that parts the labels with the highest F1, midway between two of the `values`, which ascend.

    `clean` and `toxic` are the numbers of documents of each label at every value.
    """
    values, clean, toxic = values[::-1], clean[::-1], toxic[::-1]
    hits = np.cumsum(toxic)
    k = int((2 * hits / (np.cumsum(clean + toxic) + toxic.sum())).argmax())
    return float((values[k] + values[min(k + 1, len(values) - 1)]) / 2)


def learn_thresholds(rows: DataFrame, labels: DataFrame, model: ToxicityModel) -> dict[str, float]:
    """The best threshold over all labelled rows, and for each language with enough of them; `rows` have `id` and `text`."""
    shared = rows.sparkSession.sparkContext.broadcast(model)
    made: list[LanguageModel] = []

    def work(texts):
        if not made:
            made.append(LanguageModel(shared.value.languages))
        # Hundredths of a logit are fine enough for a threshold, so that counts say all about any number of documents.
        return {"language": made[0](texts)[0], "logit": np.round(np.clip(logits(shared.value, texts), -50, 50) * 100).astype(np.int32)}

    found = map_texts(rows, "id", "text", "language string, logit int", work).join(labels, "id")
    counts = found.groupBy("language", "logit").agg(F.count_if(F.col("label") == 0).alias("clean"), F.count_if(F.col("label") == 1).alias("toxic")).toPandas()
    thresholds = {"": 0.0}
    for name, own in [("", counts), *counts.groupby("language")]:
        own = own.groupby("logit")[["clean", "toxic"]].sum()
        if own.toxic.sum() and (not name or own.sum().min() >= MIN_FOR_THRESHOLD):
            thresholds[name] = best_threshold(own.index.to_numpy() / 100, own.clean.to_numpy(), own.toxic.to_numpy())
    return thresholds


def learn_toxicity(docs: DataFrame, labels: DataFrame, languages: dict[str, bytes], key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> ToxicityModel | None:
    """Train on all labelled documents; None if a label is missing.

    `labels` has the key and the label, 0 or 1.  The network's first weights come from a few documents of each label,
    since copies of a network can only be averaged when they start from a common, useful one.  Then all documents train
    it, but for a fifth, by key hash, which is left for the thresholds.
    """
    labels = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).distinct()
    docs = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    for_thresholds = F.pmod(F.xxhash64("id"), F.lit(5)) == 4
    first = []
    for value in (0, 1):
        rows = labels.where((F.col("label") == value) & ~for_thresholds).select(F.xxhash64("id").alias("hash"), "id")
        # At most FIRST_DOCUMENTS rows, so that only their texts are fetched.
        few = F.broadcast(rows.orderBy("hash", "id").limit(FIRST_DOCUMENTS))
        sizes = docs.select("id", F.length("text").alias("size")).join(few, "id")
        before = F.sum("size").over(Window.orderBy("hash", "id")) - F.col("size")
        chosen = F.broadcast(sizes.withColumn("before", before).where(F.col("before") < FIRST_CHARS).select("id", "hash").distinct())
        texts = docs.join(chosen, "id").orderBy("hash").select("text").toArrow()["text"].combine_chunks()
        first.append(texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts)
    if not len(first[0]) or not len(first[1]):
        return None
    model = train(pa.concat_arrays(first), np.repeat([0, 1], [len(s) for s in first]))
    sizes = {row.label: row["count"] for row in labels.groupBy("label").count().collect()}
    weights = {value: sum(sizes.values()) / 2 / n for value, n in sizes.items()}
    # Sorted by hash, tasks meet both labels in the same mixed order in every run.
    rows = docs.where(~for_thresholds).repartition("id").join(labels, "id").sortWithinPartitions(F.xxhash64("id"), "id", "label")
    model = train_on_all(rows, model, weights)
    model.languages = languages
    model.thresholds = learn_thresholds(docs.where(for_thresholds), labels, model)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its score, and whether that reaches 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    made: list[LanguageModel] = []

    def work(texts):
        model = shared.value
        if model is None:
            return {"score": np.zeros(len(texts)), "predicted": np.zeros(len(texts), np.int32)}
        if not made:
            made.append(LanguageModel(model.languages))
        names, _ = made[0](texts)
        limits = np.array([model.thresholds.get(name, model.thresholds[""]) for name in names])
        score = 1 / (1 + np.exp(np.clip(limits - logits(model, texts), -50, 50)))
        return {"score": score, "predicted": (score >= 0.5).astype(np.int32)}

    return map_texts(docs, key, text, "score double, predicted int", work)
