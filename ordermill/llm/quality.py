"""Quality rules for documents, tried cheapest-rejection first.

Each rule looks at one property of a text.  Before a run, every rule is timed
on a sample of texts, alone; the rules then run in the order of rejected
texts per second, and a rule only sees texts that no earlier one rejected.
The order never changes which documents pass, only how much work it takes.

Defined results: a null text has no words and is rejected as too short; rows
with equal or null ids are judged one by one; an empty table gives an empty
result; extra columns are ignored, or passed through by `keep_good`.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_rows, map_texts
from ordermill.llm.words import SHINGLE, SPACE, Words, mix, span_hashes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
SAMPLE_TEXTS = 1000

_NEWLINE = 10
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _per_text(words: Words, flags: np.ndarray) -> np.ndarray:
    """How many flagged bytes each text has."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[words.bounds])


def word_chars(words: Words) -> np.ndarray:
    """Code points in words: bytes that are not UTF-8 continuation bytes."""
    return _per_text(words, ((words.data & 0xC0) != 0x80) & ~SPACE[words.data])


def symbols(words: Words) -> np.ndarray:
    return _per_text(words, _SYMBOL[words.data])


def repeated_lines(words: Words) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    breaks = np.flatnonzero(words.data == _NEWLINE)
    starts = np.unique(np.concatenate([words.bounds[:-1], breaks + 1]))
    starts = starts[starts < len(words.data)]
    lines = np.unique(np.searchsorted(starts, words.start, "right") - 1)
    ends = np.minimum(np.append(starts[1:], len(words.data)), len(words.data))
    broken = words.data[ends - 1] == _NEWLINE if len(ends) else np.zeros(0, bool)
    # A text may end right after a line break that belongs to it, so the break itself is never part of a line.
    ends = ends - broken
    text = np.searchsorted(words.bounds, starts[lines], "right") - 1
    keys = span_hashes(words.data, starts[lines], ends[lines]) + mix(text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    again = np.ones(len(lines), bool)
    again[first] = False
    return np.bincount(text[again], minlength=words.n_texts)


def repeated_words(words: Words) -> np.ndarray:
    """Words inside a window of five words that occurs at least twice in its text."""
    at, hashes = words.windows()
    keys = hashes + mix(words.text[at].astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(edge, at[twice], 1)
    np.add.at(edge, at[twice] + SHINGLE, -1)
    return np.bincount(words.text[np.cumsum(edge[:-1]) > 0], minlength=words.n_texts)


def _too_short(words: Words) -> np.ndarray:
    return words.count < MIN_WORDS


def _repeats_passages(words: Words) -> np.ndarray:
    return 100 * repeated_words(words) > MAX_REPEATED_PERCENT * words.count


def _full_of_symbols(words: Words) -> np.ndarray:
    return 10 * symbols(words) > words.count


def _odd_word_length(words: Words) -> np.ndarray:
    chars = word_chars(words)
    return (chars < 2 * words.count) | (chars > 15 * words.count)


def _stutters(words: Words) -> np.ndarray:
    """More than three words in ten repeat the word before them."""
    again = np.zeros(len(words.start), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    return 10 * np.bincount(words.text[again], minlength=words.n_texts) > 3 * words.count


def _shouts(words: Words) -> np.ndarray:
    """More exclamation marks than half its words, or most ASCII letters are capitals in a text of many letters."""
    upper = _per_text(words, (words.data >= 65) & (words.data <= 90))
    lower = _per_text(words, (words.data >= 97) & (words.data <= 122))
    return (2 * _per_text(words, words.data == ord("!")) > words.count) | ((upper > 3 * lower) & (upper > 50))


#: Each rule's name and a function that tells which texts it rejects.
RULES: dict[str, Callable[[Words], np.ndarray]] = {
    "too_short": _too_short,
    "repeats_passages": _repeats_passages,
    "full_of_symbols": _full_of_symbols,
    "odd_word_length": _odd_word_length,
    "stutters": _stutters,
    "shouts": _shouts,
}
BASE_RULES = ("too_short", "repeats_passages")


def rule_order(docs: DataFrame, text: str = "text", sample: int = SAMPLE_TEXTS) -> list[str]:
    """Rule names by rejections per second, measured on about `sample` texts from the first filled partition."""
    def measure(batches):
        texts = []
        for batch in batches:
            texts += batch.column(0).slice(0, sample - len(texts)).to_pylist()
            if len(texts) >= sample:
                break
        if texts:
            column, rates = pa.array(texts, pa.string()), []
            for rule in RULES.values():
                words = Words(column)
                began = time.perf_counter()
                rejected = int(rule(words).sum())
                rates.append(rejected / max(time.perf_counter() - began, 1e-9))
            yield pa.RecordBatch.from_arrays([pa.array(list(RULES)), pa.array(rates, pa.float64())], ["rule", "rate"])

    rates = docs.select(F.col(text).cast("string")).mapInArrow(measure, "rule string, rate double").take(len(RULES))
    return [r.rule for r in sorted(rates, key=lambda r: -r.rate)] or list(RULES)


def passes(texts: pa.Array, order: list[str]) -> np.ndarray:
    """Which texts no rule rejects; each rule sees only what the rules before it let through."""
    left, words = np.arange(len(texts)), None
    for name in order:
        if not len(left):
            break
        words = words or Words(texts.take(pa.array(left)))
        bad = RULES[name](words)
        if bad.any():
            left, words = left[~bad], None
    good = np.zeros(len(texts), bool)
    good[left] = True
    return good


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its word, symbol and repetition counts, whether the base rules fail it, and whether it is kept."""
    order = [name for name in rule_order(docs, text) if name not in BASE_RULES]

    def work(texts):
        words = Words(texts)
        repeats = repeated_words(words)
        failed = (words.count < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * words.count)
        good, rest = ~failed, np.flatnonzero(~failed)
        good[rest] = passes(texts.take(pa.array(rest)), order)
        return {"n_words": words.count, "word_chars": word_chars(words), "n_symbols": symbols(words),
                "n_dup_lines": repeated_lines(words), "n_repeat_words": repeats, "base_failed": failed, "kept": good}

    return map_texts(docs, key, text, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                                      "n_repeat_words long, base_failed boolean, kept boolean", work)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    order = rule_order(docs, text)
    return map_rows(docs, text, lambda batch, texts: batch.filter(pa.array(passes(texts, order))))
