"""Find credentials in texts: three fixed patterns, and strings that look random.

Assignments to a name such as `password`, access keys and long hexadecimal
strings are found by pattern.  Beside them, every value of 20 or more key
characters is read through a sliding window, and so is every part of it that
long between signs, each by the rules of its own characters: a key is found
alike alone and behind a name.  The window's Shannon
entropy is kept up to date by adding the character that enters and removing
the one that leaves, and stretches whose entropy reaches the threshold of
their character class are reported, unless an allow-list pattern covers the whole
string, it consists of words, or a fixed pattern has reported it already.  Of a path
or another string that signs divide mostly into words and numbers, only the parts
that are random in themselves are reported.

Positions are code points, the end exclusive.  Defined results: a null or
empty text has no spans; repeated rows and rows with null ids are each
scanned; an empty table gives an empty result; extra columns are ignored, or
passed through by `redact`.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.batches import map_rows, map_texts

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
MIN_ASSIGNED = 6

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
#: Least entropy of a window, in bits, by the narrowest class that holds the string's characters.
MIN_BITS = {"hex": 3.0, "alphanumeric": 3.6, "base64": 3.8}
#: A value ends at an equals sign, unless that pads its end.
VALUE = re.compile(r"[A-Za-z0-9+/_-]{%d,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?" % WINDOW)
PART = re.compile(r"[A-Za-z0-9]{%d,}" % WINDOW)
#: Strings that look random but are public by nature: UUIDs.
ALLOWED = (r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",)
#: Letters and signs with a short number at the end, the pieces of such a string, and those pieces that can be words.
LETTERS = re.compile(r"[A-Za-z+/_=-]*[0-9]{0,4}")
PIECE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
WORD = re.compile(r"(?=.*[aeiouy])(?!.*[^aeiouy]{5}).{3,}|.{10,}", re.IGNORECASE)
#: A part of a path or a name between signs: a word, a number, or a word with a short number.
SIGNS, PLAIN_PART = re.compile(r"[+/_=-]+"), re.compile(r"(?:[A-Za-z]?[a-z]*|[A-Z]*)[0-9]{0,4}|[0-9]+")
REPLACEMENT = "[secret removed]"

#: Any text with a span matches this; the others need no closer look.
_ANY = r"(?i:password|passwd|secret|token|api_?key)[\"']? *[:=]|[A-Za-z0-9+/_=-]{20}"
_BITS = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]

Span = tuple[int, int, str]


def char_class(s: str) -> str | None:
    """The narrowest class of a mixed string; None for letters of one case or digits alone, as in words and numbers."""
    mixed = any("0" <= c <= "9" for c in s) + any("a" <= c <= "z" for c in s) + any("A" <= c <= "Z" for c in s)
    if mixed < 2:
        return None
    if re.fullmatch("[0-9a-f]+|[0-9A-F]+", s):
        return "hex"
    return "alphanumeric" if s.isalnum() else "base64"


def random_stretches(s: str, min_bits: float) -> list[tuple[int, int]]:
    """The joined windows of `s` whose Shannon entropy is at least `min_bits`."""
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, c in enumerate(s):
        n = counts.get(c, 0)
        counts[c] = n + 1
        total += _BITS[min(n + 1, WINDOW)] - _BITS[n]
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= min_bits:
                if found and found[-1][1] >= i + 1 - WINDOW:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((i + 1 - WINDOW, i + 1))
            gone = s[i + 1 - WINDOW]
            total += _BITS[counts[gone] - 1] - _BITS[counts[gone]]
            counts[gone] -= 1
    return found


def is_words(s: str) -> bool:
    """Whether a string of letters and signs looks like words: most letters are in pieces that can be words, and few are capitals."""
    if not LETTERS.fullmatch(s):
        return False
    pieces = PIECE.findall(s)
    letters, capitals = sum(map(len, pieces)), sum("A" <= c <= "Z" for c in s)
    return (capitals == letters or 5 * capitals <= 2 * letters) and 2 * sum(len(p) for p in pieces if WORD.fullmatch(p)) >= letters


def is_path(s: str) -> bool:
    """Whether signs divide a string into parts of which most are words and numbers."""
    parts = SIGNS.split(s)
    return len(parts) > 1 and 2 * sum(len(p) for p in parts if PLAIN_PART.fullmatch(p)) >= sum(map(len, parts))


def random_parts(s: str, allowed: re.Pattern) -> list[tuple[int, int]]:
    """The joined stretches of an unbroken string that look random in a value or in a part of one."""
    found = []
    for value in VALUE.finditer(s):
        if allowed.fullmatch(value[0]):
            continue
        for start, part in {(value.start(), value[0]), *((value.start() + m.start(), m[0]) for m in PART.finditer(value[0]))}:
            kind = char_class(part)
            if kind and not allowed.fullmatch(part) and not is_words(part) and not is_path(part):
                found += [(start + a, start + b) for a, b in random_stretches(part, MIN_BITS[kind])]
    joined: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if joined and a <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(b, joined[-1][1])
        else:
            joined.append((a, b))
    return joined


def find_spans(text: str, allowed: re.Pattern) -> list[Span]:
    """(start, end, kind) of all spans by start, then kind."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    known: list[tuple[int, int]] = []  # joined where they overlap, so that they end in the order they begin in
    for a, b, _ in sorted(spans):
        if known and a < known[-1][1]:
            known[-1] = known[-1][0], max(b, known[-1][1])
        else:
            known.append((a, b))
    ends = [b for _, b in known]
    for m in CANDIDATE.finditer(text):
        if not allowed.fullmatch(m[0]):
            for a, b in random_parts(m[0], allowed):
                a, b = a + m.start(), b + m.start()
                near = bisect_right(ends, a)
                if near == len(known) or b <= known[near][0]:
                    spans.append((a, b, "entropy"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _spans(texts: pa.Array, allowed: re.Pattern) -> list[list[Span]]:
    likely = pc.fill_null(pc.match_substring_regex(texts, _ANY), False).to_pylist()
    return [find_spans(texts[i].as_py(), allowed) if hit else [] for i, hit in enumerate(likely)]


def _allow(extra: Sequence[str]) -> re.Pattern:
    return re.compile("|".join(f"(?:{p})" for p in (*ALLOWED, *extra)))


def _text(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for a, b, kind in spans)


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", allow: Sequence[str] = ()) -> DataFrame:
    """One row per document: spans found by each pattern, a digest of those, and the list of all spans.

    `allow` adds regular expressions of strings that are never reported for their entropy.
    """
    allowed = _allow(allow)

    def work(texts):
        found = _spans(texts, allowed)
        fixed = [[s for s in spans if s[2] != "entropy"] for spans in found]
        made = {f"n_{kind}": [sum(s[2] == kind for s in spans) for spans in found] for kind in KINDS}
        return made | {"base_sha256": [hashlib.sha256(_text(spans).encode()).hexdigest() for spans in fixed],
                       "spans": [_text(spans) for spans in found]}

    return map_texts(docs, key, text, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string, "
                                      "n_entropy long", work)


def redact(docs: DataFrame, text: str = "text", length: str = "n_chars", allow: Sequence[str] = ()) -> DataFrame:
    """All documents and columns, with every span found replaced and the `length` column, if there is one, adjusted."""
    allowed = _allow(allow)
    at, count = docs.columns.index(text), docs.columns.index(length) if length in docs.columns else None

    def clean(value: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for a, b, _ in spans:
            if a >= done:
                parts += [value[done:a], REPLACEMENT]
            done = max(done, b)
        return "".join(parts) + value[done:]

    def work(batch, texts):
        found = _spans(texts, allowed)
        if not any(found):
            return batch
        cleaned = [clean(t, s) if s else t for t, s in zip(texts.to_pylist(), found, strict=True)]
        columns = list(batch.columns)
        columns[at] = pa.array(cleaned, texts.type)
        if count is not None:
            lengths = batch.column(count).to_pylist()
            columns[count] = pa.array([len(t) if s else n for t, s, n in zip(cleaned, found, lengths, strict=True)],
                                      batch.column(count).type)
        return pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return map_rows(docs, text, work)
