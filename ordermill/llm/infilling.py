"""Turn texts into fill-in-the-middle samples: a middle part moves behind the text around it.

Every text is cut into units (a run of ASCII letters, or any other character).
Two draws from a hash of the document's key choose the cuts, so a rerun gives
the same samples.  The parts are written in one of two orders, with a mark
before each:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle

The bytes of many texts are moved at once.  A difference array holds, at the
first byte of each part, by how much its shift differs from that of the part
before; its running sum is every byte's shift from input to output.  Writing
bytes to their shifted places builds the samples, and reading from the same
places restores the texts.

Defined results: a null or empty text, and a text that holds one of the marks,
stays as it is (``plain``), as does a share of all texts; rows without a key
are cut like a row with an empty one; repeated rows give equal samples; extra
columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import map_texts
from ordermill.llm.words import utf8

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
MARK = 3
#: Of 100 texts, those that are rearranged, and of 100 of these, those that begin with the suffix.
REARRANGED, BEGIN_WITH_SUFFIX = 90, 20

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123)]] = True


def _places(begin: np.ndarray, prefix: np.ndarray, middle: np.ndarray, suffix: np.ndarray, out: np.ndarray,
            moved: np.ndarray, suffix_first: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Where every text byte lies among the samples' bytes, and where the marks lie.

    `begin` and `out` are the first byte of each text and sample; the parts are given by their lengths.
    """
    at = {"prefix": out + np.where(suffix_first, suffix + MARK, 0), "suffix": out + np.where(suffix_first, 0, prefix + MARK),
          "middle": out + prefix + suffix + 2 * MARK}
    shift = np.stack([np.where(moved, at["prefix"] + MARK, out) - begin,
                      np.where(moved, at["middle"] + MARK, out + prefix) - (begin + prefix),
                      np.where(moved, at["suffix"] + MARK, out + prefix + middle) - (begin + prefix + middle)], axis=1).ravel()
    first = np.stack([begin, begin + prefix, begin + prefix + middle], axis=1).ravel()
    changes = np.zeros(int((prefix + middle + suffix).sum()) + 1, np.int64)
    np.add.at(changes, first, np.diff(shift, prepend=0))  # empty parts share a first byte, where their changes add up
    places = np.cumsum(changes[:-1], out=changes[:-1])
    places += np.arange(len(places))
    return places, {name: place[moved] for name, place in at.items()}


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def rearrange(texts: pa.Array, draws: np.ndarray, rearranged: int = REARRANGED, begin_with_suffix: int = BEGIN_WITH_SUFFIX) -> dict:
    """The samples of some texts, each cut by its row of four `draws`."""
    data, bounds = utf8(texts)
    begin, end = bounds[:-1], bounds[1:]
    letter, character = LETTER[data], (data & 0xC0) != 0x80
    unit = character.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    filled = begin[begin < end]
    unit[filled] = True
    units = np.append(np.flatnonzero(unit), len(data))
    before = np.searchsorted(units[:-1], bounds)
    n = np.diff(before)
    cuts = np.sort(draws[:, :2] % (n + 1)[:, None], axis=1)
    first, second = (np.where(cuts[:, i] < n, units[np.minimum(before[:-1] + cuts[:, i], len(units) - 1)], end) for i in (0, 1))

    marked = pc.match_substring_regex(pc.fill_null(texts, ""), "<[PSM]>").to_numpy(zero_copy_only=False)
    moved = (n > 0) & ~marked & (draws[:, 2] % 100 < rearranged)
    suffix_first = moved & (draws[:, 3] % 100 < begin_with_suffix)
    ends = np.concatenate([[0], np.cumsum(end - begin + 3 * MARK * moved)])
    places, marks = _places(begin, first - begin, second - first, end - second, ends[:-1], moved, suffix_first)
    out = np.empty(ends[-1], np.uint8)
    out[places] = data
    for name, at in marks.items():
        for i, byte in enumerate(MARKS[name]):
            out[at + i] = byte

    characters = np.concatenate([[0], np.cumsum(character)])
    form = np.where(suffix_first, SUFFIX_FIRST, np.where(moved, PREFIX_FIRST, PLAIN))
    return {"n": n, "form": form, "output": _strings(out, ends),
            "prefix_chars": pa.array(characters[first] - characters[begin], mask=~moved),
            "middle_chars": pa.array(characters[second] - characters[first], mask=~moved)}


def original(samples: pa.Array, forms: pa.Array) -> dict:
    """The texts that some samples were made from, found by the marks alone."""
    data, bounds = utf8(samples)
    form = np.array(forms.to_pylist(), object)
    moved = np.isin(form, [PREFIX_FIRST, SUFFIX_FIRST])
    suffix_first = form == SUFFIX_FIRST
    out, size = bounds[:-1], np.diff(bounds)
    mark = {}
    for name, (a, b, c) in MARKS.items():
        found = np.flatnonzero((data[:-2] == a) & (data[1:-1] == b) & (data[2:] == c))
        owner = np.searchsorted(bounds, found, "right") - 1
        inside = found + MARK <= bounds[owner + 1]  # not partly in the next text
        found, owner = found[inside], owner[inside]
        mark[name] = np.zeros(len(size), np.int64)
        mark[name][owner] = found - out[owner]
    p, s, m = mark["prefix"], mark["suffix"], mark["middle"]
    prefix = np.where(moved, np.where(suffix_first, m - p, s - p) - MARK, size)
    suffix = np.where(moved, np.where(suffix_first, p - s, m - s) - MARK, 0)
    middle = np.where(moved, size - m - MARK, 0)
    ends = np.concatenate([[0], np.cumsum(prefix + middle + suffix)])
    places, _ = _places(ends[:-1], prefix, middle, suffix, out, moved, suffix_first)
    return {"text": _strings(data[places], ends)}


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Every document's sample (`output`) with its number of units `n`, its form and the lengths of its parts."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(drawn, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]

    def work(texts: pa.Array, *drawn: pa.Array) -> dict:
        return rearrange(texts, np.stack([d.to_numpy(zero_copy_only=False) for d in drawn], axis=1))

    return map_texts(docs, key, text, "n long, form string, prefix_chars long, middle_chars long, output string", work, draws)


def restore(samples: DataFrame, keep: str | list[str], output: str = "output", form: str = "form") -> DataFrame:
    """The columns to `keep` and the `text` that each sample was made from."""
    return map_texts(samples, keep, output, "text string", original, [form])
