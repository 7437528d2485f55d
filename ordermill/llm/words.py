"""Words, lines and shingles of a whole Arrow column of texts at once, as numpy arrays.

A word is a maximal run of characters other than space and the control
characters 9 to 13.  All functions work on the UTF-8 bytes, so a batch of
texts costs a few passes over its buffer instead of a Python loop per word.
Equality of words, lines and shingles is equality of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 18
#: Bytes hashed at a time, few enough for the arrays to stay in the processor's cache.
HASHED_BYTES = 1 << 16
SHINGLE = 5

SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
#: Byte tables for `Words`: A-Z as a-z; and besides, ASCII punctuation as a space.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
PLAIN = LOWER.copy()
PLAIN[[b for b in range(33, 127) if not chr(b).isalnum()]] = 32
_random = np.random.default_rng(20240607)
_BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_WINDOW_CODES = _random.integers(1, 1 << 63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_POWERS, _UNPOWERS = _powers(_BASE, HASHED_BYTES), _powers(_UNBASE, HASHED_BYTES)


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, slice) of the column in slices of about `size` bytes, at least one text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    row = 0
    while row < len(texts):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + size, "right")))
        yield row, texts.slice(row, stop - row)
        row = stop


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each one starts (and the last ends); null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes in each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        first = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, first + HASHED_BYTES, "right")))
        length = int(ends[j - 1] - first)
        up, down = (_POWERS, _UNPOWERS) if length <= HASHED_BYTES else (_powers(_BASE, length), _powers(_UNBASE, length))
        sums = np.zeros(length + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[first:first + length]] * up[:length], out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out)


class Words:
    """The words of some texts: `start` and `end` in `data`, the `text` each lies in, and its `hash`."""

    def __init__(self, texts: pa.Array, table: np.ndarray | None = None):
        self.data, self.bounds = utf8(texts)
        self.n_texts = len(texts)
        if table is not None:
            self.data = table[self.data]
        inside = ~SPACE[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        filled = np.flatnonzero(np.diff(self.bounds))
        head, tail = self.bounds[filled], self.bounds[filled + 1] - 1
        first[head], last[tail] = inside[head], inside[tail]
        self.start, self.end = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.text = np.searchsorted(self.bounds, self.start, "right") - 1
        self.count = np.bincount(self.text, minlength=self.n_texts)
        self._hash: np.ndarray | None = None

    @property
    def hash(self) -> np.ndarray:
        if self._hash is None:
            self._hash = span_hashes(self.data, self.start, self.end)
        return self._hash

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every window of five words that lies in one text."""
        n = len(self.start) - SHINGLE + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:n] == self.text[SHINGLE - 1:])
        total = np.zeros(len(at), np.uint64)
        for j, code in enumerate(_WINDOW_CODES):
            total += self.hash[at + j] * code
        return at, mix(total)

    def shingles(self) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every text's distinct windows, sorted; a text of one to four words has one shingle, all of it."""
        at, hashes = self.windows()
        owner = self.text[at]
        short = np.flatnonzero((self.count > 0) & (self.count < SHINGLE))
        if len(short):
            first = np.cumsum(self.count) - self.count
            whole = self.count[short].astype(np.uint64)
            for j in range(SHINGLE - 1):
                has = self.count[short] > j
                whole[has] += self.hash[first[short[has]] + j] * _WINDOW_CODES[j]
            owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, mix(whole)])
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        return owner[new], hashes[new]
