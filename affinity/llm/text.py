"""Words of UTF-8 text as numpy arrays: boundaries, 64-bit hashes and hashes of word runs.

Whole Arrow buffers are processed at once, so a task spends a few
nanoseconds per byte instead of a Python step per word.  Texts travel in
slices of about ``SLICE_BYTES``; a longer text is a slice of its own, so
memory follows the longest text, not the batch.

A word's hash is a polynomial over its bytes modulo 2**64 with a random
64-bit value per byte, passed through a finaliser.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17

WHITE_SPACE = b" \t\n\x0b\x0c\r"

NOT_WHITE = np.ones(256, dtype=bool)
"""Bytes of words delimited by ASCII white space."""
NOT_WHITE[list(WHITE_SPACE)] = False

ALPHANUMERIC = np.zeros(256, dtype=bool)
"""Bytes of words made of ASCII letters, digits and every character beyond ASCII."""
ALPHANUMERIC[ord("0"):ord("9") + 1] = True
ALPHANUMERIC[ord("a"):ord("z") + 1] = True
ALPHANUMERIC[ord("A"):ord("Z") + 1] = True
ALPHANUMERIC[128:] = True

_random = np.random.default_rng(20240607)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[ord("A"):ord("Z") + 1] = _BYTE_VALUE[ord("a"):ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = pow(_BASE, -1, 2**64)
_tables: dict[int, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of MurmurHash3); returns a new array."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _power_table(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64, kept for the next slices."""
    powers = _tables.get(base)
    if powers is None or len(powers) < n:
        powers, done = np.ones(max(n, 2 * SLICE_BYTES), np.uint64), 1
        while done < len(powers):
            more = min(done, len(powers) - done)
            np.multiply(powers[:more], np.uint64(pow(base, done, 2**64)), out=powers[done:done + more])
            done += more
        _tables[base] = powers
    return powers[:n]


@dataclass
class Words:
    """Words of several texts: text i holds the words ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    """First byte of each word in the slice."""
    ends: np.ndarray
    """Byte after each word."""

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass
class TextSlice:
    """Consecutive texts of a batch: rows ``first:first + len(offsets) - 1``."""

    first: int
    data: np.ndarray
    """Their UTF-8 bytes, one text after the other."""
    offsets: np.ndarray
    """Text i holds the bytes ``offsets[i]:offsets[i + 1]``."""

    def words(self, word_bytes: np.ndarray, fold_case: bool = True) -> Words:
        """Maximal runs of ``word_bytes`` (a table over byte values) within each text, hashed with A-Z as a-z if folded."""
        n = len(self.data)
        if n == 0:
            none = np.zeros(0, np.int64)
            return Words(np.zeros(len(self.offsets), np.int64), none.astype(np.uint64), none, none)
        inside = word_bytes[self.data]
        border = np.zeros(n + 1, dtype=bool)  # a text starts or ends before this byte
        border[self.offsets] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | border[1:-1]
        last[:-1] &= ~inside[1:] | border[1:-1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        running = np.zeros(n + 1, np.uint64)
        np.cumsum((_FOLDED_VALUE if fold_case else _BYTE_VALUE)[self.data] * _power_table(_BASE, n), out=running[1:])
        hashes = mix((running[ends] - running[starts]) * _power_table(_INVERSE, n)[starts])
        return Words(np.searchsorted(starts, self.offsets), hashes, starts, ends)


def runs_of(words: Words, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``k`` consecutive words inside one text.

    Returns their hashes, the index of each run's first word, and the offsets
    of each text's runs.
    """
    counts = np.maximum(words.counts - k + 1, 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], counts)
    total = len(words.hashes) - k + 1
    if total <= 0:
        return np.zeros(0, np.uint64), first, offsets
    rolled = words.hashes[:total].copy()
    for j in range(1, k):
        rolled *= _STEP
        rolled += words.hashes[j:total + j]
    return mix(rolled[first] + np.uint64(k)), first, offsets


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """The texts (null: empty) in slices of about ``slice_bytes``."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    n = len(texts)
    if n == 0:
        return
    ends = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        stop = max(row + 1, int(np.searchsorted(ends, ends[row] + slice_bytes, "right")) - 1)
        stop = min(stop, n)
        yield TextSlice(row, data[ends[row]:ends[stop]], ends[row:stop + 1] - ends[row])
        row = stop


