"""Words of a column of texts as 64-bit hashes, computed on whole Arrow buffers.

Splitting and hashing run on the UTF-8 bytes of many texts at once, so a task
spends a few nanoseconds per byte and makes no Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about so many bytes; a longer text is a slice of its own.
SLICE_BYTES = 1 << 17

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\v\f\r"
#: All ASCII bytes but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15 | 3
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Words(NamedTuple):
    """Words of consecutive texts: text i owns words first[i] to first[i + 1]."""

    hashes: np.ndarray  #: uint64 per word
    first: np.ndarray  #: int64, one more than texts
    start: np.ndarray  #: first byte of each word in data
    end: np.ndarray  #: byte after each word in data
    data: np.ndarray  #: the texts' bytes


class WordHasher:
    """Splits texts at the given separator bytes and hashes each word.

    ``lower`` reads A-Z as a-z. All bytes that are not separators belong to
    words, so characters beyond ASCII always do.
    """

    def __init__(self, separators: bytes, lower: bool):
        self.is_word = np.ones(256, bool)
        self.is_word[list(separators)] = False
        self.values = _BYTE_VALUES.copy()
        if lower:
            self.values[65:91] = self.values[97:123]
        self.powers = self.inverses = np.empty(0, np.uint64)

    def __call__(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """``bounds`` holds the texts' first bytes in data, then its length."""
        inside = self.is_word[data]
        before = np.empty(len(data) + 1, bool)
        before[0], before[1:] = False, inside
        after = before[1:].copy()
        after[:-1] = after[1:]
        after[-1:] = False
        cuts = bounds[:-1][bounds[:-1] < len(data)]
        before[cuts] = False
        after[cuts[cuts > 0] - 1] = False
        start = np.flatnonzero(inside & ~before[:-1])
        end = np.flatnonzero(inside & ~after) + 1
        if len(data) > len(self.powers):
            self.powers, self.inverses = _powers(_BASE, 2 * len(data)), _powers(_INVERSE, 2 * len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        self.sums = sums
        hashes = mix((sums[end] - sums[start]) * self.inverses[start])
        return Words(hashes, np.searchsorted(start, bounds), start, end, data)

    def beginnings(self, words: Words, size: int) -> np.ndarray:
        """Hashes of the first ``size`` bytes of the words split last, as of a
        word of its own kind, or of the whole word if it is shorter."""
        end = np.minimum(words.end, words.start + size)
        return mix((self.sums[end] - self.sums[words.start]) * self.inverses[words.start] + np.uint64(size))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after, bytes, bounds) of runs of texts of about ``size`` bytes; null reads as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, to, data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row]
        row = to


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` consecutive words, also of runs that cross texts."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    powers, inverses = _powers(_BASE, len(hashes) + 1), _powers(_INVERSE, n)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    return mix((sums[size:] - sums[:n]) * inverses)
