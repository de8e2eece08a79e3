"""Words and shingles of many texts at once, as numpy arrays.

A word is a maximal run of characters other than the ASCII white space
``[\\x20\\x09-\\x0D]``. White space and A-Z are single bytes in UTF-8, so words are found,
lower-cased and hashed on the encoded bytes without decoding. Equal words have equal 64-bit
hashes wherever they stand; different words collide with a chance near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SLICE_BYTES = 2 << 20  # texts are worked through in slices of about this size
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so powers of it can be inverted modulo 2**64
_FACTORS = np.random.default_rng(7).integers(1, 1 << 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = _FACTORS[256:]
_powers = np.ones((2, 1), np.uint64)


class Slice(NamedTuple):
    """Some consecutive texts: ``bounds[i]:bounds[i + 1]`` are the words of text ``first + i``.

    ``starts`` and ``ends`` are byte positions in ``data``; ``rows`` are where each text begins in it.
    """

    first: int
    bounds: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    rows: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words; fewer words give none."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += hashes[i : i + n] * _FACTORS[i]
    return mix(total)


def shingle_set(hashes: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of one text; a text shorter than ``size`` words is one shingle."""
    if not len(hashes):
        return hashes
    return np.unique(shingles(hashes, min(size, len(hashes))))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each text begins; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    rows = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), rows


def slices(texts: pa.Array, lower: bool = True, space: np.ndarray = SPACE) -> Iterator[Slice]:
    """All texts of a column in order, a bounded number of bytes at a time (one text at least).

    ``space`` tells for each byte whether it parts words.
    """
    data, rows = text_bytes(texts)
    first = 0
    while first < len(rows) - 1:
        last = int(np.searchsorted(rows, rows[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(rows) - 1)
        part = data[rows[first] : rows[last]]
        own = rows[first : last + 1] - rows[first]
        yield _slice(first, LOWER[part] if lower else part, own, space)
        first = last


def _slice(first: int, data: np.ndarray, rows: np.ndarray, gaps: np.ndarray) -> Slice:
    edge = np.zeros(len(data) + 1, bool)
    edge[rows] = True
    space = gaps[data]
    before = np.concatenate(([True], space[:-1])) | edge[:-1] if len(data) else space
    after = np.concatenate((space[1:], [True])) | edge[1:] if len(data) else space
    starts = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return Slice(first, np.searchsorted(starts, rows), _hash(data, starts, ends), starts, ends, data, rows)


def _hash(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial of each word's bytes: differences of running sums, shifted to a common power."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + (1 << 18), "right")))
        at, to = starts[i:j] - starts[i], ends[i:j] - starts[i]
        power, inverse = _power(int(to[-1]) + 1)
        sums = np.zeros(int(to[-1]) + 1, np.uint64)
        np.cumsum(_BYTES[data[starts[i] : ends[j - 1]]] * power[: len(sums) - 1], out=sums[1:])
        out[i:j] = (sums[to] - sums[at]) * inverse[at]
        i = j
    return mix(out)


def _power(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        grown = np.ones((2, max(n, 1 << 18)), np.uint64)
        grown[0, 1:] = BASE
        grown[1, 1:] = pow(int(BASE), -1, 1 << 64)
        _powers = np.cumprod(grown, axis=1, dtype=np.uint64)
    return _powers
