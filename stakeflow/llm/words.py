"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than the space and the controls 09 to
0D.  Texts of an Arrow column are handled in slices of about a megabyte, with
a few array operations per slice and none per word.  Every word gets a 64-bit
hash that is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values (one-to-one)."""
    x = x ^ (x >> _U64(30))
    x = x * _U64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U64(27))
    x = x * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=_U64) * _U64(_BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; kept between calls."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, _U64)
        have[0] = 1
        _powers[base] = have = np.multiply.accumulate(have)
    return have[:n]


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any run of bytes follows."""
    out = np.zeros(len(values) + 1, _U64)
    np.cumsum(_BYTE_VALUES[values] * powers(_BASE, len(values)), out=out[1:])
    return out


def run_hash(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the byte runs [start, end) whatever their place."""
    return mix((prefix[ends] - prefix[starts]) * powers(_BASE_INVERSE, len(prefix))[starts])


def gram_hashes(prefix: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each place on."""
    return mix((prefix[size:] - prefix[:-size]) * powers(_BASE_INVERSE, len(prefix))[:-size])


@dataclass
class Slice:
    """Some consecutive texts: their bytes, and the place of each text in them."""

    first: int            # index of the first text in the column
    data: np.ndarray      # uint8
    offsets: np.ndarray   # len(texts) + 1

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray    # words of text i: bounds[i] to bounds[i + 1]


def slices(texts: pa.Array) -> Iterator[Slice]:
    """Cut a string column into slices; a null text is empty, a long one stays whole."""
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + SLICE_BYTES, "right")) - 1)
        yield Slice(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


def find_words(part: Slice, lower: bool = True) -> Words:
    """All words of a slice.  ``lower`` folds A to Z only."""
    data = _LOWER[part.data] if lower else part.data
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_IS_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[part.offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    hashes = run_hash(running_hash(data), starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def shingle_hashes(words: Words, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on; the last ones of a text run into the next."""
    h, n = words.hashes, len(words.hashes)
    out = np.zeros(n, _U64)
    for k in range(min(size, n)):
        out[:n - k] += h[k:] * _U64(pow(_BASE, 2 * k + 3, 1 << 64))
    return mix(out)


def shingle_sets(part: Slice, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles.

    A text with fewer words than ``size`` has one shingle, the whole of it;
    a text without words has none.
    """
    words = find_words(part)
    rolled = shingle_hashes(words, size)
    for lo, hi in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if hi - lo >= size:
            s = np.sort(rolled[lo:hi - size + 1])
            keep = np.empty(len(s), bool)
            keep[0] = True
            np.not_equal(s[1:], s[:-1], out=keep[1:])
            yield s[keep]
        elif hi > lo:
            few = words.hashes[lo:hi] * powers(_BASE_INVERSE, hi - lo + 1)[1:]
            yield mix(few.sum(keepdims=True, dtype=_U64) + _U64(hi - lo))
        else:
            yield np.zeros(0, _U64)


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's bigint."""
    return x.view(np.int64)
