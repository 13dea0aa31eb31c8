"""Vectorised 64-bit hashes of words, n-grams and byte strings of many texts at once.

A text batch is one byte array with offsets, as Arrow keeps it.  A string's hash
is a polynomial over a random value for each byte, so the hash of every substring
follows from running sums.  Two different strings share a hash with a
probability near 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
POSITION_MASK = np.uint64((1 << 32) - 1)
#: Bytes of text hashed at once, unless a single text is longer.  What is worked out meanwhile takes about fifty times as much.
CHUNK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_known_powers: dict[int, np.ndarray] = {}


def powers(base: int, size: int) -> np.ndarray:
    """The first ``size`` powers of ``base``; for each base, the longest array so far is kept."""
    known = _known_powers.get(base)
    if known is None or len(known) < size:
        known = np.full(max(1024, 1 << (size - 1).bit_length() if size else 1), base, np.uint64)
        known[0] = 1
        known = _known_powers[base] = np.multiply.accumulate(known)
    return known[:size]


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def running(values: np.ndarray) -> np.ndarray:
    """Running sums from which ``spans`` takes the hash of any stretch of ``values``."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=out[1:])
    return out


def spans(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(sums))[starts] + np.uint64(1))


def windows(sums: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all stretches of ``size`` values."""
    count = len(sums) - size
    if count <= 0:
        return np.zeros(0, np.uint64)
    return mix((sums[size:] - sums[:count]) * powers(INVERSE, count) + np.uint64(1))


def text_chunks(column: pa.ChunkedArray | pa.Array, limit: int = CHUNK_BYTES,
                ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``limit`` bytes; null is empty."""
    parts = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for part in parts:
        if not len(part):
            continue
        part = part.fill_null("").cast(pa.large_string())
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
            yield first + row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
            row = end
        first += len(part)


def words_of(data: np.ndarray, offsets: np.ndarray,
             is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of every word: a maximal run of word bytes within one text."""
    inside = is_word[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (edge | ~before))
    ends = np.flatnonzero(before & (edge | ~after))
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


#: Bytes of words that ASCII white space parts.
SPACED = np.array([b not in b" \t\n\x0b\x0c\r" for b in range(256)])
#: Bytes of words of ASCII letters, digits and all other characters beyond ASCII; A-Z taken as a-z.
LETTERS = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
LOWERED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive keys, by doubling."""
    if len(keys) < width:
        return keys[:0]
    done = 1
    while done * 2 <= width:
        keys = np.minimum(keys[:-done], keys[done:])
        done *= 2
    rest = width - done
    return np.minimum(keys[:len(keys) - rest], keys[rest:]) if rest else keys


def anchors(grams: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` consecutive n-grams, the position of the one with the least hash.

    The choice depends on nothing but the n-grams themselves, so equal stretches
    of text have their anchor at the same place.  Ties go to the first.
    """
    keys = (grams & ~POSITION_MASK) | np.arange(len(grams), dtype=np.uint64)
    return (sliding_minimum(keys, width) & POSITION_MASK).astype(np.int64)


def contained(values: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``among``."""
    if not len(among):
        return np.zeros(len(values), bool)
    return among[np.minimum(np.searchsorted(among, values), len(among) - 1)] == values


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in any stretch from ``starts`` up to ``ends``."""
    depth = np.zeros(size + 1, np.int64)
    np.add.at(depth, starts, 1)
    np.subtract.at(depth, ends, 1)
    return np.cumsum(depth[:-1]) > 0


def run_starts(ordered: np.ndarray) -> np.ndarray:
    """Which elements of an ordered array differ from the one before."""
    out = np.ones(len(ordered), bool)
    out[1:] = ordered[1:] != ordered[:-1]
    return out
