"""Hash the words of many texts at once with numpy.

A word is a run of bytes other than ASCII white space, or than others that the
caller names, with A to Z in lower case. Hashes depend on the word alone, so tasks on any machine agree.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2 ** 64
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    hashes: np.ndarray  # uint64, one for each word of all texts in turn
    bounds: np.ndarray  # text i has the words from bounds[i] to bounds[i + 1]
    last: np.ndarray  # last byte of each word
    data: np.ndarray  # all bytes, as written
    offsets: np.ndarray  # text i has the bytes from offsets[i] to offsets[i + 1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, SLICE_BYTES), base)
        known[0] = 1
        _powers[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """`batch` in parts with about `max_bytes` of text each; a longer text has a part of its own."""
    ends = np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in batch.column(column)]) if batch.num_rows else []
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        end = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(first, end - first)
        first = end


def hashed_words(texts: pa.Array, apart: np.ndarray = IS_SPACE) -> Words:
    """The words of `texts`, an array of strings or binaries without nulls; `apart` flags the bytes between words."""
    _, offsets, data = texts.buffers()
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets -= offsets[0]
    n = len(data)
    inner = ~apart[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before, after = np.ones(n, bool), np.ones(n, bool)
    before[1:] = ~inner[:-1]
    after[:-1] = ~inner[1:]
    starts = np.flatnonzero(inner & (before | edge[:-1]))
    ends = np.flatnonzero(inner & (after | edge[1:]))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * powers(BASE, n), out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * powers(INVERSE, n)[starts])
    return Words(hashes, np.searchsorted(starts, offsets), data[ends], data, offsets)
