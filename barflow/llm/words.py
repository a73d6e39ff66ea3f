"""Words of Arrow text columns as numpy arrays, a batch of documents at a time.

Separators are ASCII bytes, so words can be found in UTF-8 bytes without decoding: every
byte of a longer character belongs to a word.  Upper-case A-Z counts as lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
SLICE_BYTES = 2_000_000

# Words are runs of everything but white space ...
SPACED = np.ones(256, bool)
SPACED[[0x20, *range(0x09, 0x0E)]] = False
# ... or runs of letters and digits, all of non-ASCII text included.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


@dataclass
class Words:
    """Words of some documents in order: ``start`` and ``end`` are offsets into ``data``,
    ``bounds[i]:bounds[i + 1]`` are the words of document ``i``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(text).cast(pa.large_string()).fill_null("")
        ends = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset:][: len(sizes) + 1]
        row = 0
        while row < batch.num_rows:
            stop = int(np.searchsorted(ends, ends[row] + size, "right")) - 1
            stop = min(max(stop, row + 1), batch.num_rows)
            yield batch.slice(row, stop - row)
            row = stop


def words_of(texts: pa.Array, letters: np.ndarray = SPACED) -> Words:
    """Words of every text; a null text has none."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = letters[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edge = offsets[(offsets > 0) & (offsets < len(data))]  # texts that touch in the buffer
    starts[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(data, start, end, np.searchsorted(start, offsets))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    n = 1 << bits
    base, inverse = np.full(n, _BASE), np.full(n, _INVERSE)
    base[0] = inverse[0] = 1
    return np.cumprod(base, out=base), np.cumprod(inverse, out=inverse)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes evenly over all bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_spans(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch ``values[start:end]``, the same wherever it stands."""
    power, inverse = _powers(max(21, len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[: len(values)], out=sums[1:])
    return mix((sums[end] - sums[start]) * inverse[start])


def hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word."""
    return hash_spans(words.data, words.start, words.end)
