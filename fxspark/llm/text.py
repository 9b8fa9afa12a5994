"""Words of Arrow string columns as numpy arrays: offsets and 64-bit hashes, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is turned into arrays at once; these take some 100 bytes for each byte of it.
SLICE_BYTES = 1 << 20
_RATE = 0x9E3779B97F4A7C17
_RATE_INVERSE = pow(_RATE, -1, 1 << 64)


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose text is about ``limit`` bytes long, or one row where that is longer."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        share = np.cumsum(sizes) // limit
        cuts = np.flatnonzero(np.diff(share)) + 1
        for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # else a worker keeps what its largest batch took


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all rows joined, and the offset at which each row starts (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's rate and of its inverse modulo 2**64."""
    both = np.full((2, n), 1, np.uint64)
    both[0, 1:], both[1, 1:] = _RATE, _RATE_INVERSE
    return tuple(np.multiply.accumulate(both, axis=1))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


class Alphabet:
    """Which bytes belong to words; A-Z count as a-z."""

    def __init__(self, inside) -> None:
        letters = [b | 32 if 65 <= b <= 90 else b for b in range(256)]
        self.inside = np.array([bool(inside(b)) for b in letters])
        codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_RATE))
        self.codes = np.where(self.inside, codes[letters], np.uint64(0))


#: Runs without white space.
SPACED = Alphabet(lambda b: b != 32 and not 9 <= b <= 13)
#: Runs of ASCII letters and digits and of all other characters beyond ASCII.
ALPHANUMERIC = Alphabet(lambda b: b >= 128 or 48 <= b <= 57 or 97 <= b <= 122)


@dataclass
class Words:
    """Words of several rows: byte range and hash of each, and the index of each row's first word."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(data: np.ndarray, offsets: np.ndarray, alphabet: Alphabet) -> Words:
    """Find and hash the words of all rows in one pass over their bytes."""
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = alphabet.inside[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    power, inverse = _powers(max(SLICE_BYTES * 2, 1 << int(n + 1).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(alphabet.codes[data] * power[:n], out=total[1:])
    return Words(start, end, mix((total[end] - total[start]) * inverse[start]), np.searchsorted(start, offsets))


def shingles(found: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every run of ``width`` words inside a row."""
    n = len(found.hash) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(width):
        total = total * np.uint64(_RATE) + found.hash[k : k + n]
    last = np.repeat(found.first[1:], np.diff(found.first))[:n]
    at = np.flatnonzero(np.arange(n) + width <= last)
    return mix(total[at]), at


def byte_grams(data: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on."""
    n = len(data)
    if n < width:
        return np.empty(0, np.uint64)
    power, inverse = _powers(max(SLICE_BYTES * 2, 1 << int(n + 1).bit_length()))
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * power[:n], out=total[1:])
    return mix((total[width:] - total[:-width]) * inverse[: n - width + 1])
