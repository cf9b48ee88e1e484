"""Words of many texts at once, as numpy arrays over one UTF-8 buffer.

A word is a run of characters other than the six ASCII white-space
characters (space and 0x09 to 0x0D).  The texts of an Arrow column already
lie behind each other in one byte buffer, so splitting and hashing them is a
handful of array operations instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
HASH_BYTES = 1 << 20
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def unmix(x: np.ndarray) -> np.ndarray:
    """The integers that ``mix`` turned into ``x``."""
    x = (x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))) * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = (x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))) * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 2 * HASH_BYTES), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def hash_runs(data: np.ndarray, start: np.ndarray, skip: np.ndarray | None = None) -> np.ndarray:
    """A 64-bit hash of the bytes from each start to the next one, without the bytes in ``skip``.

    Long buffers are hashed in parts, since each byte takes several numbers.
    """
    if not len(start):
        return np.zeros(0, np.uint64)
    if len(data) > HASH_BYTES and len(start) > 1:
        cuts = np.flatnonzero(np.diff(start // HASH_BYTES, prepend=-1, append=-1)) if len(start) else start
        ends = np.append(start, len(data))
        return np.concatenate([_hash_part(data[start[i]:ends[j]], start[i:j] - start[i], None if skip is None else skip[start[i]:ends[j]])
                               for i, j in zip(cuts[:-1], cuts[1:])])
    return _hash_part(data, start, skip)


def _hash_part(data: np.ndarray, start: np.ndarray, skip: np.ndarray | None) -> np.ndarray:
    values = _BYTE_VALUES[data]
    values *= _power(_BASE, len(data))
    if skip is not None:
        values[skip] = 0
    return mix(np.add.reduceat(values, start) * _power(_BASE_INVERSE, len(data))[start])


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts, end to end, and where each text begins; a null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offset = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[offset[0]:offset[-1]], offset - offset[0]


@dataclass
class Words:
    """The words of a run of texts.

    ``first[i]`` to ``first[i + 1]`` are the word numbers of text i; word k
    covers the bytes ``start[k]`` to ``end[k]`` of ``data`` and text i the
    bytes ``offset[i]`` to ``offset[i + 1]``.
    """

    data: np.ndarray
    offset: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return hash_runs(self.data, self.start, _SPACE[self.data])

    def windows(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word number, hash) of each run of ``size`` words inside one text."""
        n = len(hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        text = self.text_of()
        inside = np.flatnonzero(text[:n] == text[size - 1:])
        return inside, window_hashes(hashes, size)[inside]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """An order-sensitive hash of each run of ``size`` neighbours."""
    n = len(hashes) - size + 1
    out = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        out *= np.uint64(_BASE)
        out += hashes[k:k + n]
    return mix(out)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Split a column of texts; a null has no words."""
    data, offset = text_buffer(texts)
    if lower:
        data = _LOWER[data]
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cut = offset[:-1][offset[:-1] < len(data)]
    begins[cut] = inside[cut]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | begins[1:]
    start = np.flatnonzero(begins)
    return Words(data, offset, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offset))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts (or lists) of each hold about ``most`` bytes (or elements), or one text."""
    for batch in batches:
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = np.asarray(pc.fill_null(length(values), 0), np.int64)
        groups = np.cumsum(sizes) // most
        for at in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(groups)) + 1):
            if len(at):
                yield batch.slice(at[0], len(at))
