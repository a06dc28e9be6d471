"""NumPy ragged arrays and hash tables for processing data within a single task.

A ragged array is one flat array of values and ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finaliser.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(cls, rows: list[np.ndarray]) -> RaggedArray:
        return cls(np.concatenate(rows), lengths_to_offsets(list(map(len, rows))))

    @classmethod
    def from_arrow(cls, list_array: pa.Array) -> RaggedArray:
        """Convert an Arrow list array, treating null lists as empty rows."""
        lengths = list_array.value_lengths().fill_null(0).to_numpy()
        return cls(
            list_array.flatten().to_numpy(zero_copy_only=False),
            lengths_to_offsets(lengths),
        )

    @classmethod
    def from_binary(cls, blobs: pa.Array, dtype: type) -> RaggedArray:
        """View each string or binary value as a row of ``dtype`` values."""
        blobs = blobs.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(blobs.buffers()[1], np.int64)[
            blobs.offset : blobs.offset + len(blobs) + 1
        ]
        values = np.frombuffer(blobs.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def rows(self) -> list[np.ndarray]:
        return [self.row(index) for index in range(len(self.offsets) - 1)]

    def take(self, indices: np.ndarray) -> RaggedArray:
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        values = np.ascontiguousarray(self.values)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that split the arrays into runs where all keys are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def bounded_slices(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row slices of at most ``max_size`` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield start, end
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


class SortedHashMap:
    """A read-only map from distinct integers to values, stored as a sorted array of collision-free hashes.

    A directory indexed by the leading hash bits starts each lookup within a probe or two of its target.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, default: float):
        hashes = np.asarray(keys).astype(np.uint64) * GOLDEN_GAMMA
        order = np.argsort(hashes)
        self.hashes = np.append(hashes[order], np.uint64(2**64 - 1))
        self.values = np.append(values[order], values.dtype.type(default))
        bits = len(order).bit_length() + 1
        self.shift = np.uint64(64 - bits)
        self.directory = np.searchsorted(
            self.hashes, np.arange(2**bits, dtype=np.uint64) << self.shift
        ).astype("i4")

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        key_hashes = keys.astype(np.uint64) * GOLDEN_GAMMA
        slots = self.directory[(key_hashes >> self.shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.hashes[slots] < key_hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self.hashes[slots[pending]] < key_hashes[pending]]
        return self.values[np.where(self.hashes[slots] == key_hashes, slots, -1)]


class DirectMappedCache:
    """A fixed-size cache for an expensive function of 64-bit keys. A new key evicts the one in its slot."""

    def __init__(self, dtype: DTypeLike, bits: int = 21):
        self.keys = np.zeros(2**bits, np.uint64)
        self.values = np.zeros(2**bits, dtype)
        # Key 0 maps to slot 0 and key 1 does not, so this prevents a false hit on an empty cache.
        self.keys[0] = 1
        self.shift = np.uint64(64 - bits)

    def get(
        self, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the value for each key. ``compute`` receives one index into ``keys`` per distinct uncached key."""
        keys = keys.astype(np.uint64)
        slots = ((keys * GOLDEN_GAMMA) >> self.shift).view(np.int64)
        values = self.values.take(slots, axis=0)
        misses = np.flatnonzero(self.keys[slots] != keys)
        if len(misses):
            misses = misses[np.argsort(keys[misses])]
            runs = run_offsets(keys[misses])
            values[misses] = np.repeat(
                compute(misses[runs[:-1]]), np.diff(runs), axis=0
            )
            self.keys[slots[misses]], self.values[slots[misses]] = (
                keys[misses],
                values[misses],
            )
        return values
