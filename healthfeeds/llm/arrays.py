"""NumPy helpers for vectorized operations on variable-length rows."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike, DTypeLike

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """Create a view of an Arrow binary column whose cells contain ``dtype`` values."""
        if not len(column):
            return cls(np.empty(0, dtype), lengths_to_offsets([]))
        _, offsets, data = column.buffers()
        offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
        offsets = np.frombuffer(offsets, offset_dtype, column.offset + len(column) + 1)[
            column.offset :
        ]
        values = np.frombuffer(memoryview(data or b"")[offsets[0] : offsets[-1]], dtype)
        return cls(
            values, (offsets.astype(np.int64) - offsets[0]) // np.dtype(dtype).itemsize
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow binary column; the inverse of `of`."""
        item_bytes = self.values.itemsize * math.prod(self.values.shape[1:])
        buffers = (self.offsets * item_bytes).astype(np.int32), self.values.tobytes()
        return pa.Array.from_buffers(
            pa.binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def owner_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row indices of the values at ``positions``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` by row, given one weight per value."""
        totals = np.zeros(len(self))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start of every sliding window of ``size`` values that fits within a row."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.lengths - size + 1, 0))


def lengths_to_offsets(lengths: ArrayLike) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: ArrayLike, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of rows that are equal in all ``columns``."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def rank_in_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return each row's zero-based position within its run."""
    return concat_ranges(
        0, np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    )


def merge_windows(starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping windows at sorted ``starts`` into spans; return their starts and ends."""
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = np.diff(starts) >= size
    return starts[is_span_start], starts[np.roll(is_span_start, -1)] + size


def leading_bits(keys: np.ndarray) -> np.ndarray:
    """Return the 32 most significant bits of each unsigned integer or byte string."""
    big_endian = keys.astype(keys.dtype.newbyteorder(">"))
    return big_endian.view(">u4")[:: keys.itemsize // 4].astype(np.uint64)


def argsort_uniform(keys: np.ndarray) -> np.ndarray:
    """Argsort uniformly distributed keys, several times faster than `numpy.argsort`.

    Sorting 32-bit key prefixes packed with row indices leaves only prefix ties to resolve.
    """
    packed = np.sort((leading_bits(keys) << 32) | np.arange(len(keys), dtype=np.uint64))
    order = (packed & 0xFFFFFFFF).view(np.int64)
    return (
        order if keys.itemsize == 4 else order[np.argsort(keys[order], kind="stable")]
    )


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense ranks of uniformly distributed keys."""
    order = argsort_uniform(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(changes(keys[order])) - 1
    return ranks


def mix64(numbers: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = numbers + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def to_varints(numbers: np.ndarray) -> RaggedArray:
    """Encode non-negative integers as varints: seven bits per byte, least significant first."""
    sizes = np.ones(len(numbers), np.uint8)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        sizes += numbers >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        pending = np.flatnonzero(numbers > 0x7F)
        data[positions] = numbers.astype(np.uint8)
        data[positions[pending]] |= 0x80
        positions = positions[pending] + 1
        numbers = numbers[pending] >> 7
    return RaggedArray(data, offsets)


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode integers encoded by `to_varints`."""
    positions = np.flatnonzero(data < 0x80)
    numbers = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 0x7F)
    while len(pending):
        positions[pending] -= 1
        numbers[pending] = numbers[pending] << 7 | data[positions[pending]] & 0x7F
        pending = pending[data[positions[pending] - 1] > 0x7F]
    return numbers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty ``data[start:end]``, eight bytes at a time."""
    chunk_view = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    sizes = ends - starts
    leading_chunks = (sizes - 1) >> 3
    padding_bits = ((-sizes & 7) << 3).view(np.uint64)
    hashes = mix64(
        chunk_view[starts + (leading_chunks << 3)] << padding_bits
    ) + sizes.view(np.uint64)

    long_spans = np.flatnonzero(leading_chunks)
    counts = leading_chunks[long_spans]
    chunk_idx = concat_ranges(0, counts)
    chunks = mix64(chunk_view[np.repeat(starts[long_spans], counts) + (chunk_idx << 3)])
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + chunk_idx.view(np.uint64)), lengths_to_offsets(counts)[:-1]
    )
    return hashes
