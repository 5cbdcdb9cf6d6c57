"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text processed per slice. Intermediate arrays use roughly 40x as much memory.
SLICE_BYTES = 1 << 20
# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> RaggedArray:
        """Build a ragged array by concatenating one or more rows."""
        return cls.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def of_matrix(cls, matrix: np.ndarray) -> RaggedArray:
        """Build a ragged array from the rows of a matrix."""
        return cls(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return the values of the row at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows(self) -> list[np.ndarray]:
        """Return the rows as a list of arrays."""
        return [self.row(i) for i in range(len(self.bounds) - 1)]

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at ``indices``, in that order."""
        starts = self.bounds[indices]
        lengths = self.bounds[indices + 1] - starts
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def sums(self) -> np.ndarray:
        """Sum each row modulo 2**64. Values must be non-negative integers."""
        prefix_sums = np.zeros(len(self.values) + 1, np.uint64)
        np.cumsum(self.values, out=prefix_sums[1:], dtype=np.uint64)
        return np.diff(prefix_sums[self.bounds])

    def to_list_array(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)

    def to_binary_array(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = (self.bounds * self.values.itemsize).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

    @classmethod
    def of_binary_array(cls, array: pa.Array, dtype: np.dtype | str) -> RaggedArray:
        """Read each Arrow binary value as a row of ``dtype`` values."""
        array = array.cast(pa.large_binary())
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            array.offset : array.offset + len(array) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = np.cumsum(lengths) - lengths
    return np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Iterate over row slices of about ``target_bytes`` each. A single text is never split."""
    lengths = pc.binary_length(texts).to_numpy() + 256
    slice_ids = (np.cumsum(lengths, dtype=np.int64) - lengths) // target_bytes
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])
