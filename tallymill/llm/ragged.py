"""Variable-length rows stored in one flat array, for vectorized processing of text batches."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa


class RaggedArray:
    """Array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray) -> None:
        self.values = values
        self.offsets = offsets

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def ranges(cls, sizes: np.ndarray, starts: np.ndarray | int = 0) -> RaggedArray:
        """Build an array whose row `i` is `range(starts[i], starts[i] + sizes[i])`."""
        result = cls.of_sizes(np.arange(sizes.sum()), sizes)
        result.values += np.repeat(starts - result.offsets[:-1], sizes)
        return result

    @classmethod
    def of_bytes(cls, column: pa.Array) -> RaggedArray:
        """Build an array from the bytes of a string or binary column that has no nulls."""
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """Build an array from a numeric list column that has no nulls."""
        offsets = column.offsets.to_numpy().astype(np.int64)
        return cls(column.flatten().to_numpy(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return self.offsets[1:] - self.offsets[:-1]

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return self.spread(np.arange(len(self)))

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each element of `per_row` once for every value in the corresponding row."""
        return np.repeat(per_row, self.sizes)

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum `per_value` within each row."""
        totals = np.zeros(len(self), per_value.dtype)
        is_nonempty = self.sizes > 0
        totals[is_nonempty] = np.add.reduceat(per_value, self.offsets[:-1][is_nonempty])
        return totals

    def take(self, rows: np.ndarray) -> RaggedArray:
        starts = self.offsets[rows]
        indices = RaggedArray.ranges(self.offsets[rows + 1] - starts, starts)
        return RaggedArray(self.values[indices.values], indices.offsets)

    def view(self, dtype: type) -> RaggedArray:
        """Reinterpret the underlying bytes as `dtype`, rescaling the offsets to match."""
        offsets = self.offsets * self.values.itemsize // np.dtype(dtype).itemsize
        return RaggedArray(self.values.view(dtype), offsets)

    def distinct(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's distinct values in ascending order and their counts within the row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        return RaggedArray(
            values[starts[:-1]], np.searchsorted(starts, self.offsets)
        ), np.diff(starts)

    def to_binary(self) -> pa.Array:
        byte_view = self.view(np.uint8)
        buffers = [
            None,
            pa.py_buffer(byte_view.offsets),
            pa.py_buffer(byte_view.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
