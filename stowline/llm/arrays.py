"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each value in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all rows."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(sizes), dtype)
    sums[sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=dtype
    )
    return sums


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise. The result depends on argument order."""
    return mix_hash(left * 0x9E3779B97F4A7C15 + right)


def get_bytes_and_offsets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary column, treating nulls as empty."""
    binary_array = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as raw bytes, which Spark transfers much faster than numeric arrays."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_chunk_slices(column: pa.Array, chunk_size: int) -> Iterator[slice]:
    """Return row slices of about ``chunk_size`` bytes each, or elements for a list column."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    row_offsets = sizes_to_offsets(length_fn(column).fill_null(0).to_numpy())[:-1]
    chunk_starts = np.unique(row_offsets // chunk_size, return_index=True)[1].tolist()
    return (slice(start, end) for start, end in pairwise([*chunk_starts, len(column)]))


class HashGroups:
    """Group an array of 64-bit hashes by value. ``keys`` holds the distinct hashes, ascending."""

    def __init__(self, hashes: np.ndarray):
        # np.sort is several times faster than np.argsort. Packing each index into the low bits of
        # its hash and sorting gives a nearly sorted order, which makes the final argsort cheap.
        index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        packed = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
        approx_order = (np.sort(packed) & index_mask).view(np.int64)
        self._order = approx_order[np.argsort(hashes[approx_order], kind="stable")]
        sorted_hashes = hashes[self._order]
        is_group_start = np.ones(len(hashes), bool)
        is_group_start[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
        self._starts = np.flatnonzero(is_group_start)
        self.keys = sorted_hashes[self._starts]
        self.sizes = np.diff(self._starts, append=len(hashes))

    def is_first(self) -> np.ndarray:
        """Return a mask, in input order, marking the first occurrence of each hash."""
        mask = np.zeros(len(self._order), bool)
        mask[self._order[self._starts]] = True
        return mask

    def reduce(self, values: np.ndarray, ufunc: np.ufunc) -> np.ndarray:
        """Aggregate ``values``, given in input order, to one value per key using ``ufunc``."""
        return ufunc.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast one value per key back to the original input positions."""
        result = np.empty(len(self._order), values.dtype)
        result[self._order] = np.repeat(values, self.sizes)
        return result
