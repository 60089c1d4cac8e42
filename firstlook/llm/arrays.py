"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus offsets.

``offsets`` always has one more entry than there are lists: list ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The SplitMix64 increment: 2 ** 64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


class ListBuffer:
    """An append-only buffer of lists, preallocated to avoid copying on growth. List 0 is empty."""

    def __init__(self, n_lists: int, n_values: int, dtype: np.dtype) -> None:
        self._bounds = np.zeros(n_lists + 2, np.int32)
        self._values = np.zeros(n_values, dtype)
        self._size = 1

    def has_room(self, lists: pa.ListArray) -> bool:
        """Return whether ``lists`` fits in the remaining capacity."""
        n_values = self._bounds[self._size] + len(lists.flatten())
        return self._size + len(lists) < len(self._bounds) and n_values <= len(
            self._values
        )

    def extend(self, lists: pa.ListArray) -> np.ndarray:
        """Append the lists and return their indices."""
        start = self._bounds[self._size]
        values = lists.flatten().to_numpy()
        indices = self._size + np.arange(len(lists))
        self._values[start : start + len(values)] = values
        self._bounds[indices + 1] = start + lists.value_lengths().to_numpy().cumsum()
        self._size += len(lists)
        return indices

    def take(self, indices: np.ndarray) -> pa.ListArray:
        """Return the lists at the given indices."""
        return pa.ListArray.from_arrays(
            self._bounds[: self._size + 1], self._values
        ).take(indices)


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def list_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_bounds(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sum(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary column with the raw bytes of one list per row."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(column: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary or string column into values and offsets. Inverse of :func:`to_binary`."""
    _, offset_buffer, data_buffer = column.buffers()
    byte_offsets = np.frombuffer(
        offset_buffer, np.int32, column.offset + len(column) + 1
    )[column.offset :]
    offsets = (byte_offsets - byte_offsets[0]) // np.dtype(dtype).itemsize
    return np.frombuffer(data_buffer, dtype, offsets[-1], byte_offsets[0]), offsets


def take_lists(lists: pa.ListArray, indices: np.ndarray | pa.Array) -> pa.ListArray:
    """Compute ``lists.take(indices)`` for numeric lists, copying each as contiguous bytes."""
    values = lists.values.to_numpy()
    selected = to_binary(values, lists.offsets.to_numpy()).take(indices)
    values, offsets = from_binary(selected, values.dtype)
    return pa.ListArray.from_arrays(offsets, values)


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices of about ``target_bytes`` each, never splitting a text."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff(lengths_to_bounds(lengths)[:-1] // target_bytes, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text`` to limit memory usage."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], target_bytes):
            yield batch[row_slice]
    pa.default_memory_pool().release_unused()


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per key. The input must be sorted by the integer columns ``keys``."""
    pending: list[pa.RecordBatch] = []
    pending_key = None
    for batch in filter(len, batches):
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            key = key_values[start].tolist()
            if pending and key != pending_key:
                yield _concat_batches(pending)
                pending = []
            pending.append(batch.slice(start, stop - start))
            pending_key = key
    if pending:
        yield _concat_batches(pending)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return batches[0] if len(batches) == 1 else pa.concat_batches(batches)
