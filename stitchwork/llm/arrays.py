"""NumPy and Arrow helpers for ragged arrays, stored as flat values and row offsets (``bounds``)."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Item = TypeVar("Item")

# SplitMix64 finaliser constants.
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
# Odd multipliers for two independent polynomial hashes.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD6E8FEB86659FD93


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX[0]
    values = (values ^ (values >> 27)) * _MIX[1]
    return values ^ (values >> 31)


def hash_spans(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int, base: int = BASE
) -> np.ndarray:
    """Return a 64-bit polynomial hash of each span, in constant time per span using prefix sums."""
    powers = np.full(len(values) + 1, base, np.uint64).cumprod()
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=prefix_sums[1:])
    # Shift every span to the last position and divide by that power, so that the hash does not
    # depend on the start offset.
    inverse = np.uint64(pow(base, -len(values) - 1, 1 << 64))
    return mix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts])
        * powers[len(values) - starts]
        * inverse
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive elements that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows, each under ``target_size`` excluding its last row."""
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, stop)


def reduce_per_run(
    ufunc: np.ufunc, values: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Reduce each run and broadcast the result to its elements. Runs must not be empty."""
    return np.repeat(ufunc.reduceat(values, bounds[:-1]), np.diff(bounds))


def distinct_per_row(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and their offsets. Sorts the input rows in place."""
    for start, stop in pairwise(bounds):
        values[start:stop].sort()
    distinct_indices = find_run_offsets(values, offsets_to_row_indices(bounds))[:-1]
    return values[distinct_indices], np.searchsorted(distinct_indices, bounds)


def lookup_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert rows to Arrow lists. Spark has no unsigned types, so hashes are written as signed."""
    if isinstance(values, np.ndarray) and values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists count as empty."""
    sizes = pc.list_value_length(list_array).fill_null(0)
    return np.asarray(pc.list_flatten(list_array)), sizes_to_offsets(np.asarray(sizes))


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Batch consecutive items, yielding each batch once its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_column: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal values in ``key_column``. For many small groups this is far
    cheaper than a grouped map."""

    def iter_keyed_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = np.asarray(batch[key_column])
            for start, stop in pairwise(find_run_offsets(keys)):
                yield keys[start], batch.slice(start, stop - start)

    for _, group in groupby(iter_keyed_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in group])
