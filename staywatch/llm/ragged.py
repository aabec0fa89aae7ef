"""Ragged arrays stored as flat NumPy arrays, so that tasks can vectorize over whole batches.

Variable-length rows are represented by their concatenated values and offsets (``bounds``): row
``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row bounds."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def expand_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row lengths."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_bounds(lengths)[rows]


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def row_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for an empty row."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Flag the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal values, and the run bounds."""
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.append(starts, len(values))


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix, and each input row's rank among them."""
    width = matrix.shape[1]
    # Deduplicate by hashing first, so the sort is cheap when there are many duplicates.
    encoded = pack(matrix, np.arange(len(matrix) + 1)).dictionary_encode()
    distinct = unpack_column(encoded.dictionary)[0]
    order = np.argsort(distinct.view(f"S{width}"), kind="stable")
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    return distinct.reshape(-1, width)[order], ranks[encoded.indices.to_numpy()]


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and bounds of a string or binary column. Nulls become empty rows."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, content = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack(
    values: np.ndarray, bounds: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Build an Arrow array; the inverse of ``unpack_column``. Values may also be matrix rows."""
    width = values.nbytes // max(len(values), 1)
    offsets = pa.array(bounds * width, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(values).ravel())
    return pa.Array.from_buffers(arrow_type, len(bounds) - 1, [None, offsets, content])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """Convert ragged rows to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches to about ``target_bytes`` of ``column``, exceeding it by at most one row."""
    for batch in batches:
        _, bounds = unpack_column(batch[column])
        for start, end in pairwise(run_length_encode(bounds[:-1] // target_bytes)[1]):
            yield batch.slice(start, end - start)
