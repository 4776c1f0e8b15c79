"""Conversions between Arrow columns and NumPy arrays, for use on executors."""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

# Input and output types of the Arrow functions that Spark applies to a partition or a group.
Batches = Iterator[pa.RecordBatch]
Key = tuple[pa.Scalar, ...]

_SMALL_BATCH_BYTES = 1 << 20


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single contiguous array."""
    if isinstance(column, pa.Array):
        return column
    return column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()


def append_columns(table: pa.Table, **columns: pa.Array | np.ndarray) -> pa.Table:
    """Return the table with ``columns`` appended."""
    return pa.table(
        [*table.columns, *columns.values()], [*table.column_names, *columns]
    )


def list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy()


def build_list_array(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(offsets, values)


def to_single_list(values: pa.Array | np.ndarray) -> pa.ListArray:
    """Wrap all ``values`` in a single-row list column."""
    return build_list_array(values, np.array([len(values)]))


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length numeric lists to a matrix with one row per list."""
    values = to_contiguous_array(lists).flatten().to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list column with one list per row."""
    return build_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binary_rows(array: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack consecutive slices of ``array`` into binary values, avoiding per-element serialization in Spark."""
    offsets = pa.array(np.append(0, np.cumsum(lengths)) * array[:1].nbytes, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(array).reshape(-1).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], data]
    )


def to_single_binary(array: np.ndarray) -> pa.Array:
    """Pack all of ``array`` into a single-row binary column."""
    return to_binary_rows(array, np.array([len(array)]))


def flatten_binary(
    values: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat ``dtype`` array and each value's element count (0 for nulls)."""
    values = to_contiguous_array(values).cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    elements = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return elements, np.diff(offsets) // elements.itemsize


def binary_to_matrix(values: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack equal-length binary values into matrix rows. ``values`` must not be empty."""
    elements, lengths = flatten_binary(values, dtype)
    return elements.reshape(len(lengths), lengths[0])


def compress_integers(integers: np.ndarray) -> pa.Array:
    """Compress 32-bit integers into a single-row binary column.

    Bytes are grouped by significance first (byte shuffling), since the high-order bytes are mostly zero.
    """
    byte_planes = integers.astype(np.int32).view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.array(
        [
            np.int64(len(byte_planes)).tobytes()
            + pa.compress(byte_planes, "zstd", asbytes=True)
        ]
    )


def decompress_integers(value: bytes) -> np.ndarray:
    """Decompress a value produced by :func:`compress_integers`."""
    byte_planes = pa.decompress(
        value[8:], np.frombuffer(value, np.int64, 1).item(), "zstd"
    )
    return (
        np.stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1), axis=1)
        .reshape(-1)
        .view(np.int32)
    )


def sum_binary_arrays(batches: Batches, column: str, dtype: type) -> np.ndarray:
    """Sum the equal-length arrays in a binary column element-wise, one batch at a time."""
    return sum(binary_to_matrix(batch[column], dtype).sum(axis=0) for batch in batches)


def split_into_small_batches(table: pa.Table) -> list[pa.RecordBatch]:
    """Split a table of wide rows into small batches to avoid large buffer allocations in the JVM."""
    return table.to_batches(
        max(len(table) * _SMALL_BATCH_BYTES // max(table.nbytes, 1), 1)
    )


def coalesce_batches(batches: Batches, min_bytes: int) -> Iterator[pa.Table]:
    """Combine batches into tables of at least ``min_bytes``. The last table may be smaller."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def group_batches_by_key(
    batches: Batches, key_columns: Sequence[str]
) -> Iterator[tuple[list, Batches]]:
    """Group consecutive rows by ``key_columns`` into ``(key, batches)`` pairs. Keys must be non-null."""

    def split_at_key_changes() -> Batches:
        for batch in batches:
            key_changes = [
                mark_run_starts(batch[name].to_numpy(zero_copy_only=False))
                for name in key_columns
            ]
            run_starts = np.flatnonzero(np.any(key_changes, axis=0))
            yield from (
                batch[start:end] for start, end in pairwise([*run_starts, len(batch)])
            )

    return groupby(
        split_at_key_changes(),
        lambda batch: [batch[name][0].as_py() for name in key_columns],
    )


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column."""
    remaining = np.array(scores, order="C")
    rows = np.arange(len(scores))
    columns = np.empty((min(k, scores.shape[1]), len(scores)), np.int64)
    for best_columns in columns:
        best_columns[:] = remaining.argmax(axis=1)
        remaining[rows, best_columns] = -np.inf
    return np.tile(rows, len(columns)), columns.ravel()
