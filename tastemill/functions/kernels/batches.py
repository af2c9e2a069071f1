"""Helpers for grouping Arrow batches and converting between Arrow and NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(pc.list_value_length(lists))


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return flatten(vectors)[0].reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def lookup_cell_indices(
    lists: pa.Array | pa.ChunkedArray, known_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and ``known_ids`` index of each list element, skipping unknown ids."""
    ids, lengths = flatten(lists)
    positions = np.asarray(pc.index_in(ids, pa.array(known_ids)).fill_null(-1))
    return (
        np.repeat(np.arange(len(lists)), lengths)[positions >= 0],
        positions[positions >= 0],
    )


def group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal, non-null keys."""
    is_group_start = np.arange(len(table)) == 0
    for key in keys:
        is_group_start[1:] |= np.asarray(
            pc.not_equal(table[key][1:], table[key][:-1]), dtype=bool
        )
    return np.flatnonzero(is_group_start)


def rebatch_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], n_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` into tables of about ``n_rows`` without splitting groups."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > n_rows:
            table = pa.Table.from_batches(buffer)
            if last_start := group_starts(table, keys)[-1]:
                yield table[:last_start]
                buffer = table[last_start:].to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def iter_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Yield one table per key from batches sorted by ``keys``."""
    buffer: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for start, end in pairwise([*group_starts(table, keys), len(table)]):
            if buffer and (
                start or first_key(buffer[0], keys) != first_key(table, keys)
            ):
                yield pa.concat_tables(buffer)
                buffer = []
            buffer.append(table[start:end])
    if buffer:
        yield pa.concat_tables(buffer)


def split_by_key(table: pa.Table, keys: Sequence[str]) -> dict[tuple, pa.Table]:
    """Map each key to its rows. The input does not need to be sorted."""
    sorted_table = (
        table.sort_by([(key, "ascending") for key in keys]) if keys else table
    )
    return {
        first_key(group, keys): group
        for group in iter_groups(sorted_table.to_batches(), keys)
    }


def first_key(table: pa.Table, keys: Sequence[str]) -> tuple:
    """Return the key of the first row."""
    return tuple(table[key][0].as_py() for key in keys)
