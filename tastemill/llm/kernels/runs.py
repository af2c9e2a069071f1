"""Helpers for ragged arrays: variable-length runs stored contiguously in a flat array."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def offsets_from_lengths(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its run."""
    offsets = offsets_from_lengths(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def split_by_length(lengths: Sequence[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of runs totalling at most ``limit`` elements. Longer runs get a slice each."""
    offsets, start = offsets_from_lengths(lengths), 0
    while start < len(lengths):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
        )
        yield slice(start, end)
        start = end


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return an Arrow binary array with one value per run, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
