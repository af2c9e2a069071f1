"""Helpers for ragged arrays: variable-length lists stored contiguously in a flat array."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def split_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Return contiguous slices whose total weight, excluding the last item, is below ``limit``."""
    starts = np.unique((np.cumsum(weights) - weights) // limit, return_index=True)[1]
    return [slice(start, end) for start, end in pairwise([*starts, len(weights)])]


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts + lengths - np.cumsum(lengths), lengths) + np.arange(
        lengths.sum()
    )


def positions_in_lists(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element within its own list."""
    return ranges(0, lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal, non-negative values."""
    return np.flatnonzero(np.diff(values, prepend=-1))
