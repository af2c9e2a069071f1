"""Find split points between text units: runs of ASCII letters, or any other single character."""

from __future__ import annotations

import numpy as np

from tastemill.llm.kernels.runs import offsets_from_lengths
from tastemill.llm.kernels.words import byte_table

_LETTERS = byte_table("[A-Za-z]")
_FIRST_BYTES = byte_table(r"[^\x80-\xBF]")


def find_unit_offsets(
    texts: list[bytes], draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit count and the sorted byte offsets of its split points.

    A text with ``n`` units is split after ``draws % (n + 1)`` units.
    """
    data = b"".join([*texts, b" "])
    text_offsets = offsets_from_lengths(list(map(len, texts)))
    is_letter = np.frombuffer(data.translate(_LETTERS), bool)
    is_unit_start = np.frombuffer(data.translate(_FIRST_BYTES), bool).copy()
    is_unit_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
    is_unit_start[text_offsets] = True
    unit_starts = np.flatnonzero(is_unit_start)
    first_units = np.searchsorted(unit_starts, text_offsets)
    n_units = np.diff(first_units)
    split_indices = first_units[:-1, None] + np.sort(
        draws % (n_units[:, None] + 1), axis=1
    )
    return n_units, unit_starts[split_indices] - text_offsets[:-1, None]
