"""Content-defined chunking of texts (Muthitacharoen, Chen and Mazières, 2001)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tastemill.llm.kernels.runs import offsets_from_lengths
from tastemill.llm.kernels.words import BLOCK_BYTES

# Number of preceding bytes hashed to decide on a chunk boundary.
WINDOW = 16

_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# Odd hash multipliers for the two halves of the window.
_EARLIER = np.uint64(0x9E3779B97F4A7C15)
_LATER = np.uint64(0xC2B2AE3D27D4EB4F)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings, in bytes.

    After ``shortest`` bytes, each position is a boundary with probability ``1 / spacing``.
    A boundary is forced at ``longest`` bytes.
    """

    shortest: int = 256
    spacing: int = 768
    longest: int = 8192

    def __post_init__(self) -> None:
        if not WINDOW <= self.shortest <= self.longest or self.spacing < 2:
            raise ValueError(
                f"chunks need {WINDOW} <= shortest <= longest and spacing >= 2"
            )

    def cut(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        """Yield a list of chunks for each text. An empty text yields an empty list."""
        data = b"".join(texts)
        offsets = offsets_from_lengths(list(map(len, texts))).tolist()
        boundaries = np.concatenate([*self._marks(data), [len(data) + self.longest]])
        for start, end in zip(offsets, offsets[1:]):
            chunks = []
            while start < end:
                boundary = int(
                    boundaries[boundaries.searchsorted(start + self.shortest)]
                )
                chunks.append(data[start : min(boundary, start + self.longest, end)])
                start += len(chunks[-1])
            yield chunks

    def _marks(self, data: bytes) -> Iterator[np.ndarray]:
        """Yield end offsets of windows that hash into the lowest ``1 / spacing`` of the range."""
        for block_start in range(0, len(data) - WINDOW + 1, BLOCK_BYTES):
            n_windows = min(BLOCK_BYTES, len(data) - WINDOW + 1 - block_start)
            half_windows = np.ndarray(
                n_windows + 8, "<u8", data, block_start, strides=1
            )
            hashes = half_windows[:-8] * _EARLIER
            hashes += half_windows[8:] * _LATER
            yield np.flatnonzero(
                hashes < np.uint64(2**64 // self.spacing)
            ) + block_start + WINDOW


def single_spaced(text: bytes) -> bytes:
    """Collapse each run of ASCII whitespace into a single space."""
    text = text.translate(_TO_SPACES)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text
