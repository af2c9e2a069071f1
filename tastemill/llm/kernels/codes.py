"""Token files encoded with directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each token id is split into chunks, least significant bits first. Level 0 stores the first chunk of
every id, level 1 the second chunk of those that need one, and so on. Each level has a continuation
bitmap and a rank directory with the number of set bits before each 512-bit block. An id's rank in
the bitmap is its index in the next level, so random access takes three small reads per level.

The file layout is below. Integers are 64-bit little-endian; bits are packed LSB first.

    magic, number of levels, number of documents, number of leading documents with a null id
    per level: chunk width in bits, number of chunks
    document ids, then document token counts
    per level: chunks, then (except in the last level) bitmap in 64-byte blocks and rank directory
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MAGIC = b"TOKDAC01"

_NUMBER = np.dtype("<i8")
_BLOCK_BITS = 512
_BLOCK_BYTES = _BLOCK_BITS // 8


def encode_file(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    chunk_bits: Sequence[int],
) -> bytes:
    """Serialize documents of ``lengths`` tokens each. Null ``doc_ids`` must come first."""
    levels, sections = [], []
    for width in chunk_bits:
        levels += [width, len(token_ids)]
        sections.append(_pack(token_ids.astype(np.uint8) & ((1 << width) - 1), width))
        token_ids = token_ids >> width
        has_next_chunk = token_ids != 0
        if not has_next_chunk.any():
            break
        token_ids = token_ids[has_next_chunk]
        bitmap = np.packbits(
            np.pad(has_next_chunk, (0, -len(has_next_chunk) % _BLOCK_BITS)),
            bitorder="little",
        )
        popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
        sections += [bitmap, (np.cumsum(popcounts) - popcounts).astype(_NUMBER)]
    header = [len(levels) // 2, len(doc_ids), doc_ids.null_count, *levels]
    metadata = (
        np.asarray(part, _NUMBER) for part in (header, doc_ids.fill_null(0), lengths)
    )
    return b"".join([MAGIC, *(part.tobytes() for part in (*metadata, *sections))])


class _Level(NamedTuple):
    width: int
    n_chunks: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class CodeReader:
    """Reader for an open token file, supporting full decoding and random access."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._read = source.read_at
        if self._read(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token file")
        n_levels, self._n_docs, self._n_unnamed = self._numbers(3, len(MAGIC)).tolist()
        levels_offset = len(MAGIC) + 24
        self._docs_at = levels_offset + 16 * n_levels
        self._levels: list[_Level] = []
        offset = self._docs_at + 16 * self._n_docs
        for width, n_chunks in (
            self._numbers(2 * n_levels, levels_offset).reshape(-1, 2).tolist()
        ):
            bitmap_offset = offset + -(-n_chunks * width // 8)
            n_blocks = -(-n_chunks // _BLOCK_BITS)
            directory_offset = bitmap_offset + n_blocks * _BLOCK_BYTES
            self._levels.append(
                _Level(width, n_chunks, offset, bitmap_offset, directory_offset)
            )
            offset = directory_offset + 8 * n_blocks

    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """Return the document ids and their token counts."""
        doc_ids, lengths = self._numbers(2 * self._n_docs, self._docs_at).reshape(2, -1)
        return (
            pa.array(doc_ids, mask=np.arange(self._n_docs) < self._n_unnamed),
            lengths,
        )

    def token(self, index: int) -> int:
        """Return the token id at ``index`` without decoding any other token."""
        if not 0 <= index < self._levels[0].n_chunks:
            raise IndexError(index)
        value = shift = 0
        for level in self._levels:
            byte, bit = divmod(index * level.width, 8)
            value |= (self._read(1, level.chunks_at + byte)[0] >> bit) % (
                1 << level.width
            ) << shift
            if level is self._levels[-1]:
                break
            block, bit = divmod(index, _BLOCK_BITS)
            raw = self._read(_BLOCK_BYTES, level.bitmap_at + block * _BLOCK_BYTES)
            bits = int.from_bytes(raw, "little")
            if not bits >> bit & 1:
                break
            block_rank = int(self._numbers(1, level.directory_at + 8 * block)[0])
            index = block_rank + (bits % (1 << bit)).bit_count()
            shift = shift + level.width
        return value

    def tokens(self) -> np.ndarray:
        """Decode all token ids, working from the last level to the first."""
        token_ids = None
        for width, n_chunks, chunks_offset, bitmap_offset, directory_offset in reversed(
            self._levels
        ):
            high_bits = token_ids
            token_ids = _unpack(self._bytes(chunks_offset, bitmap_offset), width)[
                :n_chunks
            ]
            if high_bits is not None:
                has_next_chunk = np.unpackbits(
                    self._bytes(bitmap_offset, directory_offset), bitorder="little"
                )
                token_ids[np.flatnonzero(has_next_chunk.view(bool))] |= (
                    high_bits << width
                )
        return token_ids

    def _bytes(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._read(end - start, start), np.uint8)

    def _numbers(self, count: int, start: int) -> np.ndarray:
        return self._bytes(start, start + 8 * count).view(_NUMBER)


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    chunks = np.pad(chunks, (0, -len(chunks) % per_byte))
    return np.bitwise_or.reduce(
        [chunks[k::per_byte] << k * width for k in range(per_byte)]
    )


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    chunks = np.empty(len(packed) * per_byte, "<u4")
    for k in range(per_byte):
        chunks[k::per_byte] = packed >> k * width & ((1 << width) - 1)
    return chunks
