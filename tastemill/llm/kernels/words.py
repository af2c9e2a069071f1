"""Vectorized word splitting for batches of texts, with words as offsets into one byte buffer."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.kernels.runs import offsets_from_lengths, split_by_length

# Texts are processed in blocks of about this size to keep intermediate arrays small.
BLOCK_BYTES = 1 << 19

# Per-text overhead in bytes, so the size limit also caps the number of texts in a block.
_TEXT_OVERHEAD = 128

_SPACE = ord(" ")
_PADDING = b" " * 8

# UTF-8 lead byte and sequence length for punctuation and symbols: U+0080-U+00BF and U+2000-U+2FFF.
_PUNCTUATION_LEAD_BYTES = ((0xC2, 2), (0xE2, 3))

# Scripts without spaces between words: Thai and Lao, Burmese, Khmer, kana and Han.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    r"([\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uFF66-\uFF9F"
    r"\U00020000-\U0003FFFF])"
)
_WIDE_PUNCTUATION_PATTERN = re.compile(r"[\u3000-\u303F\uFF00-\uFF20\uFF5B-\uFF65]")
_UNSPACED_LEAD_BYTES = bytes([0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])


def byte_table(pattern: str) -> bytes:
    """Build a lookup table with 1 for each byte matching character class ``pattern``, else 0."""
    return bytes(bool(re.fullmatch(pattern, chr(value))) for value in range(256))


_LETTERS = byte_table(r"[a-z\x80-\xFF]")


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[list[bytes]]:
    """Yield blocks of whole texts as UTF-8 bytes, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for rows in split_by_length(
        np.asarray(pc.binary_length(texts)) + _TEXT_OVERHEAD, block_bytes
    ):
        yield texts[rows].to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))


@dataclass(frozen=True)
class Words:
    """Word offsets for a block of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` starts at word index ``firsts[t]``.
    """

    data: bytes
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], word_bytes: bytes) -> Words:
        """Lowercase ASCII letters and split texts into runs of bytes allowed by a ``byte_table``."""
        data = b" ".join([_PADDING, *texts, _PADDING]).lower()
        return cls._marked(texts, data, np.frombuffer(data.translate(word_bytes), bool))

    @classmethod
    def of_letters(cls, texts: list[bytes]) -> Words:
        """Split texts into lowercase runs of letters, or single characters for unspaced scripts."""
        texts = [t.lower() if t.isascii() else _lower(t) for t in texts]
        data = b" ".join([_PADDING, *texts, _PADDING])
        word_mask = np.frombuffer(data.translate(_LETTERS), bool).copy()
        for lead, length in _PUNCTUATION_LEAD_BYTES:
            lead_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) == lead)
            word_mask[lead_offsets[:, None] + np.arange(length)] = False
        return cls._marked(texts, data, word_mask)

    @classmethod
    def _marked(cls, texts: list[bytes], data: bytes, word_mask: np.ndarray) -> Words:
        starts, ends = (
            (np.flatnonzero(word_mask[1:] != word_mask[:-1]) + 1)
            .reshape(-1, 2)
            .T.copy()
        )
        text_starts = (
            offsets_from_lengths([len(text) + 1 for text in texts]) + len(_PADDING) + 1
        )
        return cls(data, word_mask, starts, ends, np.searchsorted(starts, text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.firsts)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated, each followed by one space, and their offsets."""
        buffer = np.frombuffer(self.data, np.uint8).copy()
        mask = self.inside.copy()
        buffer[self.ends], mask[self.ends] = _SPACE, True
        return buffer[mask].tobytes(), offsets_from_lengths(self.ends - self.starts + 1)

    def hashes(self) -> np.ndarray:
        """Hash each word by its length and its first and last eight bytes."""
        return self._hashes(*self._heads_and_tails())

    def features(
        self, prefix_lengths: Sequence[int], suffix_lengths: Sequence[int], bits: int
    ) -> np.ndarray:
        """Return rows of feature hashes below ``2**bits``: words, then prefixes, then suffixes."""
        prefixes, suffixes = self._heads_and_tails()
        rows = [
            self._hashes(prefixes, suffixes),
            *(
                mix64(prefixes << np.uint64(64 - 8 * n_bytes))
                for n_bytes in prefix_lengths
            ),
            *(
                mix64(suffixes >> np.uint64(64 - 8 * n_bytes))
                for n_bytes in suffix_lengths
            ),
        ]
        return (mix64(np.stack(rows)) >> np.uint64(64 - bits)).view(np.int64)

    def _heads_and_tails(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's first and last eight bytes as uint64 values.

        Shorter words are zero-padded, with the prefix in the low bytes and the suffix in the high.
        """
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        pad_bits = (8 * np.maximum(8 - (self.ends - self.starts), 0)).view(np.uint64)
        prefixes = windows[self.starts]
        suffixes = windows[self.ends - 8]
        return prefixes << pad_bits >> pad_bits, suffixes >> pad_bits << pad_bits

    def _hashes(self, prefixes: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
        lengths = (self.ends - self.starts).view(np.uint64)
        return mix64(mix64(mix64(prefixes) + lengths) + suffixes)


def _lower(text: bytes) -> bytes:
    lowered = text.decode(errors="replace").lower()
    if any(lead in text for lead in _UNSPACED_LEAD_BYTES):
        lowered = " ".join(
            _UNSPACED_SCRIPT_PATTERN.split(_WIDE_PUNCTUATION_PATTERN.sub(" ", lowered))
        )
    return lowered.encode()
