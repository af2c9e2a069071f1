"""Build the sparse term-document matrix for a shard of texts."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastemill.llm.kernels.runs import (
    to_binary_array,
    offsets_from_lengths,
    split_by_length,
)
from tastemill.llm.kernels.words import Words, byte_table, text_blocks

# Matches ASCII digits and letters, and any non-ASCII character.
TERM_CHARACTER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_TERM_BYTES = byte_table(TERM_CHARACTER)

# Per-text overhead in bytes, so the size limit also caps the number of texts in a shard.
_TEXT_OVERHEAD = 256


class TermDocumentMatrix(NamedTuple):
    """Sparse COO matrix: term ``rows[i]`` occurs ``counts[i]`` times in document ``columns[i]``.

    Rows index ``terms`` in ascending document frequency. Columns index ``texts``, sorted by most
    frequent term and then by length, which clusters similar documents and keeps score bounds tight.
    """

    terms: pa.Array
    n_holders: np.ndarray
    texts: np.ndarray
    lengths: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    counts: np.ndarray


def iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables with about ``shard_bytes`` of ``text`` each.

    A text that exceeds the limit gets its own shard.
    """
    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*buffer, batch])
        sizes = (
            np.asarray(pc.binary_length(table["text"]).fill_null(0)) + _TEXT_OVERHEAD
        )
        *full_slices, last_slice = split_by_length(sizes, shard_bytes)
        yield from (table[shard_slice] for shard_slice in full_slices)
        buffer = table[last_slice].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def count_terms(texts: pa.Array) -> np.ndarray:
    """Return the number of terms in each text, including duplicates."""
    counts = [Words.of(block, _TERM_BYTES).counts for block in text_blocks(texts)]
    return np.concatenate([np.empty(0, np.int64), *counts])


def build_term_matrix(texts: pa.ChunkedArray) -> TermDocumentMatrix:
    """Compute the term frequencies of each text. Requires at least one text."""
    words, lengths = zip(*map(_extract_terms, text_blocks(texts)), strict=True)
    encoded = pa.concat_arrays(words).dictionary_encode()
    lengths = np.concatenate(lengths)
    doc_indices = np.repeat(np.arange(len(lengths)), lengths)
    pair_keys, counts = np.unique(
        doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    doc_indices = pair_keys >> 32
    term_ids = pair_keys & 0xFFFFFFFF

    doc_freqs = np.bincount(term_ids)
    term_order = np.argsort(doc_freqs, kind="stable")
    rows = np.argsort(term_order)[term_ids]
    top_terms = np.zeros(len(lengths), np.int64)
    np.maximum.at(top_terms, doc_indices, counts << 32 | rows)
    doc_order = np.lexsort((lengths, top_terms & 0xFFFFFFFF))
    terms = encoded.dictionary.take(term_order)
    columns = np.argsort(doc_order)[doc_indices]
    return TermDocumentMatrix(
        terms,
        doc_freqs[term_order],
        doc_order,
        lengths[doc_order],
        rows,
        columns,
        counts,
    )


def _extract_terms(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    words = Words.of(texts, _TERM_BYTES)
    term_bytes = np.frombuffer(words.data, np.uint8)[words.inside]
    terms = to_binary_array(term_bytes, offsets_from_lengths(words.ends - words.starts))
    return terms.view(pa.string()), words.counts
