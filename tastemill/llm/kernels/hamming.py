"""Compute SimHash fingerprints and link near-duplicates within hash buckets, a block at a time."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

from tastemill.llm.kernels.runs import positions_in_runs, split_by_length
from tastemill.llm.kernels.words import Words, byte_table

_NOT_SPACE = byte_table(r"[^\x20\x09-\x0D]")
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)

# Maximum number of (probe, entry) pairs compared per batch.
_PAIRS_PER_BATCH = 1 << 18


def fingerprints(texts: list[bytes], shingle_words: int, seed: int) -> np.ndarray:
    """Compute each text's SimHash: the bitwise majority of its shingles' XXH64 hashes."""
    words = Words.of(texts, _NOT_SPACE)
    data, offsets = words.spaced()
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    text_ids = np.repeat(np.arange(len(texts)), n_shingles)
    first_words = words.firsts[text_ids] + positions_in_runs(n_shingles)
    starts = offsets[first_words]
    ends = offsets[first_words + widths[text_ids]] - 1
    shingles = (
        data[start:end] for start, end in zip(starts.data, ends.data, strict=True)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8", len(text_ids)
    )
    byte_counts = (
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    votes = np.hstack([counts @ _BITS_OF_BYTE for counts in byte_counts])
    majority = 2 * votes > n_shingles[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def find_spanning_edges(
    buckets: np.ndarray, is_probe: np.ndarray, simhashes: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Match each probe to its bucket's entries by Hamming distance; ``buckets`` must be sorted.

    Return at most one edge per fingerprint. The edges form the same connected components as the
    full set of matching pairs.
    """
    values, nodes = np.unique(simhashes.view(np.uint64), return_inverse=True)
    probes = nodes[is_probe]
    entries = nodes[~is_probe]
    bucket_starts = np.searchsorted(buckets[~is_probe], buckets[is_probe])
    n_candidates = (
        np.searchsorted(buckets[~is_probe], buckets[is_probe], "right") - bucket_starts
    )
    roots = np.arange(len(values))
    for batch in split_by_length(n_candidates, _PAIRS_PER_BATCH):
        counts = n_candidates[batch]
        left = np.repeat(probes[batch], counts)
        right = entries[
            np.repeat(bucket_starts[batch], counts) + positions_in_runs(counts)
        ]
        is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
        _union_sets(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(values))
    return values[has_parent].view(np.int64), values[roots[has_parent]].view(np.int64)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, pointing every node at its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
