"""MinHash signatures, pair counts and Jaccard similarities for a block of baskets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tastemill.functions.kernels.batches import flatten, to_matrix, to_vectors
from tastemill.functions.kernels.ragged import (
    positions_in_lists,
    ranges,
    split_by_weight,
)

# Process about this many values per chunk so that the working set fits in the CPU cache.
_CHUNK_CELLS = 100_000


def min_hashes(
    baskets: pa.Array, coefficients: np.ndarray, modulus: int, offset: int
) -> pa.Array:
    """Return ``min((a * x + b) % modulus + offset)`` for each non-empty basket and ``(a, b)``."""
    movies, sizes = flatten(baskets)
    residues, residue_indices = np.unique(
        movies.astype(np.int64) % modulus, return_inverse=True
    )
    starts = np.cumsum(sizes) - sizes
    hashes = ((a * residues + b) % modulus + offset for a, b in coefficients)
    return to_vectors(
        np.column_stack(
            [np.minimum.reduceat(h[residue_indices], starts) for h in hashes]
        )
    )


def band_hashes(signatures: pa.Array, bands: int) -> pa.Array:
    """Hash each LSH band of each signature as a weighted sum with fixed random 64-bit weights."""
    values = to_matrix(signatures).reshape(len(signatures), bands, -1)
    weights = (
        np.random.RandomState(0).randint(2**63, size=values.shape[1:], dtype=np.int64)
        | 1
    )
    return to_vectors((values * weights).sum(axis=2))


def add_pair_counts(
    counts: np.ndarray, hashes: pa.Array, prefix_lengths: pa.Array, votes: pa.Array
) -> None:
    """Pair each list's prefix hashes with all later ones; add ``votes`` to each sum's bucket."""
    (hashes, sizes), prefix_lengths = flatten(hashes), np.asarray(prefix_lengths)
    hashes = hashes.astype(np.int64)
    ends = np.cumsum(sizes)
    prefix_indices = ranges(ends - sizes, prefix_lengths)
    votes = np.repeat(votes, prefix_lengths)
    n_pairs = np.repeat(ends, prefix_lengths) - prefix_indices - 1
    for chunk in split_by_weight(n_pairs, _CHUNK_CELLS):
        left_indices = prefix_indices[chunk]
        lengths = n_pairs[chunk]
        pair_hashes = (
            np.repeat(hashes[left_indices], lengths)
            + hashes[ranges(left_indices + 1, lengths)]
        )
        np.add.at(counts, pair_hashes % len(counts), np.repeat(votes[chunk], lengths))


def top_jaccard(
    table: pa.Table, group_starts: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield probe ids, member ids and similarities of each probe's top ``k`` matches in its group.

    ``table`` has ``user_id, is_probe, is_member``, the full basket ``size``, and the ``movies``
    eligible to count toward the intersection. Ties go to the earlier row.
    """
    group_sizes = np.diff(group_starts, append=len(table))
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    ids, is_probe, is_member = (
        np.asarray(table[c]) for c in ("user_id", "is_probe", "is_member")
    )
    (movies, lengths), sizes = flatten(table["movies"]), np.asarray(table["size"])
    starts = np.cumsum(lengths) - lengths
    movies = _dictionary_encode(movies)
    n_members = np.bincount(group_ids[is_member], minlength=len(group_sizes))
    weights = (
        np.bincount(group_ids, lengths, len(group_sizes)) + group_sizes * n_members // 4
    )

    for groups in _batch_groups(n_members, weights):
        batch_rows = ranges(group_starts[groups], group_sizes[groups])
        local_groups = np.repeat(np.arange(len(groups)), group_sizes[groups])
        probe_indices = np.flatnonzero(is_probe[batch_rows])
        member_indices = np.flatnonzero(is_member[batch_rows])
        member_matrix = np.full((len(groups), -(-n_members[groups].max() // 8) * 8), -1)
        member_matrix[
            local_groups[member_indices], positions_in_lists(n_members[groups])
        ] = member_indices
        keys = (
            np.repeat(local_groups, lengths[batch_rows]) << 32
            | movies[ranges(starts[batch_rows], lengths[batch_rows])]
        )
        overlaps = _overlaps(
            _dictionary_encode(keys), lengths[batch_rows], probe_indices, member_matrix
        )

        probes = batch_rows[probe_indices]
        local_groups = local_groups[probe_indices]
        # Single precision distinguishes all fractions whose denominators are at most 2048.
        dtype = np.float32 if sizes[batch_rows].max() <= 1024 else np.float64
        # This ratio is monotonic in the Jaccard similarity and cheaper to compute.
        scores = sizes[batch_rows[member_matrix]].astype(dtype)[local_groups] + sizes[
            probes, None
        ].astype(dtype)
        np.divide(overlaps, scores, out=scores)
        # Padding entries score 0 and come last, so they are selected only after all members.
        for rank in range(min(k, n_members[groups].max())):
            best = np.arange(len(probes)), scores.argmax(axis=1)
            has_match, scores[best] = (scores[best] >= 0) & (
                rank < n_members[groups][local_groups]
            ), -1
            probe_rows = probes[has_match]
            overlap = overlaps[best][has_match]
            member_rows = batch_rows[member_matrix[local_groups, best[1]][has_match]]
            yield ids[probe_rows], ids[member_rows], overlap / (
                sizes[probe_rows] + sizes[member_rows] - overlap
            )


def top_matches_per_group(table: pa.Table, starts: np.ndarray, k: int) -> pa.Array:
    """Return the top ``k`` of each group of ``other_id, jaccard`` rows, by descending similarity.

    Ids are deduplicated, keeping the highest similarity. Ties go to the larger id.
    """
    other_ids = np.asarray(table["other_id"])
    scores = np.asarray(table["jaccard"]).copy()
    lengths = np.diff(starts, append=len(table))
    top_scores = np.empty((len(starts), k))
    top_ids = np.empty((len(starts), k), other_ids.dtype)
    for rank in range(k):
        top_scores[:, rank] = np.maximum.reduceat(scores, starts)
        tied_ids = np.where(
            scores == np.repeat(top_scores[:, rank], lengths),
            other_ids,
            other_ids.min(),
        )
        top_ids[:, rank] = np.maximum.reduceat(tied_ids, starts)
        scores[other_ids == np.repeat(top_ids[:, rank], lengths)] = -1
    has_match = top_scores >= 0
    matches = pa.StructArray.from_arrays(
        [top_ids[has_match], top_scores[has_match]], ["other_id", "jaccard"]
    )
    offsets = np.append(0, np.cumsum(has_match.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, matches)


def _batch_groups(n_members: np.ndarray, weights: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of groups with similar member counts, skipping groups with no members."""
    size_classes = np.frexp((n_members + 7) // 8)[1]
    for size_class in np.unique(size_classes[n_members > 0]):
        groups = np.flatnonzero(size_classes == size_class)
        yield from (
            groups[batch] for batch in split_by_weight(weights[groups], _CHUNK_CELLS)
        )


def _overlaps(
    slots: np.ndarray, lengths: np.ndarray, probes: np.ndarray, seats: np.ndarray
) -> np.ndarray:
    """Count the encoded items (``slots``) that each probe shares with each member of its group.

    ``seats`` has one row of member indices per group, padded with -1. Groups must not share item
    codes. Counters for several members are packed into one 64-bit word and summed together (SWAR).
    """
    count_dtype = np.min_scalar_type(lengths.max())
    starts = np.cumsum(lengths) - lengths
    n_lanes = 8 // count_dtype.itemsize
    n_items = slots.max(initial=0) + 1
    probe_items = slots[ranges(starts[probes], lengths[probes])]
    is_nonempty = lengths[probes] > 0
    probe_starts = (np.cumsum(lengths[probes]) - lengths[probes])[is_nonempty]
    words = np.zeros((seats.shape[1] // n_lanes, len(probes)), np.uint64)
    for word, member_block in zip(words, np.hsplit(seats, len(words)), strict=True):
        members = member_block[member_block >= 0]
        lanes = np.nonzero(member_block >= 0)[1]
        member_items = slots[ranges(starts[members], lengths[members])]
        membership = np.zeros(n_items, np.uint64)
        membership.view(count_dtype)[
            member_items * n_lanes + np.repeat(lanes, lengths[members])
        ] = 1
        word[is_nonempty] = np.add.reduceat(membership.take(probe_items), probe_starts)
    return words.T.ravel().view(count_dtype).reshape(len(probes), seats.shape[1])


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return np.asarray(pa.array(values).dictionary_encode().indices, np.int64)
