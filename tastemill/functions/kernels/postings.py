"""Exact top-k Jaccard search over one block of baskets, using an inverted index.

With movies ordered rarest first, the intersection of two baskets lies in the suffixes starting at
their first common movie. Each posting list therefore bounds the similarity of pairs first found
there, and the bound decreases as a probe moves to more popular movies (Xiao, Wang, Lin and Shang,
2009). A probe stops once the bound falls below its threshold (``bar``), the k-th best score so far.

Baskets are never compared element by element. Overlap on the most popular movies comes from
bitmaps, and the remaining overlap from counting co-occurrences in the rare movies' short lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.functions.kernels.batches import flatten, lookup_cell_indices
from tastemill.functions.kernels.ragged import (
    positions_in_lists,
    ranges,
    run_starts,
    split_by_weight,
)

POPULAR_MOVIES = 256

_POSTINGS_AT_ONCE = 1 << 17
_PROBE_MOVIES_AT_ONCE = 1 << 16


class _RankedBaskets(NamedTuple):
    """Baskets encoded as a flat array of movie popularity ranks, ascending within each basket."""

    sizes: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    starts: np.ndarray
    n_ranked: np.ndarray
    n_popular: np.ndarray
    bits: np.ndarray


class PostingLists:
    """Inverted index from each movie to its baskets and their suffix lengths, by basket size.

    Each posting stores three numbers regardless of basket size. ``members`` has the columns
    ``user_id, movies``.
    """

    def __init__(self, members: pa.Table, k: int) -> None:
        ids, (movies, sizes) = np.asarray(members["user_id"]), flatten(
            members["movies"]
        )
        member_order = np.lexsort((~ids, sizes))
        movies, supports = np.unique(movies, return_counts=True)
        self._ids = ids[member_order]
        self._chart = movies[np.argsort(-supports, kind="stable")]
        self._k, self.n_scored = k, 0
        self._members = ranked_members = self._ranked(
            members["movies"].take(member_order)
        )

        postings = np.flatnonzero(~_find_dominated_postings(ranked_members, k))
        postings = postings[
            np.argsort(
                ranked_members.ranks[postings] << 32 | ranked_members.owners[postings]
            )
        ]
        self._holders = ranked_members.owners[postings]
        self._sizes, self._rests = (
            ranked_members.sizes[self._holders],
            postings - ranked_members.starts[self._holders] + 1,
        )
        self._keys = ranked_members.ranks[postings] << 32 | self._sizes

    def search(self, probes: pa.Table) -> list[np.ndarray]:
        """Return probe ids, member ids and similarities of each probe's top ``k`` matches.

        ``probes`` has the columns ``user_id, movies`` and a minimum similarity ``bar``. A match
        must share at least one movie. Ties go to the larger id.
        """
        batches = split_by_weight(
            flatten(probes["movies"])[1] + self._k, _PROBE_MOVIES_AT_ONCE
        ) or [slice(0)]
        results = [self._search_lot(probes[batch]) for batch in batches]
        return [np.concatenate(column) for column in zip(*results, strict=True)]

    def _search_lot(self, probes: pa.Table) -> list[np.ndarray]:
        ranked_probes = self._ranked(probes["movies"])
        top_k = _TopKMatches(np.asarray(probes["bar"]).copy(), self._ids, self._k)
        self._count_rare_movies(ranked_probes, top_k)
        active = np.arange(len(probes))
        suffix_lengths = ranked_probes.n_popular
        while (
            is_active := (suffix_lengths > 0)
            & (suffix_lengths / ranked_probes.sizes[active] >= top_k.bars[active])
        ).any():
            active = active[is_active]
            suffix_lengths = suffix_lengths[is_active]
            self._visit_popular_movie(ranked_probes, top_k, active, suffix_lengths)
            suffix_lengths = suffix_lengths - 1
        rows, columns = np.nonzero(top_k.scores)
        ids = (
            np.asarray(probes["user_id"])[rows],
            self._ids[top_k.members[rows, columns]],
        )
        return [*ids, top_k.scores[rows, columns]]

    def _count_rare_movies(
        self, ranked_probes: _RankedBaskets, top_k: _TopKMatches
    ) -> None:
        is_rare = ranked_probes.ranks >= POPULAR_MOVIES
        probes = ranked_probes.owners[is_rare]
        ranks = ranked_probes.ranks[is_rare]
        max_overlap = ranked_probes.n_ranked[probes]
        for lookups, postings in self._within_reach(
            ranked_probes, top_k, probes, ranks, max_overlap
        ):
            pair_keys = probes[lookups] << 32 | self._holders[postings]
            pairs, n_rare = np.unique(pair_keys, return_counts=True)
            self._score(ranked_probes, top_k, pairs >> 32, pairs & 0xFFFFFFFF, n_rare)

    def _visit_popular_movie(
        self,
        ranked_probes: _RankedBaskets,
        top_k: _TopKMatches,
        probes: np.ndarray,
        suffix_lengths: np.ndarray,
    ) -> None:
        ranks = ranked_probes.ranks[ranked_probes.starts[probes] + suffix_lengths - 1]
        sizes = ranked_probes.sizes[probes]
        thresholds = top_k.bars[probes]
        for lookups, postings in self._within_reach(
            ranked_probes, top_k, probes, ranks, suffix_lengths
        ):
            max_overlap = np.minimum(suffix_lengths[lookups], self._rests[postings])
            is_candidate = (
                max_overlap / (sizes[lookups] + self._sizes[postings] - max_overlap)
                >= thresholds[lookups]
            )
            members = self._holders[postings[is_candidate]]
            self._score(
                ranked_probes,
                top_k,
                probes[lookups[is_candidate]],
                members,
                np.zeros_like(members),
            )

    def _within_reach(
        self,
        ranked_probes: _RankedBaskets,
        top_k: _TopKMatches,
        probes: np.ndarray,
        ranks: np.ndarray,
        max_overlap: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (lookup, posting) indices that pass the length filter, given ``max_overlap``."""
        sizes = ranked_probes.sizes[probes]
        thresholds = top_k.bars[probes]
        max_sizes = np.minimum(
            max_overlap / np.maximum(thresholds, 2.0**-32) + max_overlap - sizes + 1e-6,
            2**31,
        )
        min_sizes = np.ceil(sizes * thresholds - 1e-6)
        starts = np.searchsorted(self._keys, (ranks << 32) + min_sizes.astype(np.int64))
        ends = np.searchsorted(
            self._keys, (ranks << 32) + max_sizes.astype(np.int64), "right"
        )
        lengths = np.maximum(ends - starts, 0)
        probe_starts = run_starts(probes)
        offsets = np.append(probe_starts, len(probes))
        for batch in split_by_weight(
            np.add.reduceat(lengths, probe_starts), _POSTINGS_AT_ONCE
        ):
            lookups = np.arange(offsets[batch.start], offsets[batch.stop])
            yield np.repeat(lookups, lengths[lookups]), ranges(
                starts[lookups], lengths[lookups]
            )

    def _score(
        self,
        ranked_probes: _RankedBaskets,
        top_k: _TopKMatches,
        probes: np.ndarray,
        members: np.ndarray,
        overlap: np.ndarray,
    ) -> None:
        """Add common popular movies to each pair's rare-movie ``overlap`` and update ``top_k``."""
        for probe_bits, member_bits in zip(
            ranked_probes.bits, self._members.bits, strict=True
        ):
            overlap += np.bitwise_count(probe_bits[probes] & member_bits[members])
        self.n_scored += len(overlap)
        top_k.offer(
            probes,
            members,
            overlap
            / (ranked_probes.sizes[probes] + self._members.sizes[members] - overlap),
        )

    def _ranked(self, baskets: pa.ChunkedArray) -> _RankedBaskets:
        rows, ranks = lookup_cell_indices(baskets, self._chart)
        ranks = np.sort(rows << 32 | ranks) & 0xFFFFFFFF
        popular_rows = rows[ranks < POPULAR_MOVIES]
        popular_ranks = ranks[ranks < POPULAR_MOVIES]
        bits = np.zeros((-(-POPULAR_MOVIES // 64), len(baskets)), np.int64)
        np.add.at(
            bits.ravel(),
            (popular_ranks >> 6) * len(baskets) + popular_rows,
            1 << (popular_ranks & 63),
        )
        n_ranked, n_popular = (
            np.bincount(indices, minlength=len(baskets))
            for indices in (rows, popular_rows)
        )
        sizes = flatten(baskets)[1].astype(np.int64)
        starts = np.cumsum(n_ranked) - n_ranked
        return _RankedBaskets(
            sizes, rows, ranks, starts, n_ranked, n_popular, bits.view(np.uint64)
        )


class _TopKMatches:
    """Running top-k members per probe, by descending score. A score of 0 marks an empty slot."""

    def __init__(self, thresholds: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.bars, self._ids, self._k = thresholds, ids, k
        self.members = np.full((len(thresholds), k), -1)
        self.scores = np.zeros((len(thresholds), k))

    def offer(
        self, probes: np.ndarray, members: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge in distinct pairs, sorted by probe. A pair's first score must be its highest."""
        candidates = np.flatnonzero(scores >= self.bars[probes])
        starts = run_starts(probes[candidates])
        remaining_scores = scores[candidates]
        lengths = np.diff(starts, append=len(candidates))
        for _ in range(self._k):
            remaining_scores[
                remaining_scores
                == np.repeat(np.maximum.reduceat(remaining_scores, starts), lengths)
            ] = 0
        candidates = candidates[remaining_scores == 0]
        candidates = candidates[
            (self.members[probes[candidates]] != members[candidates, None]).all(axis=1)
        ]

        updated_probes, counts = np.unique(probes[candidates], return_counts=True)
        probes = np.concatenate(
            [probes[candidates], np.repeat(updated_probes, self._k)]
        )
        members = np.concatenate(
            [members[candidates], self.members[updated_probes].ravel()]
        )
        scores = np.concatenate(
            [scores[candidates], self.scores[updated_probes].ravel()]
        )
        order = np.lexsort((~self._ids[members], -scores, probes))
        top_indices = order[positions_in_lists(counts + self._k) < self._k].reshape(
            -1, self._k
        )
        self.members[updated_probes], self.scores[updated_probes] = (
            members[top_indices],
            scores[top_indices],
        )
        self.bars[updated_probes] = np.maximum(
            self.bars[updated_probes], self.scores[updated_probes, -1]
        )


def _find_dominated_postings(members: _RankedBaskets, k: int) -> np.ndarray:
    """Flag popular-movie postings outranked by ``k`` members with the same suffix.

    These can never enter the top ``k``. Pruning them leaves few postings for the most popular
    movies and for large clusters of near-duplicates.
    """
    is_dominated = np.zeros(len(members.ranks), bool)
    active = np.arange(len(members.sizes))
    suffix_groups = np.zeros(len(members.sizes), np.int64)
    for depth in range(members.n_popular.max(initial=0)):
        is_active = members.n_popular[active] > depth
        active = active[is_active]
        suffix_keys = (
            suffix_groups[is_active] * POPULAR_MOVIES
            + members.ranks[members.starts[active] + depth]
        )
        order = np.argsort(suffix_keys, kind="stable")
        active = active[order]
        starts = run_starts(suffix_keys[order])
        suffix_groups = np.repeat(starts, np.diff(starts, append=len(order)))
        is_dominated[members.starts[active] + depth] = (
            np.arange(len(order)) - suffix_groups >= k
        )
    return is_dominated
