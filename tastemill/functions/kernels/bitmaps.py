"""Support counting for a block of baskets, using one vertical bitmap per movie (Zaki, 2000).

Each basket is weighted by its multiplicity (``copies``). Baskets of equal weight are packed into
the same words, so support is a weighted sum of popcounts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tastemill.functions.kernels.batches import flatten, lookup_cell_indices
from tastemill.functions.kernels.ragged import ranges

_CHUNK_SETS = 1024

# Itemsets with their supports, or None if a mining limit was exceeded.
MiningResult = list[tuple[list[int], int]] | None


class ItemsetMiner(NamedTuple):
    """Depth-first miner that aborts if the number of frequent movies or itemsets is too large."""

    max_movies: int
    max_sets: int

    def frequent_sets(
        self, baskets: pa.Array, basket_weights: np.ndarray, min_support: int
    ) -> MiningResult:
        """Return all itemsets that meet ``min_support``, each with its ids in ascending order."""
        movies, sizes = flatten(baskets)
        movies, movie_indices = np.unique(movies, return_inverse=True)
        supports = np.bincount(movie_indices, np.repeat(basket_weights, sizes)).astype(
            np.int64
        )
        rarest_first = np.argsort(supports)[np.count_nonzero(supports < min_support) :]
        if len(rarest_first) > self.max_movies:
            return None
        movie_bitmaps, word_weights = _holders(
            baskets, movies[rarest_first], basket_weights
        )

        def extend_prefix(
            prefix: list,
            candidates: np.ndarray,
            bitmaps: np.ndarray,
            counts: np.ndarray,
        ) -> Iterator:
            for i, (movie, support) in enumerate(
                zip(candidates.tolist(), counts.tolist())
            ):
                yield sorted([*prefix, movie]), support
                intersections = bitmaps[i + 1 :] & bitmaps[i]
                next_counts = np.bitwise_count(intersections) @ word_weights
                if (is_frequent := next_counts >= min_support).any():
                    yield from extend_prefix(
                        [*prefix, movie],
                        candidates[i + 1 :][is_frequent],
                        intersections[is_frequent],
                        next_counts[is_frequent],
                    )

        itemsets = []
        for entry in extend_prefix(
            [], movies[rarest_first], movie_bitmaps, supports[rarest_first]
        ):
            itemsets.append(entry)
            if max(len(itemsets), 2 ** len(entry[0]) - 1) > self.max_sets:
                return None
        return itemsets

    def extensions(
        self, block: pa.Table, min_support: int
    ) -> Iterator[tuple[int, MiningResult]]:
        """Yield each prefix item with its frequent extensions; ``leads`` indexes ``movies``."""
        (movies, sizes), (positions, n_prefixes) = flatten(block["movies"]), flatten(
            block["leads"]
        )
        basket_indices = np.repeat(np.arange(len(block)), n_prefixes)
        starts = (np.cumsum(sizes) - sizes)[basket_indices] + positions
        basket_weights = np.asarray(block["copies"])
        prefixes, n_baskets = np.unique(movies[starts], return_counts=True)
        for prefix, group in zip(
            prefixes, np.split(np.argsort(movies[starts]), np.cumsum(n_baskets))
        ):
            lengths = sizes[basket_indices[group]] - positions[group] - 1
            suffixes = movies[ranges(starts[group] + 1, lengths)]
            projected = pa.ListArray.from_arrays(
                np.append(0, np.cumsum(lengths)), suffixes
            )
            yield int(prefix), self.frequent_sets(
                projected, basket_weights[basket_indices[group]], min_support
            )


def count_itemset_supports(
    baskets: pa.Array, itemsets: pa.ChunkedArray, basket_weights: np.ndarray
) -> np.ndarray:
    """Return the weighted number of baskets containing each non-empty itemset."""
    items, sizes = flatten(itemsets)
    movies = np.intersect1d(items, flatten(baskets)[0])
    movie_bitmaps, word_weights = _holders(baskets, movies, basket_weights)
    itemset_indices, movie_indices = lookup_cell_indices(itemsets, movies)
    candidates = np.flatnonzero(
        np.bincount(itemset_indices, minlength=len(itemsets)) == sizes
    )
    supports = np.zeros(len(itemsets), dtype=np.int64)
    for start in range(0, len(candidates), _CHUNK_SETS):
        chunk = candidates[start : start + _CHUNK_SETS]
        offsets = np.searchsorted(itemset_indices, chunk)
        intersections = movie_bitmaps[movie_indices[offsets]]
        for position in range(1, sizes[chunk].max()):
            has_item = sizes[chunk] > position
            intersections[has_item] &= movie_bitmaps[
                movie_indices[offsets[has_item] + position]
            ]
        supports[chunk] = np.bitwise_count(intersections) @ word_weights
    return supports


def _holders(
    baskets: pa.Array, movies: np.ndarray, basket_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each movie's basket bitmap as a row of 64-bit words, and the weight of each word."""
    weights, counts = np.unique(basket_weights, return_counts=True)
    n_words = -(-counts // 64)
    bit_positions = np.empty(len(basket_weights), np.int64)
    bit_positions[np.argsort(basket_weights, kind="stable")] = ranges(
        64 * (np.cumsum(n_words) - n_words), counts
    )
    rows, movie_indices = lookup_cell_indices(baskets, movies)
    bitmaps = np.zeros((len(movies), n_words.sum()), dtype=np.int64)
    np.add.at(
        bitmaps.ravel(),
        movie_indices * n_words.sum() + (bit_positions[rows] >> 6),
        1 << (bit_positions[rows] & 63),
    )
    return bitmaps.view(np.uint64), np.repeat(weights, n_words)
