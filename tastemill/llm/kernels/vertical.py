"""Branch-and-bound top-k search over vectors in a columnar layout (de Vries et al., 2002)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastemill.functions.kernels.batches import flatten
from tastemill.llm.kernels.runs import positions_in_runs

N_BLOCKS = 8

# Switch from dense to sparse, per-pair scoring once at most this fraction of the pairs remains.
COMPACT_BELOW = 1 / 16

_QUERIES_PER_BATCH = 64
_FIRST_STRIPE, _WIDEST_STRIPE = 64, 4096

# The fastest dtype that sums exactly, chosen by a tile's maximum possible score.
_EXACT_TYPES = ((2.0**52, np.float64), (2.0**62, np.int64), (np.inf, object))
_SCORE_LIMIT = 2**63 - 1

# The rounding error of a bound is far below this fraction of the maximum score.
_RELATIVE_MARGIN = 1e-11


class ColumnarVectors:
    """Integer vectors with one row per dimension, and their residual norms from each block on."""

    def __init__(self, values: np.ndarray, blocks: list[slice], dtype: type) -> None:
        self.values = values.astype(dtype, copy=False)
        squared_norms = [
            np.square(values[block], dtype=float).sum(axis=0) for block in blocks
        ]
        suffix_sums = np.cumsum(
            [np.zeros(values.shape[1]), *reversed(squared_norms)], axis=0
        )[::-1]
        self.norms_left = np.sqrt(suffix_sums)


def to_column_matrix(vectors: pa.ChunkedArray, n_dimensions: int) -> np.ndarray:
    """Return a matrix with one column per vector, zero-padding shorter vectors."""
    values, lengths = flatten(vectors)
    matrix = np.zeros((len(lengths), n_dimensions), np.int64)
    matrix[np.arange(n_dimensions) < lengths[:, None]] = values
    return matrix.T


class TileSearch:
    """Top-k search of a query tile against a candidate tile. Ties go to the earlier candidate."""

    def __init__(self, queries: np.ndarray, candidates: np.ndarray) -> None:
        # Scan dimensions by descending sum of squared query values, so the bounds tighten early.
        order = np.argsort(-np.square(queries, dtype=float).sum(axis=1), kind="stable")
        step = -(-len(order) // N_BLOCKS)
        self._blocks = [
            slice(start, start + step) for start in range(0, len(order), step)
        ]
        max_score = np.prod(
            [np.linalg.norm(tile, axis=0).max() for tile in (queries, candidates)]
        )
        dtype = next(dtype for limit, dtype in _EXACT_TYPES if max_score < limit)
        self._queries = ColumnarVectors(queries[order], self._blocks, dtype)
        self._candidates = ColumnarVectors(
            np.ascontiguousarray(candidates[order]), self._blocks, dtype
        )
        self._margin = max_score * _RELATIVE_MARGIN
        self.n_products = 0

    def best(self, k: int) -> np.ndarray:
        """Return the top ``k`` matches per query as rows of query index, candidate index and score."""
        starts = range(0, self._queries.values.shape[1], _QUERIES_PER_BATCH)
        return np.hstack(
            [self._best(slice(i, i + _QUERIES_PER_BATCH), k) for i in starts]
        )

    def _best(self, batch: slice, k: int) -> np.ndarray:
        top_k = np.empty((3, 0), np.int64)
        thresholds = np.full(len(self._queries.values.T[batch]), -np.inf)
        start, width = 0, _FIRST_STRIPE
        while start < self._candidates.values.shape[1]:
            queries, candidates, scores = self._survivors(
                batch, slice(start, start + width), thresholds
            )
            scores = scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT).astype(np.int64)
            top_k = np.hstack([top_k, [queries, start + candidates, scores]])
            top_k = top_k[:, np.lexsort((top_k[1], -top_k[2], top_k[0]))]
            ranks = positions_in_runs(np.bincount(top_k[0]))
            # Later candidates lose ties, so they must exceed the k-th score by at least 1.
            thresholds[top_k[0, ranks == k - 1]] = top_k[2, ranks == k - 1] + (
                1 - self._margin
            )
            top_k = top_k[:, ranks < k]
            start = start + width
            width = min(2 * width, _WIDEST_STRIPE)
        return top_k + [[batch.start], [0], [0]]

    def _survivors(
        self, batch: slice, stripe: slice, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query-candidate pairs that meet the query's threshold, with their scores.

        By the Cauchy-Schwarz inequality, the remaining dimensions add at most the product of the
        two vectors' residual norms to a score.
        """
        query_values = self._queries.values[:, batch]
        query_norms = self._queries.norms_left[:, batch]
        candidate_values = self._candidates.values[:, stripe]
        candidate_norms = self._candidates.norms_left[:, stripe]
        blocks = enumerate(self._blocks, start=1)
        partial_scores = np.zeros(
            (query_values.shape[1], candidate_values.shape[1]), candidate_values.dtype
        )
        for n_scanned, block in blocks:
            partial_scores += query_values[block].T @ candidate_values[block]
            self.n_products += partial_scores.size * len(candidate_values[block])
            active = (
                partial_scores
                + np.outer(query_norms[n_scanned], candidate_norms[n_scanned])
                >= thresholds[:, None]
            )
            if np.count_nonzero(active) <= COMPACT_BELOW * active.size:
                break
        queries, candidates = np.nonzero(active)
        scores = partial_scores[queries, candidates]
        for n_scanned, block in blocks:
            scores = scores + (
                query_values[block, queries] * candidate_values[block, candidates]
            ).sum(axis=0)
            self.n_products += len(scores) * len(candidate_values[block])
            upper_bounds = (
                scores
                + query_norms[n_scanned, queries]
                * candidate_norms[n_scanned, candidates]
            )
            active = upper_bounds >= thresholds[queries]
            queries = queries[active]
            candidates = candidates[active]
            scores = scores[active]
        return queries, candidates, scores
