"""Best-first search for the top-k columns in weighted sums of a treap's rows.

A *span* is an aligned column range for one query. It has a *path* for each of the query's rows:
the cell where the row intersects the span, preceded by the row's points stored in ancestor cells.
The first entry of a path has the largest weight, so the weighted sum of the first entries is an
upper bound on every score in the span. For a single column, it is the exact score.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tastemill.llm.kernels.runs import positions_in_runs
from tastemill.llm.kernels.treap import NO_NODE, NodeMaxima, Treap

# Each step splits the best 1 / _HALVED_ONE_IN of a query's spans, and at least _LEAST_HALVED.
_HALVED_ONE_IN, _LEAST_HALVED = 3, 16

_OFF_ROW = -1


class _Spans(NamedTuple):
    query: np.ndarray
    level: np.ndarray
    first: np.ndarray
    bound: np.ndarray
    n_entries: np.ndarray


class _Entries(NamedTuple):
    """The concatenated paths of all spans. ``column`` is set only for points on the term's row."""

    term: np.ndarray
    node: np.ndarray
    column: np.ndarray
    weight: np.ndarray


class TreapSearch:
    """Top-k search for a batch of queries. Terms are (row, factor) pairs, grouped by query.

    ``top_scores`` holds each query's best scores so far in ascending order and is updated in place.
    """

    def __init__(
        self,
        treap: Treap,
        queries: np.ndarray,
        rows: np.ndarray,
        factors: np.ndarray,
        top_scores: np.ndarray,
    ) -> None:
        self._treap = treap
        self._rows = rows
        self._factors = factors
        self._leaders = top_scores
        self.n_cells = 0
        query_ids, span_ids = np.unique(queries, return_inverse=True)
        root = NodeMaxima(*(np.repeat(field, len(rows)) for field in treap.root()))
        self._entries = self._entered(np.arange(len(rows)), root)
        self._spans = self._bounded(
            query_ids, 0 * query_ids, 0 * query_ids, self._entries, span_ids
        )

    def run(self) -> np.ndarray:
        """Return the top-k results, including ties, as three rows: query, column and score."""
        results = [np.empty((3, 0), np.int64)]
        while len(self._spans.query):
            results.append(self._step())
        results = np.hstack(results)
        return results[:, self._may_lead(results[0], results[2])]

    def _step(self) -> np.ndarray:
        spans = self._spans
        is_candidate = self._may_lead(spans.query, spans.bound)
        is_leaf = spans.level == self._treap.depth
        results = np.stack([spans.query, spans.first, spans.bound])[
            :, is_candidate & is_leaf
        ]
        self._promote(results[0], results[2])

        is_candidate = self._may_lead(spans.query, spans.bound) & ~is_leaf
        order = np.flatnonzero(is_candidate)
        order = order[np.lexsort((-spans.bound[order], spans.query[order]))]
        counts = np.bincount(spans.query[order])
        quotas = np.repeat(np.maximum(counts // _HALVED_ONE_IN, _LEAST_HALVED), counts)
        should_split = np.zeros_like(is_candidate)
        should_split[order[positions_in_runs(counts) < quotas]] = True

        to_split = self._only(should_split)
        parts = (
            self._only(is_candidate & ~should_split),
            self._half(*to_split, 0),
            self._half(*to_split, 1),
        )
        self._spans, self._entries = (
            _concat_tables(tables) for tables in zip(*parts, strict=True)
        )
        return results

    def _may_lead(self, queries: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return bounds >= np.maximum(self._leaders[queries, 0], 1)

    def _promote(self, queries: np.ndarray, scores: np.ndarray) -> None:
        query_ids, counts = np.unique(queries, return_counts=True)
        k = self._leaders.shape[1]
        scores = np.concatenate([scores, self._leaders[query_ids].ravel()])
        scores = scores[
            np.lexsort((scores, np.concatenate([queries, np.repeat(query_ids, k)])))
        ]
        self._leaders[query_ids] = scores[
            np.cumsum(counts + k)[:, None] + np.arange(-k, 0)
        ]

    def _only(self, mask: np.ndarray) -> tuple[_Spans, _Entries]:
        entry_indices = np.flatnonzero(np.repeat(mask, self._spans.n_entries))
        return _take_rows(self._spans, np.flatnonzero(mask)), _take_rows(
            self._entries, entry_indices
        )

    def _half(
        self, spans: _Spans, entries: _Entries, side: int
    ) -> tuple[_Spans, _Entries]:
        """Return the left (0) or right (1) half of each span, advancing its paths one level."""
        levels = spans.level + 1
        span_ids = np.repeat(np.arange(len(spans.query)), spans.n_entries)
        width_bits = self._treap.depth - levels
        starts = spans.first + (side << width_bits)

        point_indices = np.flatnonzero(entries.column != _OFF_ROW)
        point_indices = point_indices[
            entries.column[point_indices] >> width_bits[span_ids[point_indices]] & 1
            == side
        ]
        points = _take_rows(entries, point_indices)._replace(
            node=np.full(len(point_indices), NO_NODE)
        )

        active = np.flatnonzero(entries.node != NO_NODE)
        coords = (
            levels[span_ids[active]],
            self._rows[entries.term[active]],
            starts[span_ids[active]],
        )
        children = self._treap.children(entries.node[active], *coords)
        nonempty = np.flatnonzero(children != NO_NODE)
        active = active[nonempty]
        maxima = self._treap.tops(
            children[nonempty],
            *(coord[nonempty] for coord in coords),
            entries.weight[active],
        )
        self.n_cells += len(nonempty)

        sources = np.concatenate([point_indices, active])
        order = np.argsort(sources, kind="stable")
        child_entries = _take_rows(
            _concat_tables([points, self._entered(entries.term[active], maxima)]), order
        )
        return (
            self._bounded(
                spans.query, levels, starts, child_entries, span_ids[sources[order]]
            ),
            child_entries,
        )

    def _entered(self, terms: np.ndarray, maxima: NodeMaxima) -> _Entries:
        columns = np.where(maxima.rows == self._rows[terms], maxima.columns, _OFF_ROW)
        return _Entries(terms, maxima.nodes, columns, maxima.weights)

    def _bounded(
        self,
        queries: np.ndarray,
        levels: np.ndarray,
        starts: np.ndarray,
        entries: _Entries,
        span_ids: np.ndarray,
    ) -> _Spans:
        is_path_start = (
            np.diff(span_ids * len(self._rows) + entries.term, prepend=-1) != 0
        )
        bounds = np.zeros(len(queries), np.int64)
        np.add.at(
            bounds,
            span_ids,
            is_path_start * self._factors[entries.term] * entries.weight,
        )
        return _Spans(
            queries,
            levels,
            starts,
            bounds,
            np.bincount(span_ids, minlength=len(queries)),
        )


def _take_rows(table: NamedTuple, indices: np.ndarray) -> NamedTuple:
    return table._make(column[indices] for column in table)


def _concat_tables(tables: list[NamedTuple]) -> NamedTuple:
    return tables[0]._make(map(np.concatenate, zip(*tables, strict=True)))
