"""A K2-treap: weighted points in a quadtree (Brisaboa, de Bernardo, Konow and Navarro, 2014).

Each cell stores its maximum-weight point and passes the rest to its four quadrants, so there is one
node per point, and a node's weight is the maximum of its cell. Nodes are numbered in level order.
Each stores a four-bit mask of non-empty quadrants, its point's position within the cell, and its
weight delta from its parent. The last two are bit-packed at the minimum width for their level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tastemill.llm.kernels.runs import offsets_from_lengths

# Row indices are shifted left by this many bits on the square grid, so the small cells near the
# leaves cover a single row and their maxima are not inflated by adjacent rows.
ROW_SPACING_BITS = 6

NO_NODE = -1

_WORD = np.dtype("<u8")
_NODES_PER_WORD = 16
_MAX_DEPTH = 31


class NodeMaxima(NamedTuple):
    """Nodes and their maximum-weight points."""

    nodes: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def encode_treap(rows: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> bytes:
    """Encode one or more distinct points as a treap. Weights must be in ``[0, 2**31)``."""
    rows = rows.astype(np.int64) << ROW_SPACING_BITS
    depth = max(1, int(max(rows.max(), columns.max())).bit_length())
    if depth > _MAX_DEPTH:
        raise ValueError(
            f"a treap holds at most 2**{_MAX_DEPTH - ROW_SPACING_BITS} rows"
        )
    keys = _interleave_zero_bits(rows) << 1 | _interleave_zero_bits(columns)
    z_order = np.argsort(keys)
    rows = rows[z_order]
    columns = columns[z_order].astype(np.int64)
    keys = keys[z_order]
    # The low 32 bits hold the point index as a tiebreaker, so each cell has a unique maximum.
    priorities = weights[z_order].astype(np.int64) << 32 | np.arange(len(z_order))

    levels = np.zeros((depth + 1, 3), np.int64)
    sections = []
    child_masks = []
    parent_cells = np.zeros(1, np.int64)
    parent_weights = weights.max(keepdims=True)
    for level, side_bits in enumerate(range(depth, -1, -1)):
        if not len(keys):
            break
        cells = keys >> 2 * side_bits
        starts = np.flatnonzero(np.concatenate([[True], cells[1:] != cells[:-1]]))
        cells = cells[starts]
        maxima = np.maximum.reduceat(priorities, starts)
        parents = np.searchsorted(parent_cells, cells >> 2)
        if level:
            child_masks.append(
                np.bincount(parents, 1 << (cells & 3), len(parent_cells))
            )
        points = maxima & 0xFFFFFFFF
        cell_mask = (1 << side_bits) - 1
        positions = (
            rows[points] & cell_mask
        ) >> ROW_SPACING_BITS << side_bits | columns[points] & cell_mask
        fields = positions, parent_weights[parents] - (maxima >> 32)
        levels[level] = len(cells), *(int(field.max()).bit_length() for field in fields)
        sections += map(_pack_bits, fields, levels[level, 1:].tolist())
        remaining = priorities != np.repeat(maxima, np.diff(starts, append=len(keys)))
        keys = keys[remaining]
        priorities = priorities[remaining]
        parent_cells = cells
        parent_weights = maxima >> 32

    topology = _pack_bits(
        np.concatenate([*child_masks, np.zeros(len(parent_cells))]), 4
    )
    header = np.array([depth, weights.max(), *levels.ravel()], _WORD)
    return np.concatenate([header, *sections, topology]).tobytes()


class Treap:
    """Vectorized traversal of an encoded treap, without unpacking it."""

    def __init__(self, encoded: bytes) -> None:
        words = np.frombuffer(encoded, _WORD)
        self.depth, self._heaviest = words[:2].tolist()
        levels = words[2:][: 3 * (self.depth + 1)].astype(np.int64).reshape(-1, 3)
        self._firsts = offsets_from_lengths(levels[:, 0])
        self._widths = levels[:, 1:].T.copy()
        n_words = _n_words(levels[:, :1], levels[:, 1:])
        starts = 2 + levels.size + offsets_from_lengths(n_words.ravel())
        self._first_bits = (
            64 * starts[:-1].reshape(-1, 2).T - self._firsts[:-1] * self._widths
        )
        self._shape = words[starts[-1] :]
        self._ranks = offsets_from_lengths(np.bitwise_count(self._shape))
        self._from_byte = np.ndarray(len(encoded) - 7, "<i8", encoded, strides=1)

    def root(self) -> NodeMaxima:
        """Return the root node, whose cell covers the whole grid."""
        zero = np.zeros(1, np.int64)
        return self.tops(zero, zero, zero, zero, zero + self._heaviest)

    def children(
        self,
        nodes: np.ndarray,
        levels: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
    ) -> np.ndarray:
        """Return each node's child at the given level that covers the point, or ``NO_NODE``."""
        side_bits = self.depth - levels
        quadrants = (
            rows << ROW_SPACING_BITS >> side_bits & 1
        ) << 1 | columns >> side_bits & 1
        word_indices = nodes // _NODES_PER_WORD
        bit_offsets = (nodes - word_indices * _NODES_PER_WORD) << 2 | quadrants
        prefix_bits = self._shape[word_indices] << (63 - bit_offsets).view(np.uint64)
        has_child = prefix_bits.view(np.int64) < 0
        return np.where(
            has_child,
            self._ranks[word_indices] + np.bitwise_count(prefix_bits),
            NO_NODE,
        )

    def tops(
        self,
        nodes: np.ndarray,
        levels: np.ndarray,
        rows: np.ndarray,
        columns: np.ndarray,
        parent_weights: np.ndarray,
    ) -> NodeMaxima:
        """Decode each node's maximum, given any point in its cell and its parent's weight."""
        side_bits = self.depth - levels
        row_bits = np.maximum(side_bits - ROW_SPACING_BITS, 0)
        positions, weight_deltas = (
            self._field(field, nodes, levels) for field in range(2)
        )
        top_rows = rows >> row_bits << row_bits | positions >> side_bits
        top_columns = (
            columns >> side_bits << side_bits | positions & (1 << side_bits) - 1
        )
        return NodeMaxima(nodes, top_rows, top_columns, parent_weights - weight_deltas)

    def _field(self, field: int, nodes: np.ndarray, levels: np.ndarray) -> np.ndarray:
        widths = self._widths[field][levels]
        bit_offsets = self._first_bits[field][levels] + nodes * widths
        return (
            self._from_byte[bit_offsets >> 3] >> (bit_offsets & 7) & (1 << widths) - 1
        )


def _interleave_zero_bits(numbers: np.ndarray) -> np.ndarray:
    """Insert a zero before each bit for Morton encoding. Inputs must be below ``2**31``."""
    uint16_values = np.arange(1 << 16)
    table = sum((uint16_values >> bit & 1) << 2 * bit for bit in range(16))
    return table[numbers >> 16] << 32 | table[numbers & 0xFFFF]


def _n_words(count: np.ndarray | int, width: np.ndarray | int) -> np.ndarray | int:
    return (count * width // 64 + 2) * (count > 0)


def _pack_bits(numbers: np.ndarray, width: int) -> np.ndarray:
    """Pack numbers into 64-bit words at ``width`` bits each, least significant bit first."""
    numbers, bit_offsets = numbers.astype(np.uint64), np.arange(len(numbers)) * width
    words = np.zeros(_n_words(len(numbers), width), _WORD)
    shifts = (bit_offsets & 63).view(np.uint64)
    np.add.at(words, bit_offsets >> 6, numbers << shifts)
    np.add.at(
        words, (bit_offsets >> 6) + 1, numbers >> np.uint64(1) >> np.uint64(63) - shifts
    )
    return words
