"""Dot products, distances and linear solvers for blocks of low-dimensional dense vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from tastemill.functions.kernels.batches import to_matrix, to_vectors

_CHUNK = 128


def top_products(
    queries: np.ndarray,
    targets: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    k: int,
    decimals: int,
    keep_zeros: bool,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query rows, target rows and rounded scores of each query's top ``k`` dot products.

    Ties go to the earlier target, and ``excluded`` pairs are skipped. Targets are scanned by
    descending norm, and a query terminates early once no remaining target can enter its top ``k``.
    """
    scale = 10.0**decimals
    target_norms = np.linalg.norm(targets, axis=1)
    order = np.argsort(-target_norms, kind="stable")
    scaled_query_norms = np.linalg.norm(queries, axis=1) * scale * (1 + 1e-12)
    excluded_rows = excluded[0]
    excluded_ranks = np.argsort(order)[excluded[1]]

    # Complex numbers order by real part, then imaginary part: here by score, then earlier target.
    top_k = np.full((len(queries), k), -np.inf, dtype=complex)
    for start in range(0, len(targets), _CHUNK):
        chunk = order[start : start + _CHUNK]
        is_active = (
            np.rint(scaled_query_norms * target_norms[chunk[0]]) >= top_k[:, 0].real
        )
        active = np.flatnonzero(is_active)
        if not active.size:
            break
        products = queries[active] @ targets[chunk].T
        scores = np.rint(products * scale)
        if not keep_zeros:
            scores[products == 0] = -np.inf
        in_chunk = np.flatnonzero(
            (excluded_ranks >= start) & (excluded_ranks < start + _CHUNK)
        )
        in_chunk = in_chunk[is_active[excluded_rows[in_chunk]]]
        scores[
            np.searchsorted(active, excluded_rows[in_chunk]),
            excluded_ranks[in_chunk] - start,
        ] = -np.inf
        may_improve = scores.max(axis=1) >= top_k[active, 0].real
        merged = np.hstack(
            [top_k[active[may_improve]], scores[may_improve] - 1j * chunk]
        )
        top_k[active[may_improve]] = np.partition(merged, -k, axis=1)[:, -k:]

    rows, columns = np.nonzero(top_k.real > -np.inf)
    return (
        rows,
        (-top_k[rows, columns].imag).astype(np.int64),
        top_k[rows, columns].real.copy(),
    )


def solve_systems(equations: pa.Array, size: int) -> pa.Array:
    """Solve one linear system per list, given as its augmented matrix in row-major order."""
    augmented = to_matrix(equations).reshape(-1, size, size + 1)
    return to_vectors(
        np.linalg.solve(augmented[:, :, :-1], augmented[:, :, -1:])[:, :, 0]
    )


def z_order_keys(points: np.ndarray) -> pa.Array:
    """Return binary keys that sort points in the unit cube along a Z-order curve."""
    coordinate_bytes = (points.clip(0, 1) * (2**32 - 1)).astype(">u4").view(np.uint8)
    bits = np.unpackbits(coordinate_bytes, axis=1).reshape(len(points), -1, 32)
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(len(points), -1), axis=1)
    buffers = [None, pa.py_buffer(keys.tobytes())]
    return pa.Array.from_buffers(pa.binary(keys.shape[1]), len(keys), buffers).cast(
        pa.binary()
    )


def nearest_rows(
    points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's ``k`` nearest neighbors as (rows, neighbor rows, Euclidean distances)."""
    k = min(k, len(points) - 1)
    centred = points - np.median(points, axis=0)
    shifted_sq_distances = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    rows = np.arange(len(points))
    neighbors = np.empty((k + 1, len(points)), dtype=np.int64)
    neighbors[0] = rows
    for rank in range(k):
        shifted_sq_distances[rows, neighbors[rank]] = np.inf
        neighbors[rank + 1] = shifted_sq_distances.argmin(axis=1)
    rows = np.tile(rows, k)
    neighbors = neighbors[1:].ravel()
    return rows, neighbors, np.linalg.norm(points[rows] - points[neighbors], axis=1)
