"""Top singular values of the zero-filled rating matrix R, which bound the error of low-rank fits.

They are the square roots of the leading eigenvalues of ``R'R``, which is never materialized. LOBPCG
(Knyazev, 2001) refines a block of movie vectors within the span of the block, its residuals and its
previous step. Each iteration scans the packed ratings once and solves small Gram matrices locally.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit, xxhash64

from tastemill.operators.factors.blocks import MovieVectors, RatingBlocks
from tastemill.operators.ratings import partition_ratings_by_user

# Extra vectors avoid slow convergence when eigenvalues cluster near the last one requested.
_OVERSAMPLING_VECTORS = 6

_MAX_ITERATIONS = 500

# Values below this fraction of the largest comparable value are treated as rounding error.
_NOISE_TOLERANCE = 1e-13


def compute_rating_spectrum(
    ratings: DataFrame, n_factors: int = 10, tolerance: float = 2e-5
) -> DataFrame:
    """Return ``n_factors, singular_value, explained_share, best_rmse`` for ranks 1..``n_factors``.

    ``best_rmse`` is the minimum RMSE over all cells for a matrix of that rank. The ratings need not
    be cleaned first. The output has no more rows than users or movies, and ``explained_share`` is
    null if all ratings are 0. Iteration stops once every relative residual is within ``tolerance``.
    """
    width = n_factors + _OVERSAMPLING_VECTORS
    typed = ratings.selectExpr("bigint(user_id)", "bigint(movie_id)", "double(rating)")
    initial_factors = array(
        *(xxhash64("user_id", lit(k)) / 2.0**63 for k in range(width))
    )
    matrix = RatingBlocks(
        partition_ratings_by_user(typed).withColumn("factors", initial_factors), width
    )
    n_rows = min(n_factors, matrix.n_users, matrix.n_movies)
    sum_squares = matrix.squared_ratings

    eigenvalues = np.zeros(n_rows)
    if sum_squares:
        # Use the squared norms of ``Rv`` so small eigenvalues stay accurate alongside large ones.
        _, image_gram = matrix.products(
            _compute_top_eigenvectors(matrix, width, n_rows, tolerance)
        )
        eigenvalues = -np.sort(-np.diag(image_gram))[:n_rows]
    explained = np.minimum(np.cumsum(eigenvalues), sum_squares)
    report = {
        "n_factors": np.arange(1, n_rows + 1),
        "singular_value": np.sqrt(eigenvalues),
        "explained_share": (
            explained / sum_squares if sum_squares else pa.nulls(n_rows, pa.float64())
        ),
        "best_rmse": np.sqrt(
            (sum_squares - explained) / max(1, matrix.n_users * matrix.n_movies)
        ),
    }
    return ratings.sparkSession.createDataFrame(pa.table(report))


def _compute_top_eigenvectors(
    matrix: RatingBlocks, width: int, n: int, tolerance: float
) -> MovieVectors:
    """Return orthonormal movie vectors, top ``n`` eigenvectors first, zero-padded past R's rank."""
    basis = _orthonormalize(matrix.first_products()[0])
    images, _ = matrix.products(basis)
    for _ in range(_MAX_ITERATIONS):
        stacked = basis.beside(images)
        gram, projected = np.hsplit(np.vsplit(stacked.gram(), 2)[0], 2)
        whitening = _compute_whitening_matrix(gram)
        eigvals, eigvecs = np.linalg.eigh(whitening @ projected @ whitening.T)
        eigvals = _pad_rows(eigvals[::-1], width)
        ritz_coeffs = _pad_rows(eigvecs.T[::-1] @ whitening, width)

        residuals = stacked.times(
            np.hstack([-eigvals[:, None] * ritz_coeffs, ritz_coeffs])
        )
        residual_norms = np.sqrt(np.diag(residuals.gram()))
        unexplained = np.maximum(matrix.squared_ratings - eigvals[:n].sum(), 0)
        thresholds = tolerance * np.sqrt(
            np.abs(eigvals * np.minimum(eigvals, unexplained))
        )
        is_unconverged = residual_norms > np.maximum(
            thresholds, _NOISE_TOLERANCE * eigvals[0]
        )
        if not is_unconverged[:n].any():
            return basis.times(ritz_coeffs)

        prev_coeffs = np.eye(width, len(gram))
        steps = prev_coeffs - prev_coeffs @ gram @ ritz_coeffs.T @ ritz_coeffs
        next_coeffs = np.vstack(
            [ritz_coeffs, _compute_whitening_matrix(steps @ gram @ steps.T, 1) @ steps]
        )
        scales = np.divide(1, residual_norms, out=np.zeros(width), where=is_unconverged)
        residual_basis = _orthonormalize(residuals.times(np.diag(scales)))
        basis = basis.times(next_coeffs).beside(residual_basis)
        images = images.times(next_coeffs).beside(matrix.products(residual_basis)[0])
    raise RuntimeError(
        f"the singular values did not settle in {_MAX_ITERATIONS} iterations"
    )


def _orthonormalize(vectors: MovieVectors) -> MovieVectors:
    gram = vectors.gram()
    return vectors.times(_pad_rows(_compute_whitening_matrix(gram), len(gram)))


def _compute_whitening_matrix(gram: np.ndarray, scale: float = 0) -> np.ndarray:
    """Return the transform from vectors with this Gram matrix to an orthonormal basis for them."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_significant = eigvals > _NOISE_TOLERANCE * max(eigvals[-1], scale)
    return (eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])).T


def _pad_rows(rows: np.ndarray, n_rows: int) -> np.ndarray:
    return np.concatenate([rows, np.zeros((n_rows, *rows.shape[1:]))])[:n_rows]
