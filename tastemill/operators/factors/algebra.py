"""Linear algebra helpers for training and evaluating factor models.

The model fits the full rating matrix, with unrated cells set to 0. Zeros do not contribute to
rating-weighted sums, and their squared error can be derived from the two small Gram matrices (Hu,
Koren and Volinsky, 2008), so the cost is linear in the number of ratings.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tastemill.functions.numbers import total
from tastemill.functions.vectors import (
    dot,
    is_valid_vector,
    matrix_vector_product,
    weighted_sum,
    zeros,
)
from tastemill.operators.joins import Lookup
from tastemill.operators.ratings import get_distinct_ids

OPPOSITE_SIDE = {"user_id": "movie_id", "movie_id": "user_id"}


def gram(
    vectors: DataFrame, n_dims: int, column: str = "factors"
) -> tuple[np.ndarray, int]:
    """Return the Gram matrix ``X'X`` and the row count of X, whose rows are the input vectors."""
    rows = (
        vectors.select(column, posexplode(column).alias("k", "value"))
        .groupBy("k")
        .agg(weighted_sum("value", column, n_dims), count("*"))
        .collect()
    )
    matrix, n_vectors = np.zeros((n_dims, n_dims)), 0
    for k, sums, n_vectors in rows:
        matrix[k] = sums
    return matrix, n_vectors


def ridge_inverse(
    gram_matrix: np.ndarray, n_vectors: int, reg: float | np.ndarray
) -> np.ndarray:
    """Compute ``(X'X + reg * n * I)^-1``, where X has n rows. ``reg`` may vary by component."""
    return np.linalg.inv(
        gram_matrix + np.eye(len(gram_matrix)) * reg * max(n_vectors, 1)
    )


def rating_sums(rated_vectors: DataFrame, id_col: str, n_dims: int) -> DataFrame:
    """Sum ``factors`` weighted by ``rating``, grouped by ``id_col``."""
    sums = weighted_sum("rating", "factors", n_dims).alias("factors")
    return rated_vectors.groupBy(id_col).agg(sums)


def transform_factors(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each ``factors`` vector by ``matrix``."""
    return vectors.withColumn("factors", matrix_vector_product(matrix, "factors"))


def filter_valid_vectors(vectors: DataFrame, rank: int) -> DataFrame:
    """Keep rows whose ``factors`` consist of exactly ``rank`` finite values."""
    return vectors.filter(is_valid_vector("factors", rank))


def solve_factors(
    ratings: DataFrame,
    fixed_factors: DataFrame,
    id_col: str,
    rank: int = 5,
    reg: float = 0.01,
) -> DataFrame:
    """Fit factors for each ``id_col`` value by ridge regression on the opposite ``fixed_factors``.

    Only valid fixed vectors whose id has ratings are used. Ids that match none of them get a zero
    vector. Returns no rows if no fixed vector qualifies.
    """
    lookup = _build_vector_lookup(fixed_factors, ratings, OPPOSITE_SIDE[id_col], rank)
    joined = lookup.attach(
        ratings, [OPPOSITE_SIDE[id_col]], "left" if lookup.n_rows else "inner"
    )
    filled = joined.withColumn("factors", coalesce("factors", zeros(rank)))
    inverse = ridge_inverse(*gram(lookup.table, rank), reg)
    return transform_factors(rating_sums(filled, id_col, rank), inverse)


def reconstruction_rmse(
    ratings: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, rank: int = 5
) -> DataFrame:
    """Return one row with the RMSE over all cells (``rmse_all``) and rated cells (``rmse_rated``).

    Only users and movies with ratings and a valid factor vector are included.
    """
    users = _build_vector_lookup(user_factors, ratings, "user_id", rank)
    movies = _build_vector_lookup(movie_factors, ratings, "movie_id", rank)
    sum_squared_scores = float(
        np.sum(gram(users.table, rank)[0] * gram(movies.table, rank)[0])
    )
    scored = join_factors(ratings, users.table, movies).select(
        "rating", dot("user_factors", "movie_factors", rank).alias("score")
    )
    rated_sse = total(expr("pow(rating - score, 2)"))
    unrated_sse = greatest(sum_squared_scores - total(expr("pow(score, 2)")), lit(0.0))
    n_cells = lit(float(users.n_rows * movies.n_rows))
    total_sse = rated_sse + when(count("*") < n_cells, unrated_sse).otherwise(0.0)
    return scored.agg(
        lit(users.n_rows).cast("long").alias("n_users"),
        lit(movies.n_rows).cast("long").alias("n_movies"),
        count("*").alias("n_rated"),
        sqrt(try_divide(total_sse, n_cells)).alias("rmse_all"),
        sqrt(try_divide(rated_sse, count("*"))).alias("rmse_rated"),
    )


def join_factors(
    pairs: DataFrame, users: DataFrame, movies: Lookup, how: str = "inner"
) -> DataFrame:
    """Add ``user_factors`` and ``movie_factors`` to rows with distinct user-movie pairs."""
    with_user = pairs.join(
        users.selectExpr("user_id", "factors AS user_factors"), "user_id", how
    )
    return movies.select("movie_id", col("factors").alias("movie_factors")).attach(
        with_user, ["movie_id"], how
    )


def _build_vector_lookup(
    vectors: DataFrame, ratings: DataFrame, id_col: str, rank: int
) -> Lookup:
    valid_vectors = filter_valid_vectors(vectors.select(id_col, "factors"), rank)
    return Lookup.of(
        valid_vectors.join(get_distinct_ids(ratings, id_col), id_col, "semi")
    )
