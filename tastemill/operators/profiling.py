"""Exact size statistics and data quality reports for a ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from tastemill.functions.numbers import is_finite, total
from tastemill.operators.ratings import RATING_KEYS, has_ids
from tastemill.sources.scratch import materialize


def compute_matrix_stats(ratings: DataFrame) -> DataFrame:
    """Return one row with user, movie, rating, zero-rating and empty-cell counts, and density."""
    counts = ratings.agg(
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        count("*").alias("n_ratings"),
        count_if(col("rating") == 0).alias("n_zero"),
    )
    n_cells = col("n_users") * col("n_movies")
    return counts.withColumns(
        {
            "n_unrated": n_cells - col("n_ratings"),
            "density": try_divide("n_ratings", n_cells),
        }
    )


def build_rated_movie_catalogue(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each rated movie with its title (if in ``movies``), user count and mean rating."""
    movie_stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_users"), avg("rating").alias("mean_rating")
    )
    with_titles = movie_stats.join(movies, "movie_id", "left")
    return with_titles.select("movie_id", "title", "n_users", "mean_rating")


def audit_ratings(
    raw_ratings: DataFrame, movies: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Return ``finding, n``: counts of raw rows or pairs violating each downstream assumption."""
    finite_rating = when(is_finite(col("rating")), col("rating"))
    all_pairs = materialize(
        raw_ratings.groupBy(*RATING_KEYS).agg(
            count("*").alias("n_rows"),
            count_if(finite_rating.isNull()).alias("n_unusable"),
            count_if(col("rating") == 0).alias("n_zero"),
            (F.min(finite_rating) < F.max(finite_rating)).alias("conflicting"),
        )
    )
    valid_pairs = all_pairs.filter(has_ids())
    row_metrics = all_pairs.agg(
        total("n_rows").alias("all_rows"),
        total(when(~has_ids(), col("n_rows"))).alias("null_id"),
    )
    pair_metrics = valid_pairs.agg(
        total("n_unusable").alias("unusable_rating"),
        total("n_zero").alias("zero_rating"),
        total(col("n_rows") - 1).alias("surplus_rows"),
        count_if("conflicting").alias("conflicting_pairs"),
    )
    return (
        row_metrics.unpivot([], None, "finding", "n")
        .union(pair_metrics.unpivot([], None, "finding", "n"))
        .union(_count_unknown_ids(valid_pairs, movies, "movie_id", "unknown_movie"))
        .union(_count_unknown_ids(valid_pairs, viewers, "user_id", "unknown_user"))
    )


def _count_unknown_ids(
    pairs: DataFrame, dimension: DataFrame, key: str, finding: str
) -> DataFrame:
    rows_per_id = pairs.groupBy(key).agg(F.sum("n_rows").alias("n_rows"))
    unmatched = rows_per_id.join(dimension, key, "anti")
    return unmatched.agg(lit(finding).alias("finding"), total("n_rows").alias("n"))
