"""Queries that transform, profile and maintain the ratings table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tastemill.functions.sets import format_ids, set_size
from tastemill.operators import catalogue, encoding, profiling, sketches
from tastemill.operators import ratings as rating_views
from tastemill.plans import loading
from tastemill.queries import inputs
from tastemill.sources.scratch import materialize
from tastemill.sources.store import save_table
from tastemill.sources.tables import read_table


def user_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct movie IDs as a comma-separated string."""
    return inputs.baskets(spark, data_dir).select(
        "user_id",
        set_size("movies").alias("n_movies"),
        format_ids("movies").alias("movie_ids"),
    )


def rating_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's movie IDs and ratings as parallel arrays sorted by movie ID."""
    return rating_views.rating_profiles(
        inputs.read_raw_ratings(spark, data_dir)
    ).select(
        "user_id",
        set_size("profile").alias("n_movies"),
        col("profile.movie_id").alias("movie_ids"),
        col("profile.rating").alias("movie_ratings"),
    )


def rated_movie_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rated movie with its title, user count and mean rating."""
    movies = read_table(spark, data_dir, "movies")
    return profiling.build_rated_movie_catalogue(
        inputs.read_clean_ratings(spark, data_dir), movies
    )


def dense_id_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the user and movie IDs in the ratings to separate contiguous, zero-based indices."""
    valid_ratings = rating_views.filter_valid_ratings(
        read_table(spark, data_dir, "ratings")
    )
    user_index, movie_index = (
        encoding.dense_index(valid_ratings, side).select(lit(side), "*")
        for side in ("user", "movie")
    )
    return user_index.union(movie_index).toDF("side", "id", "idx")


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the ratings in coordinate (COO) format and save them with both ID mappings."""
    ratings = materialize(inputs.read_clean_ratings(spark, data_dir))
    return loading.export_matrix(inputs.create_store(spark, "matrix"), ratings)


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dimensions and density of the rating matrix for job sizing."""
    return profiling.compute_matrix_stats(inputs.read_clean_ratings(spark, data_dir))


def unrated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each target user with every known movie they have not rated."""
    valid_ratings = rating_views.filter_valid_ratings(
        read_table(spark, data_dir, "ratings")
    )
    return catalogue.unrated_pairs(valid_ratings, inputs.target_users(spark, data_dir))


def audit_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null IDs, invalid or zero ratings, duplicate user-movie pairs and unknown IDs."""
    tables = (
        read_table(spark, data_dir, name) for name in ("ratings", "movies", "viewers")
    )
    return profiling.audit_ratings(*tables)


def merge_rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored ratings and label rows kept, inserted or updated."""
    store = inputs.create_store(spark, "ratings")
    loading.store_ratings(store, inputs.read_clean_ratings(spark, data_dir))
    loading.merge_changes(store, read_table(spark, data_dir, "rating_changes"))
    return loading.read_ratings_with_origin(store)


def well_rated_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-core of the ratings and export it as CSV files.

    Every remaining user and movie has at least five ratings within this subset.
    """
    store = inputs.create_store(spark, "core")
    return loading.export_core(
        store, inputs.read_clean_ratings(spark, data_dir), min_movies=5, min_users=5
    )


def approx_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user, movie and pair counts per year and overall from stored sketches."""
    yearly_sketches = sketches.build_yearly_sketches(
        read_table(spark, data_dir, "ratings")
    )
    stored_sketches = save_table(
        inputs.create_store(spark, "summaries"), "years", yearly_sketches
    )
    return sketches.estimate_counts_by_period(stored_sketches)


def approx_bundle_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many users rated any movie in each bundle from stored per-movie sketches."""
    audience_sketches = sketches.build_audience_sketches(
        read_table(spark, data_dir, "ratings")
    )
    stored_sketches = save_table(
        inputs.create_store(spark, "summaries"), "audiences", audience_sketches
    )
    return sketches.estimate_bundle_reach(
        read_table(spark, data_dir, "bundle_movies"), stored_sketches
    )
