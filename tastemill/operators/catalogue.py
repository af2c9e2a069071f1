"""Candidate generation from unrated movies, and popularity-based recommendations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    count,
    desc,
    explode,
    expr,
    flatten,
    posexplode,
    when,
)

from tastemill.functions.numbers import hash_bucket
from tastemill.functions.sets import collect_in_order, or_empty
from tastemill.operators.joins import Lookup, repartition_for_compute
from tastemill.operators.ranking import with_row_number, top_k
from tastemill.operators.ratings import (
    RATING_KEYS,
    get_distinct_ids,
    build_user_baskets,
)

# Approximate number of movies per catalogue hash bucket ("shelf") and per popularity ranking page.
SHELF_MOVIES = 4096
PAGE_MOVIES = 32


def movie_supports(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the baskets containing each movie, returning ``movie_id, support`` per ``by`` group."""
    exploded = baskets.select(*by, explode("movies").alias("movie_id"))
    return exploded.groupBy(*by, "movie_id").agg(count("*").alias("support"))


def with_baskets(users: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add each user's ``movies``, defaulting to an empty array for users without a basket."""
    return users.join(baskets, "user_id", "left").withColumn(
        "movies", or_empty("movies")
    )


def unrated_cells(baskets: DataFrame, catalogue: Lookup) -> DataFrame:
    """Join each basket to every catalogue row whose ``movie_id`` is not in the basket.

    The output has one row per unrated matrix cell. It is generated per hash bucket, spread evenly
    across tasks, and pipelined downstream without a shuffle.
    """
    n_buckets = max(1, math.ceil(catalogue.n_rows / SHELF_MOVIES))
    bucketed = catalogue.select("*", hash_bucket(n_buckets, "movie_id").alias("shelf"))
    replicated = baskets.withColumn(
        "shelf", expr(f"explode(sequence(0, {n_buckets - 1}))")
    )
    cells = bucketed.attach(
        repartition_for_compute(replicated, "user_id", "shelf"), ["shelf"]
    )
    return cells.filter(~array_contains("movies", col("movie_id"))).drop(
        "shelf", "movies"
    )


def unrated_pairs(ratings: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Return all unrated pairs of known users and movies, optionally restricted to ``users``."""
    user_ratings = ratings if users is None else ratings.join(users, "user_id", "semi")
    catalogue = Lookup.of(get_distinct_ids(ratings, "movie_id"))
    return unrated_cells(build_user_baskets(user_ratings), catalogue).select(
        *RATING_KEYS
    )


def recommend_popular(
    baskets: DataFrame, supports: DataFrame, k: int = 10
) -> DataFrame:
    """Return ``user_id, rank, movie_id`` for the ``k`` most-rated movies not in each basket.

    Ties go to the smaller id. A basket of n movies only needs the top ``n + k`` of the ranking.
    """
    ranking = with_row_number(supports, [desc("support"), "movie_id"], "place")
    page = expr(f"place DIV {PAGE_MOVIES} AS page")
    page_movies = collect_in_order("movie_id", "place").alias("listed")
    pages = Lookup.of(ranking.groupBy(page).agg(page_movies))
    required_pages = expr(
        f"explode(sequence(0L, (size(movies) + {k - 1}) DIV {PAGE_MOVIES}))"
    )
    candidates = pages.attach(
        baskets.withColumn("page", required_pages), ["page"]
    ).select(
        "user_id",
        "page",
        F.slice(array_except("listed", "movies"), 1, k).alias("unseen"),
    )
    ordered_movies = flatten(collect_in_order("unseen", "page"))
    return (
        candidates.groupBy("user_id")
        .agg(F.slice(ordered_movies, 1, k).alias("picks"))
        .select("user_id", posexplode("picks").alias("position", "movie_id"))
        .selectExpr("user_id", "position + 1L AS rank", "movie_id")
    )


def recommend_with_fallback(
    predictions: DataFrame, popular: DataFrame, k: int = 10
) -> DataFrame:
    """Return each user's top ``k`` predictions, padded from their top ``k`` popular movies.

    Fallback rows have a null ``prediction``.
    """
    top_predictions = top_k(
        predictions, ["user_id"], [desc("prediction"), "movie_id"], k
    )
    candidates = top_predictions.select(*RATING_KEYS, "prediction").unionByName(
        popular, allowMissingColumns=True
    )
    merged = (
        candidates.repartition("user_id")
        .groupBy(*RATING_KEYS)
        .agg(F.max("prediction").alias("prediction"), F.max("rank").alias("popularity"))
    )
    fallback_order = when(col("prediction").isNull(), col("popularity"))
    ranked = top_k(
        merged, ["user_id"], [desc("prediction"), fallback_order, "movie_id"], k
    )
    return ranked.select("user_id", "rank", "movie_id", "prediction")
