"""User-based collaborative filtering: predict ratings from a nearest-neighbor table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, size, when

from tastemill.functions.kernels.batches import rebatch_by_key
from tastemill.functions.kernels.votes import aggregate_votes
from tastemill.functions.minhash import DEFAULT_BANDING, Banding
from tastemill.functions.numbers import total
from tastemill.operators.joins import (
    Lookup,
    repartition_and_sort,
    salted_join,
    tiled_join,
)
from tastemill.operators.ratings import (
    RATING_KEYS,
    get_distinct_ids,
    profiles_to_baskets,
    rating_profiles,
)
from tastemill.operators.similarity.lsh import build_lsh_index
from tastemill.operators.similarity.neighbors import top_neighbors
from tastemill.operators.similarity.pairs import USER_PAIR_KEYS
from tastemill.sources.scratch import materialize

# To limit skew, votes for users with more neighbors than this are pre-aggregated across tasks.
MANY_NEIGHBORS = 256

_BATCH_ROWS = 4096


def predict_from_neighbors(
    neighbors: DataFrame, profiles: DataFrame, top: int | None = None
) -> DataFrame:
    """Predict ratings for movies that a user's neighbors have rated but the user has not.

    Returns ``user_id, movie_id, prediction, n_raters``. The prediction is the unweighted mean over
    the ``n_raters`` neighbors who rated the movie, and is omitted if their ratings sum to zero.
    ``neighbors`` must contain unique pairs and is scanned more than once. If ``top`` is set, only
    each user's ``top`` highest predictions are returned, including ties.
    """
    return collect_neighbor_predictions(neighbors, profiles, top).selectExpr(
        "user_id", "inline(offers)"
    )


def collect_neighbor_predictions(
    neighbors: DataFrame, profiles: DataFrame, top: int | None = None
) -> DataFrame:
    """Return ``user_id, offers``, with each user's ``predict_from_neighbors`` results as an array.

    Each neighbor profile is shuffled as a single row, and votes are aggregated in batches of users.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, ["user_id"], _BATCH_ROWS):
            yield from aggregate_votes(batch, top)

    pairs = neighbors.select(*USER_PAIR_KEYS)
    neighbor_counts = pairs.groupBy("user_id").count()
    is_skewed = col("count") > MANY_NEIGHBORS
    n_profiles, n_skewed = neighbor_counts.agg(
        total(col("count") + 1), count_if(is_skewed)
    ).first()
    mean_size = profiles.agg(avg(size("profile"))).first()[0] or 0

    profile_arrays = profiles.selectExpr(
        "user_id", "profile.movie_id AS movies", "profile.rating AS sums"
    )
    own_profiles = profile_arrays.join(
        get_distinct_ids(pairs, "user_id"), "user_id", "semi"
    )
    votes = own_profiles.selectExpr("*", "0L AS n_raters")
    if n_skewed:
        skewed_users = Lookup.of(neighbor_counts.filter(is_skewed))
        votes = votes.union(
            _aggregate_neighbor_ratings(
                skewed_users.attach(pairs, ["user_id"], "semi"), profiles
            )
        )
        pairs = skewed_users.attach(pairs, ["user_id"], "anti")
    neighbor_profiles = salted_join(
        pairs, profile_arrays.withColumnRenamed("user_id", "other_id"), ["other_id"]
    )
    votes = votes.union(neighbor_profiles.selectExpr(*profile_arrays.columns, "1L"))

    user_type, movie_type = (
        dtype for _, dtype in votes.selectExpr("user_id", "movies[0]").dtypes
    )
    prediction_type = (
        f"struct<movie_id: {movie_type}, prediction: double, n_raters: long>"
    )
    sorted_votes = repartition_and_sort(votes, "user_id", int(n_profiles * mean_size))
    return sorted_votes.mapInArrow(
        aggregate_batches, f"user_id {user_type}, offers array<{prediction_type}>"
    )


def _aggregate_neighbor_ratings(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Aggregate neighbor ratings into one row per user and movie, with their sum and count."""
    neighbor_ratings = profiles.selectExpr("user_id AS other_id", "inline(profile)")
    return (
        tiled_join(pairs, neighbor_ratings, ["other_id"])
        .groupBy(*RATING_KEYS)
        .agg(F.sum("rating").alias("rating_sum"), count("*").alias("n_raters"))
        .selectExpr("user_id", "array(movie_id)", "array(rating_sum)", "n_raters")
    )


def offers_by_user(neighbors: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return one row per user with their rated ``movies`` and all predictions in ``offers``.

    Row size is bounded by the combined baskets of the user and their few neighbors.
    """
    profiles = materialize(rating_profiles(ratings))
    return profiles_to_baskets(profiles).join(
        collect_neighbor_predictions(neighbors, profiles), "user_id", "left"
    )


def lookup_predictions(requests: DataFrame, offers: DataFrame) -> DataFrame:
    """Add ``status``, ``prediction`` and ``n_raters`` columns to user-movie requests.

    The status is ``unknown`` for a null id or a user without ratings, ``rated`` if the user has
    rated the movie, ``scored`` if a neighbor prediction exists, and otherwise ``no_votes``.
    """
    prediction = expr("get(offers, int(array_position(offers.movie_id, movie_id)) - 1)")
    status = (
        when(expr("movies IS NULL OR movie_id IS NULL"), "unknown")
        .when(expr("array_contains(movies, movie_id)"), "rated")
        .when(isnull("offer"), "no_votes")
        .otherwise("scored")
        .alias("status")
    )
    joined = salted_join(requests, offers, ["user_id"], "left").withColumn(
        "offer", prediction
    )
    return joined.select(
        *requests.columns, status, "offer.prediction", "offer.n_raters"
    )


def join_neighbor_ratings(
    pairs: DataFrame, neighbors: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Join user-movie pairs to the ``rank`` and ``vote`` of each neighbor who rated the movie."""
    pairs_with_neighbors = materialize(
        pairs.join(neighbors.select(*USER_PAIR_KEYS, "rank"), "user_id")
    )
    votes = ratings.selectExpr("user_id AS other_id", "movie_id", "rating AS vote")
    pairs_with_votes = salted_join(
        pairs_with_neighbors, votes, ["other_id", "movie_id"]
    )
    return pairs_with_votes.select(*pairs.columns, "rank", "vote")


class NeighborIndex:
    """Rating profiles and their LSH index, materialized once and reused across searches.

    The input ratings do not need to be cleaned first.
    """

    def __init__(self, ratings: DataFrame, banding: Banding = DEFAULT_BANDING) -> None:
        profiles = rating_profiles(ratings).withColumn(
            "movies", col("profile.movie_id")
        )
        indexed_profiles = materialize(build_lsh_index(profiles, banding))
        self.profiles = indexed_profiles.select("user_id", "profile")
        self.baskets = indexed_profiles.select("user_id", "movies")
        self.index = indexed_profiles.drop("profile")

    def neighbors(self, k: int = 3, users: DataFrame | None = None) -> DataFrame:
        """Return the ``k`` nearest neighbors of each ``user_id`` in ``users`` (default: all)."""
        queries = None if users is None else self.index.join(users, "user_id", "semi")
        return materialize(top_neighbors(self.index, k, queries))

    def predictions(
        self, k: int = 3, users: DataFrame | None = None, top: int | None = None
    ) -> DataFrame:
        """Return ``user_id, movie_id, prediction`` via ``predict_from_neighbors`` on ``k`` neighbors."""
        return predict_from_neighbors(
            self.neighbors(k, users), self.profiles, top
        ).drop("n_raters")
