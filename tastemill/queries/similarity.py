"""Queries for user and movie similarity and neighbour-based rating prediction."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tastemill.functions.minhash import DEFAULT_BANDING, WIDE_BANDING, Banding
from tastemill.functions.sets import format_ids
from tastemill.operators import catalogue, evaluation
from tastemill.operators.changes import added_ratings
from tastemill.operators.ratings import (
    RATING_KEYS,
    purchases_to_ratings,
    rating_profiles,
    build_user_baskets,
)
from tastemill.operators.similarity import (
    lsh,
    movies,
    near_copies,
    neighbors,
    pairs,
    recall,
)
from tastemill.operators.similarity.predictions import (
    NeighborIndex,
    predict_from_neighbors,
)
from tastemill.plans import lookalikes
from tastemill.queries import inputs
from tastemill.sources.scratch import materialize
from tastemill.sources.store import save_table
from tastemill.sources.tables import read_table

# Minimum Jaccard similarity for two baskets to count as near-duplicates or as similar.
NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)
SIMILARITY_THRESHOLD = Fraction(3, 5)


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 50-value MinHash signature for each user's basket."""
    signatures = lsh.with_minhash_signatures(inputs.baskets(spark, data_dir))
    return signatures.select("user_id", format_ids("signature").alias("signature"))


def lsh_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the LSH index, which assigns each user a bucket in each of ten bands."""
    buckets = lsh.explode_buckets_with_sizes(_build_index(spark, data_dir))
    return save_table(inputs.create_store(spark, "index"), "buckets", buckets)


def lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ordered pairs of users who share an LSH band, with the number of shared bands."""
    return lsh.find_lsh_candidates(_build_index(spark, data_dir))


def banding_cost_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bucket sizes and comparison counts for four band widths."""
    return lsh.compute_banding_costs(
        inputs.baskets(spark, data_dir), band_widths=(2, 5, 10, 25)
    )


def lsh_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report LSH recall of similar user pairs, in similarity bins of width 0.1."""
    return near_copies.compute_lsh_recall(
        inputs.baskets(spark, data_dir), SIMILARITY_THRESHOLD
    )


def pair_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Jaccard similarity between each user and the users they follow."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    return pairs.compute_jaccard_similarity(
        _read_follow_pairs(spark, data_dir), baskets
    )


def pair_signature_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return MinHash estimates of the ``pair_jaccard`` similarities, with their errors."""
    signatures = materialize(
        lsh.with_minhash_signatures(inputs.baskets(spark, data_dir))
    )
    return pairs.compute_signature_similarity(
        _read_follow_pairs(spark, data_dir), signatures
    )


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three nearest neighbours among their LSH candidates."""
    return neighbors.top_neighbors(_build_index(spark, data_dir), k=3)


def wide_hash_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``top_neighbors`` with 31-bit hashes, which keep buckets small on large datasets."""
    return neighbors.top_neighbors(_build_index(spark, data_dir, WIDE_BANDING), k=3)


def exact_top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact three nearest neighbours of each target user."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    target_baskets = materialize(
        baskets.join(inputs.target_users(spark, data_dir), "user_id", "semi")
    )
    return neighbors.find_exact_top_neighbors(baskets, k=3, queries=target_baskets)


def neighbor_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report nearest-neighbour recall for the target users, by hash family and basket size."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    target_users = inputs.target_users(spark, data_dir)
    bandings = {"default": DEFAULT_BANDING, "wide": WIDE_BANDING}
    return recall.compute_neighbor_recall(baskets, target_users, bandings, k=3)


def newcomer_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up three neighbours in the stored index for each new user in the change feed."""
    store = inputs.create_store(spark, "index")
    lookalikes.store_index(store, inputs.baskets(spark, data_dir))
    incoming_baskets = build_user_baskets(
        added_ratings(read_table(spark, data_dir, "rating_changes"))
    )
    return lookalikes.find_new_user_neighbors(store, incoming_baskets, k=3)


def refresh_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored neighbours from the change feed and return the ranks whose neighbour changed."""
    old_ratings = materialize(inputs.read_clean_ratings(spark, data_dir))
    store = inputs.create_store(spark, "index")
    lookalikes.store_index(store, build_user_baskets(old_ratings))
    lookalikes.store_neighbors(store, k=3)
    new_ratings = inputs.apply_change_feed(spark, data_dir, old_ratings)
    return lookalikes.refresh_neighbors(store, build_user_baskets(new_ratings))


def similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of users with near-duplicate baskets."""
    return near_copies.find_similar_user_pairs(
        inputs.materialize_baskets(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


def approx_similar_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar user pairs with MinHash LSH and verify them exactly. A few may be missed."""
    baskets = inputs.materialize_baskets(spark, data_dir)
    return near_copies.find_approx_similar_user_pairs(
        baskets, SIMILARITY_THRESHOLD
    ).drop("n_common")


def lookalike_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users connected by near-duplicate baskets, such as shared or scripted accounts."""
    return near_copies.find_lookalike_groups(
        inputs.materialize_baskets(spark, data_dir), NEAR_DUPLICATE_THRESHOLD
    )


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's ten nearest neighbours by the Jaccard similarity of their raters."""
    return movies.find_similar_movies(inputs.materialize_baskets(spark, data_dir), k=10)


def movie_based_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for each request from the three most similar movies the user has rated."""
    requests = (
        read_table(spark, data_dir, "score_requests")
        .select("request_id", *RATING_KEYS)
        .distinct()
    )
    predictions = movies.predict_from_similar_movies(
        materialize(requests), _build_profiles(spark, data_dir), k=3
    )
    return predictions.drop(*RATING_KEYS)


def predictions_from_given_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict ratings for each user's unrated movies from the users they follow."""
    follow_pairs = _read_follow_pairs(spark, data_dir).filter("user_id != other_id")
    return predict_from_neighbors(follow_pairs, _build_profiles(spark, data_dir))


def purchase_neighbor_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend parts to each customer based on the purchases of three similar customers."""
    tables = (read_table(spark, data_dir, name) for name in ("orders", "lineitem"))
    predictions = NeighborIndex(purchases_to_ratings(*tables)).predictions(k=3)
    return predictions.withColumnRenamed("movie_id", "item_id")


def recommendations_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save ten neighbour-based recommendations per registered user, falling back to popular movies."""
    neighbor_index = NeighborIndex(inputs.read_raw_ratings(spark, data_dir))
    viewers = read_table(spark, data_dir, "viewers").select("user_id")
    popular_movies = catalogue.recommend_popular(
        catalogue.with_baskets(viewers, neighbor_index.baskets),
        catalogue.movie_supports(neighbor_index.baskets),
        k=10,
    )
    predictions = neighbor_index.predictions(users=viewers, top=10)
    recommendations = catalogue.recommend_with_fallback(
        predictions, popular_movies, k=10
    )
    return save_table(inputs.create_store(spark, "picks"), "picks", recommendations)


def neighbor_holdout_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction coverage and error on a time-based holdout for 1, 3 and 10 neighbours."""
    return evaluation.neighbor_errors(
        *inputs.read_train_test_split(spark, data_dir), (1, 3, 10)
    )


def _build_index(
    spark: SparkSession, data_dir: str, banding: Banding = DEFAULT_BANDING
) -> DataFrame:
    return materialize(lsh.build_lsh_index(inputs.baskets(spark, data_dir), banding))


def _build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(rating_profiles(inputs.read_raw_ratings(spark, data_dir)))


def _read_follow_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        pairs.deduplicate_pairs(read_table(spark, data_dir, "user_pairs"))
    )
