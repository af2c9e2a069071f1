"""Item-item Jaccard similarity over each movie's users, and item-based rating predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, desc

from tastemill.operators.catalogue import movie_supports
from tastemill.operators.copies import deduplicate_baskets
from tastemill.operators.joins import Lookup, salted_join
from tastemill.operators.mining.pairs import pair_supports
from tastemill.operators.ranking import top_k
from tastemill.operators.ratings import RATING_KEYS, has_ids, profiles_to_baskets


def compute_movie_similarities(baskets: DataFrame) -> DataFrame:
    """Return ``movie_a < movie_b, n_common, jaccard`` for movie pairs with a user in common."""
    supports = Lookup.of(movie_supports(baskets))
    pairs = pair_supports(deduplicate_baskets(baskets)).withColumnRenamed(
        "support", "n_common"
    )
    for side in ("a", "b"):
        renamed = col("movie_id").alias(f"movie_{side}"), col("support").alias(
            f"n_{side}"
        )
        pairs = supports.select(*renamed).attach(pairs, [f"movie_{side}"])
    return pairs.selectExpr(
        "movie_a", "movie_b", "n_common", "n_common / (n_a + n_b - n_common) AS jaccard"
    )


def find_similar_movies(baskets: DataFrame, k: int = 10) -> DataFrame:
    """Return each movie's ``k`` most similar movies, breaking ties by the larger id."""
    stack_expr = "stack(2, movie_a, movie_b, movie_b, movie_a) AS (movie_id, other_id)"
    symmetric_pairs = compute_movie_similarities(baskets).selectExpr(
        stack_expr, "n_common", "jaccard"
    )
    top_matches = top_k(
        symmetric_pairs, ["movie_id"], [desc("jaccard"), desc("other_id")], k
    )
    return top_matches.select("movie_id", "rank", "other_id", "n_common", "jaccard")


def predict_from_similar_movies(
    requests: DataFrame, profiles: DataFrame, k: int = 3
) -> DataFrame:
    """Add ``n_used, prediction`` to each requested user-movie pair.

    The prediction is the user's mean rating of the ``k`` other movies most similar to the requested
    one, breaking ties by the larger id. It is null if none of their movies shares a user with it.
    """
    request_keys = requests.filter(has_ids()).select(*RATING_KEYS).distinct()
    user_ratings = salted_join(request_keys, profiles, ["user_id"]).selectExpr(
        *RATING_KEYS, "inline(profile) AS (other_id, rating)"
    )
    movie_pairs = user_ratings.selectExpr(
        "*",
        "least(movie_id, other_id) AS movie_a",
        "greatest(movie_id, other_id) AS movie_b",
    )
    similarities = compute_movie_similarities(profiles_to_baskets(profiles)).drop(
        "n_common"
    )
    scored_pairs = salted_join(movie_pairs, similarities, ["movie_a", "movie_b"])
    predictions = (
        top_k(scored_pairs, RATING_KEYS, [desc("jaccard"), desc("other_id")], k)
        .groupBy(*RATING_KEYS)
        .agg(count("*").alias("n_used"), avg("rating").alias("prediction"))
    )
    return salted_join(requests, predictions, RATING_KEYS, "left").fillna({"n_used": 0})
