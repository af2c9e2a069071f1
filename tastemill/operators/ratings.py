"""Clean raw ratings and build the per-user views used by the other operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    lit,
    rint,
    size,
    sort_array,
    struct,
    when,
)

from tastemill.functions.numbers import is_finite
from tastemill.functions.sets import collect_ids
from tastemill.operators.joins import Lookup, salted_join
from tastemill.sources.scratch import materialize

RATING_KEYS = ["user_id", "movie_id"]
NO_SEGMENT = "(none)"


def has_ids() -> Column:
    """Return whether both ``user_id`` and ``movie_id`` are non-null."""
    return col("user_id").isNotNull() & col("movie_id").isNotNull()


def filter_valid_ratings(raw: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and a finite rating, without deduplicating."""
    return raw.filter(has_ids() & is_finite(col("rating")))


def clean_ratings(raw: DataFrame) -> DataFrame:
    """Deduplicate valid ratings by user and movie, keeping the highest finite rating."""
    return (
        filter_valid_ratings(raw)
        .groupBy(*RATING_KEYS)
        .agg(F.max("rating").alias("rating"))
    )


def build_user_baskets(raw: DataFrame) -> DataFrame:
    """Collect each user's distinct movies, regardless of rating. The input need not be cleaned."""
    return (
        raw.filter(has_ids())
        .groupBy("user_id")
        .agg(collect_ids("movie_id").alias("movies"))
    )


def rating_profiles(raw: DataFrame) -> DataFrame:
    """Return ``user_id, profile``: cleaned ``(movie_id, rating)`` entries by ascending movie id.

    Cleaning and grouping share one shuffle, so there is no need to call ``clean_ratings`` first.
    """
    entries = sort_array(collect_set(struct("movie_id", "rating"))).alias("entries")
    is_highest = (
        "(entry, i) -> entry.movie_id IS DISTINCT FROM get(entries, i + 1).movie_id"
    )
    grouped = filter_valid_ratings(raw).groupBy("user_id").agg(entries)
    return grouped.selectExpr("user_id", f"filter(entries, {is_highest}) AS profile")


def partition_ratings_by_user(raw: DataFrame) -> DataFrame:
    """Return the rows of ``clean_ratings`` partitioned by user, each user's rows contiguous."""
    return rating_profiles(raw).selectExpr("user_id", "inline_outer(profile)")


def profiles_to_baskets(profiles: DataFrame) -> DataFrame:
    """Extract baskets from rating profiles without another shuffle."""
    return profiles.select("user_id", col("profile.movie_id").alias("movies"))


def get_distinct_ids(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of an id column."""
    return df.select(column).filter(col(column).isNotNull()).distinct()


def restrict_to_users(users: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Semi-join each table to ``users``, broadcasting a small ``user_id`` set to avoid a shuffle."""
    user_lookup = Lookup.of(get_distinct_ids(users, "user_id"))
    ids = (
        broadcast(user_lookup.table)
        if user_lookup.is_small
        else user_lookup.table.hint("merge")
    )
    return [table.join(ids, "user_id", "semi") for table in tables]


def with_segments(baskets: DataFrame, viewers: DataFrame) -> DataFrame:
    """Add each user's ``segment``, defaulting to ``(none)``."""
    labelled = baskets.join(viewers.select("user_id", "segment"), "user_id", "left")
    return labelled.fillna({"segment": NO_SEGMENT})


def split_ratings(raw: DataFrame, cutoff: str) -> tuple[DataFrame, DataFrame]:
    """Return cleaned ratings before ``cutoff``, and those of pairs first rated at or after it."""
    before_cutoff = is_rated_before(cutoff)
    pairs = materialize(
        filter_valid_ratings(raw)
        .filter(col("rated_at").isNotNull())
        .groupBy(*RATING_KEYS)
        .agg(
            coalesce(F.max(when(before_cutoff, col("rating"))), F.max("rating")).alias(
                "rating"
            ),
            bool_or(before_cutoff).alias("earlier"),
        )
    )
    return pairs.filter("earlier").drop("earlier"), pairs.filter("NOT earlier").drop(
        "earlier"
    )


def split_baskets(raw: DataFrame, cutoff: str) -> DataFrame:
    """Build baskets from before ``cutoff``, with movies rated from then on in ``later_movies``."""
    before_cutoff = is_rated_before(cutoff)
    movie_id = col("movie_id")
    return (
        raw.filter(has_ids())
        .groupBy("user_id")
        .agg(
            collect_ids(when(before_cutoff, movie_id)).alias("movies"),
            collect_ids(when(~before_cutoff, movie_id)).alias("later_movies"),
        )
        .filter(size("movies") > 0)
    )


def is_rated_before(cutoff: str) -> Column:
    """Return whether ``rated_at`` is before an ISO date or timestamp, or null if it is unknown."""
    return col("rated_at") < lit(cutoff).cast("timestamp_ntz")


def purchases_to_ratings(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Convert purchases to ratings, treating customers as users and parts as movies.

    The rating is ``ceil(quantity / 5) / 2`` for the customer's largest purchase of the part.
    """
    valid_items = line_items.filter(
        col("l_partkey").isNotNull() & is_finite(col("l_quantity"))
    )
    order_customers = orders.selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey AS user_id"
    )
    scaled_quantity = col("l_quantity") / 5
    # Spark's ceil returns a bigint, which a huge quantity would overflow.
    rounded_up = rint(scaled_quantity) + (rint(scaled_quantity) < scaled_quantity).cast(
        "int"
    )
    return clean_ratings(
        salted_join(valid_items, order_customers, ["l_orderkey"]).select(
            "user_id",
            col("l_partkey").alias("movie_id"),
            (rounded_up / 2).alias("rating"),
        )
    )
