"""Incremental support counts for movies and movie pairs over a stream of ratings."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tastemill.functions.sets import collect_in_order
from tastemill.operators.changes import added_ratings
from tastemill.operators.joins import Lookup
from tastemill.operators.mining.itemsets import SupportThreshold
from tastemill.operators.mining.pairs import pair_supports
from tastemill.operators.ratings import (
    RATING_KEYS,
    has_ids,
    restrict_to_users,
    build_user_baskets,
)
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.streaming.sink import start_upserts
from tastemill.streaming.users import start_stream_with_user_state

# Compact the partial support counts once they exceed this many rows per possible pair.
ADDENDS_PER_PAIR = 2

# Also count each rating under a null movie_id, whose support is then the total user count.
_MOVIE_AND_TOTAL = "explode(array(movie_id, NULL)) AS movie_id"

_WEEKLY_KEY = ["week_start", "movie_id"]
_MOVIE_PAIR = ["movie_a", "movie_b"]


def track_weekly_supports(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain distinct user counts per movie and week (starting Monday) in ``weekly_supports``."""
    week_start = "trunc(date(changed_at), 'week') AS week_start"
    supports = (
        added_ratings(changes)
        .selectExpr(week_start, "user_id", _MOVIE_AND_TOTAL)
        .dropDuplicates()
        .groupBy(*_WEEKLY_KEY)
        .agg(count("*").alias("support"))
    )
    return start_upserts(supports, store, "weekly_supports", _WEEKLY_KEY, every)


def get_weekly_frequent_movies(store: TableStore, rule: SupportThreshold) -> DataFrame:
    """Return ``week_start, movie_id, support, n_users`` for each week's frequent movies."""
    supports = store.read("weekly_supports")
    totals = supports.filter("movie_id IS NULL").selectExpr(
        "week_start", "support AS n_users"
    )
    meets_min_share = (
        f"support * {rule.share.denominator} >= n_users * {rule.share.numerator}"
    )
    movies = supports.filter(f"movie_id IS NOT NULL AND support >= {rule.threshold(0)}")
    return Lookup.of(totals).attach(movies, ["week_start"]).filter(meets_min_share)


def track_pair_supports(
    ratings: DataFrame,
    store: TableStore,
    rule: SupportThreshold,
    every: str | None = None,
    head_start: float = 0.5,
) -> StreamingQuery:
    """Maintain exact supports for pairs of *tracked* movies as partial counts in ``pair_supports``.

    Baskets are stored in keyed state, and each batch counts only pairs with a newly added movie.
    A pair can be frequent only if both movies are, so the ``baskets`` log is scanned only when an
    untracked movie reaches the threshold. That backfill starts tracking every movie with support of
    at least ``threshold * (1 - head_start)``, which defers the next backfill until an untracked
    movie's support grows by that margin (Hong, Wang and Tao, 2001).
    """
    if not 0 <= head_start <= 1:
        raise ValueError(f"head_start must be from 0 to 1, not {head_start}")
    store.declare(
        "baskets", StructType.fromDDL("user_id long, movie_id long, added_in int")
    )
    store.declare(
        "movies", StructType.fromDDL("movie_id long, support long, tracked_since int")
    )
    store.declare(
        "pair_supports", StructType.fromDDL("movie_a long, movie_b long, support long")
    )

    def write_batch(new_ratings: DataFrame, baskets: DataFrame) -> None:
        version = store.version
        store.append("baskets", new_ratings.withColumn("added_in", lit(version)))
        updated_baskets = materialize(
            build_user_baskets(new_ratings)
            .toDF("user_id", "added")
            .join(baskets, "user_id")
        )
        n_new_users = updated_baskets.filter("size(added) = size(movies)").count()
        n_baskets = store.notes["n_baskets"] = (
            store.notes.get("n_baskets", 0) + n_new_users
        )

        threshold = rule.threshold(n_baskets)
        movies = _merge_movie_supports(store.read("movies"), new_ratings)
        if movies.filter(f"tracked_since IS NULL AND support >= {threshold}").isEmpty():
            exploded = updated_baskets.selectExpr(
                "*", "posexplode(array_union(added, movies)) AS (at, id)"
            )
            basket_items = exploded.selectExpr(
                "user_id", "id AS movie_id", "at < size(added) AS is_new"
            )
        else:
            should_track = col("support") >= threshold * (1 - head_start)
            tracked_since = coalesce("tracked_since", when(should_track, version))
            movies = movies.withColumn("tracked_since", tracked_since)
            basket_items = store.read("baskets").withColumn(
                "is_new", col("added_in") == version
            )
        store.replace("movies", movies)
        _append_pair_supports(
            store,
            basket_items,
            Lookup.measured(movies.drop("support").dropna()),
            version,
        )

    pairs = ratings.filter(has_ids()).select(*RATING_KEYS)
    return start_stream_with_user_state(
        pairs.dropDuplicates(), build_user_baskets(pairs), store, write_batch, every
    )


def get_current_frequent_pairs(store: TableStore, rule: SupportThreshold) -> DataFrame:
    """Return the frequent pairs in all data processed by ``track_pair_supports`` with ``rule``."""
    threshold = rule.threshold(store.notes.get("n_baskets", 0))
    return _sum_pair_supports(store).filter(col("support") >= threshold)


def _merge_movie_supports(movies: DataFrame, new_ratings: DataFrame) -> DataFrame:
    grouped = movies.union(new_ratings.selectExpr("movie_id", "1L", "NULL")).groupBy(
        "movie_id"
    )
    tracked_since = F.min("tracked_since").alias("tracked_since")
    return materialize(grouped.agg(F.sum("support").alias("support"), tracked_since))


def _append_pair_supports(
    store: TableStore, basket_items: DataFrame, tracked_movies: Lookup, version: int
) -> None:
    """Append partial counts for pairs with a movie that is new to its basket or newly tracked."""
    basket_items = tracked_movies.attach(basket_items, ["movie_id"])
    is_new = col("is_new") | (col("tracked_since") == version)
    (affected_items,) = restrict_to_users(basket_items.filter(is_new), basket_items)
    baskets = affected_items.groupBy("user_id").agg(
        collect_in_order("movie_id", ~is_new).alias("movies"),
        count_if(is_new).cast("int").alias("n_new"),
        lit(1).alias("copies"),
    )
    partial_counts = store.append(
        "pair_supports", pair_supports(baskets, n_leading=col("n_new"))
    )
    store.notes["n_addends"] = store.notes.get("n_addends", 0) + partial_counts.count()
    if store.notes["n_addends"] > ADDENDS_PER_PAIR * math.comb(
        tracked_movies.n_rows, 2
    ):
        store.replace("pair_supports", _sum_pair_supports(store))
        store.notes["n_addends"] = 0


def _sum_pair_supports(store: TableStore) -> DataFrame:
    return (
        store.read("pair_supports")
        .groupBy(*_MOVIE_PAIR)
        .agg(F.sum("support").alias("support"))
    )
