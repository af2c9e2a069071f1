"""Sequential pattern mining over users' rating histories.

Sequences are extended one movie at a time, as in ``itemsets``: each history is matched to the
frequent sequences it contains and emits its later movies as candidate extensions. Only the
partially aggregated counts are shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from tastemill.functions.fingerprints import fingerprint
from tastemill.operators.joins import Lookup, repartition_for_compute
from tastemill.operators.mining.containment import join_on_anchor
from tastemill.operators.mining.itemsets import STRIP_MOVIES, ceil_support
from tastemill.operators.ratings import RATING_KEYS, has_ids
from tastemill.sources.scratch import materialize


def get_first_rating_times(raw_ratings: DataFrame) -> DataFrame:
    """Return the earliest non-null ``rated_at`` for each ``user_id, movie_id`` pair."""
    valid_ratings = raw_ratings.filter(has_ids() & col("rated_at").isNotNull())
    return valid_ratings.groupBy(*RATING_KEYS).agg(F.min("rated_at").alias("rated_at"))


def mine_frequent_sequences(first_ratings: DataFrame, min_support: float) -> DataFrame:
    """Return ``sequence, support, confidence`` for frequent sequences of two or more movies.

    ``first_ratings`` is the materialized output of ``get_first_rating_times``. Timestamps must be
    strictly increasing, and other movies may occur in between. Confidence is the support of the
    sequence divided by the support of its prefix (all but the last movie).
    """
    is_frequent = col("support") >= ceil_support(min_support)
    supports = first_ratings.groupBy("movie_id").agg(count("*").alias("support"))
    frequent_movies = Lookup.of(supports.filter(is_frequent))
    histories = materialize(
        _build_distinct_histories(
            frequent_movies.attach(first_ratings, ["movie_id"], "semi")
        )
    )
    singleton = array("movie_id").alias("sequence")
    levels = [
        frequent_movies.select(singleton, "support", col("movie_id").alias("anchor"))
    ]
    while len(levels) == 1 or levels[-1].n_rows:
        levels.append(
            Lookup.of(
                _extend_sequences(histories, levels[-1], len(levels)).filter(
                    is_frequent
                )
            )
        )
    return reduce(DataFrame.union, (level.table for level in levels[1:])).drop("anchor")


def _build_distinct_histories(first_ratings: DataFrame) -> DataFrame:
    """Build deduplicated histories of time-ordered ``movies``, with the user count in ``copies``.

    For each movie, ``no_later`` counts the movies rated at or before the same time. A long history
    has one row per slice, beginning at ``start``, to extend the sequences that end in that slice.
    """
    running_count = (
        count("*").over(Window.partitionBy("user_id").orderBy("rated_at")).cast("int")
    )
    steps = sort_array(collect_list(struct("no_later", "movie_id"))).alias("steps")
    distinct_histories = (
        first_ratings.withColumn("no_later", running_count)
        .groupBy("user_id")
        .agg(steps)
        .filter("steps[0].no_later < size(steps)")
        .groupBy(col("steps.movie_id").alias("movies"), "steps.no_later")
        .agg(count("*").alias("copies"))
    )
    slice_starts = expr(f"explode(sequence(1, size(movies), {STRIP_MOVIES}))")
    slices = distinct_histories.select("*", *fingerprint("movies")).withColumn(
        "start", slice_starts
    )
    return repartition_for_compute(slices, "movies", "start")


def _extend_sequences(histories: DataFrame, prefixes: Lookup, length: int) -> DataFrame:
    """Extend each prefix of the given ``length`` by one movie; ``anchor`` is the last movie."""
    ranks = [
        f"no_later[array_position(movies, sequence[{step}]) - 1]"
        for step in range(length)
    ]
    in_order = " AND ".join(
        f"{prev} < {curr}" for prev, curr in zip(["0", *ranks], ranks)
    )
    later_movies = f"explode(slice(movies, {ranks[-1]} + 1, size(movies))) AS anchor"
    movie_slice = F.slice("movies", "start", STRIP_MOVIES)
    return (
        join_on_anchor(histories, prefixes, "sequence", anchors=movie_slice)
        .filter(in_order)
        .selectExpr("sequence", "support AS before", "copies", later_movies)
        .groupBy("sequence", "before", "anchor")
        .agg(F.sum("copies").alias("support"))
        .selectExpr(
            "concat(sequence, array(anchor)) AS sequence",
            "support",
            "support / before AS confidence",
            "anchor",
        )
    )
