"""Validate, deduplicate and apply the ratings change data capture (CDC) feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tastemill.functions.numbers import is_finite
from tastemill.operators.ratings import RATING_KEYS, has_ids


def change_rejection_reason() -> Column:
    """Return the rejection reason for a change, or null if it is valid."""
    has_valid_payload = col("removed") | coalesce(is_finite(col("rating")), lit(False))
    return when(~has_ids(), "null_id").when(~has_valid_payload, "unusable_rating")


def added_ratings(changes: DataFrame) -> DataFrame:
    """Return the upserts with non-null ids, without validating the rating value."""
    return changes.filter(has_ids() & ~col("removed"))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per user-movie pair, with ties to the larger ``change_id``.

    Deletes have a null rating. On a streaming DataFrame this is a stateful aggregation.
    """
    change_record = struct("changed_at", "change_id", "removed", "rating")
    return (
        changes.filter(change_rejection_reason().isNull())
        .groupBy(*RATING_KEYS)
        .agg(F.max(change_record).alias("latest"))
        .select(*RATING_KEYS, "latest.*")
        .withColumn("rating", when(~col("removed"), col("rating")))
    )


def effective_changes(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Filter the output of ``latest_changes``, dropping changes that are no-ops on ``ratings``."""
    existing = ratings.withColumnRenamed("rating", "before").hint("merge")
    return (
        latest.join(existing, RATING_KEYS, "left")
        .filter("rating IS DISTINCT FROM before")
        .drop("before")
    )


def apply_changes(ratings: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``latest_changes`` to ``ratings``."""
    unchanged = ratings.join(latest, RATING_KEYS, "anti")
    return unchanged.unionByName(
        latest.filter(~col("removed")).select(*RATING_KEYS, "rating")
    )
