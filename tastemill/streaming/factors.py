"""Online updates to the factor model from the change feed between full training runs.

Each micro-batch refits the affected users against the current movie factors, then refits all movies
against all users. The second step is exact without reading other users' ratings: a movie's factors
are derived from its rating-weighted sum of user factors, and the stored sums are adjusted for the
affected users. Those users' previous ratings and factors come from keyed state.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, inline, lit
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.vectors import weighted_sum, zeros
from tastemill.operators.changes import apply_changes, effective_changes, latest_changes
from tastemill.operators.factors.algebra import gram, ridge_inverse, transform_factors
from tastemill.operators.factors.als import fold_in_users
from tastemill.operators.ratings import (
    get_distinct_ids,
    rating_profiles,
    restrict_to_users,
)
from tastemill.plans.loading import write_changes
from tastemill.plans.models import MOVIE_SUMS, load_model
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.streaming.users import UserRecords


def learn_from_changes(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the stored factor model and its ``ratings`` table from a change feed.

    No-op changes, such as duplicate or stale events, do not affect the model.
    """
    if MOVIE_SUMS not in store:
        model = load_model(store)
        rank = model.settings.rank
        movie_sums = _sum_contributions(
            _compute_contributions(store.read("ratings"), model.users, 1), rank
        )
        user_gram, n_users = gram(model.users, rank)
        with store.transaction(user_gram=user_gram.tolist(), n_users=n_users):
            store.replace(MOVIE_SUMS, movie_sums)
    state = build_model_records(store)
    return state.start(
        changes, latest_changes(changes), partial(_update_model, store, state), every
    )


def build_model_records(store: TableStore) -> UserRecords:
    """Build per-user keyed state from the stored ``ratings`` and ``user_factors`` tables."""
    return UserRecords(store, ["ratings", "user_factors"], _build_user_records)


def split_model_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split per-user state records into ``ratings`` and ``user_factors`` rows."""
    ratings = records.select("user_id", inline("profile"))
    return ratings, records.select("user_id", "factors").dropna()


def _build_user_records(ratings: DataFrame, users: DataFrame) -> DataFrame:
    return rating_profiles(ratings).join(users, "user_id", "full")


def _update_model(
    store: TableStore, state: UserRecords, batch: DataFrame, records: DataFrame
) -> None:
    changes = materialize(effective_changes(split_model_records(records)[0], batch))
    if changes.isEmpty():
        return
    model = load_model(store)
    rank = model.settings.rank
    old_ratings, old_user_factors = split_model_records(
        materialize(*restrict_to_users(changes, records))
    )
    new_ratings = materialize(apply_changes(old_ratings, changes))
    new_user_factors = materialize(
        get_distinct_ids(new_ratings, "user_id")
        .join(fold_in_users(model, new_ratings), "user_id", "left")
        .withColumn("factors", coalesce("factors", zeros(rank)))
    )

    (old_gram, n_old), (new_gram, n_new) = gram(old_user_factors, rank), gram(
        new_user_factors, rank
    )
    user_gram = np.array(store.notes["user_gram"]) - old_gram + new_gram
    n_users = store.notes["n_users"] - n_old + n_new
    store.notes.update(user_gram=user_gram.tolist(), n_users=n_users)

    contributions = (
        store.read(MOVIE_SUMS)
        .withColumn("weight", lit(1.0))
        .unionByName(_compute_contributions(old_ratings, old_user_factors, -1))
        .unionByName(_compute_contributions(new_ratings, new_user_factors, 1))
    )
    movie_sums = store.replace(
        MOVIE_SUMS, _sum_contributions(contributions, rank)
    ).drop("n_raters")
    inverse = ridge_inverse(user_gram, n_users, model.settings.reg)
    store.replace("movie_factors", transform_factors(movie_sums, inverse))
    removed_users = old_user_factors.join(new_user_factors, "user_id", "anti")
    store.upsert("user_factors", new_user_factors, ["user_id"], delete=removed_users)
    write_changes(store, changes)
    removed_ids = removed_users.select("user_id")
    state.update(
        _build_user_records(new_ratings, new_user_factors).unionByName(
            removed_ids, allowMissingColumns=True
        )
    )


def _compute_contributions(
    ratings: DataFrame, users: DataFrame, sign: int
) -> DataFrame:
    """Compute each rating's contribution to its movie's sum. A negative ``sign`` retracts it."""
    return ratings.join(users, "user_id").selectExpr(
        "movie_id", "factors", f"{sign}L AS n_raters", f"{sign} * rating AS weight"
    )


def _sum_contributions(contributions: DataFrame, rank: int) -> DataFrame:
    movie_sums = contributions.groupBy("movie_id").agg(
        weighted_sum("weight", "factors", rank).alias("factors"),
        F.sum("n_raters").alias("n_raters"),
    )
    return movie_sums.filter("n_raters > 0")
