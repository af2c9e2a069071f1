"""Maintain each user's top-k unrated movie recommendations between training runs.

With the movie factors fixed, a user's recommendations depend only on that user's ratings. Each
micro-batch reads those from keyed state, so it never needs to read other users' data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, inline, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.changes import apply_changes, effective_changes, latest_changes
from tastemill.operators.factors.als import FactorModel, fold_in_users
from tastemill.operators.factors.scoring import nonzero_baskets, top_picks
from tastemill.operators.ratings import (
    get_distinct_ids,
    rating_profiles,
    restrict_to_users,
)
from tastemill.plans.loading import write_changes
from tastemill.plans.models import load_model
from tastemill.sources.scratch import materialize
from tastemill.sources.store import TableStore
from tastemill.streaming.users import UserRecords


def track_top_picks(
    changes: DataFrame, store: TableStore, k: int = 10, every: str | None = None
) -> StreamingQuery:
    """Apply a change feed to ``ratings`` and maintain each user's top ``k`` movies in ``picks``.

    The store must contain ``ratings`` and a factor model. Regardless of batch boundaries, the
    result matches folding the current ratings into the model. A new user gets recommendations after
    first rating a movie known to the model, and loses them if all such ratings are deleted.

    A full refresh runs on the first start, and on restart if ``k`` changed, the model was retrained
    or another job modified the ratings. Otherwise only users with effective changes are refreshed.
    """
    model = load_model(store)

    def get_input_fingerprint() -> list:
        return [k, *store.revision(["movie_factors", "ratings"])]

    if store.notes.get("picks_of") != get_input_fingerprint():
        with store.transaction(picks_of=get_input_fingerprint()):
            store.replace(
                "picks", _build_recommendation_lists(model, store.read("ratings"), k)
            )
    state = UserRecords(store, ["ratings"], rating_profiles)

    def write_batch(batch: DataFrame, records: DataFrame) -> None:
        stored_ratings = records.select("user_id", inline("profile"))
        batch_changes = materialize(effective_changes(stored_ratings, batch))
        if batch_changes.isEmpty():
            return
        users = get_distinct_ids(batch_changes, "user_id")
        ratings = materialize(
            apply_changes(
                *restrict_to_users(batch_changes, stored_ratings), batch_changes
            )
        )
        store.upsert(
            "picks",
            users.join(
                _build_recommendation_lists(model, ratings, k), "user_id", "left"
            ),
            ["user_id"],
        )
        write_changes(store, batch_changes)
        state.update(users.join(rating_profiles(ratings), "user_id", "left"))
        store.notes["picks_of"] = get_input_fingerprint()

    return state.start(changes, latest_changes(changes), write_batch, every)


def read_recommendations(store: TableStore) -> DataFrame:
    """Read the output of ``track_top_picks`` as ``user_id, rank, movie_id, prediction``."""
    return store.read("picks").select("user_id", inline("picks"))


def _build_recommendation_lists(
    model: FactorModel, ratings: DataFrame, k: int
) -> DataFrame:
    """Build one row per user, so upserting a shorter list leaves no stale recommendations."""
    users = materialize(
        fold_in_users(model, ratings).join(nonzero_baskets(ratings), "user_id")
    )
    sorted_picks = sort_array(collect_list(struct("rank", "movie_id", "prediction")))
    return (
        top_picks(users, model.movies, k=k)
        .groupBy("user_id")
        .agg(sorted_picks.alias("picks"))
    )
