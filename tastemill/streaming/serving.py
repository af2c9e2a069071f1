"""Streaming jobs that serve each event exactly once using stored rules, neighbors or factors."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tastemill.operators.changes import added_ratings
from tastemill.operators.factors.scoring import score_requests
from tastemill.operators.mining.rules import (
    index_rules_by_trigger,
    recommend_for_events,
)
from tastemill.operators.ratings import RATING_KEYS
from tastemill.operators.similarity.predictions import (
    lookup_predictions,
    offers_by_user,
)
from tastemill.plans.models import load_model
from tastemill.sources.store import TableStore
from tastemill.streaming.factors import build_model_records, split_model_records
from tastemill.streaming.users import UserRecords


def suggest_next_movies(
    changes: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append the best matching association rule for each new rating to ``suggestions``.

    The store must contain ``rules`` and ``baskets``, which are static while the query runs.
    """
    rule_index = index_rules_by_trigger(store.read("rules"))

    def write_batch(batch: DataFrame, baskets: DataFrame) -> None:
        suggestions = recommend_for_events(batch, baskets, rule_index)
        store.append("suggestions", suggestions.drop("movie_id"))

    state = UserRecords(store, ["baskets"], lambda baskets: baskets)
    events = added_ratings(changes).select("change_id", *RATING_KEYS)
    return state.start(events, events.dropDuplicates(["change_id"]), write_batch, every)


def answer_requests(
    requests: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append ``request_id, status, prediction`` for each new request to the ``answers`` table.

    The store must contain a factor model and the ``ratings`` table it was trained on.
    """
    model = load_model(store)

    def write_batch(batch: DataFrame, records: DataFrame) -> None:
        ratings, user_factors = split_model_records(records)
        predictions = score_requests(batch, replace(model, users=user_factors), ratings)
        store.append("answers", predictions.drop(*RATING_KEYS))

    return build_model_records(store).start(
        requests, _deduplicate_requests(requests), write_batch, every
    )


def answer_from_neighbors(
    requests: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Append ``request_id, status, prediction, n_raters`` for each new request to ``answers``.

    The store must contain ``neighbors`` and ``ratings``. Neighbor ratings are pre-aggregated in
    each user's state, so a request needs one lookup regardless of how many users share a neighbor.
    Tables updated by ``refresh_neighbors`` take effect when the query restarts.
    """

    def write_batch(batch: DataFrame, user_predictions: DataFrame) -> None:
        store.append(
            "answers", lookup_predictions(batch, user_predictions).drop(*RATING_KEYS)
        )

    state = UserRecords(store, ["neighbors", "ratings"], offers_by_user)
    return state.start(requests, _deduplicate_requests(requests), write_batch, every)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", *RATING_KEYS).dropDuplicates(["request_id"])
