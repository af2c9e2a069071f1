"""Model persistence, and jobs that resume or update a saved model."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame

from tastemill.operators.blending import BlendModel, Ingredients
from tastemill.operators.factors.als import (
    DEFAULT_ITERATIONS,
    DEFAULT_SETTINGS,
    AlsSettings,
    AlsTrainer,
    FactorModel,
    fit_als,
    fold_in_users,
)
from tastemill.operators.factors.observed import ObservedModel, RatingScale
from tastemill.operators.joins import Lookup
from tastemill.sources.store import TableStore

# Online learning derives this table from the user factors, so any other change to them drops it.
MOVIE_SUMS = "movie_sums"

_BLEND_TABLES = ("centred", "user_offsets", "neighbors")


def save_model(store: TableStore, model: FactorModel) -> None:
    """Overwrite both factor tables and the model parameters in a single commit."""
    with store.transaction():
        _write_model(store, model)


def load_model(store: TableStore) -> FactorModel:
    """Load the model written by ``save_model``."""
    settings = AlsSettings(**store.notes["settings"])
    return FactorModel(*_read_factor_tables(store), settings, store.notes["iterations"])


def train_with_checkpoints(
    store: TableStore,
    ratings: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
    iterations: int = DEFAULT_ITERATIONS,
    init: DataFrame | None = None,
) -> FactorModel:
    """Train up to a total of ``iterations``, checkpointing the model after each iteration.

    Training resumes from the saved model if there is one. Otherwise factors are initialized from
    the seeded formula, or from ``init`` if given, using zeros for users without a valid vector.
    """
    store.pin(settings=asdict(settings))
    completed_iterations = store.notes.get("iterations", 0)
    if completed_iterations < iterations:
        initial_factors = store.read("user_factors") if completed_iterations else init
        trainer = AlsTrainer(
            ratings,
            [settings],
            initial_factors,
            init is None,
            iterations_done=completed_iterations,
        )
        while trainer.iterations < iterations:
            trainer.step()
            save_model(
                store, FactorModel(*trainer.factors(), settings, trainer.iterations)
            )
    return load_model(store)


def refit_model(
    store: TableStore, ratings: DataFrame, iterations: int = 2
) -> FactorModel:
    """Refit the saved model on updated ratings, warm-starting from its user factors."""
    previous_model = load_model(store)
    model = fit_als(
        ratings, previous_model.settings, iterations, init=previous_model.users
    )
    save_model(store, replace(model, iterations=previous_model.iterations + iterations))
    return load_model(store)


def add_new_users(store: TableStore, ratings: DataFrame) -> DataFrame:
    """Append and return factors for the users in ``ratings`` who are not in the saved model."""
    model = load_model(store)
    new_user_factors = fold_in_users(
        model, ratings.join(model.users, "user_id", "anti")
    )
    with store.transaction():
        store.drop(MOVIE_SUMS)
        return store.append("user_factors", new_user_factors)


def save_observed_model(store: TableStore, model: ObservedModel) -> None:
    """Overwrite the saved observed-ratings model in a single commit."""
    with store.transaction(rank=model.rank, scale=model.scale._asdict()):
        store.replace("user_factors", model.users)
        store.replace("movie_factors", model.movies.table)


def load_observed_model(store: TableStore) -> ObservedModel:
    """Load the model written by ``save_observed_model``."""
    scale = RatingScale(**store.notes["scale"])
    return ObservedModel(*_read_factor_tables(store), store.notes["rank"], scale)


def save_blend(store: TableStore, blend: BlendModel) -> None:
    """Overwrite the blend's learned weights and all its components in a single commit."""
    with store.transaction(weights=blend.weights, scale=blend.scale._asdict()):
        for name in _BLEND_TABLES:
            store.replace(name, getattr(blend.ingredients, name))
        store.replace("movie_offsets", blend.ingredients.movie_offsets.table)
        _write_model(store, blend.ingredients.model)


def load_blend(store: TableStore) -> BlendModel:
    """Load the blend model written by ``save_blend``."""
    components = Ingredients(
        **{name: store.read(name) for name in _BLEND_TABLES},
        movie_offsets=Lookup.measured(store.read("movie_offsets")),
        model=load_model(store),
    )
    return BlendModel(
        components, store.notes["weights"], RatingScale(**store.notes["scale"])
    )


def _write_model(store: TableStore, model: FactorModel) -> None:
    store.replace("user_factors", model.users.select("user_id", "factors"))
    store.replace("movie_factors", model.movies.table)
    store.drop(MOVIE_SUMS)
    store.notes.update(settings=asdict(model.settings), iterations=model.iterations)


def _read_factor_tables(store: TableStore) -> tuple[DataFrame, Lookup]:
    return store.read("user_factors"), Lookup.measured(store.read("movie_factors"))
