"""Alternating least squares on the zero-filled rating matrix.

For a rating matrix R of U users by M movies, the factors P and Q minimise
``|R - PQ'|^2 + reg * (M |P|^2 + U |Q|^2)``. Unrated cells count as 0, so scores rank movies but
are not on the rating scale; the ``observed`` module fits the rated cells only.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat

from tastemill.functions.kernels.batches import to_vectors
from tastemill.functions.kernels.twister import recurrence, stream_after
from tastemill.functions.vectors import init_random_vector, zeros
from tastemill.operators.encoding import dense_index
from tastemill.operators.factors.algebra import (
    gram,
    rating_sums,
    ridge_inverse,
    transform_factors,
    filter_valid_vectors,
)
from tastemill.operators.factors.blocks import RatingBlocks
from tastemill.operators.joins import Lookup
from tastemill.operators.ratings import get_distinct_ids, partition_ratings_by_user
from tastemill.sources.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_ITERATIONS = 5


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters: number of latent factors, ridge penalty and initialisation seed."""

    rank: int = 5
    reg: float = 0.01
    seed: int = 42

    def __post_init__(self) -> None:
        if self.rank < 1 or not self.reg > 0:
            raise ValueError(
                f"rank and reg must be positive, not {self.rank} and {self.reg}"
            )


DEFAULT_SETTINGS = AlsSettings()


@dataclass(frozen=True)
class FactorModel:
    """User and movie factor tables, with their training settings and iteration count."""

    users: DataFrame
    movies: Lookup
    settings: AlsSettings
    iterations: int


class IterationMetrics(NamedTuple):
    """RMSE over all cells and objective value after an iteration (zero-based)."""

    iteration: int
    rmse: float
    objective: float


def init_factors(
    ratings: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Initialise each user's factors deterministically from only their id and the seed."""
    initial_factors = init_random_vector("user_id", settings.rank, settings.seed)
    return get_distinct_ids(ratings, "user_id").withColumn("factors", initial_factors)


def init_factors_numpy(
    ratings: DataFrame, settings: AlsSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Initialise user factors from NumPy's seeded RNG, drawing in id order after all movies.

    This reproduces single-machine models initialised the same way. Each task advances the RNG to
    its users' offset. Adding a user shifts all later ones, so prefer ``init_factors`` for new code.
    """
    rank = settings.rank
    seed = settings.seed
    polynomial = recurrence()
    n_movies = get_distinct_ids(ratings, "movie_id").count()

    def generate_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng, next_offset = None, None
        for batch in batches:
            offsets = n_movies + batch["user_idx"].to_numpy()
            vectors = []
            for run in np.split(offsets, np.flatnonzero(np.diff(offsets) != 1) + 1):
                if run[0] != next_offset:
                    rng = stream_after(seed, int(run[0]) * rank, polynomial)
                vectors.append(rng.rand(len(run), rank))
                next_offset = run[-1] + 1
            yield batch.set_column(1, "factors", to_vectors(np.vstack(vectors)))

    sorted_users = dense_index(ratings, "user").sortWithinPartitions("user_idx")
    return sorted_users.mapInArrow(
        generate_factors, "user_id long, factors array<double>"
    )


class AlsTrainer:
    """Runs ALS iterations, each in a single pass over the rating blocks.

    Ratings need not be cleaned first: a single shuffle by user both cleans and co-locates them.
    Multiple ``settings`` are trained in the same passes by concatenating their factor vectors.
    Users with a valid vector in ``init`` are warm-started from it. The rest get seeded random
    factors, or zeros if ``seed_missing`` is false.
    """

    def __init__(
        self,
        ratings: DataFrame,
        settings: Sequence[AlsSettings] = (DEFAULT_SETTINGS,),
        init: DataFrame | None = None,
        seed_missing: bool = True,
        iterations_done: int = 0,
    ) -> None:
        self.settings = settings
        self.iterations = iterations_done
        ranks = [config.rank for config in settings]
        self.components = [
            slice(end - rank, end) for rank, end in zip(ranks, accumulate(ranks))
        ]
        dim_to_model = np.repeat(np.arange(len(settings)), ranks)
        self._same_model = dim_to_model[:, None] == dim_to_model
        self._reg = np.repeat([config.reg for config in settings], ranks)

        self._matrix = RatingBlocks(
            _with_initial_factors(ratings, settings, init, seed_missing), sum(ranks)
        )
        self.n_users, self.n_movies = self._matrix.n_users, self._matrix.n_movies
        self._sums, self._user_gram = self._matrix.first_products()

    def step(self) -> None:
        """Run one iteration: update the movie factors, then the user factors."""
        self._movies = self._sums.times(self._inverse(self._user_gram, self.n_users))
        self._movie_gram = self._movies.gram()
        # Applying the inverse to the movies first reduces each user update to a weighted sum.
        self._weights = self._movies.times(
            self._inverse(self._movie_gram, self.n_movies)
        )
        self._sums, self._user_gram = self._matrix.products(self._weights)
        self.iterations += 1

    def factors(self, keep_baskets: bool = False) -> tuple[DataFrame, Lookup]:
        """Return the user and movie factors after the latest step, concatenated across models."""
        users = self._matrix.user_factors(self._weights, keep_baskets)
        return users, self._matrix.movie_lookup(self._movies)

    def progress(self, model_idx: int = 0) -> IterationMetrics:
        """Compute one model's metrics after the latest step, using only the Gram matrices."""
        dims = self.components[model_idx]
        reg = self.settings[model_idx].reg
        n_users, n_movies = self.n_users, self.n_movies
        user_penalty = reg * n_movies * np.trace(self._user_gram[dims, dims])
        movie_penalty = reg * n_users * np.trace(self._movie_gram[dims, dims])
        # P solves its normal equations, so the inner product <R, PQ'> is |PQ'|^2 + user_penalty.
        explained = self.squared_scores(model_idx) + 2 * user_penalty
        sse = max(0.0, self._matrix.squared_ratings - explained)
        rmse = math.sqrt(sse / max(1, n_users * n_movies))
        return IterationMetrics(
            self.iterations - 1, rmse, float(sse + user_penalty + movie_penalty)
        )

    def squared_scores(self, model_idx: int = 0) -> float:
        """Return one model's sum of squared scores, ``|PQ'|^2``."""
        dims = self.components[model_idx]
        return float(np.sum(self._user_gram[dims, dims] * self._movie_gram[dims, dims]))

    def model(self, model_idx: int = 0, keep_baskets: bool = False) -> FactorModel:
        """Return the model at ``model_idx`` after the latest step."""
        settings, (users, movies) = self.settings[model_idx], self.factors(keep_baskets)
        model_factors = F.slice(
            "factors", self.components[model_idx].start + 1, settings.rank
        ).alias("factors")
        users = materialize(users.withColumn("factors", model_factors))
        return FactorModel(
            users, movies.select("movie_id", model_factors), settings, self.iterations
        )

    def _inverse(self, gram_matrix: np.ndarray, n_vectors: int) -> np.ndarray:
        return ridge_inverse(gram_matrix * self._same_model, n_vectors, self._reg)


def fit_als(
    ratings: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
    iterations: int = DEFAULT_ITERATIONS,
    init: DataFrame | None = None,
    keep_baskets: bool = False,
) -> FactorModel:
    """Train for a fixed number of iterations, logging the matrix shape and per-iteration RMSE.

    With ``keep_baskets``, the user table also includes the ``movies`` each user gave a non-zero
    rating, so scoring does not have to re-read the ratings.
    """
    if iterations < 1:
        raise ValueError(f"training needs at least one iteration, not {iterations}")
    trainer = AlsTrainer(ratings, [settings], init)
    log_args = (trainer.n_movies, trainer.n_users, settings.rank, iterations)
    log.info("Factorising %d movies by %d users at rank %d in %d iterations", *log_args)
    for iteration in range(iterations):
        trainer.step()
        log.info(
            "Iteration %d: RMSE %.4f over all cells", iteration, trainer.progress().rmse
        )
    return trainer.model(keep_baskets=keep_baskets)


def fit_implicit_als(
    baskets: DataFrame, settings: AlsSettings, iterations: int = DEFAULT_ITERATIONS
) -> FactorModel:
    """Train on binary implicit feedback: 1 for every movie in a basket, and 0 elsewhere."""
    interactions = baskets.selectExpr(
        "user_id", "explode(movies) AS movie_id", "1D AS rating"
    )
    return fit_als(interactions, settings, iterations)


def fit_until_converged(
    ratings: DataFrame,
    settings: AlsSettings = DEFAULT_SETTINGS,
    tolerance: float = 1e-4,
    min_iterations: int = DEFAULT_ITERATIONS,
    max_iterations: int = 20,
) -> tuple[FactorModel, list[IterationMetrics]]:
    """Train until the relative decrease in the objective is at most ``tolerance``."""
    history: list[IterationMetrics] = []
    trainer = AlsTrainer(ratings, [settings])
    for _ in range(max(1, max_iterations)):
        trainer.step()
        if trainer.n_users == 0:
            break
        history.append(trainer.progress())
        if len(history) >= max(2, min_iterations):
            previous = history[-2].objective
            current = history[-1].objective
            if previous - current <= tolerance * previous:
                break
    return trainer.model(), history


def fold_in_users(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Compute factors for the users in ``ratings`` who rated at least one movie in the model."""
    rank = model.settings.rank
    reg = model.settings.reg
    sums = rating_sums(model.movies.attach(ratings, ["movie_id"]), "user_id", rank)
    return transform_factors(sums, ridge_inverse(*gram(model.movies.table, rank), reg))


def _with_initial_factors(
    ratings: DataFrame,
    settings: Sequence[AlsSettings],
    init: DataFrame | None,
    seed_missing: bool,
) -> DataFrame:
    """Return clean ratings, partitioned and sorted by user, with initial user ``factors``."""
    total_rank = sum(config.rank for config in settings)
    random_factors = concat(
        *(
            init_random_vector("user_id", config.rank, config.seed)
            for config in settings
        )
    )
    initial_factors = random_factors if seed_missing else zeros(total_rank)
    typed = ratings.selectExpr("bigint(user_id)", "bigint(movie_id)", "double(rating)")
    df = partition_ratings_by_user(typed)
    if init is not None:
        df = df.join(
            filter_valid_vectors(init, total_rank).hint("merge"), "user_id", "left"
        )
        df = df.sortWithinPartitions("user_id")
        initial_factors = coalesce("factors", initial_factors)
    return df.select(*typed.columns, initial_factors.alias("factors"))
