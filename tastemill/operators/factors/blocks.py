"""The rating matrix R partitioned into user blocks, and the matrix products used in training.

Ratings are shuffled by user once and packed into blocks. Each pass then reads a block in place,
computes its user factors ``P = RW`` from per-movie weights W, and emits partial sums of ``R'P`` and
``P'P``. This produces one row per movie per block, so popular movies do not cause skew.

Weights are broadcast when the catalogue fits within the broadcast limit, and joined to the blocks
otherwise.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode

from tastemill.functions.kernels.batches import (
    flatten,
    group_starts,
    to_vectors,
    rebatch_by_key,
)
from tastemill.functions.sets import collect_in_order
from tastemill.functions.vectors import weighted_sum
from tastemill.operators.factors.algebra import gram, transform_factors
from tastemill.operators.joins import Lookup
from tastemill.sources.scratch import materialize

BLOCK_RATINGS = 262_144

# CSR layout: ``slots`` holds each rating's index in ``movie_ids``; ``starts`` holds user offsets.
_BLOCK_SCHEMA = (
    "user_ids array<long>, starts array<long>, movie_ids array<long>, slots array<int>, "
    "ratings array<double>, start_factors array<double>, squared_ratings array<double>"
)

Block = dict[str, np.ndarray]
BlockMatrix = Callable[[Block], np.ndarray]


@dataclass(frozen=True)
class BroadcastVectors:
    """Per-movie vectors for a catalogue that is small enough to broadcast."""

    spark: SparkSession
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def from_totals(
        cls, totals: DataFrame, width: int
    ) -> tuple[BroadcastVectors, np.ndarray]:
        """Extract ``R'P`` and ``P'P`` from the aggregated totals of one pass."""
        rows = totals.toArrow().sort_by(
            [("is_gram", "descending"), ("id", "ascending")]
        )
        matrix = flatten(rows["factors"])[0].reshape(-1, width)
        movie_sums = cls(
            totals.sparkSession, rows["id"].to_numpy()[width:], matrix[width:]
        )
        return movie_sums, matrix[:width] if len(rows) else np.zeros((width, width))

    def times(self, matrix: np.ndarray) -> BroadcastVectors:
        """Multiply each vector by ``matrix``."""
        return BroadcastVectors(self.spark, self.ids, self.matrix @ matrix.T)

    def beside(self, other: BroadcastVectors) -> BroadcastVectors:
        """Concatenate each movie's vector with its vector in ``other``."""
        return BroadcastVectors(
            self.spark, self.ids, np.hstack([self.matrix, other.matrix])
        )

    def gram(self) -> np.ndarray:
        """Return the Gram matrix, the sum of the vectors' outer products."""
        return self.matrix.T @ self.matrix

    def table(self) -> DataFrame:
        """Return the vectors as a ``movie_id, factors`` DataFrame."""
        rows = pa.table({"movie_id": self.ids, "factors": to_vectors(self.matrix)})
        return materialize(self.spark.createDataFrame(rows).coalesce(1))

    def deliver(self, blocks: DataFrame) -> tuple[DataFrame, BlockMatrix]:
        """Return the blocks and a function that reads a block's vectors from the broadcast."""
        broadcast = self._broadcast

        def get_block_vectors(block: Block) -> np.ndarray:
            ids, matrix = broadcast.value
            return matrix[np.searchsorted(ids, block["movie_ids"])]

        return blocks, get_block_vectors

    def release(self) -> None:
        """Unpersist the broadcast on the executors. Spark resends it if a later pass needs it."""
        self._broadcast.unpersist()

    @cached_property
    def _broadcast(self) -> Broadcast:
        return self.spark.sparkContext.broadcast((self.ids, self.matrix))


@dataclass(frozen=True)
class JoinedVectors:
    """Per-movie vectors for a catalogue of any size, with the ``BroadcastVectors`` interface."""

    rows: DataFrame
    width: int

    @classmethod
    def from_totals(
        cls, totals: DataFrame, width: int
    ) -> tuple[JoinedVectors, np.ndarray]:
        """Extract ``R'P`` and ``P'P`` from the aggregated totals of one pass."""
        totals = materialize(totals)
        _, user_gram = BroadcastVectors.from_totals(totals.filter("is_gram"), width)
        movie_sums = totals.filter("NOT is_gram").selectExpr(
            "id AS movie_id", "factors"
        )
        return cls(movie_sums, width), user_gram

    def times(self, matrix: np.ndarray) -> JoinedVectors:
        """Multiply each vector by ``matrix``."""
        return JoinedVectors(
            materialize(transform_factors(self.rows, matrix)), len(matrix)
        )

    def beside(self, other: JoinedVectors) -> JoinedVectors:
        """Concatenate each movie's vector with its vector in ``other``."""
        joined = self.rows.join(
            other.rows.toDF("movie_id", "more").hint("merge"), "movie_id"
        )
        concatenated = joined.select(
            "movie_id", concat("factors", "more").alias("factors")
        )
        return JoinedVectors(materialize(concatenated), self.width + other.width)

    def gram(self) -> np.ndarray:
        """Return the Gram matrix, the sum of the vectors' outer products."""
        return gram(self.rows, self.width)[0]

    def table(self) -> DataFrame:
        """Return the vectors as a ``movie_id, factors`` DataFrame."""
        return self.rows

    def deliver(self, blocks: DataFrame) -> tuple[DataFrame, BlockMatrix]:
        """Return the blocks joined to their movie vectors, and a function that reads them."""
        keyed_blocks = blocks.withColumn("block", col("user_ids")[0])
        block_vectors = (
            keyed_blocks.select("block", explode("movie_ids").alias("movie_id"))
            .join(self.rows.hint("merge"), "movie_id")
            .groupBy("block")
            .agg(F.flatten(collect_in_order("factors", "movie_id")).alias("vectors"))
        )
        joined = keyed_blocks.join(block_vectors.hint("merge"), "block").drop("block")
        return joined, lambda block: block["vectors"].reshape(
            len(block["movie_ids"]), -1
        )

    def release(self) -> None:
        """Do nothing, since joined vectors are not cached on the executors."""


MovieVectors = BroadcastVectors | JoinedVectors


class RatingBlocks:
    """Ratings packed into blocks. Input must be grouped by user and include initial ``factors``."""

    def __init__(self, ratings: DataFrame, width: int) -> None:
        self._width = width
        self._blocks = materialize(_pack_blocks(ratings))
        self.n_users, self.squared_ratings = self._blocks.selectExpr(
            "coalesce(sum(size(user_ids)), 0)", "coalesce(sum(squared_ratings[0]), 0)"
        ).collect()[0]
        self._first_totals = Lookup.of(
            self._totals(
                self._blocks, lambda block: block["start_factors"].reshape(-1, width)
            )
        )
        self.n_movies = max(0, self._first_totals.n_rows - width)
        self._vectors = (
            BroadcastVectors if self._first_totals.is_small else JoinedVectors
        )

    def first_products(self) -> tuple[MovieVectors, np.ndarray]:
        """Return ``R'P`` and ``P'P`` for the initial user factors."""
        return self._vectors.from_totals(self._first_totals.table, self._width)

    def products(self, weights: MovieVectors) -> tuple[MovieVectors, np.ndarray]:
        """Compute ``R'P`` and ``P'P`` for ``P = RW`` in a single pass."""
        products = self._vectors.from_totals(
            self._totals(*self._weighted(weights)), self._width
        )
        weights.release()
        return products

    def user_factors(
        self, weights: MovieVectors, keep_baskets: bool = False
    ) -> DataFrame:
        """Return ``RW`` as ``user_id, factors``, plus the rated ``movies`` if ``keep_baskets``."""

        def build_user_batch(block: Block, factors: np.ndarray) -> pa.RecordBatch:
            columns = {"user_id": block["user_ids"], "factors": to_vectors(factors)}
            if keep_baskets:
                rated_idx = np.flatnonzero(block["ratings"])
                offsets = np.append(
                    np.searchsorted(rated_idx, block["starts"]), len(rated_idx)
                )
                movies = block["movie_ids"][block["slots"][rated_idx]]
                columns["movies"] = pa.ListArray.from_arrays(offsets, movies)
            return pa.record_batch(columns)

        schema = (
            "user_id long, factors array<double>"
            + ", movies array<long>" * keep_baskets
        )
        return _map_blocks(*self._weighted(weights), build_user_batch, schema)

    def movie_lookup(self, vectors: MovieVectors) -> Lookup:
        """Wrap the movie vectors in a ``Lookup``, reusing the known size statistics."""
        return Lookup(vectors.table(), self.n_movies, self._first_totals.n_bytes)

    def _weighted(self, weights: MovieVectors) -> tuple[DataFrame, BlockMatrix]:
        blocks, get_weights = weights.deliver(self._blocks.drop("start_factors"))

        def compute_factors(block: Block) -> np.ndarray:
            terms = (
                weight[block["slots"]] * block["ratings"]
                for weight in get_weights(block).T
            )
            return np.column_stack(
                [np.add.reduceat(term, block["starts"]) for term in terms]
            )

        return blocks, compute_factors

    def _totals(self, blocks: DataFrame, get_factors: BlockMatrix) -> DataFrame:
        """Aggregate the rows of ``R'P`` by movie ``id`` and of ``P'P`` by component ``id``."""

        def compute_partial_sums(block: Block, factors: np.ndarray) -> pa.RecordBatch:
            n_ratings = np.diff(block["starts"], append=len(block["ratings"]))
            terms = (
                np.repeat(factor, n_ratings) * block["ratings"] for factor in factors.T
            )
            movie_sums = np.column_stack(
                [np.bincount(block["slots"], term) for term in terms]
            )
            rows = np.vstack([movie_sums, factors.T @ factors])
            ids = np.concatenate([block["movie_ids"], np.arange(factors.shape[1])])
            is_gram = np.arange(len(rows)) >= len(movie_sums)
            return pa.record_batch(
                {"is_gram": is_gram, "id": ids, "factors": to_vectors(rows)}
            )

        schema = "is_gram boolean, id long, factors array<double>"
        return (
            _map_blocks(blocks, get_factors, compute_partial_sums, schema)
            .groupBy("is_gram", "id")
            .agg(weighted_sum("1", "factors", self._width).alias("factors"))
        )


def _pack_blocks(ratings: DataFrame) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, ["user_id"], BLOCK_RATINGS):
            starts = group_starts(rows, ["user_id"])
            values = rows["rating"].to_numpy()
            movie_ids, movie_idx = np.unique(
                rows["movie_id"].to_numpy(), return_inverse=True
            )
            block = {
                "user_ids": rows["user_id"].to_numpy()[starts],
                "starts": starts,
                "movie_ids": movie_ids,
                "slots": movie_idx.astype(np.int32),
                "ratings": values,
                "start_factors": flatten(rows["factors"].take(starts))[0],
                "squared_ratings": np.array([values @ values]),
            }
            yield pa.record_batch(
                {name: to_vectors(array[None]) for name, array in block.items()}
            )

    return ratings.mapInArrow(pack_partition, _BLOCK_SCHEMA)


def _map_blocks(
    blocks: DataFrame,
    get_factors: BlockMatrix,
    build_batch: Callable[[Block, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                block = {
                    name: np.asarray(batch[name][row].values)
                    for name in batch.column_names
                }
                yield build_batch(block, get_factors(block))

    return blocks.mapInArrow(map_partition, schema)
