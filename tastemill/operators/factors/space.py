"""Approximate nearest neighbor search and clustering of users in latent factor space."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, sqrt

from tastemill.functions.kernels.batches import group_starts, to_matrix, rebatch_by_key
from tastemill.functions.kernels.dense import nearest_rows, z_order_keys
from tastemill.functions.vectors import distance, dot
from tastemill.operators.factors.als import FactorModel
from tastemill.operators.joins import Lookup, repartition_for_compute
from tastemill.operators.ranking import with_row_number, top_k
from tastemill.sources.scratch import materialize

_CURVE_WINDOW_KEYS = ["curve", "stretch"]
_MATCH_COLUMNS = ["user_id", "other_id", "distance"]
_BATCH_ROWS = 16_384


def find_approx_factor_neighbors(
    model: FactorModel, k: int = 3, n_curves: int = 6, window_size: int = 512
) -> DataFrame:
    """Return ``user_id, rank, other_id, distance`` for ``k`` approximate neighbors per user.

    Users are sorted along ``n_curves`` randomly rotated and shifted Z-order curves, and compared by
    exact Euclidean distance within windows of about ``window_size`` consecutive users. The cost per
    user is constant regardless of density; more curves or larger windows improve recall. Windows
    are assigned by row number along the curve, so the result is independent of partitioning.
    """
    rank = model.settings.rank
    window_size = max(window_size, k + 1)
    max_norm = sqrt(F.max(dot("factors", "factors", rank)))
    n_users, radius = model.users.agg(count("*"), max_norm).collect()[0]
    rng = np.random.default_rng(model.settings.seed)
    rotations = np.linalg.qr(rng.normal(size=(n_curves, rank, rank)))[0] / (
        4 * (radius or 1.0)
    )
    shifts = rng.uniform(0.25, 0.75, size=(n_curves, rank))

    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = to_matrix(batch["factors"])
            for curve in range(n_curves):
                sort_keys = z_order_keys(points @ rotations[curve] + shifts[curve])
                curve_ids = pa.array(np.full(len(batch), curve))
                yield batch.append_column("curve", curve_ids).append_column(
                    "place", sort_keys
                )

    def find_window_neighbors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_key(batches, _CURVE_WINDOW_KEYS, _BATCH_ROWS):
            ids = rows["user_id"].to_numpy()
            points = to_matrix(rows["factors"])
            for start, end in pairwise(
                [*group_starts(rows, _CURVE_WINDOW_KEYS), len(rows)]
            ):
                user_idx, other_idx, distances = nearest_rows(points[start:end], k)
                yield pa.record_batch(
                    [ids[start + user_idx], ids[start + other_idx], distances],
                    _MATCH_COLUMNS,
                )

    keyed_users = model.users.select("user_id", "factors").mapInArrow(
        add_z_order_keys,
        "user_id long, factors array<double>, curve long, place binary",
    )
    last_window = max(0, n_users // window_size - 1)
    windows = with_row_number(
        keyed_users, ["curve", "place", "user_id"], "number"
    ).selectExpr(
        "curve",
        f"least((number - curve * {n_users}) DIV {window_size}, {last_window}) AS stretch",
        "user_id",
        "factors",
    )
    candidates = (
        repartition_for_compute(windows, *_CURVE_WINDOW_KEYS)
        .sortWithinPartitions(*_CURVE_WINDOW_KEYS, "user_id")
        .mapInArrow(
            find_window_neighbors, "user_id long, other_id long, distance double"
        )
        .repartition("user_id")
        .dropDuplicates(["user_id", "other_id"])
    )
    nearest = top_k(candidates, ["user_id"], ["distance", "other_id"], k)
    return nearest.select("user_id", "rank", "other_id", "distance")


def cluster_users(
    model: FactorModel, n_clusters: int = 8, max_iterations: int = 25
) -> DataFrame:
    """Run k-means and return each ``user_id``, its ``cluster`` and ``distance`` to the centroid."""
    rank = model.settings.rank
    mean_squared_norm = model.users.agg(avg(dot("factors", "factors", rank))).collect()[
        0
    ][0]
    if mean_squared_norm:
        k_means = KMeans(
            k=n_clusters,
            featuresCol="point",
            predictionCol="cluster",
            maxIter=max_iterations,
            tol=0.002 * math.sqrt(mean_squared_norm),
            seed=model.settings.seed,
        )
        points = model.users.withColumn("point", array_to_vector("factors"))
        assigned = materialize(k_means.fit(points).transform(points).drop("point"))
    else:
        assigned = model.users.withColumn("cluster", lit(0))
    centroid = array(*(avg(col("factors")[k]) for k in range(rank)))
    centroids = Lookup.of(assigned.groupBy("cluster").agg(centroid.alias("mean")))
    distance_col = distance("factors", "mean", rank).alias("distance")
    return centroids.attach(assigned, ["cluster"]).select(
        "user_id", col("cluster").cast("long"), distance_col
    )
