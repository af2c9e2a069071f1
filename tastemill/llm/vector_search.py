"""Exact top-k inner product search, using columnar branch and bound within size-limited tiles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    explode,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    transform,
    when,
)

from tastemill.functions.numbers import is_finite
from tastemill.llm.kernels.vertical import TileSearch, to_column_matrix
from tastemill.operators.joins import assign_grid_tiles, get_parallelism
from tastemill.operators.ranking import top_k
from tastemill.sources.scratch import materialize

# Target number of vector components per side of a tile (16 MiB as doubles).
TILE_VALUES = 1 << 21

# Tiles are shrunk to use idle cores, but keep enough candidates for pruning to be worthwhile.
MIN_TILE_CANDIDATES = 4096

TILES_PER_TASK = 16

_FOUND = ["row", "query_id", "vec_id", "score", "is_own"]


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, or null if it is not finite."""
    return transform(
        vector, lambda x: when(is_finite(x), floor(x.cast("double") * scale))
    )


def top_inner_products(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k``, excluding its self-match.

    Both inputs have an integer ``vec_id`` and an integer ``vector``. Ties go to the smaller id, and
    a query with fewer than ``k`` candidates returns them all. Each pair of query and candidate
    blocks is scored in one tile, so nothing is broadcast and a tile emits only a few rows per query.

    Rows with a null id, vector or component are dropped. All others are kept, including duplicate
    ids; a self-match is a single candidate with the query's id and vector. Shorter vectors are
    zero-padded, and scores saturate at the 64-bit limits. If either input is empty, so is the
    result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    vectors_df = _prepare_vectors(queries, True).union(
        _prepare_vectors(candidates, False)
    )
    vectors_df = materialize(
        vectors_df.withColumn("row", monotonically_increasing_id())
    )
    n_queries, n_candidates, n_dimensions = vectors_df.selectExpr(
        "count_if(is_query)", "count_if(NOT is_query)", "greatest(max(size(vector)), 1)"
    ).first()

    def search_tile(tile):
        tile_queries = tile.filter(tile["is_query"])
        tile_candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
        matches = np.empty((len(_FOUND), 0), np.int64)
        if len(tile_queries) and len(tile_candidates):
            query_matrix, candidate_matrix = (
                to_column_matrix(side["vector"], n_dimensions)
                for side in (tile_queries, tile_candidates)
            )
            query_idx, candidate_idx, scores = TileSearch(
                query_matrix, candidate_matrix
            ).best(k + 1)
            query_ids = tile_queries["id"].to_numpy()[query_idx]
            candidate_ids = tile_candidates["id"].to_numpy()[candidate_idx]
            is_self_match = query_ids == candidate_ids
            same_id_idx = np.flatnonzero(query_ids == candidate_ids)
            is_self_match[same_id_idx] = (
                query_matrix[:, query_idx[same_id_idx]]
                == candidate_matrix[:, candidate_idx[same_id_idx]]
            ).all(axis=0)
            matches = np.stack(
                [
                    tile_queries["row"].to_numpy()[query_idx],
                    query_ids,
                    candidate_ids,
                    scores,
                    is_self_match,
                ]
            )
        return pa.table(list(matches), _FOUND)

    tiles_df = _assign_tiles(
        vectors_df, n_queries, n_candidates, max(1, TILE_VALUES // n_dimensions)
    )
    schema = ", ".join(f"{name} long" for name in _FOUND)
    matches_df = tiles_df.groupBy("task", "tile").applyInArrow(search_tile, schema)
    ranked_df = top_k(
        matches_df, ["row"], [desc("score"), "vec_id", desc("is_own")], k + 1
    )
    self_match_rank = F.min(expr(f"if(is_own = 1, rank, {k + 1})")).over(
        Window.partitionBy("row")
    )
    neighbours_df = ranked_df.withColumn("own", self_match_rank).filter("rank != own")
    return neighbours_df.selectExpr(
        "query_id", "int(rank - int(rank > own)) AS rank", "vec_id", "score"
    )


def _prepare_vectors(vectors_df: DataFrame, is_query: bool) -> DataFrame:
    typed_df = vectors_df.selectExpr(
        "bigint(vec_id) AS id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = typed_df.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    return valid_df.withColumn("is_query", lit(is_query))


def _assign_tiles(
    vectors_df: DataFrame, n_queries: int, n_candidates: int, tile_rows: int
) -> DataFrame:
    """Replicate each query across one row of the tile grid, and each candidate across one column."""
    n_tasks = get_parallelism(vectors_df.sparkSession)
    height = max(1, math.ceil(n_queries / tile_rows))
    width_for_parallelism = min(
        math.ceil(n_tasks / height), n_candidates // MIN_TILE_CANDIDATES
    )
    width = max(1, math.ceil(n_candidates / tile_rows), width_for_parallelism)
    tile_ids = assign_grid_tiles("is_query", "row", lit(height), lit(width))
    n_tasks = max(min(n_tasks, height * width), height * width // TILES_PER_TASK)
    return (
        vectors_df.withColumn("tile", explode(tile_ids))
        .withColumn("task", expr(f"int(tile % {n_tasks})"))
        .repartitionById(n_tasks, "task")
    )
