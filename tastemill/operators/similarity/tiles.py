"""Compare each group's probes with its members in tiles of bounded size.

Candidate pairs are never materialized as rows: Spark co-locates a tile's baskets, and the task
emits only the top-k matches for each probe.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, xxhash64

from tastemill.functions.kernels.batches import group_starts, rebatch_by_key
from tastemill.functions.kernels.sets import top_matches_per_group, top_jaccard
from tastemill.operators.joins import repartition_and_sort, repartition_for_compute
from tastemill.operators.similarity.pairs import MATCH_COLUMNS

_COMPARISON_COLUMNS = ["user_id", "movies", "size", "is_probe", "is_member"]
_BATCH_ROWS = 16_384


def tile_matches(
    df: DataFrame, tile_keys: Sequence[str], k: int, n_full_tiles: int = 0
) -> DataFrame:
    """Return ``user_id, other_id, jaccard`` for each probe's top ``k`` members in the same tile.

    Rows are flagged ``is_probe`` and ``is_member``. ``movies`` may be a subset of a basket of
    ``size`` movies, in which case the similarity counts only the overlap between the subsets.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, tile_keys, _BATCH_ROWS):
            tile_sizes = np.diff(group_starts(batch, tile_keys), append=len(batch))
            multi_row_tiles = batch.filter(np.repeat(tile_sizes > 1, tile_sizes))
            if matches := list(
                top_jaccard(
                    multi_row_tiles, group_starts(multi_row_tiles, tile_keys), k
                )
            ):
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*matches)], MATCH_COLUMNS
                )

    # Sort by a hash first so that almost every comparison is resolved on a single number.
    sort_keys = [xxhash64(*tile_keys), *tile_keys, desc("user_id")]
    tiles = repartition_for_compute(
        df.select(*tile_keys, *_COMPARISON_COLUMNS), *tile_keys, n_tiles=n_full_tiles
    )
    return tiles.sortWithinPartitions(*sort_keys).mapInArrow(
        match_batches, "user_id long, other_id long, jaccard double"
    )


def match_lists(matches: DataFrame, k: int, n_matches: int = 0) -> DataFrame:
    """Return ``user_id, matches``, with each user's top ``k`` ``other_id, jaccard`` as an array.

    Ties go to the larger id, and duplicate pairs keep their highest similarity. The task count
    scales with ``n_matches``, the estimated row count, and each task ranks users in small batches.
    """

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, ["user_id"], _BATCH_ROWS):
            starts = group_starts(batch, ["user_id"])
            user_ids = batch["user_id"].take(starts).combine_chunks()
            yield pa.record_batch(
                {
                    "user_id": user_ids,
                    "matches": top_matches_per_group(batch, starts, k),
                }
            )

    typed_matches = matches.selectExpr(
        "bigint(user_id)", "bigint(other_id)", "double(jaccard)"
    )
    return repartition_and_sort(typed_matches, "user_id", n_matches).mapInArrow(
        rank_batches,
        "user_id long, matches array<struct<other_id: long, jaccard: double>>",
    )


def get_top_k_matches(matches: DataFrame, k: int, n_matches: int = 0) -> DataFrame:
    """Explode ``match_lists`` into one ``user_id, other_id, jaccard, rank`` row per match."""
    return (
        match_lists(matches, k, n_matches)
        .selectExpr("user_id", "posexplode(matches) AS (position, match)")
        .selectExpr("user_id", "match.*", "position + 1L AS rank")
    )
