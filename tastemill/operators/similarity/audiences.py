"""Exact top-k Jaccard search over a block-partitioned inverted index.

Members (indexed baskets) are grouped by size class, and large classes are hashed into blocks. Each
task builds posting lists for a block, which probes (query baskets) scan by descending upper bound
(``kernels.postings``). Blocks are searched in the same order. A block in the probe's own size class
comes first and sets its pruning threshold, ``bar``, the similarity of its k-th best match. Other
blocks are searched only if their basket sizes can still reach that threshold.

Each basket is therefore shuffled whole, twice as a member and once per block it probes, rather than
once per movie or candidate. Candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    sequence,
    try_divide,
    when,
)

from tastemill.functions.kernels.postings import PostingLists
from tastemill.functions.numbers import hash_bucket
from tastemill.operators.joins import Lookup, assign_grid_tiles, get_parallelism
from tastemill.operators.similarity.pairs import MATCH_COLUMNS
from tastemill.operators.similarity.tiles import match_lists
from tastemill.sources.scratch import materialize

# Approximate maximum number of ratings on each side (probes and members) of a tile.
TILE_RATINGS = 1 << 20

_SMALLEST_BLOCK = 1 << 16
_VISITORS_PER_OWN_PROBE = 4
_BLOCKS_PER_TASK = 8
_MATCH_SCHEMA = "user_id long, other_id long, jaccard double"
_LARGEST_BASKET = 2**31 - 1


def search_inverted_index(
    users: DataFrame,
    k: int,
    by: Sequence[str] = (),
    known_matches: DataFrame | None = None,
    n_known: int = 0,
) -> DataFrame:
    """Return each probe's ``match_lists`` among members sharing a movie and the ``by`` columns.

    ``users`` is a materialized table of baskets flagged ``is_probe`` and ``is_member``.
    ``known_matches`` (about ``n_known`` rows) are ranked too, and raise the pruning thresholds.
    """
    size = F.size("movies")
    threshold = col("bar")
    class_keys = [*by, "size_class"]
    classified = users.withColumn("size_class", _size_class(size))
    class_stats = Lookup.of(_compute_size_class_stats(classified, class_keys))
    own_block = hash_bucket(col("width"), F.hash("user_id"))
    assigned = class_stats.attach(classified, class_keys).withColumns(
        {"block": own_block, "bar": lit(0.0)}
    )
    members = assigned.filter("is_member")
    block_keys = [*class_keys, "block"]

    initial_matches = _match_probes_to_blocks(
        assigned.filter("is_probe"), members, block_keys, k
    )
    n_initial = k * users.filter("is_probe").count()
    matches = (
        initial_matches
        if known_matches is None
        else initial_matches.union(known_matches)
    )
    top_matches = materialize(match_lists(matches, k, n_initial + n_known))

    thresholds = top_matches.selectExpr(
        "user_id", f"get(matches, {k - 1}).jaccard AS bar"
    )
    probes = (
        users.filter("is_probe").join(thresholds, "user_id", "left").fillna({"bar": 0})
    )
    size_bounds = size * threshold, least(
        try_divide(size, threshold), lit(_LARGEST_BASKET)
    )
    probe_classes = probes.withColumn(
        "size_class", explode(sequence(*map(_size_class, size_bounds)))
    )
    probe_blocks = (
        class_stats.attach(probe_classes, class_keys)
        .filter(least(col("largest") / size, size / col("smallest")) >= threshold)
        .withColumn("block", expr("explode(sequence(0, int(width) - 1))"))
        .filter((col("size_class") != _size_class(size)) | (col("block") != own_block))
    )
    matches = _match_probes_to_blocks(probe_blocks, members, block_keys, k).union(
        top_matches.selectExpr("user_id", "inline(matches)")
    )
    return match_lists(matches, k, n_initial + k * top_matches.count())


def walk_tiles(
    rows: DataFrame, tile: Sequence[str], k: int, n_blocks: int
) -> DataFrame:
    """Return ``user_id, other_id, jaccard`` for each probe's top ``k`` members in its ``tile``."""

    def search_tile(table: pa.Table) -> pa.Table:
        postings = PostingLists(table.filter(pc.invert(table["is_probe"])), k)
        return pa.table(postings.search(table.filter(table["is_probe"])), MATCH_COLUMNS)

    # Tiles are few and long-running, so assign a class's tiles to tasks round-robin, not by hash.
    n_tasks = max(get_parallelism(rows.sparkSession), n_blocks // _BLOCKS_PER_TASK)
    task = (hash_bucket(n_tasks, *tile[:-2]) + col(tile[-2]) + col(tile[-1])) % n_tasks
    tiles = rows.withColumn("task", task.cast("int")).repartitionById(n_tasks, "task")
    return tiles.groupBy("task", *tile).applyInArrow(search_tile, _MATCH_SCHEMA)


def _compute_size_class_stats(users: DataFrame, class_keys: Sequence[str]) -> DataFrame:
    """Compute each class's ``smallest`` and ``largest`` member size and block count (``width``).

    A class with few probes is split into more blocks to use idle cores, since replicating its
    probes is cheap.
    """
    member_size, probe_size = (
        when(col(role), F.size("movies")) for role in ("is_member", "is_probe")
    )
    min_block_size = greatest(
        _VISITORS_PER_OWN_PROBE * F.sum(probe_size), lit(_SMALLEST_BLOCK)
    )
    n_parallel_blocks = least(
        floor(F.sum(member_size) / min_block_size),
        lit(get_parallelism(users.sparkSession)),
    )
    n_blocks = greatest(
        ceil(F.sum(member_size) / TILE_RATINGS), n_parallel_blocks
    ).alias("width")
    size_bounds = F.min(member_size).alias("smallest"), F.max(member_size).alias(
        "largest"
    )
    return (
        users.groupBy(*class_keys)
        .agg(n_blocks, *size_bounds)
        .filter("largest IS NOT NULL")
    )


def _match_probes_to_blocks(
    probes: DataFrame, members: DataFrame, block: Sequence[str], k: int
) -> DataFrame:
    """Match probes against their assigned blocks, splitting large probe sets across tiles."""
    n_tiles = ceil(F.sum(F.size("movies")) / TILE_RATINGS).alias("height")
    probed_blocks = Lookup.of(probes.groupBy(*block).agg(n_tiles))
    columns = [*block, "bigint(user_id)", "movies", "bar"]
    combined = probes.selectExpr(*columns, "true AS is_probe").union(
        members.selectExpr(*columns, "false")
    )
    tiles = assign_grid_tiles("is_probe", "user_id", col("height"), lit(1))
    tiled = (
        probed_blocks.attach(combined, block)
        .withColumn("tile", explode(tiles))
        .drop("height")
    )
    return walk_tiles(tiled, [*block, "tile"], k, probed_blocks.n_rows)


def _size_class(size: Column) -> Column:
    """Map a basket size to its size class. Each class starts at a power of four."""
    return floor(log2(greatest(size, lit(1)) + 0.5) / 2)
