"""Depth-first itemset mining over projected databases (Han, Pei and Yin, 2000; Li et al., 2008).

Movies are ordered by ascending support, and an itemset's first movie is its *prefix*. Itemsets
that share a prefix are mined from its *projection*: the suffixes of the baskets that contain it.
A task mines a projection to any depth, so the number of passes is independent of itemset size.

A *hot* prefix has too many baskets or itemsets for one task; the empty prefix is always hot. A hot
prefix is partitioned by basket where possible (see ``proposals``), and otherwise by the next movie.
Prefixes that are still hot become groups in the next recursion, with their suffixes deduplicated.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from tastemill.functions.numbers import hash_bucket
from tastemill.operators.joins import Lookup, get_parallelism
from tastemill.operators.mining import proposals
from tastemill.sources.scratch import materialize

log = logging.getLogger(__name__)

# Prefixes are hashed into batches whose projections total up to about this many movies. A basket
# is sent to a batch only once, even if it contains several of that batch's prefixes.
MOVIES_PER_BATCH = 1 << 22

_HOT_KEY_MARKER = -1


def mine_depth_first(
    baskets: DataFrame, min_support: int, by: Sequence[str]
) -> DataFrame:
    """Mine baskets weighted by ``copies``, returning the ``by`` columns and ``itemset, support``."""
    block_itemsets, remaining = proposals.mine_in_blocks(baskets, min_support, by)
    if remaining is None:
        log.info("Split the mining for support %d by baskets", min_support)
        return block_itemsets
    log.info(
        "Splitting the mining for support %d by lead, within %s", min_support, list(by)
    )
    results = [
        *_mine_by_prefix(remaining, min_support, by),
        *([] if block_itemsets is None else [block_itemsets]),
    ]
    return reduce(DataFrame.unionByName, results)


def _mine_by_prefix(
    baskets: DataFrame, min_support: int, by: Sequence[str]
) -> Iterator[DataFrame]:
    exploded = baskets.selectExpr(
        "*", "size(movies) AS size", "explode(movies) AS id"
    ).drop("movies")
    aggregates = map(
        expr, ("sum(copies) AS support", "count(*) AS n_rows", "sum(size) AS load")
    )
    prefixes = Lookup.of(
        exploded.groupBy(*by, "id")
        .agg(*aggregates)
        .filter(col("support") >= min_support)
    )
    yield prefixes.table.select(*by, array("id").alias("itemset"), "support")
    if prefixes.n_rows < 2:
        return

    is_hot = col("n_rows") > proposals.BLOCK_BASKETS
    load = when(is_hot, 0).otherwise(col("load") / MOVIES_PER_BATCH)
    group_loads = prefixes.table.groupBy(*by).agg(F.sum(load).alias("lots"))
    n_groups, max_load, total_load = group_loads.agg(
        count("*"), F.max("lots"), F.sum("lots")
    ).first()
    n_tasks = max(get_parallelism(baskets.sparkSession), math.ceil(total_load))
    n_batches = math.ceil(max(max_load, n_tasks / n_groups))
    batch_id = when(is_hot, _HOT_KEY_MARKER).otherwise(hash_bucket(n_batches, "id"))
    sorted_items = sort_array(
        collect_list(struct("support", "id", batch_id.alias("lot")))
    )
    sorted_baskets = materialize(
        prefixes.attach(exploded, [*by, "id"])
        .groupBy(*by, "user_id", "copies")
        .agg(sorted_items.alias("steps"))
        .filter(size("steps") > 1)
        .groupBy(*by, col("steps.id").alias("movies"), col("steps.lot").alias("lots"))
        .agg(F.sum("copies").alias("copies"))
    )

    mined = materialize(_mine_batches(sorted_baskets, min_support, by, n_tasks))
    yield mined.filter("support IS NOT NULL")
    deferred_prefixes = mined.filter("support IS NULL").select(*by, col("itemset")[0])
    hot_prefixes = Lookup.measured(
        prefixes.table.filter(is_hot).select(*by, "id").union(deferred_prefixes)
    )
    if hot_prefixes.n_rows:
        prefix_col = f"lead_{len(by)}"
        projected = materialize(
            _project_baskets(sorted_baskets, hot_prefixes, by).withColumnRenamed(
                "id", prefix_col
            )
        )
        full_itemset = sort_array(array_append("itemset", col(prefix_col))).alias(
            "itemset"
        )
        yield mine_depth_first(projected, min_support, [*by, prefix_col]).select(
            *by, full_itemset, "support"
        )


def _mine_batches(
    sorted_baskets: DataFrame, min_support: int, by: Sequence[str], n_tasks: int
) -> DataFrame:
    """Mine the frequent extensions of each batch's prefixes.

    A prefix with too many extensions is returned on its own with a null support.
    """
    miner = proposals.create_block_miner()

    def mine_batch(batch: pa.Table) -> Iterator[dict[str, pa.Array]]:
        for prefix, extensions in miner.extensions(batch, min_support):
            if extensions := [([], None)] if extensions is None else extensions:
                itemsets = pa.array(
                    [sorted([prefix, *ids]) for ids, _ in extensions],
                    pa.list_(pa.int64()),
                )
                yield {
                    "itemset": itemsets,
                    "support": pa.array([n for _, n in extensions], pa.int64()),
                }

    batch_ids_sql = f"array_remove(array_distinct(slice(lots, 1, size(lots) - 1)), {_HOT_KEY_MARKER})"
    prefix_positions_sql = (
        "filter(sequence(0, size(lots) - first - 1), n -> lots[first + n - 1] = block)"
    )
    batched = (
        sorted_baskets.withColumn("block", explode(expr(batch_ids_sql)))
        .withColumn("first", expr("int(array_position(lots, block))"))
        .selectExpr(
            *by,
            "block",
            "copies",
            "slice(movies, first, size(movies)) AS movies",
            f"{prefix_positions_sql} AS leads",
        )
    )
    return proposals.map_blocks(
        batched, by, n_tasks, mine_batch, "itemset array<long>, support long"
    )


def _project_baskets(
    sorted_baskets: DataFrame, prefixes: Lookup, by: Sequence[str]
) -> DataFrame:
    """Return the distinct suffixes after each of the ``prefixes``, as baskets with surrogate ids."""
    exploded = sorted_baskets.selectExpr(
        "*", "posexplode(slice(movies, 1, size(movies) - 1)) AS (at, id)"
    )
    suffix = expr("slice(movies, at + 2, size(movies)) AS movies")
    suffix_groups = prefixes.attach(exploded, [*by, "id"], "semi").groupBy(
        *by, "id", suffix
    )
    deduplicated = suffix_groups.agg(F.sum("copies").alias("copies"))
    return deduplicated.withColumn("user_id", monotonically_increasing_id())
