"""Block-wise frequent itemset mining (SON), for groups whose support threshold can be split.

A globally frequent itemset meets the scaled-down threshold in at least one block (Savasere,
Omiecinski and Navathe, 1995). A second pass counts the global support of these local candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, ceil, col, greatest, isnotnull, lit, size
from pyspark.sql.types import StructType

from tastemill.functions.kernels.batches import iter_groups
from tastemill.functions.kernels.bitmaps import ItemsetMiner
from tastemill.functions.numbers import hash_bucket
from tastemill.operators.joins import Lookup, get_parallelism
from tastemill.operators.mining.containment import count_containing_baskets
from tastemill.sources.scratch import materialize

BLOCK_BASKETS = 65_536

# Below this local support threshold, most of a block's candidates would be chance co-occurrences.
MIN_BLOCK_SUPPORT = 24

# Per-task limits for a single prefix. If either is exceeded, the prefix is returned for splitting.
MAX_BLOCK_MOVIES = 4096
MAX_BLOCK_SETS = 131_072


def mine_in_blocks(
    baskets: DataFrame, min_support: int, by: Sequence[str] = ()
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the frequent itemsets of the groups mined in blocks, and the other groups' baskets.

    Either result may be None if it covers no groups. A group is left unmined if the threshold is
    too low to split across blocks of bounded size, or if a block has too many frequent itemsets.
    """
    if min_support < 2 * MIN_BLOCK_SUPPORT:
        return None, baskets
    candidates, unmined = (
        materialize(_mine_local_candidates(baskets, min_support, by).distinct()),
        None,
    )
    group_status = candidates.groupBy(*by).agg(
        bool_and(isnotnull("itemset")).alias("is_whole")
    )
    if by:
        mined_groups = Lookup.of(group_status.filter("is_whole"))
        unmined = mined_groups.attach(baskets, by, "anti")
        baskets, candidates = (
            mined_groups.attach(df, by, "semi") for df in (baskets, candidates)
        )
    elif not group_status.first().is_whole:
        return None, baskets
    itemsets = Lookup.measured(candidates.filter(size("itemset") > 0))
    supports = count_containing_baskets(baskets, itemsets, by, col("copies"))
    return materialize(supports.filter(col("support") >= min_support)), unmined


def create_block_miner() -> ItemsetMiner:
    """Create an itemset miner with the per-task limits."""
    return ItemsetMiner(MAX_BLOCK_MOVIES, MAX_BLOCK_SETS)


def map_blocks(
    df: DataFrame,
    by: Sequence[str],
    n_tasks: int,
    func: Callable[[pa.Table], Iterator[dict[str, pa.Array]]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``block`` of each group, assigning blocks to tasks round-robin."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_groups(batches, [*by, "block"]):
            for result_columns in func(block):
                first_row_indices = np.zeros(len(result_columns["itemset"]), np.int64)
                key_columns = {key: block[key].take(first_row_indices) for key in by}
                yield from pa.table(key_columns | result_columns).to_batches()

    partition_id = (hash_bucket(n_tasks, lit(0), *by) + col("block")) % n_tasks
    blocks = df.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "block", *by
    )
    fields = [*df.select(*by).schema, *StructType.fromDDL(schema)]
    return blocks.mapInArrow(process_partition, StructType(fields))


def _mine_local_candidates(
    baskets: DataFrame, min_support: int, by: Sequence[str]
) -> DataFrame:
    """Return each block's locally frequent itemsets, including the empty set.

    A block that exceeds the miner's limits yields a single null ``itemset`` instead.
    """
    max_blocks = min_support // MIN_BLOCK_SUPPORT
    miner = create_block_miner()
    n_tasks = get_parallelism(baskets.sparkSession)
    if by:
        with_counts = Lookup.of(baskets.groupBy(*by).count()).attach(baskets, by)
    else:
        with_counts = baskets.withColumn("count", lit(baskets.count()))
        n_tasks = min(n_tasks, max_blocks)
    n_blocks = greatest(
        ceil(col("count") / BLOCK_BASKETS), lit(min(n_tasks, max_blocks))
    )
    block_columns = n_blocks.alias("n_blocks"), hash_bucket(n_blocks, "user_id").alias(
        "block"
    )
    bucketed = with_counts.filter(n_blocks <= max_blocks).select(
        *by, "movies", "copies", *block_columns
    )

    def mine_block(block: pa.Table) -> Iterator[dict[str, pa.Array]]:
        local_min_support = math.ceil(min_support / block["n_blocks"][0].as_py())
        frequent = miner.frequent_sets(
            block["movies"], np.asarray(block["copies"]), local_min_support
        )
        itemsets = [None] if frequent is None else [[], *(ids for ids, _ in frequent)]
        yield {"itemset": pa.array(itemsets, pa.list_(pa.int64()))}

    return map_blocks(bucketed, by, n_tasks, mine_block, "itemset array<long>")
