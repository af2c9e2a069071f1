"""Split documents into contiguous, evenly sized shards using prefix sums of byte sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tastemill.functions.numbers import array_literal
from tastemill.llm.frames import unnest_input_columns
from tastemill.llm.ranges import PrefixSums, order_documents, search_sorted

# Target bytes of text sorted per task, regardless of the shard count.
RANGE_BYTES = 1 << 29


def assign_shards(
    docs_df: DataFrame, n_shards: int, id_col: str = "doc_id"
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` (zero-based, consecutive) to rows with an integer id.

    A row's size is the UTF-8 length of its ``text`` plus one for a separator. Rows are ordered by
    id and split at evenly spaced byte offsets; each goes to the shard containing its midpoint.
    A shard's size therefore differs from the mean by at most the largest row size, and a very large
    row may leave adjacent shards empty. The texts are shuffled once.

    A null text has size 1 and null ids sort first. Rows with duplicate ids are all kept, ordered by
    size and then checksum. Rows with the same id and text are adjacent in arbitrary order, and do
    not cause task skew however many there are. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    keyed_df, sizes_df, ranges = order_documents(docs_df, RANGE_BYTES, id_col)
    prefix_sums = PrefixSums.of(sizes_df, ranges)

    # Double the offsets so that row midpoints stay integers.
    shard_bounds = [
        -(-2 * prefix_sums.total_size * i // n_shards) for i in range(1, n_shards)
    ]
    shard = search_sorted(2 * col("size_before") + col("size"), shard_bounds)
    first_row_by_shard = dict(
        prefix_sums.attach(sizes_df).groupBy(shard).agg(F.min("rows_before")).collect()
    )
    row_offsets = array_literal(
        [first_row_by_shard.get(i) for i in range(n_shards)], "array<long>"
    )

    sharded_df = prefix_sums.attach(keyed_df, col("box.text")).withColumn(
        "shard", shard
    )
    slot = col("rows_before") - row_offsets[col("shard")]
    return unnest_input_columns(
        sharded_df, size=col("size"), shard=col("shard"), slot=slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` to a new directory as Parquet, partitioned by ``shard``.

    Reading a shard's files in filename order yields its rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
