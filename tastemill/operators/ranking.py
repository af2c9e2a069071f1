"""Per-group and global ranking without moving a whole group or table into a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from tastemill.functions.numbers import array_literal
from tastemill.sources.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits, the partition id above.
_ROW_BITS = 33


def top_k(
    rows: DataFrame,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    name: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, with a 1-based rank in the column ``name``.

    Spark limits each group to ``k`` rows per task before the shuffle, so skewed groups are cheap.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    top_rows = rows.withColumn(name, rank).filter(col(name) <= k)
    return top_rows.withColumn(name, col(name).cast("long"))


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add consecutive global row numbers sorted by ``order``, which must have no ties.

    Rows are range-partitioned and numbered within each partition, then offset by the row count of
    the preceding partitions.
    """
    sorted_rows = materialize(
        rows.orderBy(*order).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    counts = dict(sorted_rows.groupBy(partition_id).count().collect())
    partition_sizes = (counts.get(i, 0) for i in range(max(counts, default=0)))
    offsets = array_literal(
        list(accumulate(partition_sizes, initial=start)), "array<long>"
    )
    return sorted_rows.withColumn(
        name, offsets[partition_id] + col(name) % (1 << _ROW_BITS)
    )
