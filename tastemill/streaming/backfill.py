"""Backfill a streaming job by replaying historical data through a file source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor, spark_partition_id, struct
from pyspark.sql.streaming import StreamingQuery

from tastemill.functions.numbers import hash_bucket
from tastemill.sources.archive import restore_files
from tastemill.sources.scratch import materialize, new_scratch_path

DEFAULT_NUM_BATCHES = 3

# Duplicate rows are counted within groups of this many input partitions to limit task skew.
PARTITIONS_PER_COUNT = 64

# The counts are exploded back into rows in chunks of this size to bound task memory.
COPIES_PER_LOT = 1 << 16


def backfill(
    history: DataFrame,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Write ``history`` to a watched directory in batches, running the job after each batch.

    Every run after the first restarts from the job's checkpoint. Rows are assigned to batches by
    hash, and each successive duplicate goes to the next batch to simulate redelivery.
    """
    spark = history.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    assigned_df = materialize(assign_batches(history, num_batches))
    for batch_index in range(num_batches):
        batch_df = assigned_df.filter(col("delivery") == batch_index).select("row.*")
        batch_df.write.mode("append").parquet(input_dir)
        start_job(
            spark.readStream.schema(history.schema).parquet(input_dir)
        ).awaitTermination()


def assign_batches(history: DataFrame, num_batches: int) -> DataFrame:
    """Assign each ``row`` a batch index (``delivery``), spreading heavily duplicated rows over tasks."""
    partition_group = floor(spark_partition_id() / PARTITIONS_PER_COUNT).alias(
        "stretch"
    )
    row_counts = (
        history.select(struct("*").alias("row"), partition_group)
        .groupBy("row", "stretch")
        .count()
    )
    copy_indices_expr = f"sequence(lot, least(lot + {COPIES_PER_LOT}, count) - 1)"
    batch_index = (
        hash_bucket(num_batches, "row") + col("stretch") + col("copy")
    ) % num_batches
    return (
        row_counts.withColumn(
            "lot", expr(f"explode(sequence(0L, count - 1, {COPIES_PER_LOT}L))")
        )
        .withColumn("copy", explode(expr(copy_indices_expr)))
        .select("row", batch_index.alias("delivery"))
    )


def backfill_files(
    lines: DataFrame,
    start_job: Callable[[str], StreamingQuery],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Like ``backfill``, but restore archived CSV lines as whole files for a job that takes a directory."""
    input_dir = new_scratch_path(lines.sparkSession, "inbox")
    for batch_index in range(num_batches):
        restore_files(
            lines.filter(hash_bucket(num_batches, "file_name") == batch_index),
            input_dir,
        )
        start_job(input_dir).awaitTermination()
