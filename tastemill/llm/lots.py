"""Bucketed joins that attach narrow tables to wide intermediate tables without moving wide rows.

A *lot* is the output partition of one task. Bucketing a table by lot needs no shuffle and writes
one file per task. Results derived from its rows are joined back with ``lot`` in the join key, which
avoids both broadcasting those results and shuffling the wide rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tastemill.session import default_settings
from tastemill.sources.scratch import new_scratch_path

# Lots are hashed into buckets, so extra buckets reduce collisions. The maximum is Spark's limit.
_BUCKETS_PER_LOT, _MAX_BUCKETS = 2, 100_000

# Spark still shuffles a bucketed table if it has fewer buckets than there are shuffle partitions.
_SHUFFLE_PARTITION_CONFIGS = (
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
)


def stage_bucketed(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint directory, bucketed by a new ``lot`` column.

    Spark reads bucketing metadata only from the catalog, so the table is registered there and
    dropped once the DataFrame is resolved.
    """
    spark = df.sparkSession
    table_name = f"lots_{uuid.uuid4().hex}"
    min_buckets = max(
        int(spark.conf.get(key) or 1) for key in _SHUFFLE_PARTITION_CONFIGS
    )
    n_buckets = min(
        max(_BUCKETS_PER_LOT * df.rdd.getNumPartitions(), min_buckets), _MAX_BUCKETS
    )
    writer = df.withColumn("lot", spark_partition_id()).write.bucketBy(n_buckets, "lot")
    writer.saveAsTable(
        table_name, "parquet", path=new_scratch_path(spark, "lots"), compression="zstd"
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def join_bucketed(
    wide_df: DataFrame, narrow_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Hash join on ``lot`` and ``on``. Each task holds only the ``narrow_df`` rows for its lots."""
    return wide_df.join(narrow_df.hint("shuffle_hash"), ["lot", *on], how)


def bucketed_join_context(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager for running bucketed joins. Without it, Spark shuffles both sides."""
    return default_settings(
        spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
    )
