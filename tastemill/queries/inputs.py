"""Input readers and thresholds shared across query modules."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tastemill.operators.changes import apply_changes, latest_changes
from tastemill.operators.mining.itemsets import SupportThreshold
from tastemill.operators.ratings import (
    clean_ratings,
    get_distinct_ids,
    split_ratings,
    build_user_baskets,
)
from tastemill.sources.scratch import materialize, new_scratch_path
from tastemill.sources.store import TableStore
from tastemill.sources.tables import read_table

# An itemset is frequent if it occurs in at least 8 baskets and at least 0.5% of all baskets.
SUPPORT_THRESHOLD = SupportThreshold(8, Fraction(1, 200))

# Models are trained on ratings before this date and evaluated on ratings from this date onward.
HOLDOUT_START = "2024-07-01"


def read_raw_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw ratings, for operators that clean them while grouping by user."""
    return read_table(spark, data_dir, "ratings")


def read_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ratings, drop invalid rows and deduplicate by user and movie."""
    return clean_ratings(read_raw_ratings(spark, data_dir))


def apply_change_feed(
    spark: SparkSession, data_dir: str, base_ratings: DataFrame
) -> DataFrame:
    """Apply the latest change for each user-movie pair to ``base_ratings``."""
    return apply_changes(
        base_ratings, latest_changes(read_table(spark, data_dir, "rating_changes"))
    )


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build user baskets without materializing them, for single-pass use."""
    return build_user_baskets(read_raw_ratings(spark, data_dir))


def materialize_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and materialize user baskets for reuse across multiple passes."""
    return materialize(baskets(spark, data_dir))


def target_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct IDs of the campaign's target users."""
    return get_distinct_ids(read_table(spark, data_dir, "target_users"), "user_id")


def read_train_test_split(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Split the clean ratings into train and test sets at ``HOLDOUT_START``.

    The test set contains only user-movie pairs first rated on or after that date.
    """
    return split_ratings(read_raw_ratings(spark, data_dir), HOLDOUT_START)


def create_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty table store under the checkpoint directory."""
    return TableStore(spark, new_scratch_path(spark, label))
