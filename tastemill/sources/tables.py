"""Input table schemas and reader. Each table is a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Timestamps are UTC stored as timestamp_ntz, so results do not depend on the session time zone.
SCHEMAS = {
    "ratings": "user_id long, movie_id long, rating double, rated_at timestamp_ntz",
    "rating_lines": "file_name string, line_no long, line string",
    "rating_changes": (
        "change_id long, user_id long, movie_id long, rating double, removed boolean, "
        "changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "viewers": "user_id long, segment string, joined_at timestamp_ntz",
    "user_pairs": "user_id long, other_id long",
    "score_requests": "request_id long, user_id long, movie_id long, requested_at timestamp_ntz",
    "target_users": "user_id long, listed_at timestamp_ntz",
    "user_vectors": "user_id long, factors array<double>",
    "movie_vectors": "movie_id long, factors array<double>",
    "movies": "movie_id long, title string",
    "bundle_movies": "bundle_id long, movie_id long",
    "orders": "o_orderkey long, o_custkey long",
    "lineitem": "l_orderkey long, l_partkey long, l_quantity double",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
