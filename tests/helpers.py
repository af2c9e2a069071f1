"""Test helpers for building small DataFrames and comparing results."""

import random
from itertools import accumulate
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from tastemill.queries.factors import model_to_rows
from tastemill.sources.tables import SCHEMAS

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1


def make_df(spark, rows, schema):
    """Create a DataFrame from tuples via Arrow, so reading it does not need a Python worker."""
    empty_table = spark.createDataFrame([], schema).limit(0).toArrow()
    records = [dict(zip(empty_table.column_names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, empty_table.schema), schema
    )


def random_baskets(seed, n_users, movies, mean_size):
    """Generate random baskets with popularity skewed toward the start of ``movies``."""
    rng = random.Random(seed)
    cum_weights = list(accumulate(1 / (rank + 1) for rank in range(len(movies))))
    return {
        user: set(
            rng.choices(
                movies, cum_weights=cum_weights, k=rng.randint(1, 2 * mean_size)
            )
        )
        for user in range(-3, n_users - 3)
    }


def random_ratings(seed, n_users=40, n_movies=30):
    """Generate ratings for random baskets, including some zero and negative values."""
    rng = random.Random(seed)
    baskets = random_baskets(seed, n_users, range(-2, n_movies), 8)
    rating_values = [0, -1, *range(1, 6), *range(1, 6)]
    return {
        (user, movie): rng.choice(rating_values)
        for user in baskets
        for movie in baskets[user]
    }


def make_baskets_df(spark, baskets):
    """Create a baskets DataFrame from ``{user: movies}``."""
    rows = [(user, sorted(movies)) for user, movies in baskets.items()]
    return make_df(spark, rows, "user_id long, movies array<long>")


def make_ratings_df(spark, ratings):
    """Create a DataFrame of clean ratings from ``{(user, movie): rating}``."""
    rows = [(*pair, float(rating)) for pair, rating in ratings.items()]
    return make_df(spark, rows, "user_id long, movie_id long, rating double")


def collect_tuples(df):
    """Collect all rows as hashable tuples in a deterministic order."""
    rows = (
        tuple(tuple(v) if isinstance(v, list) else v for v in row)
        for row in df.collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_dict(df, n_keys=1):
    """Collect rows into a dict keyed by the first ``n_keys`` columns.

    Keys must be unique. Single-column keys and values are unwrapped from their tuples.
    """

    def unwrap(values):
        return values[0] if len(values) == 1 else values

    rows = collect_tuples(df)
    result = {unwrap(row[:n_keys]): unwrap(row[n_keys:]) for row in rows}
    assert len(result) == len(rows)
    return result


def collect_factors(model):
    """Collect a model's factors as ``{(side, id, k): value}``."""
    return collect_dict(model_to_rows(model), 3)


def run_sql(data_dir, statement):
    """Run a DuckDB statement on the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that columns, types and rows match, ignoring row order, with doubles within 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    sort_cols = [
        f.name
        for f in actual.schema
        if f.type != pa.float64() and not f.type.num_fields
    ]
    sort_keys = [(name, "ascending") for name in sort_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-12, 1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_close(actual, expected, tolerance=1e-9):
    """Assert that two dicts have the same keys and approximately equal values."""
    assert actual.keys() == expected.keys()
    actual_values = [actual[key] for key in expected]
    np.testing.assert_allclose(actual_values, list(expected.values()), 1e-12, tolerance)


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
