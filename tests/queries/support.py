"""Helpers for parametrizing query tests and reading their inputs and results."""

import pytest

from tests.helpers import run_sql


def parametrize_queries(*queries):
    """Parametrize a test over ``queries``, exposing each output through the ``result`` fixture."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def table_to_dict(table, n_keys, value_col=-1):
    """Map the first ``n_keys`` columns of an Arrow table to ``value_col``. Keys must be unique."""
    keys = zip(*(column.to_pylist() for column in table.columns[:n_keys]))
    values_by_key = dict(
        zip(keys if n_keys > 1 else table[0].to_pylist(), table[value_col].to_pylist())
    )
    assert len(values_by_key) == len(table)
    return values_by_key


def load_ratings(data_dir, cte_definitions, cte_name):
    """Load ``{(user, movie): rating}`` from one of the shared CTEs."""
    statement = (
        f"WITH {cte_definitions} SELECT user_id, movie_id, rating FROM {cte_name}"
    )
    return table_to_dict(run_sql(data_dir, statement), 2)


def format_schema(table):
    return ", ".join(f"{field.name} {field.type}" for field in table.schema)
