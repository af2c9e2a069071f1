"""Tests for the ratings data quality audit."""

import math

from tastemill.operators.profiling import audit_ratings
from tests.helpers import make_df, collect_dict


def test_audit_counts_each_data_quality_issue(spark):
    rows = [
        *[(1, 10, 4.0), (1, 10, 4.0), (1, 10, 2.0)],
        *[(1, 20, 0.0), (1, 20, math.nan)],
        *[(2, 10, None), (2, 99, math.inf), (7, 99, 3.0)],
        *[(None, 10, 0.0), (1, None, None)],
    ]
    audit_df = audit_ratings(
        make_df(spark, rows, "user_id long, movie_id long, rating double"),
        make_df(spark, [(10,), (20,), (30,)], "movie_id long"),
        make_df(spark, [(1,), (2,), (3,)], "user_id long"),
    )
    assert collect_dict(audit_df) == {
        "all_rows": 10,
        "null_id": 2,
        "unusable_rating": 3,
        "zero_rating": 1,
        "surplus_rows": 3,
        "conflicting_pairs": 1,
        "unknown_movie": 2,
        "unknown_user": 1,
    }
