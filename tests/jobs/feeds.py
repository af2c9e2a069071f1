"""Test helpers for building small change feeds."""

from datetime import datetime

from tastemill.sources.tables import SCHEMAS
from tests.helpers import make_df


def make_changes_df(spark, changes):
    """Create a change feed from ``(change_id, user, movie, rating, day)`` tuples.

    ``day`` is a day of January 2025. A rating of ``"x"`` marks a delete.
    """
    rows = [
        (
            *ids,
            None if rating == "x" else rating,
            rating == "x",
            *[datetime(2025, 1, day)] * 2,
        )
        for *ids, rating, day in changes
    ]
    return make_df(spark, rows, SCHEMAS["rating_changes"])
