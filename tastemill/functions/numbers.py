"""Column expressions for numeric scalars."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit, pmod, rint, xxhash64

SCORE_DECIMALS = 9


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite, or null for null input."""
    return (value > -math.inf) & (value < math.inf)


def ranking_score(score: str) -> Column:
    """Round a score so that floating-point error does not affect tie-breaking."""
    scale = 10.0**SCORE_DECIMALS
    return rint(col(score) * scale) / scale


def array_literal(value: list, data_type: str) -> Column:
    """Encode a nested list of any size as a single literal."""
    return from_json(lit(json.dumps(value)), data_type)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def hash_bucket(n_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash the columns' values to a bucket from 0 to ``n_buckets - 1``.

    Unlike random assignment, the result is deterministic across task retries.
    """
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")
