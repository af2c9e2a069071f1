"""Column expressions for low-dimensional vectors, stored as arrays of doubles.

Expressions evaluated once per rating or per scored cell are unrolled over the components so that
they stay within whole-stage codegen.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    expr,
    forall,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from tastemill.functions.numbers import array_literal, is_finite


def is_valid_vector(vector: str, length: int) -> Column:
    """Return whether the vector has exactly ``length`` values, all finite. Never returns null."""
    return coalesce((size(vector) == length) & forall(vector, is_finite), lit(False))


def zeros(length: int) -> Column:
    """Return a zero vector of the given length."""
    return array_repeat(lit(0.0), length)


def dot(vector: str, other: str, length: int, start: int = 0) -> Column:
    """Compute the dot product over ``length`` components, beginning at index ``start``."""
    terms = (f"{vector}[{k}] * {other}[{k}]" for k in range(start, start + length))
    return expr(" + ".join(terms))


def distance(vector: str, other: str, length: int) -> Column:
    """Compute the Euclidean distance between two vectors."""
    squared_diffs = (f"pow({vector}[{k}] - {other}[{k}], 2)" for k in range(length))
    return sqrt(expr(" + ".join(squared_diffs)))


def weighted_sum(weight: str, vector: str, length: int) -> Column:
    """Aggregate a group into the element-wise sum of ``weight * vector``."""
    sums = (f"sum({weight} * {vector}[{k}])" for k in range(length))
    return expr(f"array({', '.join(sums)})")


def matrix_vector_product(matrix: np.ndarray, vector: str) -> Column:
    """Multiply a constant matrix by a vector column."""

    def dot_with_vector(row: Column) -> Column:
        products = zip_with(row, vector, lambda a, b: a * b)
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    return transform(
        array_literal(matrix.tolist(), "array<array<double>>"), dot_with_vector
    )


def init_random_vector(id_col: str, length: int, seed: int) -> Column:
    """Generate pseudo-random values in (0, 1), determined by the id, component index and seed."""
    x = f"pmod(bigint({id_col}), 1009)"
    values = (
        f"(pmod({31 * (k + 1)} * {x} * {x} + {17 + 101 * k} * {x} + {seed + 7 * k}, 1009) + 0.5D)"
        " / 1009"
        for k in range(length)
    )
    return expr(f"array({', '.join(values)})")
