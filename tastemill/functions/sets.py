"""Column expressions for sets of ids, stored as arrays without duplicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    sort_array,
    struct,
)


def set_size(ids: Column | str) -> Column:
    """Return the number of ids as a bigint."""
    return F.size(ids).cast("long")


def format_ids(ids: str, separator: str = ",") -> Column:
    """Format the ids as a delimited string, e.g. ``9,10``."""
    return array_join(col(ids).cast("array<string>"), separator)


def collect_ids(column: Column | str) -> Column:
    """Aggregate the distinct non-null ids of a group into an ascending array."""
    return sort_array(collect_set(column))


def collect_in_order(column: str, order_by: Column | str) -> Column:
    """Aggregate a group's values into an array sorted ascending by ``order_by``, then by value."""
    return sort_array(collect_list(struct(order_by, column)))[column]


def or_empty(ids: Column | str) -> Column:
    """Replace a null id array with an empty array."""
    return coalesce(ids, array().cast("array<long>"))


def intersection_size(ids: Column | str, other_ids: Column | str) -> Column:
    """Count the ids common to both sets. Pass the smaller set second for best performance."""
    return set_size(array_intersect(ids, other_ids))


def contains_all(ids: Column | str, required_ids: Column | str) -> Column:
    """Return whether ``ids`` contains every id in ``required_ids``."""
    return intersection_size(ids, required_ids) == F.size(required_ids)


def jaccard(n_common: Column, size: Column, other_size: Column) -> Column:
    """Compute the Jaccard similarity of two non-empty sets from their sizes and overlap."""
    return n_common / (size + other_size - n_common)


def leave_one_out_subsets(ids: str) -> Column:
    """Return every subset formed by removing one id."""
    return expr(f"transform({ids}, dropped -> array_remove({ids}, dropped))")


def proper_subsets(ids: str) -> Column:
    """Return all ``2^n - 2`` non-empty proper subsets."""
    return expr(
        f"""transform(
                filter(sequence(0L, shiftleft(1L, size({ids})) - 2), mask -> mask > 0),
                mask -> filter({ids}, (id, position) -> bit_get(mask, position) = 1))"""
    )
