"""256-bit fingerprints of id sets, used to prune candidate pairs without comparing their ids.

Each id sets one bit. A bit set in only one fingerprint proves that its set contains an id missing
from the other. These filters have no false negatives, so verifying the remaining candidates gives
exact results (the bitmap filter of Sandes, Teodoro and Melo, 2017).

In a joined row, one set's words are ``bits0..bits3`` and the other's ``other_bits0..other_bits3``.
They are separate columns so that a join condition reads them as plain longs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

FINGERPRINT_COLUMNS = ("bits0", "bits1", "bits2", "bits3")


def fingerprint(ids_col: str, prefix: str = "") -> list[Column]:
    """Return the fingerprint columns for the array column ``ids_col``."""
    return [
        expr(
            f"""aggregate({ids_col}, 0L, (bits, id) ->
                    if(pmod(shiftright(hash(id), 6), {len(FINGERPRINT_COLUMNS)}) = {word_index},
                       bits | shiftleft(1L, hash(id) & 63), bits)) AS {prefix}{column}"""
        )
        for word_index, column in enumerate(FINGERPRINT_COLUMNS)
    ]


def may_contain_other() -> Column:
    """Return a predicate that is false only if the other set is not a subset of this one."""
    return expr(
        " AND ".join(
            f"(other_{column} & ~{column}) = 0" for column in FINGERPRINT_COLUMNS
        )
    )


def overlap_upper_bound() -> Column:
    """Return an upper bound on the overlap of two sets with ``size`` and ``other_size`` ids."""
    left_only = " + ".join(
        f"bit_count({column} & ~other_{column})" for column in FINGERPRINT_COLUMNS
    )
    right_only = " + ".join(
        f"bit_count(other_{column} & ~{column})" for column in FINGERPRINT_COLUMNS
    )
    return expr(f"least(size - ({left_only}), other_size - ({right_only}))")
