"""Piece tables as Spark columns (Crowley, 1998).

Text is represented as a list of *pieces* ``(buffer, start, length)``, each a byte range in one of
the row's immutable buffers. Edits change only that list; bytes are copied when the text is rendered.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    elt,
    get,
    lit,
    struct,
    substring,
    transform,
    zip_with,
)


def piece(buffer: Column | int, start: Column | int, length: Column | int) -> Column:
    """Build a descriptor for ``length`` bytes at zero-based ``start`` in buffer number ``buffer``."""
    fields = {"buffer": buffer, "start": start, "length": length}
    return struct(
        *(lit(value).cast("int").alias(name) for name, value in fields.items())
    )


def split(source_piece: Column, offsets: Column) -> Column:
    """Split a piece at an array of ascending offsets. Some resulting pieces may be empty."""

    def slice_piece(start: Column, end: Column) -> Column:
        return piece(source_piece["buffer"], source_piece["start"] + start, end - start)

    return zip_with(
        array_prepend(offsets, 0),
        array_append(offsets, source_piece["length"]),
        slice_piece,
    )


def permute_pieces(pieces: Column, order: Sequence[int]) -> Column:
    """Select the pieces at the indices in ``order``, in that order."""
    return array(*(get(pieces, index) for index in order))


def invert_permutation(order: Sequence[int]) -> list[int]:
    """Return the inverse of the permutation ``order``."""
    return sorted(range(len(order)), key=order.__getitem__)


def render_pieces(pieces: Column, buffers: Sequence[Column]) -> Column:
    """Concatenate the byte ranges referenced by ``pieces`` into a string."""

    def read_piece(descriptor: Column) -> Column:
        source = elt(
            descriptor["buffer"] + 1, *(buffer.cast("binary") for buffer in buffers)
        )
        return substring(source, descriptor["start"] + 1, descriptor["length"]).cast(
            "string"
        )

    return array_join(transform(pieces, read_piece), "")


def streamed_sha256(pieces: Column, buffers: Sequence[Column]) -> Column:
    """Compute the text's SHA-256 hex digest incrementally, without concatenating the pieces."""

    def compute_digests(piece_tables, *buffer_columns):
        digests = []
        for row_index, piece_table in enumerate(piece_tables.to_pylist()):
            hasher = hashlib.sha256()
            sources = [column[row_index].as_buffer() for column in buffer_columns]
            for descriptor in piece_table:
                hasher.update(
                    sources[descriptor["buffer"]].slice(
                        descriptor["start"], descriptor["length"]
                    )
                )
            digests.append(hasher.hexdigest())
        return pa.array(digests, pa.string())

    return arrow_udf(compute_digests, "string")(pieces, *buffers)
