"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022), represented as piece tables.

A document starts as one piece spanning its text. It is split at two offsets into prefix, middle and
suffix, which are interleaved with three sentinel pieces in the order given by the form (PSM or
SPM). No shuffle is needed. All sampling is derived from a hash of the id, so the examples are
deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from itertools import accumulate, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    lit,
    octet_length,
    sha2,
    sort_array,
    substring,
    substring_index,
    when,
)

from tastemill.functions.kernels.batches import to_matrix, to_vectors
from tastemill.llm.frames import nest_input_columns, unnest_input_columns
from tastemill.llm.kernels.units import find_unit_offsets
from tastemill.llm.kernels.words import text_blocks
from tastemill.llm.pieces import invert_permutation, permute_pieces, piece, split

PLAIN = "plain"

# Piece indices: the three parts in document order, then the sentinel that precedes each.
PREFIX, MIDDLE, SUFFIX, _BEFORE_PREFIX, _BEFORE_MIDDLE, _BEFORE_SUFFIX = range(6)
FORMS = {
    "psm": (_BEFORE_PREFIX, PREFIX, _BEFORE_SUFFIX, SUFFIX, _BEFORE_MIDDLE, MIDDLE),
    "spm": (_BEFORE_SUFFIX, SUFFIX, _BEFORE_PREFIX, PREFIX, _BEFORE_MIDDLE, MIDDLE),
}

_TEXT_BUFFER, _SENTINEL_BUFFER = range(2)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the prefix, middle and suffix. They must not overlap."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        suffixes = [token[i:] for token in tokens for i in range(1, len(token))]
        has_nested_token = any(a in b for a, b in permutations(tokens, 2))
        if has_nested_token or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError(
                f"the sentinels {tokens} could not be told apart in an example"
            )

    def buffers(self, text: Column) -> list[Column]:
        """Return the text and sentinel buffers that an example's pieces reference."""
        return [coalesce(text, lit("")), lit("".join(astuple(self)))]

    def pieces(self) -> Column:
        """Return an array with one piece per sentinel."""
        lengths = [len(token.encode()) for token in astuple(self)]
        spans = zip(accumulate(lengths, initial=0), lengths)
        return array(*(piece(_SENTINEL_BUFFER, *span) for span in spans))


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``n_units``, the ``form``, the text's ``parts`` and the example's ``pieces`` to each row.

    A unit is a run of ASCII letters or any other single character. The first four 32-bit words of
    the SHA-256 of ``<seed>:<doc_id>`` determine two split points at unit boundaries, whether the
    row is transformed (``percent`` of rows), and whether it uses the suffix-first form
    (``spm_percent`` of those). Equal split points yield an empty middle. Pieces reference
    ``sentinels.buffers(text)``.

    Texts that are null, empty or contain a sentinel stay ``plain``, with a single part. Texts are
    never truncated. A null id is treated as an empty string, rows with the same id and text get
    the same example, and empty input yields empty output. The added columns replace any existing
    columns with the same name.
    """
    text = coalesce("box.text", lit(""))
    digest = sha2(concat_ws("", lit(f"{seed}:"), "doc_id"), 256)
    draws = (
        conv(substring("digest", 8 * n + 1, 8), 16, 10).cast("long") for n in range(4)
    )
    df = nest_input_columns(docs, digest=digest).withColumn("draws", array(*draws))
    # Use a generator (explode) as an optimization barrier. Without it, Spark collapses the
    # projections between two UDFs into one huge expression.
    units = explode(array(_find_split_offsets(col("box.text"), F.slice("draws", 1, 2))))
    df = df.withColumn("units", units)

    is_plain = (text == "") | (col("draws")[2] % 100 >= percent)
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    form = (
        when(is_plain, PLAIN)
        .when(col("draws")[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    offsets = _select_by_form(array(), lambda order: col("units.cuts"))
    df = df.withColumn("form", form).withColumn(
        "parts", split(_full_text_piece(text), offsets)
    )
    all_pieces = concat("parts", sentinels.pieces())
    return unnest_input_columns(
        df,
        n_units=col("units.count"),
        form=col("form"),
        parts=col("parts"),
        pieces=_select_by_form(
            col("parts"), lambda order: permute_pieces(all_pieces, order)
        ),
    )


def restore_order(examples: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add ``restored``: pieces that rebuild the original text from the rendered ``output`` alone.

    The output is split at its sentinels and reordered by the inverse permutation of its ``form``.
    It is left unchanged if the form is not PSM or SPM, or if any sentinel is missing or out of
    order. A null output is treated as empty.
    """
    output = coalesce("output", lit(""))
    leading_texts = (substring_index(output, token, 1) for token in astuple(sentinels))
    df = nest_input_columns(
        examples,
        form=col("form"),
        whole=_full_text_piece(output),
        starts=array(*map(octet_length, leading_texts)),
    )

    def get_sentinel_boundaries(order: Sequence[int]) -> Column:
        locations = [
            (col("starts")[part], sentinels.pieces()[part]) for part in order[1::2]
        ]
        return array(
            *(
                start + delta
                for start, sentinel in locations
                for delta in (0, sentinel["length"])
            )
        )

    offsets = col("cuts")
    full_piece = col("whole")
    is_ordered = (offsets[0] == 0) & (offsets == sort_array(offsets))
    is_valid = is_ordered & (array_max(offsets) <= full_piece["length"])
    df = df.withColumn("cuts", _select_by_form(None, get_sentinel_boundaries))
    df = df.withColumn("split", split(full_piece, array_remove(offsets, 0)))
    parts = _select_by_form(
        None,
        lambda order: permute_pieces(
            col("split"), invert_permutation(order)[:_BEFORE_PREFIX]
        ),
    )
    return unnest_input_columns(
        df, restored=when(is_valid, parts).otherwise(array(full_piece))
    )


def _full_text_piece(text: Column) -> Column:
    return piece(_TEXT_BUFFER, 0, octet_length(text))


def _select_by_form(
    fallback: Column | None, build_expr: Callable[[Sequence[int]], Column]
) -> Column:
    for name, order in FORMS.items():
        fallback = when(col("form") == name, build_expr(order)).otherwise(fallback)
    return fallback


def _find_split_offsets(text: Column, draws: Column) -> Column:
    def find_offsets(texts, batch_draws):
        results, batch_draws = [], to_matrix(batch_draws)
        for block in text_blocks(texts):
            results.append(find_unit_offsets(block, batch_draws[: len(block)]))
            batch_draws = batch_draws[len(block) :]
        counts, offsets = map(np.concatenate, zip(*results, strict=True))
        return pa.StructArray.from_arrays(
            [counts, to_vectors(offsets)], ["count", "cuts"]
        )

    return arrow_udf(find_offsets, "count long, cuts array<long>")(text, draws)
