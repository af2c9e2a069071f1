"""Pack tokenized documents into training sequences by best-fit bin packing on a length histogram."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from tastemill.functions.numbers import array_literal, hash_bucket
from tastemill.llm.frames import (
    nest_input_columns,
    stage_to_parquet,
    unnest_input_columns,
)
from tastemill.llm.kernels.runs import (
    to_binary_array,
    offsets_from_lengths,
    positions_in_runs,
)
from tastemill.llm.kernels.tokens import encode_blocks
from tastemill.llm.tokenizer import broadcast_tokenizer
from tastemill.operators.joins import get_parallelism

# Target number of salt buckets (lanes) per task. Common lengths are salted to avoid ranking skew.
LANES_PER_TASK = 16


class SlotRun(NamedTuple):
    """Slot assignment for pieces of one length with ranks in ``[first_rank, end_rank)``.

    The pieces are assigned to consecutive sequences, ``per_sequence`` to each, and laid out
    contiguously from ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id, piece, start, length, ids``, with token ids encoded as little-endian 32-bit
    integers. Null or empty text yields only the EOS token. Duplicate rows and null document ids are
    processed like any other row.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for doc_ids, token_ids, n_tokens in encode_blocks(batches, tokenizer, eos_id):
            n_pieces = -(-n_tokens // capacity)
            doc_indices = np.repeat(np.arange(len(n_tokens)), n_pieces)
            piece_indices = positions_in_runs(n_pieces)
            lengths = np.minimum(
                n_tokens[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": to_binary_array(
                        token_ids.astype("<u4", copy=False),
                        offsets_from_lengths(lengths),
                    ),
                }
            )

    texts_df = docs.select(col("doc_id").cast("long").alias("doc_id"), "text")
    return texts_df.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Plan a best-fit-decreasing packing from piece counts per length, not individual pieces.

    Sequences with the same layout are handled as one group. Each length splits at most two groups,
    so the plan size depends on ``capacity`` rather than on the counts.
    """
    runs: list[SlotRun] = []
    groups: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while n_remaining := histogram[length] - rank:
            best_fit_index = bisect_left(groups, (length,))
            if best_fit_index < len(groups):
                free_space, first_sequence, group_size = groups.pop(best_fit_index)
            else:
                free_space = capacity
                first_sequence = n_sequences
                group_size = -(-n_remaining // (capacity // length))
                n_sequences += group_size
            per_sequence = min(free_space // length, n_remaining)
            n_used = min(group_size, n_remaining // per_sequence)
            runs.append(
                SlotRun(
                    length,
                    rank,
                    rank + n_used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            rank += n_used * per_sequence
            insort(groups, (free_space - per_sequence * length, first_sequence, n_used))
            if n_used < group_size:
                insort(
                    groups, (free_space, first_sequence + n_used, group_size - n_used)
                )
    return runs


def pack_pieces(
    pieces_df: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (zero-based, contiguous) to rows with a ``length``.

    The plan is computed from the length histogram alone. Each piece is ranked among pieces of the
    same length and assigned the slot planned for that rank. The result depends on the lengths,
    ``keys`` and session parallelism, but not on row order. Rows with duplicate keys each get a slot.

    Rows whose length is null or outside ``[1, capacity]`` are kept, with a null ``sequence_id`` and
    ``offset``. Empty input gives an empty result. All columns are shuffled once, so drop unneeded
    ones first.
    """
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    nested_df = nest_input_columns(
        stage_to_parquet(pieces_df),
        length=coalesce(valid_length, lit(0)),
        key=struct(*keys),
    )
    histogram = dict(nested_df.groupBy("length").count().collect())
    runs = plan_slots(
        {length: count for length, count in histogram.items() if length}, capacity
    )
    plan_df = _create_broadcast_table(
        nested_df.sparkSession, runs, ["run_length", *SlotRun._fields[1:]]
    )
    join_condition = expr(
        "length = run_length AND rank >= first_rank AND rank < end_rank"
    )
    return unnest_input_columns(
        _rank_within_length(nested_df, histogram).join(plan_df, join_condition, "left"),
        sequence_id=expr("first_sequence + (rank - first_rank) div per_sequence"),
        offset=expr("first_offset + (rank - first_rank) % per_sequence * length"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate each sequence's pieces in order, giving ``sequence_id, ids, doc_ids, lengths``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    sequences_df = (
        packed_df.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(pieces.alias("all"))
    )
    return sequences_df.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias("ids"),
        col("all.doc_id").alias("doc_ids"),
        col("all.length").alias("lengths"),
    )


def _rank_within_length(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a contiguous ``rank`` within each length, using salting to handle skewed lengths."""
    spark = df.sparkSession
    rows_per_lane = max(
        1, sum(histogram.values()) / (LANES_PER_TASK * get_parallelism(spark))
    )
    counts = (
        histogram.get(length, 0) for length in range(max(histogram, default=0) + 1)
    )
    n_lanes = array_literal(
        [math.ceil(count / rows_per_lane) for count in counts], "array<int>"
    )
    salted_df = df.withColumn("lane", hash_bucket(n_lanes[col("length")], "key"))

    offsets, running_counts = [], Counter()
    for length, lane, count in sorted(
        salted_df.groupBy("length", "lane").count().collect()
    ):
        offsets.append((length, lane, running_counts[length]))
        running_counts[length] += count
    offsets_df = _create_broadcast_table(
        spark, offsets, ["length", "lane", "lane_start"]
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "lane").orderBy("key")) - 1
    )
    return salted_df.join(offsets_df, ["length", "lane"]).withColumn(
        "rank", col("lane_start") + local_rank
    )


def _create_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Create a broadcast DataFrame of integers. Its size is bounded by capacity and task count."""
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), list(column_names))))
