"""Store a corpus as one stream of token ids, in binary files that support random access.

The directory holds ``part-*.dac`` files, in the format described in ``kernels.codes``, and the
Parquet table ``manifest``. The manifest is written last, and readers only use the files it lists.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence, shiftright

from tastemill.llm.kernels.codes import CodeReader, encode_file
from tastemill.llm.kernels.folders import SharedFolder
from tastemill.llm.kernels.runs import (
    to_binary_array,
    offsets_from_lengths,
    split_by_length,
)
from tastemill.llm.kernels.tokens import encode_blocks, coalesce_blocks
from tastemill.llm.ranges import PrefixSums, KeyRanges, order_documents
from tastemill.llm.tokenizer import broadcast_tokenizer
from tastemill.operators.joins import Lookup, repartition_for_compute
from tastemill.sources.files import list_names, qualify_path
from tastemill.sources.scratch import materialize

# Frequent tokens have small ids, so most fit in 12 bits. Unused levels take no space.
CHUNK_BITS = (8, 4, 4, 8, 8)

# Target bytes of text sorted and encoded per task.
RANGE_BYTES = 1 << 29

_TOKENS_PER_BATCH = 1 << 20
_TOKENS_PER_MANIFEST_RANGE = 1 << 40

# Log2 of the bin size, in tokens, for the range join between positions and files.
_STRETCH_BITS = 22


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_token_id: int,
    tokens_per_file: int = 1 << 22,
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id`` and write the tokens to a new directory.

    Documents are written in ascending ``doc_id`` order. Each file holds whole documents totalling
    about ``tokens_per_file`` tokens, which bounds task memory. Task retries are idempotent.

    A null text is treated as empty and yields only the EOS token. Null ids sort first. Rows with
    duplicate ids are all written, ordered by length and checksum; large groups are split across
    tasks, even if they are exact duplicates. Empty input produces an empty manifest. Special token
    strings in a text are encoded as those tokens, following the tokenizer's behaviour.
    """
    if sum(chunk_bits) < 32 or not set(chunk_bits) <= {1, 2, 4, 8}:
        raise ValueError(
            "chunk_bits must be widths of 1, 2, 4 or 8 that add up to at least 32"
        )
    spark = docs_df.sparkSession
    if list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    uri = qualify_path(spark, path)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = SharedFolder(uri)
        partition_id = TaskContext.get().partitionId()
        blocks = coalesce_blocks(
            encode_blocks(batches, tokenizer, eos_token_id), tokens_per_file
        )
        for file_index, (doc_ids, token_ids, lengths) in enumerate(blocks):
            filename = f"part-{partition_id:07}-{file_index:06}.dac"
            folder.publish(
                filename, encode_file(doc_ids, token_ids, lengths, chunk_bits)
            )
            entry = {
                "file": filename,
                "key": partition_id << 32 | file_index,
                "size": len(token_ids),
            }
            yield pa.RecordBatch.from_pylist([entry])

    texts_df = docs_df.select(col("doc_id").cast("long").alias("doc_id"), "text")
    keyed_df, _, ranges = order_documents(texts_df, RANGE_BYTES)
    sorted_df = (
        ranges.deal(keyed_df)
        .sortWithinPartitions("key.id", "key", "box.text")
        .select("box.*")
    )
    files_df = materialize(
        sorted_df.mapInArrow(write_partition, "file string, key long, size long")
    )
    offsets_df = PrefixSums.of(
        files_df, KeyRanges.of(files_df, _TOKENS_PER_MANIFEST_RANGE)
    ).attach(files_df)
    manifest_df = offsets_df.selectExpr(
        "file", "size_before AS start", "size AS n_tokens"
    )
    manifest_df.hint("rebalance").write.parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest: each ``file``, its ``start`` offset in the stream and its ``n_tokens``."""
    return spark.read.schema("file string, start long, n_tokens long").parquet(
        f"{path}/manifest"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids`` per document, with ids as little-endian 32-bit ints."""
    uri = qualify_path(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = SharedFolder(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with folder.open(entry["file"]) as source:
                reader = CodeReader(source)
                (doc_ids, lengths), token_ids = reader.documents(), reader.tokens()
            offsets = offsets_from_lengths(lengths)
            columns = [
                doc_ids,
                entry["start"] + offsets[:-1],
                lengths,
                to_binary_array(token_ids, offsets),
            ]
            documents = pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
            yield from (
                documents[row_slice]
                for row_slice in split_by_length(lengths, _TOKENS_PER_BATCH)
            )

    manifest_df = repartition_for_compute(read_manifest(spark, path))
    return manifest_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def tokens_at(positions_df: DataFrame, path: str) -> DataFrame:
    """Return ``position, token_id`` for each distinct ``position`` within the token stream."""
    spark = positions_df.sparkSession
    uri = qualify_path(spark, path)

    def fetch_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = SharedFolder(uri)
        for batch in batches:
            token_ids = []
            for filename, requests in groupby(batch.to_pylist(), itemgetter("file")):
                with folder.open(filename) as source:
                    token_ids += map(
                        CodeReader(source).token, map(itemgetter("place"), requests)
                    )
            yield pa.record_batch(
                {"position": batch["position"], "token_id": token_ids}
            )

    start = col("start")
    end = col("start") + col("n_tokens") - 1
    bins = sequence(shiftright(start, _STRETCH_BITS), shiftright(end, _STRETCH_BITS))
    file_lookup = Lookup.measured(
        read_manifest(spark, path).withColumn("stretch", explode(bins))
    )
    requests_df = positions_df.selectExpr("bigint(position) AS position").distinct()
    requests_df = requests_df.withColumn(
        "stretch", shiftright("position", _STRETCH_BITS)
    )
    return (
        file_lookup.attach(requests_df, ["stretch"])
        .filter(col("position").between(start, end))
        .selectExpr("position", "file", "position - start AS place")
        .sortWithinPartitions("position")
        .mapInArrow(fetch_tokens, "position long, token_id long")
    )
