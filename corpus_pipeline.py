"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the output of the previous stage, and the directory containing the
training and benchmark tables. All stages except the last are filters: they return a subset of their
input rows unchanged, including any extra columns. Empty input produces empty output.

Rows are evaluated by their own content, so null and duplicate ids do not affect other rows. Each
stage requires an integer ``doc_id`` and a ``text`` column, and uses ``source`` if present. Texts
are never truncated.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    crc32,
    expr,
    isnull,
    lit,
    lpad,
    xxhash64,
)

from tastemill.llm.decontamination import find_contamination
from tastemill.llm.frames import (
    nest_input_columns,
    stage_to_parquet,
    unnest_input_columns,
)
from tastemill.llm.language import fit_text_model, identify_languages
from tastemill.llm.packing import tokenize_into_pieces, pack_pieces
from tastemill.llm.queries import SEQUENCE_END_ID, SEQUENCE_TOKENIZER, SEQUENCE_TOKENS
from tastemill.llm.simhash import find_near_duplicate_groups
from tastemill.llm.tables import read_table
from tastemill.llm.tokenizer import tokenizer_file
from tastemill.llm.toxicity import fit_toxicity, score_toxicity
from tastemill.operators.joins import Lookup
from tastemill.session import default_settings

# Spark's default batch of 10,000 texts leaves every Python worker holding hundreds of megabytes.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_small_batches(stage: Stage) -> Stage:
    """Limit the Arrow batch size for a stage's Python steps, which run eagerly.

    A user-configured size takes precedence, and the session config is restored afterwards.
    """

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        with default_settings(spark, BATCH_SETTINGS):
            return stage(spark, docs, data_dir)

    return wrapper


@_with_small_batches
def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no labelled language in the corpus."""
    model = fit_text_model(read_table(spark, data_dir, "documents"))
    predictions = identify_languages(
        _with_row_key(docs), model, ["row_key"], address=col("source")
    )
    return _drop_rejected(
        docs, Lookup.of(predictions.filter("NOT accepted").select("row_key").distinct())
    )


@_with_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts classified as toxic. Null and empty texts are kept."""
    examples, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(_with_row_key(docs), fit_toxicity(examples, labels))
    return _drop_rejected(
        docs, Lookup.of(scored.filter("toxic").select("row_key").distinct())
    )


@_with_small_batches
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, breaking ties arbitrarily.

    Null and empty texts form one group. A null id is kept only if all ids in its group are null.
    """
    groups = find_near_duplicate_groups(
        _with_row_key(docs), shingle_words=4, max_distance=4, id_col="row_key"
    )
    key_counts = groups.groupBy(
        "row_key", expr("row_key = component_id AS stays")
    ).count()
    duplicate_keys = Lookup.of(key_counts.filter("NOT stays OR count > 1"))
    repeated_canonical_keys = Lookup.measured(duplicate_keys.table.filter("stays"))
    deduplicated = repeated_canonical_keys.attach(
        _with_row_key(docs), ["row_key"], "semi"
    ).dropDuplicates(["row_key"])
    return _drop_rejected(docs, duplicate_keys).union(
        unnest_input_columns(deduplicated)
    )


@_with_small_batches
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts containing a benchmark 10-gram or a whole shorter item. Null texts are kept."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(_with_row_key(docs), benchmark, id_col="row_key")
    return _drop_rejected(
        docs,
        Lookup.of(contamination.filter("contaminated").select("row_key").distinct()),
    )


@_with_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return document chunks with token ids and packed positions. Null text is one end token."""
    chunks = tokenize_into_pieces(
        docs, tokenizer_file(SEQUENCE_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(chunks, SEQUENCE_TOKENS).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the checkpoint directory."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, data_dir))
    return docs


def _with_row_key(docs: DataFrame) -> DataFrame:
    """Nest the input and expose ``text``, ``source`` and a ``row_key`` built from both and the id.

    Keys sort in id order, with null ids last.
    """
    source = col("source") if "source" in docs.columns else lit(None).cast("string")
    unsigned_id = col("doc_id").cast("long").bitwiseXOR(-(2**63))
    sort_prefix = coalesce(lpad(F.hex(unsigned_id), 16, "0"), lit("none"))
    row_key = concat(sort_prefix, F.hex(xxhash64("text", isnull("text"), source)))
    return nest_input_columns(docs, row_key=row_key, text=col("text"), source=source)


def _drop_rejected(docs: DataFrame, rejected_keys: Lookup) -> DataFrame:
    keyed_docs = _with_row_key(docs).select("box", "row_key")
    return unnest_input_columns(
        rejected_keys.select("row_key").attach(keyed_docs, ["row_key"], "anti")
    )
