"""Queries that run each operator on its full input table, replacing large outputs with checksums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    when,
)

from tastemill.llm.decontamination import find_contamination
from tastemill.llm.exact_copies import chunk_documents, find_duplicate_groups
from tastemill.llm.frames import stage_to_parquet
from tastemill.llm.html_text import extract_main_text
from tastemill.llm.infilling import (
    MIDDLE,
    PLAIN,
    PREFIX,
    Sentinels,
    fill_in_middle,
    restore_order,
)
from tastemill.llm.language import declared_language, fit_text_model, identify_languages
from tastemill.llm.lexical_search import build_index, search
from tastemill.llm.packing import tokenize_into_pieces, pack_pieces
from tastemill.llm.pieces import permute_pieces, render_pieces, streamed_sha256
from tastemill.llm.sharding import assign_shards
from tastemill.llm.simhash import find_near_duplicate_groups
from tastemill.llm.tables import read_table
from tastemill.llm.token_files import read_token_files, write_token_files
from tastemill.llm.tokenizer import tokenizer_file
from tastemill.llm.toxicity import fit_toxicity, score_toxicity
from tastemill.llm.vector_search import quantize, top_inner_products
from tastemill.sources.scratch import new_scratch_path

N_SHARDS = 16
STREAM_TOKENIZER = "byte_bpe_50k.json"
STREAM_END_ID = 2
SEQUENCE_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_END_ID = 0
SEQUENCE_TOKENS = 2048
VECTOR_SCALE = 1024
N_NEIGHBORS = 10
QUERY_SPACING = 100
N_FOLDS = 5
N_HITS = 10


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every web page and plain-text document.

    Each row has either a ``page_id`` or a ``doc_id``. Pages are classified using their main text,
    HTML and URL. A document's source is used as its host, and its ``lang`` is used only to train
    the text model.
    """
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    pages = pages.select(
        "page_id", "url", "html", declared_language("html").alias("declared")
    )
    articles_df = extract_main_text(pages).select("page_id", "text", "url", "declared")
    plain_text_df = docs.select("doc_id", "text", col("source").alias("url"))
    texts_df = plain_text_df.unionByName(articles_df, allowMissingColumns=True)
    model = fit_text_model(docs)
    return identify_languages(
        texts_df, model, ["doc_id", "page_id"], col("url"), col("declared")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 16 contiguous shards balanced by byte size."""
    return assign_shards(read_table(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit("")).cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back, and return each document's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark, "tokens")
    write_token_files(docs, path, tokenizer_file(STREAM_TOKENIZER), STREAM_END_ID)
    tokens_df = read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and count the blocks that are site template boilerplate."""
    articles_df = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return articles_df.select("page_id", "url", "text", n_chars, "n_template_blocks")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbors by inner product for every 100th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    queries_df = vectors_df.filter(col("vec_id") % QUERY_SPACING == 0)
    return top_inner_products(queries_df, vectors_df, N_NEIGHBORS)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document, or each piece of a long one, a position in a 2,048-token sequence."""
    docs = read_table(spark, data_dir, "documents")
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_file(SEQUENCE_TOKENIZER), SEQUENCE_END_ID, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with one of five folds held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
    scored_df = score_toxicity(docs, fit_toxicity(docs, labels.filter(~is_held_out)))
    predicted = col("toxic").cast("int").alias("predicted")
    return scored_df.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by BM25."""
    index = build_index(read_table(spark, data_dir, "documents"))
    hits_df = search(index, read_table(spark, data_dir, "benchmark"), N_HITS)
    return hits_df.withColumnRenamed("query_id", "item_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first of its exact duplicates after whitespace normalization."""
    return find_duplicate_groups(
        chunk_documents(read_table(spark, data_dir, "documents"))
    )


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return checksums of each document's staged infill example and the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    examples_df = stage_to_parquet(fill_in_middle(docs))
    buffers = Sentinels().buffers(col("text"))
    restored_df = restore_order(
        examples_df.withColumn("output", render_pieces(col("pieces"), buffers))
    )

    def count_chars(part_index: int) -> Column:
        content = render_pieces(permute_pieces(col("parts"), [part_index]), buffers)
        return when(col("form") != PLAIN, length(content).cast("long"))

    return restored_df.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        count_chars(PREFIX).alias("prefix_chars"),
        count_chars(MIDDLE).alias("middle_chars"),
        streamed_sha256(col("pieces"), buffers).alias("output_sha256"),
        streamed_sha256(col("restored"), [col("output")]).alias("restored_sha256"),
    )
