"""Exact BM25 search over a K2-treap index.

Documents are indexed within their input partitions, in shards of bounded size. Each shard is a
term-document matrix of impacts, the query-independent part of the score. Text and postings are
therefore never shuffled, and a term that occurs in every document causes no key skew. Only the
document frequencies of query terms and each task's top hits are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    ln,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    translate,
)

from tastemill.functions.kernels.batches import flatten
from tastemill.functions.numbers import hash_bucket, total
from tastemill.llm.frames import stage_to_parquet
from tastemill.llm.kernels.descent import TreapSearch
from tastemill.llm.kernels.runs import (
    offsets_from_lengths,
    positions_in_runs,
    split_by_length,
)
from tastemill.llm.kernels.terms import (
    TERM_CHARACTER,
    count_terms,
    build_term_matrix,
    iter_shards,
)
from tastemill.llm.kernels.treap import Treap, encode_treap
from tastemill.operators.joins import Lookup
from tastemill.operators.ranking import top_k
from tastemill.sources.files import write_text_atomically, read_text
from tastemill.sources.scratch import materialize

SHARD_BYTES = 8 << 20

# Queries are broadcast in blocks of about this size, and the index is scanned once per block.
QUERY_BLOCK_BYTES = 16 << 20

# Queries are searched in batches, with (query terms x shard documents) kept below this limit.
CELLS_AT_ONCE = 1 << 23

# Each shard is a multi-megabyte row, so stop Parquet from buffering hundreds of rows at a time.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}

_SHARD = "doc_ids array<long>, terms array<string>, n_holders array<long>, treap binary"
_BEST_FIRST = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]


@dataclass(frozen=True)
class SearchIndex:
    """The index ``shards`` and ``n_docs``, the number of documents with at least one term."""

    shards: DataFrame
    n_docs: int


def build_index(
    docs: DataFrame, k1_tenths: int = 8, b_percent: int = 90
) -> SearchIndex:
    """Index all terms in each ``text`` by integer ``doc_id``. Scans ``docs`` twice.

    A term is a run of digits, letters and non-ASCII characters, with A-Z lowercased. Given N
    documents with L terms in total, a document with n terms has the normalized length
    ``m = 100 - b + b n N div L``, and a term with frequency tf in that document has the impact
    ``10**9 tf div (1000 tf + k1 m)``.

    Null and empty texts have no terms and are not counted. Every other row is a document, including
    duplicates and rows with a null id. A very long text gets its own shard. Other columns are
    ignored regardless of their names, and empty input gives an empty index.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1_tenths must not be negative, and b_percent must be from 0 to 100"
        )
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    doc_length = arrow_udf(lambda batch: pa.array(count_terms(batch)), "long")(
        "text"
    ).alias("n")
    n_docs, n_terms = (
        texts_df.select(doc_length).agg(count_if(col("n") > 0), total("n")).first()
    )
    shard_bytes = SHARD_BYTES

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in iter_shards(batches, shard_bytes):
            matrix = build_term_matrix(shard["text"])
            if not len(matrix.terms):
                continue
            scaled_lengths = (
                b_percent * n_docs * matrix.lengths.astype(object) // n_terms
            )
            length_norms = k1_tenths * (
                100 - b_percent + scaled_lengths.astype(np.int64)
            )
            impacts = (
                10**9
                * matrix.counts
                // (1000 * matrix.counts + length_norms[matrix.columns])
            )
            arrays = (
                shard["doc_id"].take(matrix.texts).combine_chunks(),
                matrix.terms,
                matrix.n_holders,
            )
            list_columns = [
                pa.ListArray.from_arrays([0, len(values)], values) for values in arrays
            ]
            treap = pa.array([encode_treap(matrix.rows, matrix.columns, impacts)])
            yield pa.record_batch(
                [*list_columns, treap], ["doc_ids", "terms", "n_holders", "treap"]
            )

    return SearchIndex(
        stage_to_parquet(
            texts_df.mapInArrow(index_partition, _SHARD), _SMALL_ROW_GROUPS
        ),
        n_docs,
    )


def save_index(index: SearchIndex, path: str) -> None:
    """Write an index to a new directory so later jobs can search without reading the corpus."""
    index.shards.write.options(compression="zstd", **_SMALL_ROW_GROUPS).parquet(path)
    write_text_atomically(
        index.shards.sparkSession, f"{path}/_n_docs", str(index.n_docs)
    )


def load_index(spark: SparkSession, path: str) -> SearchIndex:
    """Load an index written by ``save_index``. A partially written index fails to load."""
    n_docs = int(read_text(spark, f"{path}/_n_docs"))
    return SearchIndex(spark.read.schema(_SHARD).parquet(path), n_docs)


def search(
    index: SearchIndex, queries: DataFrame, k: int, id_col: str = "item_id"
) -> DataFrame:
    """Return each query's top ``k`` positive-scoring hits as ``query_id, rank, doc_id, score``.

    The score sums impact times IDF weight over all distinct terms in the query's ``text``. The
    weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``, where df is the document frequency. Ties
    are broken by ascending id, nulls last. Rows with the same query id, including null, are merged
    into one query with all their terms. Queries with no terms or matches produce no rows, and
    empty input gives an empty result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    weighted_df = materialize(_weight_query_terms(index, queries, id_col))
    n_bytes = expr("octet_length(array_join(terms, '')) + 16L * size(terms)")
    n_blocks = max(
        1, math.ceil(weighted_df.agg(total(n_bytes)).first()[0] / QUERY_BLOCK_BYTES)
    )
    blocks = (
        weighted_df.filter(hash_bucket(n_blocks, "query") == i) for i in range(n_blocks)
    )
    hits_df = reduce(
        DataFrame.union, (_search_shards(index, block, k) for block in blocks)
    )
    results_df = hits_df.join(weighted_df.select("query", "query_id"), "query")
    return results_df.select("query_id", col("rank").cast("int"), "doc_id", "score")


def _weight_query_terms(
    index: SearchIndex, queries: DataFrame, id_col: str
) -> DataFrame:
    """Return, per ``query_id``, a surrogate key ``query`` and ``terms`` with IDF ``weights`` > 0."""
    lowercase_text = translate("text", ascii_uppercase, ascii_lowercase)
    terms = array_distinct(
        regexp_extract_all(lowercase_text, lit(f"{TERM_CHARACTER}+"), 0)
    )
    query_terms_df = queries.select(
        col(id_col).alias("query_id"), explode(terms).alias("term")
    )
    query_terms_df = materialize(query_terms_df.distinct())
    shard_terms_df = index.shards.select(
        inline(arrays_zip("terms", "n_holders")).alias("term", "df")
    )
    term_lookup = Lookup.of(query_terms_df.select("term").distinct())
    doc_freqs_df = (
        term_lookup.attach(shard_terms_df, ["term"], "semi")
        .groupBy("term")
        .agg(F.sum("df").alias("df"))
    )
    idf = floor(1000 * ln((2 * index.n_docs + 2) / (2 * col("df") + 1))).alias("weight")
    idf_lookup = Lookup.of(doc_freqs_df.select("term", idf).filter("weight > 0"))
    return (
        idf_lookup.attach(query_terms_df, ["term"])
        .groupBy("query_id")
        .agg(collect_list(struct("term", "weight")).alias("listed"))
        .selectExpr("query_id", "listed.term AS terms", "listed.weight AS weights")
        .withColumn("query", monotonically_increasing_id())
    )


def _search_shards(index: SearchIndex, block: DataFrame, k: int) -> DataFrame:
    """Search all shards for one query block. Each task prunes later shards using its top scores."""
    broadcast_queries = block.sparkSession.sparkContext.broadcast(
        block.drop("query_id").toArrow()
    )
    max_cells = CELLS_AT_ONCE

    def search_shard(
        shard: pa.StructScalar, top_scores: np.ndarray
    ) -> Iterator[np.ndarray]:
        weights, lengths = flatten(broadcast_queries.value["weights"])
        term_indices = pc.index_in(
            pc.list_flatten(broadcast_queries.value["terms"]), shard["terms"].values
        )
        in_shard = np.asarray(term_indices.is_valid())
        query_indices = np.repeat(np.arange(len(lengths)), lengths)[in_shard]
        terms = np.stack(
            [query_indices, np.asarray(term_indices.drop_null()), weights[in_shard]]
        ).astype(np.int64)
        treap = Treap(shard["treap"].as_py())
        term_counts = np.bincount(query_indices)
        offsets = offsets_from_lengths(term_counts)
        for chunk in split_by_length(term_counts, max_cells // len(shard["doc_ids"])):
            yield TreapSearch(
                treap, *terms[:, offsets[chunk.start] : offsets[chunk.stop]], top_scores
            ).run()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores = np.zeros((len(broadcast_queries.value), k), np.int64)
        for shard in (shard for batch in batches for shard in batch.to_struct_array()):
            for query_indices, doc_indices, scores in search_shard(shard, top_scores):
                ids = broadcast_queries.value["query"].take(query_indices), shard[
                    "doc_ids"
                ].values.take(doc_indices)
                hits = pa.table([*ids, scores], ["query", "doc_id", "score"]).sort_by(
                    _BEST_FIRST
                )
                ranks = positions_in_runs(
                    np.unique(hits["query"], return_counts=True)[1]
                )
                yield from hits.filter(ranks < k).to_batches()

    shards_df = index.shards.select("doc_ids", "terms", "treap").filter(
        lit(len(broadcast_queries.value) > 0)
    )
    hits_df = shards_df.mapInArrow(
        search_partition, "query long, doc_id long, score long"
    )
    return materialize(
        top_k(hits_df, ["query"], [desc("score"), asc_nulls_last("doc_id")], k)
    )
