"""Check each corpus query against an independent reference result on the sample tables."""

import html
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tastemill.llm import queries, queries_sql
from tastemill.llm.language import fit_text_model, identify_languages
from tastemill.llm.tables import read_table
from tastemill.llm.tokenizer import tokenizer_file
from tests.helpers import assert_same_table, collect_dict
from tests.llm import test_packing, test_sharding, test_simhash


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def read_column_by_id(data_dir, table_name, column_name):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(zip(table[0].to_pylist(), table[column_name].to_pylist(), strict=True))
    )


def encode_documents(data_dir, tokenizer_name, eos_id):
    texts = read_column_by_id(data_dir, "documents", "text")
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    encodings = (
        tokenizer.encode(text, add_special_tokens=False) for text in texts.values()
    )
    return {
        doc_id: np.array([*encoding.ids, eos_id], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_table(getattr(queries, name)(spark, data_dir).toArrow(), expected)


def test_balanced_shards(spark, data_dir):
    assignments = test_sharding.brute_force_shards(
        read_column_by_id(data_dir, "documents", "text").items(), 16
    )
    assert collect_dict(queries.balanced_shards(spark, data_dir)) == {
        doc_id: (size, zlib.crc32(text.encode()), "bytes", shard, slot, None)
        for doc_id, text, size, shard, slot in assignments
    }


def test_token_stream(spark, data_dir):
    expected, start = {}, 0
    for doc_id, ids in encode_documents(data_dir, "byte_bpe_50k.json", 2).items():
        expected[doc_id] = (start, len(ids), zlib.crc32(ids))
        start += len(ids)
    assert collect_dict(queries.token_stream(spark, data_dir)) == expected


def test_packed_pieces_have_high_sequence_utilization(spark, data_dir):
    rows = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(row[:5] for row in rows) == [
        (doc_id, start // 2048, start, len(piece), zlib.crc32(piece))
        for doc_id, ids in encode_documents(data_dir, "word_bpe_49k.json", 0).items()
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    sequence_lengths = test_packing.get_sequence_lengths(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(sequence_lengths) <= 2048 and np.mean(sequence_lengths) > 0.99 * 2048


def test_simhash_groups(spark, data_root):
    texts = read_column_by_id(f"{data_root}/sf0.001", "documents", "text")
    fingerprints = [
        (doc_id, test_simhash.reference_simhash(text)) for doc_id, text in texts.items()
    ]
    assert collect_dict(queries.simhash_groups(spark, f"{data_root}/sf0.001")) == {
        doc_id: (f"{fingerprint % 2**64:016x}", component_id)
        for doc_id, fingerprint, component_id in test_simhash.brute_force_components(
            fingerprints, 4
        )
    }


def test_page_texts_match_article_element_blocks(spark, data_dir):
    def extract_article_text(markup):
        blocks = re.split(
            "<p>", markup.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (html.unescape(re.sub("<[^>]*>", "", block)) for block in blocks)
        return "\n".join(filter(None, (" ".join(text.split()) for text in texts)))

    pages = read_column_by_id(data_dir, "pages", "html")
    rows = queries.page_texts(spark, data_dir).collect()
    expected = {
        page_id: extract_article_text(markup) for page_id, markup in pages.items()
    }
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
    assert any(row.n_template_blocks for row in rows)


def test_text_languages_cover_documents_and_pages(spark, data_dir):
    languages = read_column_by_id(data_dir, "documents", "lang")
    urls = read_column_by_id(data_dir, "pages", "url")
    expected = Counter(
        (doc_id, None, language) for doc_id, language in languages.items()
    )
    expected.update((None, page_id, url.split("/")[3]) for page_id, url in urls.items())
    actual = Counter(
        row[:3] for row in queries.text_languages(spark, data_dir).collect()
    )
    assert (
        actual.total() == expected.total()
        and (actual & expected).total() > 0.98 * actual.total()
    )


def test_language_accuracy_on_held_out_documents(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    model = fit_text_model(docs_df.filter("doc_id % 2 = 0"))
    predictions_df = identify_languages(
        docs_df.filter("doc_id % 2 = 1"), model, ["lang"], col("source")
    )
    assert (
        np.mean(
            [
                row.accepted and row.language == row.lang
                for row in predictions_df.collect()
            ]
        )
        > 0.98
    )


def test_toxicity_scores_on_held_out_documents(spark, data_root):
    labels = read_column_by_id(f"{data_root}/sf0.1", "labels", "toxic")
    rows = queries.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 6 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 100 * confusion_matrix[0, 1]
    )
