from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.helpers import LARGEST_ID, SMALLEST_ID
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text
from tests.llm.test_toxicity import example, generate_toxic_text

LABELLED_IDS = range(100, 300)
BENCHMARK_ITEM = generate_text(5, 12)
PLANTED_DOCS = {
    301: "12345 !!!",
    302: f"{generate_text(302, 50)} {generate_toxic_text('en')}",
    303: generate_text(303, 2000),
    304: generate_text(303, 2000),
    305: f"{generate_text(303, 2000)} more",
    306: f"{generate_text(306, 50)} {BENCHMARK_ITEM}",
}

# IDs of the EDGE_CASE_DOCS rows expected to pass each filter stage.
EXPECTED_IDS_BY_STAGE = {
    "language_id": [5, 5, 6, 7, 7, None, LARGEST_ID],
    "toxicity": [doc_id for doc_id, _ in EDGE_CASE_DOCS],
    "simhash_near_dedup": [1, 4, 5, 7, 7, None, SMALLEST_ID, LARGEST_ID],
    "benchmark_decontamination": [
        1,
        2,
        3,
        4,
        7,
        7,
        None,
        None,
        SMALLEST_ID,
        LARGEST_ID,
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = {doc_id: example(doc_id)[0] for doc_id in LABELLED_IDS} | PLANTED_DOCS
    languages = [
        ("de", "en", "fr")[doc_id % 3] if doc_id in LABELLED_IDS else "en"
        for doc_id in texts
    ]
    tables = {
        "documents": {"doc_id": [*texts], "text": [*texts.values()], "lang": languages},
        "labels": {
            "doc_id": [*LABELLED_IDS],
            "toxic": [example(doc_id)[1] for doc_id in LABELLED_IDS],
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    tables["documents"]["source"] = ["web"] * len(texts)
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def make_edge_case_df(spark, rows):
    return documents(spark, rows).withColumn("source", lit(None).cast("string"))


def test_each_stage_removes_only_its_target_documents(spark, data_dir):
    clean_ids = {doc_id for doc_id in LABELLED_IDS if not example(doc_id)[1]}
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    } == clean_ids | {303}


@pytest.mark.parametrize("name", EXPECTED_IDS_BY_STAGE)
def test_filter_returns_expected_edge_case_rows_unchanged(spark, data_dir, name):
    docs_df = make_edge_case_df(spark, EDGE_CASE_DOCS)
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == docs_df.dtypes and Counter(rows) <= Counter(
        docs_df.collect()
    )
    assert Counter(row.doc_id for row in rows) == Counter(EXPECTED_IDS_BY_STAGE[name])


def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_ids_and_no_source(
    spark, data_dir
):
    def make_near_duplicates(seed, *ids):
        return [
            (doc_id, f"{generate_text(seed, 3000)} {n % 2}")
            for n, doc_id in enumerate(ids)
        ]

    rows = (
        make_near_duplicates(1, 7, 7, 7, 9)
        + make_near_duplicates(2, None, None, None)
        + make_near_duplicates(3, None, 10, -2, 3)
    )
    original_conf = spark.conf.getAll
    deduplicated_df = corpus_pipeline.drop_near_copies(
        spark, documents(spark, rows), data_dir
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == {
        7: 1,
        None: 1,
        -2: 1,
    }
    assert spark.conf.getAll == original_conf


def test_packing_assigns_every_edge_case_row_to_a_sequence(spark, data_dir):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, make_edge_case_df(spark, EDGE_CASE_DOCS), data_dir
    )
    assert pieces_df.filter("piece = 0 AND sequence_id IS NOT NULL").count() == len(
        EDGE_CASE_DOCS
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, data_dir, name, stage):
    assert stage(spark, make_edge_case_df(spark, []), data_dir).isEmpty()
