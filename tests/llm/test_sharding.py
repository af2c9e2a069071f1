import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from tastemill.llm import sharding
from tastemill.llm.sharding import assign_shards, write_shards
from tests.helpers import make_df, get_physical_plan
from tests.llm.samples import (
    HOT_ROWS,
    EDGE_CASE_DOCS,
    make_skewed_docs,
    documents,
    sort_by_doc_id,
    make_docs_with_duplicates,
)

RESULT_COLUMNS = ["doc_id", "text", "size", "shard", "slot"]


def brute_force_shards(docs, n_shards):
    sized_docs = [
        (doc_id, len((text or "").encode()) + 1, text)
        for doc_id, text in sort_by_doc_id(docs)
    ]
    total_bytes = sum(size for _, size, _ in sized_docs)
    offset = 0
    row_counts = Counter()
    for doc_id, size, text in sized_docs:
        shard = (2 * offset + size) * n_shards // (2 * total_bytes)
        yield doc_id, text, size, shard, row_counts[shard]
        offset += size
        row_counts[shard] += 1


def random_docs(count):
    rng = random.Random(0)
    return [
        (doc_id, "é" * rng.randint(0, 99)) for doc_id in rng.sample(range(10**6), count)
    ]


def test_shards_are_contiguous_and_balanced_within_max_row_size(spark, monkeypatch):
    monkeypatch.setattr(sharding, "RANGE_BYTES", 5000)
    docs = random_docs(2000)
    rows = assign_shards(documents(spark, docs), 7).select(RESULT_COLUMNS).collect()
    assert Counter(map(tuple, rows)) == Counter(brute_force_shards(docs, 7))
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(7)]
    assert all(abs(size - sum(sizes) / 7) <= 199 for size in sizes)


@pytest.mark.parametrize(
    "docs, n_shards", [(EDGE_CASE_DOCS, 16), (EDGE_CASE_DOCS[:-1], 3), ([], 2)]
)
def test_edge_case_rows_and_empty_input(spark, docs, n_shards):
    sharded_df = assign_shards(documents(spark, docs), n_shards)
    assert Counter(map(tuple, sharded_df.select(RESULT_COLUMNS).collect())) == Counter(
        brute_force_shards(docs, n_shards)
    )
    assert {"box", "key", "part", "a.b"} < set(sharded_df.columns)


@pytest.mark.parametrize("hot_id", [None, 500])
def test_hot_key_is_spread_across_partitions(spark, hot_id):
    docs = make_skewed_docs(hot_id)
    sharded_df = assign_shards(documents(spark, docs), 5)
    rows = sharded_df.select(
        *RESULT_COLUMNS, spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:-1] for row in rows) == Counter(brute_force_shards(docs, 5))
    assert max(Counter(row.task for row in rows).values()) < len(docs) / 4


@pytest.mark.parametrize("hot_row", HOT_ROWS, ids=["null", "tiny", "long"])
def test_duplicates_are_spread_across_partitions_and_keep_extra_columns(spark, hot_row):
    docs = make_docs_with_duplicates(hot_row)
    indexed_docs = [(*row, i) for i, row in enumerate(docs)]
    sharded_df = assign_shards(
        make_df(spark, indexed_docs, "doc_id long, text string, mark long"), 5
    )
    rows = sharded_df.select(
        *RESULT_COLUMNS, "mark", spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:-2] for row in rows) == Counter(brute_force_shards(docs, 5))
    assert Counter((row.doc_id, row.text, row.mark) for row in rows) == Counter(
        indexed_docs
    )
    assert max(Counter(row.task for row in rows).values()) < len(docs) / 3
    assert len({row.task for row in rows if row[:2] == hot_row}) > 1


def test_identical_rows_are_partitioned_evenly(spark):
    docs = [(7, "the same")] * 4000
    sharded_df = assign_shards(documents(spark, docs).repartition(5), 16)
    rows = sharded_df.select(
        *RESULT_COLUMNS, spark_partition_id().alias("task")
    ).collect()
    assert Counter(row[:-1] for row in rows) == Counter(brute_force_shards(docs, 16))
    assert max(Counter(row.task for row in rows).values()) < len(docs) / 5


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(assign_shards(documents(spark, random_docs(50)), 1))
    assert plan.count("Exchange") == 1
    assert not any(
        keyword in plan for keyword in ("Python", "Arrow", "SinglePartition")
    )


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, random_docs(300)), 2), str(tmp_path / "shards")
    )
    for shard in range(2):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("part-*"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(len(slots)))
