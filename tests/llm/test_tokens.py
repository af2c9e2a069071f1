import json
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tastemill.llm import token_files
from tastemill.llm.kernels import tokens
from tastemill.llm.kernels.codes import CodeReader, encode_file
from tastemill.llm.kernels.tokens import TextEncoder, splits_at_word_boundaries
from tastemill.llm.token_files import (
    CHUNK_BITS,
    read_manifest,
    read_token_files,
    tokens_at,
    write_token_files,
)
from tastemill.llm.tokenizer import tokenizer_file
from tests.helpers import make_df, collect_dict
from tests.llm.samples import (
    HOT_ROWS,
    EDGE_CASE_DOCS,
    make_skewed_docs,
    documents,
    sort_by_doc_id,
    generate_text,
    make_docs_with_duplicates,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85    　﻿̸́",
    *"aZ7,.;:!?'<|>_×ΣİßéK東😀",
    *("  ", "'s", "'ll", "the", "\n\n", "<|endoftext|>", "<|startoftext|>"),
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
)


@cache
def both_encoders(name):
    tokenizer_json = Path(tokenizer_file(name)).read_text(encoding="utf-8")
    assert splits_at_word_boundaries(tokenizer_json)
    return TextEncoder(tokenizer_json, by_words=True), Tokenizer.from_str(
        tokenizer_json
    )


def encode_with_library(name, text, eos_id):
    return [
        *both_encoders(name)[1].encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, lengths = both_encoders(name)[0].encode([text.encode() for text in texts], 2)
    expected = [encode_with_library(name, text, 2) for text in texts]
    assert [
        part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])
    ] == expected


def test_full_word_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_BYTES", 500)
    encoder = TextEncoder(
        Path(tokenizer_file(BYTE_BPE)).read_text(encoding="utf-8"), True
    )
    for text in (generate_text(seed, 200) for seed in range(8)):
        assert encoder.encode([text.encode()], 2)[0].tolist() == encode_with_library(
            BYTE_BPE, text, 2
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    config = json.loads(Path(tokenizer_file(BYTE_BPE)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    tokenizer_json = json.dumps(config)
    text = "One, two.\nThree"
    ids, _ = TextEncoder(
        tokenizer_json, splits_at_word_boundaries(tokenizer_json)
    ).encode([text.encode()], 2)
    assert ids[:-1].tolist() == Tokenizer.from_str(tokenizer_json).encode(text).ids


@pytest.mark.parametrize("chunk_bits", [CHUNK_BITS, (1, 2, 4, 1, 8, 8, 8)])
@pytest.mark.parametrize("count, top_bit", [(1, 1), (512, 16), (3001, 32)])
def test_token_ids_round_trip_with_random_access_and_bulk_reads(
    chunk_bits, count, top_bit
):
    rng = np.random.default_rng(0)
    ids = rng.integers(0, 1 << rng.integers(1, top_bit + 1, count)).astype(np.uint32)
    content = encode_file(pa.array([None, -5]), ids, np.array([0, count]), chunk_bits)
    reader = CodeReader(pa.BufferReader(content))
    assert (
        reader.tokens().tolist()
        == list(map(reader.token, range(count)))
        == ids.tolist()
    )
    assert reader.documents()[0].to_pylist() == [None, -5]
    with pytest.raises(IndexError):
        reader.token(count)


def test_single_token_lookup_reads_few_bytes():
    class ByteCountingSource:
        n_bytes = 0

        def read_at(self, size, offset):
            self.n_bytes += size
            return content[offset : offset + size]

    ids = np.arange(1_000_000, dtype=np.uint32) % 50_000
    content = encode_file(pa.array([1]), ids, np.array([len(ids)]), CHUNK_BITS)
    source = ByteCountingSource()
    assert CodeReader(source).token(999_999) == 49_999
    assert source.n_bytes < 256


def test_files_round_trip_edge_case_documents_in_id_order(spark, tmp_path):
    docs = EDGE_CASE_DOCS + [
        (doc_id, generate_text(doc_id, 50)) for doc_id in range(200, 100, -1)
    ]
    path = str(tmp_path / "token files")
    write_token_files(documents(spark, docs), path, tokenizer_file(BYTE_BPE), 2)
    assert read_manifest(spark, path).count() > 1

    stream, rows = [], read_token_files(spark, path).orderBy("start").collect()
    for (doc_id, text), row in zip(sort_by_doc_id(docs), rows, strict=True):
        ids = encode_with_library(BYTE_BPE, text, 2)
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, len(stream), len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        stream += ids

    valid_positions = [*range(0, len(stream), 97), len(stream) - 1]
    positions_df = make_df(
        spark,
        [(pos,) for pos in (*valid_positions, 0, -1, len(stream), None)],
        "position long",
    )
    assert collect_dict(tokens_at(positions_df, path)) == {
        pos: stream[pos] for pos in valid_positions
    }


def verify_files_and_count_tokens(spark, docs, path):
    """Write ``docs``, assert that they round-trip in ID order and return token counts per file."""
    write_token_files(documents(spark, docs), path, tokenizer_file(BYTE_BPE), 2)
    rows = read_token_files(spark, path).orderBy("start").collect()
    expected = [
        (doc_id, encode_with_library(BYTE_BPE, text, 2))
        for doc_id, text in sort_by_doc_id(docs)
    ]
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    return [file.n_tokens for file in read_manifest(spark, path).collect()]


@pytest.mark.parametrize("hot_id", [None, 500])
def test_hot_key_is_written_by_multiple_tasks(spark, tmp_path, hot_id):
    token_counts = verify_files_and_count_tokens(
        spark, make_skewed_docs(hot_id), str(tmp_path)
    )
    assert max(token_counts) < sum(token_counts) / 4


@pytest.mark.parametrize("hot_row", HOT_ROWS, ids=["null", "tiny", "long"])
def test_exact_duplicates_are_written_by_multiple_tasks(spark, tmp_path, hot_row):
    token_counts = verify_files_and_count_tokens(
        spark, make_docs_with_duplicates(hot_row), str(tmp_path)
    )
    assert max(token_counts) < sum(token_counts) / 4


def test_write_parallelism_scales_with_input_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RANGE_BYTES", 500)
    assert (
        len(verify_files_and_count_tokens(spark, make_skewed_docs(500), str(tmp_path)))
        >= 35
    )


def test_empty_input_writes_empty_stream_and_existing_output_is_rejected(
    spark, tmp_path
):
    args = documents(spark, []), str(tmp_path), tokenizer_file(BYTE_BPE), 2
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(*args)
