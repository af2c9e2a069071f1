import hashlib
import random
import re
from collections import Counter
from dataclasses import astuple

import pytest
from pyspark.sql.functions import col, lit

from tastemill.llm.infilling import Sentinels, fill_in_middle, restore_order
from tastemill.llm.pieces import render_pieces, streamed_sha256
from tests.helpers import make_df, get_physical_plan
from tests.llm.samples import EDGE_CASE_DOCS, documents

# Partial sentinels, plus characters that take one to four bytes in UTF-8.
FRAGMENTS = [
    "<",
    ">",
    "P",
    "S",
    "M",
    "<P",
    "S>",
    "ab",
    " ",
    "\n",
    "é",
    "東",
    "😀",
    "\x00",
]
DOCS = [
    *EDGE_CASE_DOCS,
    *(
        (n, "".join(random.Random(n).choices(FRAGMENTS, k=n % 14)))
        for n in range(-150, 150)
    ),
    *((500, "has <P> in it"), (501, "<S>"), (502, "«mid» <M>")),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force_infilling(doc_id, text, fim_percent, spm_percent, seed, sentinels):
    text, markers = text or "", astuple(sentinels)
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    *split_draws, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(marker in text for marker in markers)
        or fim_draw % 100 >= fim_percent
    ):
        return len(units), "plain", text
    start, end = sorted(draw % (len(units) + 1) for draw in split_draws)
    parts = units[:start], units[start:end], units[end:]
    prefix, middle, suffix = (
        marker + "".join(part) for marker, part in zip(markers, parts)
    )
    if spm_draw % 100 < spm_percent:
        return len(units), "spm", suffix + prefix + middle
    return len(units), "psm", prefix + suffix + middle


@pytest.mark.parametrize(
    "options",
    [(90, 20, 1, Sentinels()), (100, 50, 7, Sentinels("«pre»", "«mid»", "«suffix»"))],
)
def test_infilling_matches_brute_force_and_round_trips(spark, options):
    sentinels = options[-1]
    pieces = col("pieces")
    buffers = sentinels.buffers(col("text"))
    fim_df = fill_in_middle(documents(spark, DOCS), *options).withColumns(
        {
            "output": render_pieces(pieces, buffers),
            "digest": streamed_sha256(pieces, buffers),
        }
    )
    original = render_pieces(col("restored"), [col("output")])
    rows = restore_order(fim_df, sentinels).withColumn("original", original).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(DOCS)
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    for row in rows:
        assert (row.n_units, row.form, row.output) == brute_force_infilling(
            row.doc_id, row.text, *options
        )
        assert (row.digest, row.original) == (sha256(row.output), row.text or "")


def test_overwrites_existing_output_columns_without_shuffle(spark):
    column_names = ["form", "Pieces", "digest", "draws", "units", "cuts"]
    docs_df = documents(spark, DOCS[:8]).withColumns(
        dict.fromkeys(column_names, lit("extra"))
    )
    fim_df = fill_in_middle(docs_df)
    assert fim_df.columns == [
        *docs_df.drop(*column_names[:2]).columns,
        "n_units",
        "form",
        "parts",
        "pieces",
    ]
    assert all(row.draws == "extra" != row.form for row in fim_df.collect())
    assert "Exchange" not in get_physical_plan(fim_df)


def test_restore_order_leaves_malformed_outputs_unchanged(spark):
    # These outputs are intentionally malformed.
    outputs = [None, "", "<P>a<S>b", "a<M>b", "<S>c<P>a<M>b"]
    cases = [(output, "psm") for output in outputs] + [("<P>a<S>c<M>b", None)]
    restored_df = restore_order(make_df(spark, cases, "output string, form string"))
    text = render_pieces(col("restored"), [col("output")])
    assert all(
        row[1] == (row[0] or "") for row in restored_df.select("output", text).collect()
    )


@pytest.mark.parametrize(
    "marks", [("", "b", "c"), ("<a", "<ab", "c"), ("aba", "c", "d")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="told apart"):
        Sentinels(*marks)


def test_empty_input_returns_no_rows(spark):
    assert not fill_in_middle(documents(spark, [])).collect()
