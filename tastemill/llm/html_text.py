"""Extract the main text of web pages by removing boilerplate repeated across a host's pages."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    col,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    transform,
    xxhash64,
)

from tastemill.functions.kernels.batches import flatten
from tastemill.functions.sets import collect_in_order
from tastemill.llm.addresses import extract_host
from tastemill.llm.frames import (
    nest_input_columns,
    limit_arrow_batch_size,
    stage_to_parquet,
    unnest_input_columns,
)
from tastemill.llm.kernels.article import extract_article_text, hash_subtrees
from tastemill.llm.kernels.outline import Outline, SavedOutline
from tastemill.operators.joins import Lookup
from tastemill.sources.scratch import materialize

_PARSED_PAGE_TYPE = pa.struct(
    {"page": pa.int64(), "subtrees": pa.list_(pa.int64()), "outline": pa.string()}
)
_ARTICLE_TYPE = pa.struct({"text": pa.string(), "n_template_blocks": pa.int64()})


def find_templates(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Find subtrees that appear on at least ``min_pages`` pages of the same host.

    Takes ``url, html`` and returns ``host, subtree, n_pages, share``. Pages are deduplicated by
    text, so duplicate rows and copies of an article are not mistaken for templates. Pages without
    a URL have no host and are ignored.
    """
    return _aggregate_templates(_parse_pages(pages), min_pages)


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame | None = None,
    prose_share: float = 0.5,
    min_pages: int = 3,
) -> DataFrame:
    """Replace ``html`` with the article ``text`` in ``url, html`` rows, parsing each page once.

    ``templates`` is the output of ``find_templates`` and is computed from ``pages`` by default.
    Template subtrees are removed first, unless they contain the article itself, and removals are
    counted in ``n_template_blocks``. Article content can also repeat, so its headings, list items
    and table cells are kept, and a paragraph is removed only if it appears on more than
    ``prose_share`` of the host's pages. Template detection misses page-specific boilerplate, so
    ads, comments and similar blocks are also removed if their markup clearly identifies them, they
    contain only links, or they follow the article. If article candidates tie, the first is used.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty or text-free HTML yields an empty string, and malformed HTML is
    parsed on a best-effort basis. Pages without a URL rely on markup heuristics only. Returns one
    row per input row. Parsed pages are shuffled only if the templates are too large to broadcast.
    """
    with limit_arrow_batch_size(pages):
        parsed = stage_to_parquet(
            _parse_pages(pages).withColumn("row", monotonically_increasing_id())
        )
    host_templates = (
        _aggregate_templates(parsed, min_pages) if templates is None else templates
    )
    template_lookup = Lookup.of(
        host_templates.select(xxhash64("host", "subtree").alias("key"), "share")
    )
    annotated, resolve_shares = _with_template_marks(parsed, template_lookup)

    def extract(outlines, hashes, marks):
        (hashes, lengths), articles = flatten(hashes), []
        shares = resolve_shares(flatten(marks)[0])
        ends = np.cumsum(lengths)
        for outline, start, end in zip(outlines, ends - lengths, ends, strict=True):
            share_by_hash = dict(
                zip(hashes[start:end].tolist(), shares[start:end].tolist())
            )
            articles.append(
                extract_article_text(
                    SavedOutline(outline.as_py()), share_by_hash, prose_share
                )
            )
        return pa.array(articles, _ARTICLE_TYPE)

    extract_udf = arrow_udf(extract, "text string, n_template_blocks long")
    extracted = annotated.withColumn(
        "article", extract_udf("outline", "subtrees", "marks")
    )
    return unnest_input_columns(
        extracted, **{name: col("article")[name] for name in _ARTICLE_TYPE.names}
    )


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``host``, ``page`` (text hash), ``subtrees`` and ``outline``.

    Input columns other than ``html`` are preserved in the ``box`` struct.
    """

    def parse(htmls):
        outlines = (Outline(html.as_py() or "") for html in htmls)
        return pa.array(
            [(*hash_subtrees(outline), outline.saved()) for outline in outlines],
            _PARSED_PAGE_TYPE,
        )

    parsed = arrow_udf(parse, "page long, subtrees array<long>, outline string")("html")
    df = nest_input_columns(pages, host=extract_host("url"), parsed=parsed)
    return df.select(col("box").dropFields("html").alias("box"), "host", "parsed.*")


def _aggregate_templates(parsed: DataFrame, min_pages: int) -> DataFrame:
    pages_with_host = parsed.filter(col("host") != "")
    unique_pages = pages_with_host.groupBy("host", "page").agg(
        F.min("subtrees").alias("own")
    )
    # Append a null subtree to every page so that its count gives the host's total page count.
    counts = materialize(
        unique_pages.select("host", explode(array_append("own", None)).alias("subtree"))
        .groupBy("host", "subtree")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    host_totals = Lookup.measured(
        counts.filter("subtree IS NULL").selectExpr("host", "n_pages AS n_all")
    )
    templates = host_totals.attach(counts.dropna(), ["host"])
    return templates.selectExpr(*counts.columns, "n_pages / n_all AS share")


def _with_template_marks(
    parsed: DataFrame, template_lookup: Lookup
) -> tuple[DataFrame, Callable]:
    """Return the pages with per-subtree ``marks`` and a function that resolves them to shares.

    ``marks`` holds lookup keys if the templates are broadcast, and the joined shares otherwise.
    """
    keys = transform("subtrees", lambda subtree: xxhash64("host", subtree))
    if not template_lookup.is_small:
        subtrees = parsed.select("row", posexplode(keys).alias("at", "key"))
        subtrees = template_lookup.attach(subtrees, ["key"], "left").fillna(
            {"share": 0}
        )
        page_shares = subtrees.groupBy("row").agg(
            collect_in_order("share", "at").alias("marks")
        )
        return (
            parsed.join(page_shares.hint("merge"), "row", "left"),
            lambda shares: shares,
        )

    table = template_lookup.table.toArrow().sort_by("key")
    templates_bc = parsed.sparkSession.sparkContext.broadcast(
        [np.append(c, 0) for c in table.columns]
    )

    def look_up_shares(query_keys: np.ndarray) -> np.ndarray:
        template_keys, shares = templates_bc.value
        indices = np.searchsorted(template_keys[:-1], query_keys)
        return shares[indices] * (template_keys[indices] == query_keys)

    return parsed.withColumn("marks", keys), look_up_shares
