"""Read WARC files and resolve "not modified" revisits to their original content.

Records have the WARC columns ``record_id, record_type, url, fetched_at, payload_digest, truncated``
and the HTTP response columns ``status``, ``headers`` (an array of ``name, value``) and ``payload``.
"""

from __future__ import annotations

import base64
import hashlib
import io
from collections.abc import Callable, Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    rtrim,
    split,
    struct,
    substring_index,
    transform,
    try_to_timestamp,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tastemill.llm.addresses import canonical_url
from tastemill.llm.frames import stage_to_parquet
from tastemill.llm.kernels.folders import SharedFolder
from tastemill.llm.kernels.records import RECORD_SCHEMA, read_records, to_record_batches
from tastemill.llm.ranges import KeyRanges, search_sorted
from tastemill.operators.joins import salted_join

# Headers that a revisit must not update (RFC 9111, section 3.2): those that describe the stored
# payload, and hop-by-hop headers.
PROTECTED_HEADERS = (
    "content-encoding",
    "content-length",
    "content-range",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "transfer-encoding",
    "upgrade",
)

# Lowercase digests of an empty payload, which some crawlers record for bodyless 304 responses.
_EMPTY_DIGESTS = [
    f"{algorithm}:{encode(hashlib.new(algorithm).digest()).decode().lower().rstrip('=')}"
    for algorithm in ("md5", "sha1", "sha256", "sha512")
    for encode in (base64.b16encode, base64.b32encode)
]

# URL history is partitioned into time periods of about this many records, counted across all URLs.
RECORDS_PER_PERIOD = 1 << 22


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path``, streaming each file in a single task."""

    def open_file(uri: str) -> io.IOBase:
        directory, _, filename = unquote(uri).rpartition("/")
        return SharedFolder(directory).open(filename)

    files = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return _parse_sources(files, open_file)


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse WARC records from the binary ``content`` column. Null and empty values yield no rows.

    Bytes between records are skipped, incomplete records are flagged ``truncated``, and invalid
    dates become null. Corrupt compressed data yields a final record of type "unreadable".
    """
    return _parse_sources(archives.select("content").dropna(), io.BytesIO)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per revisit record or 304 response, resolved against its original response.

    The original is the latest non-truncated 200 response for the same canonical URL, fetched
    strictly earlier; ties go to the larger id. The first validator present on both is compared:
    payload digest, ETag (weak comparison), then Last-Modified. Digests are ignored if they differ
    in algorithm or encoding, or describe a 304's own empty body. The ``outcome`` is

    - ``validated`` if the validator matches, or ``unvalidated`` if none is shared. The row takes
      the original's ``status`` and ``payload``, and its ``headers`` as updated by the revisit.
    - ``mismatch`` if the validator differs, or ``orphan`` if there is no original, including when
      the URL or timestamp is null. The row keeps its own status and headers, with a null payload.
    - ``other_profile`` if the record has a profile other than "server not modified". Such a record
      may refer to the payload of any other URL, so its columns are populated as for ``orphan``.

    The other columns are ``record_id, url, fetched_at, original_id, original_fetched_at``.
    Duplicate revisits are preserved, null headers count as empty, and empty input returns no rows.
    """
    is_revisit = expr(
        "record_type = 'revisit' OR record_type = 'response' AND status = 304"
    )
    is_complete_response = expr(
        "record_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    staged = stage_to_parquet(
        records.where(is_revisit | is_complete_response).select(
            *("record_id", "url", "fetched_at", "payload_digest", "profile", "status"),
            coalesce("headers", array()).alias("headers"),
            when(~is_revisit, col("payload")).alias("payload"),
            is_revisit.alias("is_revisit"),
            canonical_url("url").alias("address"),
            unix_micros(col("fetched_at").cast("timestamp")).alias("time"),
            monotonically_increasing_id().alias("row"),
        )
    )
    revisits = staged.where("is_revisit").drop("payload", "row")
    matched = salted_join(
        revisits, _find_latest_responses(staged), ["address", "time"], "left"
    )
    matched = stage_to_parquet(
        matched.withColumn("row", when(~_has_other_profile(), col("row")))
    )
    response_struct = struct(
        "record_id", "fetched_at", "payload_digest", "status", "headers", "payload"
    )
    responses = staged.where("NOT is_revisit").select(
        "row", response_struct.alias("original")
    )
    return _complete_revisits(salted_join(matched, responses, ["row"], "left"))


def header(headers: Column | str, name: str) -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    return get(
        F.filter(headers, lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def _parse_sources(sources: DataFrame, opener: Callable[..., io.IOBase]) -> DataFrame:
    def iter_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for source in batch[0]:
                with io.BufferedReader(opener(source.as_py())) as stream:
                    yield from read_records(stream)

    schema = from_arrow_schema(RECORD_SCHEMA)
    parsed = sources.mapInArrow(
        lambda batches: to_record_batches(iter_records(batches)), schema
    )
    return parsed.withColumn("fetched_at", try_to_timestamp("fetched_at"))


def _find_latest_responses(records: DataFrame) -> DataFrame:
    """Return the ``row`` of the latest earlier response for each revisit's ``address, time``.

    A window looks back within each period, and one response per URL and period is carried forward
    to later periods. This spreads the history of a frequently crawled URL across many tasks.
    """
    events = records.dropna(subset=["address", "time"])
    bounds = KeyRanges.of(
        events.selectExpr("time AS key", "1 AS size"), RECORDS_PER_PERIOD
    ).bounds
    response = when(~col("is_revisit"), struct("time", "record_id", "row"))
    events = events.withColumn("period", search_sorted(col("time"), bounds))

    def get_previous_response(partition_cols: list[str], order_col: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max(F.max(response)).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    within_period = events.groupBy("address", "period", "time").agg(
        bool_or("is_revisit").alias("asked"),
        get_previous_response(["address", "period"], "time").alias("own"),
    )
    carried_forward = events.groupBy("address", "period").agg(
        get_previous_response(["address"], "period").alias("carried")
    )
    candidates = within_period.where("asked").join(
        carried_forward, ["address", "period"]
    )
    return candidates.select(
        "address", "time", coalesce("own.row", "carried.row").alias("row")
    )


def _complete_revisits(pairs: DataFrame) -> DataFrame:
    """Validate each revisit against its ``original`` and populate the response columns."""

    def get_validators(headers: str) -> list[Column]:
        etag = regexp_replace(header(headers, "ETag"), "^W/", "")
        return [etag, header(headers, "Last-Modified")]

    validator_pairs = zip(
        get_validators("headers"), get_validators("original.headers"), strict=True
    )
    is_match = coalesce(
        _digests_match(),
        *(revisit == original for revisit, original in validator_pairs),
    )
    outcome = when(_has_other_profile(), "other_profile")
    outcome = outcome.when(col("original").isNull(), "orphan").when(
        is_match, "validated"
    )
    classified = pairs.withColumn(
        "outcome", outcome.when(~is_match, "mismatch").otherwise("unvalidated")
    )
    use_original = col("outcome").isin("validated", "unvalidated")
    merged_headers = _merge_headers(col("original.headers"), col("headers"))
    return classified.select(
        *("record_id", "url", "fetched_at", "outcome"),
        col("original.record_id").alias("original_id"),
        col("original.fetched_at").alias("original_fetched_at"),
        when(use_original, col("original.status"))
        .otherwise(col("status"))
        .alias("status"),
        when(use_original, merged_headers).otherwise(col("headers")).alias("headers"),
        when(use_original, col("original.payload")).alias("payload"),
    )


def _has_other_profile() -> Column:
    return coalesce(col("profile") != "server-not-modified", lit(False))


def _digests_match() -> Column:
    """Return whether a revisit's payload digest matches its ``original``, or null if inconclusive."""

    def get_format(digest: Column) -> Column:
        return concat_ws(":", substring_index(digest, ":", 1), length(digest))

    digest_cols = ("payload_digest", "original.payload_digest")
    revisit, original = (rtrim(lower(name), lit("=")) for name in digest_cols)
    is_empty_304 = col("status").eqNullSafe(304) & revisit.isin(_EMPTY_DIGESTS)
    return when(
        (get_format(revisit) == get_format(original)) & ~is_empty_304,
        revisit == original,
    )


def _merge_headers(stored: Column, updates: Column) -> Column:
    """Upsert ``updates`` into the stored headers by name, skipping protected and hop-by-hop ones."""
    connection_values = F.filter(
        updates, lambda field: lower(field["name"]) == "connection"
    )["value"]
    hop_by_hop_names = split(lower(array_join(connection_values, ",")), r"\s*,\s*")
    excluded_names = concat(lit(list(PROTECTED_HEADERS)), hop_by_hop_names)
    updated_names = array_except(
        transform(updates, lambda field: lower(field["name"])), excluded_names
    )

    def merge(names: Column) -> Column:
        def is_updated(field: Column) -> Column:
            return array_contains(names, lower(field["name"])).eqNullSafe(True)

        return concat(
            F.filter(stored, lambda field: ~is_updated(field)),
            F.filter(updates, is_updated),
        )

    # Bind the names as a function argument so they are evaluated once rather than once per header.
    return transform(array(updated_names), merge)[0]
