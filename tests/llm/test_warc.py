"""Tests for WARC parsing and revisit resolution. All archives, URLs and headers are synthetic."""

import gzip
import random
from collections import Counter
from datetime import datetime, timedelta, timezone

from tastemill.llm import warc
from tastemill.llm.addresses import canonical_url
from tastemill.llm.warc import parse_warc, read_warc, resolve_revisits
from tests.helpers import make_df, collect_dict
from tests.llm.samples import add_conflicting_columns

START_TIME = datetime(2024, 1, 1, tzinfo=timezone.utc)


def make_warc_record(
    record_id, url, offset_seconds, headers=(), body=None, status=None, fields=()
):
    """Build a WARC response record, or a revisit record if `body` is None."""
    status = status or (304 if body is None else 200)
    http_block = "\r\n".join([f"HTTP/1.1 {status} Text", *headers, "", ""]).encode() + (
        body or b""
    )
    date = (
        "never"
        if offset_seconds is None
        else f"{START_TIME + timedelta(seconds=offset_seconds):%FT%TZ}"
    )
    warc_headers = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if body is None else 'response'}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"WARC-Date: {date}",
        f"Content-Length: {len(http_block)}",
        *fields,
    ]
    return "\r\n".join([*warc_headers, "", ""]).encode() + http_block + b"\r\n\r\n"


def parse_and_resolve_revisits(spark, records):
    archives = make_df(spark, [(content,) for content in records], "content binary")
    return resolve_revisits(add_conflicting_columns(parse_warc(archives))).collect()


def test_resolves_hot_url_revisits_across_periods(spark, monkeypatch, any_scale):
    monkeypatch.setattr(warc, "RECORDS_PER_PERIOD", 15)
    rng = random.Random(0)
    urls = ["http://busy.org/"] * 10 + [
        f"http://example.com/{page}" for page in range(20)
    ]
    fetches = [(rng.randrange(200), f"{n:03}", rng.choice(urls)) for n in range(500)]
    responses, revisits = fetches[:60], fetches[60:]
    records = [
        make_warc_record(record_id, url, offset_seconds, body=record_id.encode())
        for offset_seconds, record_id, url in responses
    ]
    records += [
        make_warc_record(record_id, url, offset_seconds)
        for offset_seconds, record_id, url in revisits
    ]

    def find_original_id(offset_seconds, url):
        earlier_responses = (
            fetch
            for fetch in responses
            if fetch[0] < offset_seconds and fetch[2] == url
        )
        return max(earlier_responses, default=[None, None])[1]

    rows = parse_and_resolve_revisits(spark, records)
    assert sorted((row.record_id, row.original_id) for row in rows) == [
        (record_id, find_original_id(offset_seconds, url))
        for offset_seconds, record_id, url in revisits
    ]
    assert all(
        row.payload == (row.original_id and row.original_id.encode()) for row in rows
    )


def test_strongest_shared_validator_takes_precedence(spark):
    url = "http://example.com/"
    digest_prefix = "WARC-Payload-Digest: sha1:"
    records = [
        make_warc_record("old", url, 0, ['ETag: "0"'], b"old"),
        make_warc_record(
            "full",
            url,
            1,
            ['ETag: "1"', "Last-Modified: Mon"],
            b"new",
            fields=[f"{digest_prefix}A"],
        ),
        make_warc_record("error", url, 2, body=b"gone", status=404),
        make_warc_record("cut", url, 2, body=b"ne", fields=["WARC-Truncated: length"]),
        make_warc_record("weak tag", url, 3, ['etag: W/"1"', "Last-Modified: Tue"]),
        make_warc_record("older tag", url, 3, ['ETag: "0"', "Last-Modified: Mon"]),
        make_warc_record("date", url, 3, ["Last-Modified: Mon"], b"", status=304),
        make_warc_record("other date", url, 3, ["Last-Modified: Tue"]),
        make_warc_record("digest", url, 3, ['ETag: "2"'], fields=[f"{digest_prefix}a"]),
        make_warc_record("none", url, 3),
        make_warc_record("too early", url, 0),
    ]
    rows = parse_and_resolve_revisits(spark, records)
    assert {row.record_id: (row.outcome, row.status, row.payload) for row in rows} == {
        **dict.fromkeys(["weak tag", "date", "digest"], ("validated", 200, b"new")),
        **dict.fromkeys(["older tag", "other date"], ("mismatch", 304, None)),
        "none": ("unvalidated", 200, b"new"),
        "too early": ("orphan", 304, None),
    }


def test_falls_back_to_etag_when_digests_are_not_comparable(spark):
    def make_record(record_id, offset_seconds, digest, body=None):
        fields = [f"WARC-Payload-Digest: {digest}"]
        return make_warc_record(
            record_id,
            "http://example.com/",
            offset_seconds,
            ['ETag: "1"'],
            body,
            fields=fields,
        )

    incomparable_digests = {
        "empty body": "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ",
        "other algorithm": f"md5:{'b' * 32}",
        "other encoding": f"sha1:{'b' * 40}",
    }
    records = [
        make_record("full", 0, f"sha1:{'A' * 32}", b"x"),
        make_record("other", 1, f"sha1:{'B' * 32}"),
    ]
    records += [
        make_record(record_id, 1, digest)
        for record_id, digest in incomparable_digests.items()
    ]
    outcomes = {
        row.record_id: row.outcome for row in parse_and_resolve_revisits(spark, records)
    }
    assert outcomes == {
        "other": "mismatch",
        **dict.fromkeys(incomparable_digests, "validated"),
    }


def test_other_revisit_profile_is_not_treated_as_not_modified(spark):
    url = "http://example.com/"
    profile_prefix = "WARC-Profile: http://example.org/warc/1.1/revisit/"
    profiles = ["server-not-modified", "identical-payload-digest"]
    records = [
        make_warc_record(profile, url, 1, fields=[profile_prefix + profile])
        for profile in profiles
    ]
    rows = parse_and_resolve_revisits(
        spark, [make_warc_record("full", url, 0, body=b"x"), *records]
    )
    actual = {
        row.record_id: (row.outcome, row.original_id, row.payload) for row in rows
    }
    assert actual == dict(
        zip(profiles, [("unvalidated", "full", b"x"), ("other_profile", None, None)])
    )


def test_only_permitted_headers_are_updated(spark):
    stored_headers = [
        "Content-Length: 4",
        "Content-Encoding: br",
        "Link: a",
        "Link: b",
        "X-Hop: old",
    ]
    revisit_headers = ["Content-Length: 0", "LINK: c", "Link: d,", " e"]
    revisit_headers += ["Connection: close, X-Hop", "X-Hop: new"]
    records = [
        make_warc_record("a", "http://a.org", 0, stored_headers, b"body"),
        make_warc_record("b", "<a.org/#x>", 1, revisit_headers),
    ]
    (row,) = parse_and_resolve_revisits(spark, records)
    merged_headers = [": ".join(header) for header in row.headers]
    assert merged_headers == [
        *stored_headers[:2],
        "X-Hop: old",
        "LINK: c",
        "Link: d, e",
    ]


def test_handles_malformed_duplicate_and_large_records(spark):
    url = "http://example.com/"
    large_payload = bytes(range(256)) * 20_000 + b"\r\n\r\nWARC/1.1\r\n"
    revisit = make_warc_record("again", url, 5)
    records = [
        None,
        b"",
        b"no archive",
        make_warc_record("large", url, 0, body=large_payload) + b"junk\n" + revisit,
    ]
    records += [
        revisit,
        make_warc_record("no date", url, None),
        make_warc_record("no address", "", 5),
    ]
    records += [
        make_warc_record("cut short", url, 1, body=b"0123456789")[:-9],
        b"WARC/1.1\r\n",
    ]
    actual = Counter(
        (row.record_id, row.outcome, row.payload)
        for row in parse_and_resolve_revisits(spark, records)
    )
    orphans = {
        (record_id, "orphan", None): 1 for record_id in ("no date", "no address")
    }
    assert actual == {("again", "unvalidated", large_payload): 2, **orphans}
    assert parse_and_resolve_revisits(spark, []) == []


def test_reads_plain_and_gzipped_files_and_reports_corrupt_gzip(spark, tmp_path):
    record1, record2, record3 = (
        make_warc_record(record_id, "http://a.org", 0, body=b"x")
        for record_id in ("1", "2", "3")
    )
    (tmp_path / "a crawl.warc").write_bytes(record1)
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(record2) + gzip.compress(record3)
    )
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(record1)[:30])
    rows = read_warc(spark, str(tmp_path)).collect()
    assert sorted(row.record_id or row.record_type for row in rows) == [
        *"123",
        "unreadable",
    ]
    assert {row.fetched_at.timestamp() for row in rows if row.record_id} == {
        START_TIME.timestamp()
    }


def test_canonicalizes_url_variants(spark):
    cases = {
        "HTTPS://user:pw@WWW.Example.com.:443": "example.com/",
        "http://example.com:8080/A/b?z=1&utm_source=x&&a=2#top": "example.com:8080/A/b?a=2&z=1",
        " example.com/path?gclid=1": "example.com/path",
        "http://[::1]:80/x": "[::1]/x",
        None: None,
    }
    urls = make_df(spark, [(url,) for url in cases], "url string")
    assert collect_dict(urls.select("url", canonical_url("url"))) == cases
