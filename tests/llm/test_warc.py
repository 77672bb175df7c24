from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns
from tillstone.llm import lookups
from tillstone.llm.capture_index import (
    CAPTURE_SCHEMA,
    find_captures,
    url_key,
    write_index,
)
from tillstone.llm.warc import read_records, write_archive

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURE_TIME = datetime(2025, 6, 1, 12, tzinfo=UTC)

# Synthetic pages. One payload mimics a WARC record, and some URLs would break a header or index line if unescaped.
EDGE_CASE_PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", text)
        for page_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        (page_id, "http://example.org/busy", "the same page")
        for page_id in range(100, 140)
    ),
    (20, None, "no address"),
    (
        21,
        "http://exämple.org/a b\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (22, "http://example.org/row", "a repeated row"),
    (22, "http://example.org/row", "a repeated row"),
    (None, "http://example.org/busy", "the same page"),
    (None, "", "no id"),
]


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("https://www.Example.org/a?y=1&x=2#top", "org,example)/a?x=2&y=1"),
        ("http://user@blog.example.org:80", "org,example,blog)/"),
        ("http://example.org:8080/é x", "org,example:8080)/%c3%a9%20x"),
        ("http://[broken", "[broken)/"),
        (None, ")/"),
    ],
)
def test_url_key_reverses_host(url, key):
    assert url_key(url) == key


@pytest.mark.parametrize("min_revisit_bytes", [0, 14])
def test_edge_case_pages_round_trip_with_deduplicated_payloads(
    shuffling_spark, tmp_path, min_revisit_bytes
):
    pages_df = add_conflicting_columns(
        shuffling_spark.createDataFrame(EDGE_CASE_PAGES, PAGE_SCHEMA),
        "payload",
        "sha1",
        "file",
    )
    archive_dir = str(tmp_path / "the archive")
    write_archive(
        pages_df, archive_dir, CAPTURE_TIME, min_revisit_bytes, file_bytes=2000
    )

    def build_expected_record(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = max(
            (
                n
                for n, _, other_html in EDGE_CASE_PAGES
                if (other_html or "") == (html or "") and n is not None
            ),
            default=None,
        )
        common_fields = (
            page_id,
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            len(payload),
        )
        is_revisit = page_id != canonical_id and len(payload) >= min_revisit_bytes
        return (
            (*common_fields, "revisit", canonical_id, None)
            if is_revisit
            else (*common_fields, "response", None, payload)
        )

    columns = [
        "page_id",
        "payload_digest",
        "payload_bytes",
        "record_type",
        "refers_to",
        "payload",
    ]
    actual = read_records(pages_df, archive_dir).select(columns).collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_record(*page) for page in EDGE_CASE_PAGES
    )


def test_skewed_payload_is_distributed_across_files_with_shuffle_join(
    shuffling_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 2000)
    monkeypatch.setattr(lookups, "_HOT_KEYS", 10)
    html_expr = "if(id % 3 = 0, 'common', string(id div 3)) AS html"
    pages_df = shuffling_spark.range(3000).selectExpr(
        "id AS page_id", "'http://example.org/' || id AS url", html_expr
    )
    write_archive(pages_df, str(tmp_path), CAPTURE_TIME)
    file_contents = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    ]
    revisit_counts = [
        content.count(b"Refers-To-Page-ID: 2997\r\n") for content in file_contents
    ]
    assert sum(revisit_counts) == 999 and max(revisit_counts) < 300


def test_archive_is_valid_gzip_and_revisit_references_response(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, "http://a.example/", "same"), (2, "http://b.example/", "same")],
        PAGE_SCHEMA,
    )
    write_archive(pages_df.coalesce(1), str(tmp_path), CAPTURE_TIME)
    [file] = tmp_path.glob("*.warc.gz")
    _, revisit, response = (
        gzip.decompress(file.read_bytes()).decode().split("WARC/1.1\r\n")
    )
    assert (
        re.search("WARC-Refers-To: (.*)", revisit)[1]
        == re.search("WARC-Record-ID: (.*)", response)[1]
    )
    assert "WARC-Date: 2025-06-01T12:00:00Z\r\n" in response and response.endswith(
        "\r\n\r\nsame\r\n\r\n"
    )
    header, _, block = response.partition("\r\n\r\n")
    assert header.endswith(f"Content-Length: {len(block) - 4}")


def test_index_lookup_spans_blocks_and_shards(shuffling_spark, tmp_path):
    urls = [
        f"http://example.org/{'1' if page_id % 3 == 0 else page_id}"
        for page_id in range(300)
    ]
    captures = [
        (url_key(url), page_id, "file", page_id * 10, 10)
        for page_id, url in enumerate(urls)
    ]
    write_index(
        shuffling_spark.createDataFrame(captures, CAPTURE_SCHEMA),
        str(tmp_path),
        block_lines=7,
    )
    shards = sorted(
        gzip.decompress(file.read_bytes()).splitlines()
        for file in tmp_path.glob("*.cdx.gz")
    )
    assert (
        len(shards) == 5
        and max(map(len, shards)) < 100
        and sum(shards, []) == sorted(sum(shards, []))
    )

    lookup_urls = [
        "https://WWW.example.org/1#a",
        urls[1],
        urls[10],
        urls[98],
        "http://a.aa/",
        "http://z.zz/",
        None,
    ]
    result_df = find_captures(
        shuffling_spark.createDataFrame([(url,) for url in lookup_urls], "url string"),
        str(tmp_path),
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        captures[n] for n in (1, 10, 98, *range(0, 300, 3))
    )


def test_site_lookup_includes_subdomains_and_excludes_similar_domains(spark, tmp_path):
    hosts = [
        "example.org",
        "www.example.org",
        "blog.example.org",
        "examples.org",
        "example-shop.org",
        "example.com",
    ]
    pages_df = spark.createDataFrame(
        [(n, f"http://{host}/{n}", host) for n, host in enumerate(hosts)], PAGE_SCHEMA
    ).coalesce(1)
    write_archive(pages_df, str(tmp_path), CAPTURE_TIME)
    records_df = read_records(
        pages_df.where("page_id IN (0, 2)"), str(tmp_path), whole_sites=True
    )
    assert sorted(record.page_id for record in records_df.collect()) == [0, 1, 2]


def test_empty_archive_returns_no_records(spark, tmp_path):
    write_archive(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path), CAPTURE_TIME)
    assert (
        read_records(
            spark.createDataFrame(EDGE_CASE_PAGES[:2], PAGE_SCHEMA), str(tmp_path)
        ).collect()
        == []
    )
