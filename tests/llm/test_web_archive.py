"""Tests that pages round-trip through the web archive and lookups read only the required blocks."""

import gzip
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from funnelspark.errors import TableError
from funnelspark.llm.urls import url_key
from funnelspark.llm.warc import parse_record
from funnelspark.llm.web_archive import WebArchive
from tests.llm.support import with_conflicting_columns
from tests.support import to_multiset, make_df

SCHEMA = "page_id long, url string, html string"
# Synthetic pages, including a payload that looks like a WARC record and a URL that attempts header injection.
PAGES = [
    *((n, f"http://h{n % 7}.example.com/{n}", f"<p>page {n}</p>") for n in range(60)),
    *((n, "http://hot.example.org/", "same é") for n in range(100, 130)),
    (200, None, None),
    (201, "", ""),
    (202, "http://example.com/ é\r\nWARC-Type: x", "WARC/1.1\r\n\r\n😀\x00" * 20_000),
    (203, "http://example-shop.com/", "twice"),
    (203, "http://example-shop.com/", "twice"),
    (None, "not an address", "twice"),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive = WebArchive(spark, str(tmp_path_factory.mktemp("web archive")))
    pages_df = with_conflicting_columns(
        make_df(spark, SCHEMA, PAGES), "text", "content", "offset"
    )
    archive.write(
        pages_df, datetime(2024, 1, 2, tzinfo=UTC), block_lines=8, file_bytes=2000
    )
    return archive


def get_local_path(archive):
    return Path(archive.path.removeprefix("file:"))


def test_url_key_normalizes_url_and_reverses_host(spark):
    expected_keys = {
        "https://user@WWW.Example.com:443/A?y=2&x=1#top": "com,example)/A?x=1&y=2",
        "http://blog.example.com.:8080": "com,example,blog:8080)/",
        "example.org/a b": "org,example)/a%20b",
        None: ")/",
    }
    urls_df = make_df(spark, "url string", [(url,) for url in expected_keys])
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


def test_all_pages_round_trip(spark, archive):
    restored_df = archive.pages(archive.captures_of(make_df(spark, SCHEMA, PAGES)))
    assert to_multiset(restored_df) == to_multiset(
        (page_id, url, html or "") for page_id, url, html in PAGES
    )


def test_duplicates_become_revisits_of_max_page_id_across_blocks(spark, archive):
    urls_df = make_df(
        spark, "url string", [("https://hot.example.org",), ("http://absent.org/",)]
    )
    records_df = archive.records(archive.captures_of(urls_df))
    assert to_multiset(
        records_df.select("page_id", "record_type", "refers_to", "payload_bytes")
    ) == to_multiset(
        [*((n, "revisit", 129, 7) for n in range(100, 129)), (129, "response", None, 7)]
    )


def test_domain_lookup_matches_only_domain_and_subdomains(spark, archive):
    domains_df = make_df(
        spark, "domain string", [("example.com",), ("h1.example.com",)]
    )
    captures_df = archive.captures_under(domains_df).select("page_id")
    assert to_multiset(captures_df) == to_multiset((n,) for n in [*range(60), 202])


def test_writes_standard_warc_files_and_sparse_index(archive):
    warc_bytes = b"".join(
        gzip.decompress(f.read_bytes())
        for f in get_local_path(archive).glob("records/*")
    )
    assert warc_bytes.count(b"\r\nWARC-Date: 2024-01-02T00:00:00Z\r\n") == len(PAGES)
    assert warc_bytes.count("same é".encode()) == 1
    assert len(pq.read_table(get_local_path(archive) / "directory")) < len(PAGES) / 4
    record_bytes = warc_bytes[
        warc_bytes.rindex(b"WARC/1.1\r\n", 0, warc_bytes.index(b"<p>page 5<")) :
    ]
    with pytest.raises(ValueError, match="digest"):
        parse_record(record_bytes.replace(b"page 5", b"page 6"))


def test_lookup_reads_only_matching_block(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    pages = [(n, f"http://example.com/{n:02}", "small") for n in range(20)]
    archive.write(
        make_df(spark, SCHEMA, pages), min_revisit_bytes=6, block_lines=5, file_bytes=1
    )
    for block_path in tmp_path.glob("blocks/*"):
        if b"/07 " not in gzip.decompress(block_path.read_bytes()):
            block_path.write_bytes(b"damaged by the test")
    records_df = archive.records(
        archive.captures_of(make_df(spark, SCHEMA, [pages[7]]))
    )
    assert to_multiset(records_df.select("page_id", "record_type")) == to_multiset(
        [(7, "response")]
    )


def test_archive_accepts_empty_input_and_is_write_once(spark, tmp_path):
    archive = WebArchive(spark, str(tmp_path))
    empty_df = make_df(spark, SCHEMA, [])
    with pytest.raises(TableError):
        archive.captures_of(empty_df)
    archive.write(empty_df)
    assert (
        archive.records(archive.captures_of(make_df(spark, SCHEMA, PAGES[:1]))).count()
        == 0
    )
    with pytest.raises(TableError):
        archive.write(empty_df)
