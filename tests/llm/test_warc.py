"""Archives: exact round trips, revisits and odd pages. All pages here are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from martkit.llm import warc

LONG = "<p>" + "same page again " * 10 + "</p>"
TRAP = "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n" + "é" * 60


@pytest.fixture(scope="module")
def pages(spark):
    rows = [
        (5, "http://a/5", LONG, "x"),
        (3, "http://a/3", LONG, "x"),
        (9, None, LONG, None),
        (None, "http://a/none", LONG, "x"),
        (1, "http://a/1", "short", "x"),
        (2, "http://a/2\r\nWARC-Type: fake", "short", "x"),
        (4, "http://a/4", None, "x"),
        (6, "http://a/6", "", "x"),
        (7, "http://a/7", TRAP, "x"),
        (8, "http://a/8", "ends with lines\r\n\r\n", "x"),
        (10, "http://a/10", "x" * 300_000, "x"),
    ]
    return spark.createDataFrame(rows, "page_id long, url string, html string, payload string").repartition(3)


def test_round_trip_restores_every_page(spark, pages, scratch_dir):
    path = f"{scratch_dir}/archive"
    warc.write_archive(warc.resolve_payloads(pages), path)
    restored = warc.restore_pages(warc.read_archive(spark, path)).collect()
    expected = {r.page_id: r.html or "" for r in pages.collect()}
    assert len(restored) == len(expected)
    for row in restored:
        page = None if row.page_id is None else int(row.page_id)
        assert row.payload == expected[page]
        assert row.payload_bytes == len(expected[page].encode())
        assert row.payload_digest == hashlib.sha256(expected[page].encode()).hexdigest()


def test_smallest_identifier_is_the_original(spark, pages, scratch_dir):
    path = f"{scratch_dir}/archive"
    warc.write_archive(warc.resolve_payloads(pages), path)
    found = {r.page_id: (r.record_type, r.refers_to) for r in warc.read_archive(spark, path).collect()}
    assert found["3"] == ("response", None)
    assert found["5"] == found["9"] == found[None] == ("revisit", "3")
    assert found["1"] == found["2"] == found["4"] == found["6"] == ("response", None)


def test_revisits_store_no_payload(spark, pages, scratch_dir):
    path = f"{scratch_dir}/archive"
    warc.write_archive(warc.resolve_payloads(pages), path)
    assert {r.payload for r in warc.read_archive(spark, path).where("record_type = 'revisit'").collect()} == {""}


def test_empty_table(spark, pages, scratch_dir):
    path = f"{scratch_dir}/archive"
    warc.write_archive(warc.resolve_payloads(pages.limit(0)), path)
    assert warc.restore_pages(warc.read_archive(spark, path)).count() == 0


def test_pages_that_end_in_line_breaks_come_back(spark, scratch_dir):
    """Whatever part of a record a reading buffer ends in."""
    pages = spark.range(0, 50_000, 1, 2).selectExpr("id AS page_id", "'u' AS url", "concat('page ', id, repeat('x', id % 97), '\r\n') AS html")
    warc.write_archive(warc.resolve_payloads(pages), f"{scratch_dir}/archive")
    found = warc.read_archive(spark, f"{scratch_dir}/archive").select(F.col("page_id").cast("long"), "payload")
    assert found.count() == 50_000
    assert found.exceptAll(pages.select("page_id", "html")).isEmpty()
