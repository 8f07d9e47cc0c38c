"""Web archives: round trips, filters and archives of other writers."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from landreg.llm import warc


@pytest.fixture
def pages(spark):
    same, long_page = "<p>same</p>" * 200, "<html>é" + "x y z" * 60_000
    rows = [(1, "http://a/1", same), (2, "http://b/2", same), (3, "http://a/3\r\nX: y", "short"), (4, "http://a/4", "short"), (5, None, None), (6, "http://c/", ""), (7, "http://a/7", same), (8, "http://a/8", long_page), (9, "http://a/9", "\r\n\r\nWARC/1.1\r\n" * 90)]
    return spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, payload string")


def test_round_trip(spark, pages):
    got = {r.page_id: tuple(r)[1:] for r in warc.round_trip(pages).collect()}
    texts = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    revisits = {1: 7, 2: 7}
    assert got == {i: (len(t), hashlib.sha1(t).hexdigest(), "revisit" if i in revisits else "response", revisits.get(i)) for i, t in texts.items()}
    assert warc.round_trip(pages.limit(0)).count() == 0


def test_filters_reach_the_reader(spark, pages, scratch):
    warc.archive_pages(pages.repartition(2), scratch + "/a")
    rows = spark.read.format("warc").load(scratch + "/a")
    assert {r.record_id for r in rows.where("record_type = 'revisit'").collect()} == {"urn:page:1", "urn:page:2"}
    some = rows.where("target_uri like 'http://a/%' and record_type in ('response', 'request') and payload_length > 100")
    assert {r.record_id for r in some.collect()} == {"urn:page:7", "urn:page:8", "urn:page:9"}
    bare = spark.read.format("warc").option("payload", "false").load(scratch + "/a")
    assert {(r.record_id, r.payload) for r in bare.where("payload_length > 250000").collect()} == {("urn:page:8", None)}


def test_archives_without_stored_lengths(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <urn:%d>\r\nContent-Type: text/plain\r\nContent-Length: 5000\r\n\r\n" + b"a" * 5000 + b"\r\n\r\n"
    with open(scratch + "/other.warc.gz", "wb") as out:
        for i in range(50):
            out.write(gzip.compress(record % (b"metadata" if i % 2 else b"resource", i)))
    warc.register(spark)
    rows = spark.read.format("warc").load(scratch)
    assert rows.where("record_type = 'metadata'").count() == 25
    assert {bytes(r.payload) for r in rows.collect()} == {b"a" * 5000}


@pytest.mark.parametrize("at_once", [1, 7, 1000])
def test_members_with_several_records(spark, scratch, at_once):
    def record(i):
        http = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" if i % 3 else b""
        block = http + b"%d\r\n\r\n" % i * (1 if i % 5 else 4000)
        kind = b"application/http" if i % 3 else b"text/plain"
        return b"WARC/1.0\r\nWARC-Type: %s\r\nWARC-Record-ID: <%d>\r\nContent-Type: %s\r\nContent-Length: %d\r\n\r\n" % (
            (b"response", b"resource")[i % 2], i, kind, len(block)) + block + b"\r\n\r\n", block[len(http):]

    records = [record(i) for i in range(60)]
    with open(scratch + "/other.warc.gz", "wb") as out:
        for i in range(0, 60, at_once):
            out.write(gzip.compress(b"".join(r for r, _ in records[i : i + at_once])))
    warc.register(spark)
    rows = spark.read.format("warc").load(scratch)
    assert {(int(r.record_id), r.payload_length, bytes(r.payload)) for r in rows.collect()} == {(i, len(p), p) for i, (_, p) in enumerate(records)}
    assert sorted(int(r.record_id) for r in rows.where("record_type = 'resource'").collect()) == list(range(1, 60, 2))
    assert spark.read.format("warc").option("payload", "false").load(scratch).count() == 60


def test_several_pages_under_one_id(spark):
    long_a, long_b, long_c = ("<p>" + c * 2000 for c in "abc")
    rows = [(1, long_a), (1, long_b), (1, long_c), (2, long_a), (2, long_a), (None, long_b), (3, long_b), (None, None)]
    got = warc.round_trip(spark.createDataFrame([(i, "http://a/", html) for i, html in rows], "page_id long, url string, html string")).collect()
    digests = {html: hashlib.sha1((html or "").encode()).hexdigest() for _, html in rows}
    expected = [(1, long_a, 2), (1, long_b, 3), (1, long_c, None), (2, long_a, None), (2, long_a, None), (None, long_b, None), (3, long_b, None), (None, None, None)]
    assert sorted(((r.page_id, r.payload_digest, r.record_type, r.refers_to) for r in got), key=str) == sorted(
        ((i, digests[html], "revisit" if to else "response", to) for i, html, to in expected), key=str)
