"""WARC archives: exact round trips of payloads, segments and revisits."""

import gzip
import random

import pytest

from tillhouse.llm import warc
from tillhouse.session import new_run_root

# Made-up payloads, some of which imitate the archive's own marks.
PAGES = [
    None, "", "<p>é</p>", "a\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", "WARC/1.1" * 9, "<p>é</p>", "𝒳" * 3000,
    "\r\n" * 50, "\x00x", "𝒳" * 3000, "0\r\n\r\n", "W", "WWARC/1.1\r\n" * 400,
]


@pytest.mark.parametrize("segment", [7, 1000, 1 << 20])
def test_pages_read_back(spark, segment):
    rows = [(i, f"http://x/WARC/1.1\r\n{i}" if i % 3 else None, h, "other") for i, h in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, block string")
    folder = new_run_root(spark, "test-warc")
    warc.write_archives(pages, folder, segment=segment)
    got = {r.page_id: r for r in warc.read_pages(spark, folder).collect()}
    assert len(got) == len(PAGES)
    for i, html in enumerate(PAGES):
        payload = (html or "").encode()
        same = [j for j, other in enumerate(PAGES) if (other or "").encode() == payload]
        assert got[i].payload_bytes == len(payload)
        assert got[i].payload_digest == warc.payload_digest(payload)
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if i == max(same) else ("revisit", max(same)))
        assert got[i].payload == (bytearray(payload) if i == max(same) else None)


def test_files_are_plain_records(spark):
    pages = spark.createDataFrame([(1, "http://x", "hello")], "page_id long, url string, html string")
    folder = new_run_root(spark, "test-warc")
    warc.write_archives(pages, folder)
    path = next(r.path for r in spark.read.format("binaryFile").load(folder).select("path").collect())
    text = gzip.open(path.removeprefix("file:")).read()
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and text.endswith(b"5\r\nhello\r\n0\r\n\r\n\r\n\r\n")


def test_missing_segment_is_noticed(spark):
    pages = spark.createDataFrame([(1, None, "x" * 100)], "page_id long, url string, html string")
    folder = new_run_root(spark, "test-warc")
    warc.write_archives(pages, folder, segment=20)
    records = warc.read_records(spark, folder)
    assert warc.reassembled(records).count() == 1
    for lost in (1, 2, records.count()):
        with pytest.raises(Exception, match="segments are missing"):
            warc.reassembled(records.where(f"number <> {lost}")).collect()


def test_framing():
    payload = random.Random(1).randbytes(200_000) + warc.VERSION
    framed = warc.chunked(payload)
    assert warc.unchunked(framed) == payload and warc.VERSION not in framed
    with pytest.raises(ValueError):
        warc.unchunked(framed.replace(b"\r\n", b"\r\nx", 1))


def test_small_payloads_and_empty_table(spark):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "abc"), (4, None, "abc")], "page_id long, url string, html string")
    assert [tuple(r) for r in warc.revisits(pages, least_bytes=3).collect()] == [(3, 4)]
    folder = new_run_root(spark, "test-warc")
    warc.write_archives(pages.limit(0), folder)
    assert warc.read_pages(spark, folder).count() == 0


def test_records_have_all_mandatory_fields():
    payload = b"x" * 100
    records = [*warc.page_records(1, None, payload, None, 50, "2024-01-31T00:00:00Z"), *warc.page_records(2, None, payload, 1, 50, "2024-01-31T00:00:00Z")]
    for record in records:
        head = record.split(warc.END)[0].decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in head[1:])
        assert head[0] == "WARC/1.1" and {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys()
        assert fields["WARC-Date"] == "2024-01-31T00:00:00Z"
    assert len(records) > 3


def test_repeated_and_unnamed_pages(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "b" * 50), (None, "c" * 50), (None, None), (3, "d" * 50), (3, "d" * 50)]
    pages = spark.createDataFrame([(i, None, h) for i, h in rows], "page_id long, url string, html string")
    folder = new_run_root(spark, "test-warc")
    warc.write_archives(pages, folder, segment=100)
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_pages(spark, folder).collect()]
    revisit = (1, "revisit", 2, 1)
    expected = [revisit, revisit, (2, "response", None, 1), (3, "response", None, 50)]
    expected += [(None, "response", None, n) for n in (0, 50, 50)]
    assert sorted(found, key=str) == sorted(expected, key=str)
