from __future__ import annotations

import base64
import hashlib
import os

import pytest
import zstandard

from atrium.llm import warc as W
from compare import data_dir


def expected(rows):
    first = {}
    for page_id, html in sorted(rows):
        first.setdefault(html or "", page_id)
    return sorted((i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                   "response" if first[h or ""] == i else "revisit", None if first[h or ""] == i else first[h or ""])
                  for i, h in rows)


def test_query_matches_brute_force(spark):
    folder = data_dir("sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    found = [tuple(r) for r in W.archived_pages(spark, folder).collect()]
    assert sorted(found, key=lambda r: r[0]) == expected([(r.page_id, r.html) for r in pages])


def test_round_trip_of_odd_pages(spark, workdir):
    # Made-up pages: empty, null and repeated ones, header look-alikes, separator bytes, a very long page.
    rows = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, None), (3, "http://c", ""), (4, "http://d", "<p>é</p>"),
            (5, "http://e", "WARC/1.1\r\n\r\nContent-Length: 1\r\n\r\n"), (6, "http://f", W.EMPTY_FRAME.decode() * 3),
            (7, "http://g", "".join(chr(33 + i * i % 900) for i in range(300_000))), (None, "http://h", "<p>é</p>"),
            (1, "http://a/ b\r\nX: y", "<p>é</p>"), (3, "http://c", "again")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = os.path.join(workdir, "warc")
    W.write_archives(pages.coalesce(2), folder)
    found = W.read_archives(spark, folder).collect()
    texts = {r.payload_digest: r.payload.decode() for r in found if r.record_type == "response"}
    assert sorted((r.page_id or 0, texts[r.payload_digest]) for r in found) == sorted((r[0] or 0, r[2] or "") for r in rows)
    assert {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"} == {(4, 1), (3, 2)}
    assert {r.url for r in found if r.page_id == 1} == {"http://a/%20b%0D%0AX:%20y"}


def test_small_payloads_are_responses_below_the_limit(spark, workdir):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
                                  "page_id bigint, url string, html string")
    folder = os.path.join(workdir, "warc")
    W.write_archives(pages, folder, min_revisit_bytes=4)
    found = {r.page_id: r.refers_to for r in W.read_archives(spark, folder, payloads=False).collect()}
    assert found == {1: None, 2: None, 3: None, 4: 3}


def test_empty_table(spark, workdir):
    folder = os.path.join(workdir, "warc")
    W.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), folder)
    assert W.read_archives(spark, folder).count() == 0


def test_archive_has_a_leading_dictionary_and_single_record_frames():
    records = [W.record(i, f"http://x/{i}", f"<html>page {i} of many alike</html>".encode() * 9, "D", None, "2024-01-01T00:00:00Z")
               for i in range(500)]
    frames = list(W.archive_frames(iter(records)))
    assert int.from_bytes(frames[0][:4], "little") == W.DICTIONARY_FRAME and len(frames) == 501
    assert list(W.archive_records(W.EMPTY_FRAME.join(frames))) == records
    plain = sum(len(zstandard.ZstdCompressor(level=3).compress(r)) for r in records)
    assert sum(map(len, frames[1:])) < 0.7 * plain
    with pytest.raises(ValueError):
        list(W.archive_records(b"".join(frames)[:-3]))
