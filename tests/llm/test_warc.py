"""Archives read back as written, whatever the payloads contain."""

from __future__ import annotations

import hashlib

from tickcast.llm.warc import candidates, reachable, read_archives, write_archives

#: A made-up record inside a page, which is no record of the archive.
QUOTED = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def test_quoted_records_copies_and_nulls(spark, scratch):
    page = "x" * 60 + "\r\n\r\n" + QUOTED + "y" * 60
    pages = [(7, "http://a/", page), (3, "http://b/\r\nX: y", page), (4, None, None), (5, "u", ""),
             (6, "u", "short"), (8, "u", "short"), (9, "http://é/", QUOTED), (10, "u", "é" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(table.selectExpr("*", "1 AS digest").coalesce(2), f"{scratch}/archive")
    records = {int(r.record_id[10:-1]): r for r in read_archives(spark, f"{scratch}/archive").collect()}
    assert set(records) == {page_id for page_id, _, _ in pages}
    assert records[7].record_type == "revisit" and records[7].refers_to == "<urn:page:3>"
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), records[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert page_id == 7 or (row.record_type, bytes(row.payload)) == ("response", payload)


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_archives(spark, f"{scratch}/none").count() == 0


def test_quoted_headers_are_scanned_once():
    """Made-up headers without a blank line, and lengths of no record, inside one payload."""
    payload = b"WARC/1.1\r\nContent-Length: 7\r\n" * 60_000 + b"\r\n\r\n" + b"WARC/1.0\r\nX: 1\r\n\r\n"
    record = b"WARC/1.1\r\nWARC-Type: response\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (len(payload), payload)
    starts, blocks, successors = candidates(record * 2)
    assert len(starts) == 2 * 60_001
    kept = reachable(starts, successors)
    assert starts[kept].tolist() == [0, len(record)] and successors[kept].tolist() == [len(record), 2 * len(record)]
    assert record[blocks[0]:successors[0] - 4] == payload
    assert not len(candidates(b"")[0]) and not len(candidates(b"WARC/1.1\r\nContent-Length: 3")[0])
