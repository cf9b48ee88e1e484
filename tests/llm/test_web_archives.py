"""Web archives: round trips, revisits and assembly; all pages and records are made up for the test."""

import gzip
import hashlib
import io

import pytest

from confsmith.llm.web_archives import archived_pages, assemble_captures, parse_records, read_records, write_archives

SCHEMA = "page_id long, url string, html string, record_id string"


def test_pages_come_back_and_equal_ones_are_revisits(spark, tmp_path):
    long, trap = "é" * 60, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n" * 4
    pages = [(5, "http://a.example/", long), (3, "http://b.example/", long), (9, None, long), (1, "http://c.example/\r\nX: y", "short"),
             (2, "http://d.example/", "short"), (4, "", None), (6, "x", ""), (7, "http://e.example/ü", trap), (8, "http://e.example/", "z" * 3_000_000)]
    write_archives(spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA), str(tmp_path / "w"))
    rows = {r["page_id"]: tuple(r)[1:] for r in archived_pages(spark, str(tmp_path / "w")).collect()}
    assert rows == {i: (len(b := (html or "").encode()), hashlib.sha256(b).hexdigest(), *(("revisit", 3) if i in (5, 9) else ("response", None)))
                    for i, _, html in pages}
    records = read_records(spark, str(tmp_path / "w"))
    payloads = {r["uri"]: bytes(r["payload"]) for r in records.filter("type = 'response'").collect()}
    assert payloads["http://e.example/ü"] == trap.encode() and payloads["http://c.example/%0D%0AX:%20y"] == b"short"
    assert records.count() == 3 * len(pages)


def test_other_archives_are_read(spark, tmp_path):
    def record(kind, name, body, *more):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <{name}>", *more, f"content-length: {len(body)}"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"

    parts = [record("warcinfo", "i", b"software: made up\r\n"),
             record("response", "r1", b"HTTP/1.0 200 OK\r\nA: b\r\n\r\nbody", "Content-Type: application/http;msgtype=response", "WARC-Concurrent-To: <q1>"),
             record("metadata", "m1", b"", "WARC-Concurrent-To: <r1>"), record("request", "q1", b"GET / HTTP/1.0\r\n\r\n"),
             record("request", "lost", b"", "WARC-Concurrent-To: <nothing>"), record("resource", "r2", b"alone")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, parts[:3])))
    (tmp_path / "b.warc").write_bytes(b"".join(parts[3:]))
    captures = {r["record_id"]: r for r in assemble_captures(read_records(spark, str(tmp_path))).collect()}
    assert {k: ([q["record_id"] for q in r["requests"]], [m["record_id"] for m in r["metadata"]], bytes(r["response"]["payload"]))
            for k, r in captures.items()} == {"<r1>": (["<q1>"], ["<m1>"], b"body"), "<r2>": ([], [], b"alone")}
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(parts[0][:-15])))


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert archived_pages(spark, str(tmp_path / "none")).collect() == []
