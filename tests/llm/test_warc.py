"""Archives round trip, and merged runs are the sorted whole."""

from __future__ import annotations

import gzip
import hashlib
import random

import pytest

from tidepool.llm import warc


def test_loser_tree_merges_in_order():
    rng = random.Random(1)
    for count in (0, 1, 2, 5, 8, 13):
        runs = [sorted((rng.randrange(9), rng.randrange(9)) for _ in range(rng.randrange(6))) for _ in range(count)]
        assert [runs[r][i] for r, i in warc.merged(runs)] == sorted(x for r in runs for x in r)


def test_archives_round_trip(spark, scratch_dir):
    """Invented pages: shared and short payloads, payloads that look like records, odd URLs, nulls."""
    shared = "é<p>" * 400
    bodies = [shared, "short", "short", None, "", "WARC/1.1\r\n\r\n\r\n\r\nWARC-Type: x", shared, "x" * 999, "x" * 999, "y" * 1000, shared, "y" * 1000]
    urls = [None, "http://a.example.org/x", "https://b.example.org/?q=1\r\n", "", "HTTP://A.example.org/x"]
    rows = [(i, urls[i % 5], f"2026-01-0{9 - i % 7} 00:00:00", b) for i, b in enumerate(bodies)]
    captures = spark.createDataFrame(rows, "page_id long, url string, at string, payload string").selectExpr("page_id", "url", "to_timestamp(at) captured_at", "payload")
    warc.write_archives(captures.repartition(3), f"{scratch_dir}/archives")
    got = warc.capture_histories(warc.read_archives(spark, f"{scratch_dir}/archives"), 4).orderBy("history_range", "history_position").collect()
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got}
    largest = {b: i for i, b in enumerate(bodies)}
    for i, body in enumerate(bodies):
        raw = (body or "").encode()
        revisit = len(raw) >= 1000 and largest[body] != i
        assert found[i] == (len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", largest[body] if revisit else None)
    order = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert order == sorted(order) and len(got) == len(bodies)


def test_no_captures(spark, scratch_dir):
    none = spark.createDataFrame([], "page_id long, url string, captured_at timestamp, payload string")
    warc.write_archives(none, f"{scratch_dir}/archives")
    assert warc.capture_histories(warc.read_archives(spark, f"{scratch_dir}/archives"), 4).count() == 0


def made_up_record(kind: str, body: bytes, more: str = "") -> bytes:
    """An invented record as another writer might store it."""
    return f"WARC/1.0\r\nWarc-Type: {kind}\r\nContent-Length:{len(body)}\r\n{more}\r\n".encode() + body + b"\r\n\r\n"


def test_archives_of_other_writers(spark, scratch_dir):
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>"
    found = made_up_record("response", http, "WARC-Date: 2026-01-02T03:04:05Z\r\nContent-Type: application/http\r\nWARC-Record-ID: <urn:uuid:1>\r\n")
    parts = [made_up_record("warcinfo", b"software: x"), made_up_record("request", b"GET / HTTP/1.1\r\n\r\n"), found, made_up_record("response", b"plain")]
    with open(f"{scratch_dir}/a.warc", "wb") as file:
        file.write(b"".join(parts))
    with open(f"{scratch_dir}/b.warc.gz", "wb") as file:
        file.write(b"".join(map(gzip.compress, parts)))
    rows = warc.read_archives(spark, scratch_dir).collect()
    expected = [(None, "2026-01-02 03:04:05", 3, hashlib.sha1(b"<p>").hexdigest()), (None, "None", 5, hashlib.sha1(b"plain").hexdigest())]
    assert sorted((x.page_id, str(x.captured_at), x.payload_bytes, x.payload_digest) for x in rows) == sorted(expected * 2)


def test_cut_off_archives_raise():
    whole = made_up_record("response", b"body")
    for end in (10, whole.index(b"body") + 2):
        with pytest.raises(EOFError):
            list(warc.records(memoryview(whole[:end])))
