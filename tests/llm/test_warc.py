"""Archives give back every payload, whatever its size and content."""

from __future__ import annotations

import gzip
import hashlib
import os
import re

from ledgerline.llm.warc import MARK, chunks, read_archives, write_archives


def test_chunks_hide_record_starts():
    text = f"x{MARK}{MARK}y" * 3 + "é" * 70
    for size in (1, 7, 11, 64, 10_000):
        parts = list(chunks(text, size))
        assert "".join(parts) == text
        assert all(MARK not in p and len(p) <= size for p in parts)
    assert list(chunks("")) == [""]


def test_round_trip_with_revisits(spark, scratch_dir):
    same, short = "<p>" + "é" * 100, "tiny"
    payloads = [None, "", short, short, same, same, "a\r\n\r\n", "\r\n" + MARK + "body\r", MARK * 30, "long €" * 40_000, "long €" * 40_000, same, "W" * 200 + MARK]
    rows = [(100 - i, None if i % 3 else f"http://a.example/\r\n{i} é", p, "clash") for i, p in enumerate(payloads)]
    path = os.path.join(scratch_dir, "archive")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, refers_to string").repartition(3), path)
    got = {r.page_id: r for r in read_archives(spark, path).collect()}
    first = {}
    for i, _, p, _ in sorted(rows):
        first.setdefault(p or "", i)
    for i, _, p, _ in rows:
        data = (p or "").encode()
        to = first[p or ""] if len(data) >= 100 and first[p or ""] != i else None
        want = (len(data), hashlib.sha256(data).hexdigest(), "response" if to is None else "revisit", to)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == want
    assert len(got) == len(rows)
    raw = b"".join(gzip.open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".gz"))
    assert raw.startswith(MARK.encode())
    assert b"WARC-Type: continuation" in raw
    names = set(re.findall(rb"WARC-Record-ID: (<[^>]*>)", raw))
    referred = re.findall(rb"WARC-Refers-To: (<[^>]*>)", raw)
    assert len(referred) == 3 and set(referred) <= names


def test_empty_table(spark, scratch_dir):
    path = os.path.join(scratch_dir, "archive")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0
