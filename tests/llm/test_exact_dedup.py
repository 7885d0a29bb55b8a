"""Exact dedup against grouping by the text itself."""

from __future__ import annotations

import hashlib

from ledgerline.llm.exact_dedup import document_identities, exact_duplicates

SCHEMA = "doc_id long, text string, name string, pos int"


def expected(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(text or "", []).append(doc_id)
    return sorted(
        (i, max(groups[t or ""]), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t, *_ in rows
    )


def test_groups_equal_texts(spark):
    long = "abcé" * 3000
    texts = [None, "", " ", "a", "a", "A", long, long, long + "x", "x" + long, long[:4096], long[:8192], long[:8192], "日本" * 5000]
    rows = [(i * 7 % 50, t, "clash", i) for i, t in enumerate(texts)]
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == expected(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_small_blocks_need_many_levels(spark):
    rows = [(i, "ab" * (i % 9) + "c" * (i % 4), None, None) for i in range(120)]
    docs = spark.createDataFrame(rows, SCHEMA)
    names = document_identities(docs, block_chars=2).collect()
    texts = {i: t for i, t, *_ in rows}
    identities = {}
    for r in names:
        identities.setdefault((r.level, r.name), set()).add(texts[r.doc_id])
    assert all(len(x) == 1 for x in identities.values())
    assert len(identities) == len(set(texts.values()))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "x", None, None)] * 3, SCHEMA)
    got = exact_duplicates(docs).collect()
    assert [r.group_size for r in got] == [3, 3, 3]
    assert sum(r.kept for r in got) == 1
    assert exact_duplicates(docs.limit(0)).count() == 0
