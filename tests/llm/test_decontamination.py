"""Benchmark windows in documents, against a search at every word."""

from __future__ import annotations

import random
import re

import pytest

from ledgerline.llm.decontamination import benchmark_hits

DOCS = "doc_id long, text string, item_id string, hits int"
ITEMS = "item_id long, text string"


def plain_words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def plain_hits(text, items, size):
    words, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        theirs = plain_words(item)
        for i in range(max(1, len(theirs) - size + 1) if theirs else 0):
            window = theirs[i : i + size]
            for j in range(len(words) - len(window) + 1):
                if words[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found - {"None"})


@pytest.mark.parametrize("at_once", [200_000, 40])
def test_equal_to_a_search_at_every_word(spark, at_once):
    random.seed(7)
    words = ["ein", "Été", "two", "3", "a b", "x"]
    items = [(i, random.choice([" ", ", ", "-"]).join(random.choices(words, k=random.randrange(12)))) for i in range(12)]
    items += [(3, "Another text under a used id"), (None, "no id at all"), (50, None), (51, "?!"), (52, "ONLY")]
    docs = [(i, "\n".join(random.choices(words, k=random.randrange(60)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "... only!"), (None, "Said: no (id) AT all."), (103, "two " * 5000), (103, "two " * 5000), (2**60 + 1, "x")]
    got = benchmark_hits(spark.createDataFrame([(*d, "x", 1) for d in docs], DOCS), spark.createDataFrame(items, ITEMS), size=5, windows_at_once=at_once).collect()
    want = [(i, *plain_hits(t, items, 5)) for i, t in docs]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in got), key=str) == sorted(want, key=str)


@pytest.mark.parametrize("at_once", [200_000, 1])
def test_hits_are_places_in_the_original(spark, at_once):
    text = "Ünrelated – (What is THE capital,\n of Peru?) Lima! And more"
    items = spark.createDataFrame([(1, "what is the capital of peru"), (2, "lima and")], ITEMS)
    (row,) = benchmark_hits(spark.createDataFrame([(1, text)], "doc_id long, text string"), items, size=4, windows_at_once=at_once).collect()
    assert [text[h.start : h.end] for h in row.hits] == ["What is THE capital,\n of Peru?) Lima! And"]
    assert row.n_hit == 8 and list(row["items"]) == ["1", "2"]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([], ITEMS)
    assert [(r.n_words, r.n_hit, list(r["items"])) for r in benchmark_hits(docs, items).collect()] == [(2, 0, [])]
    assert benchmark_hits(docs.limit(0), items).count() == 0
