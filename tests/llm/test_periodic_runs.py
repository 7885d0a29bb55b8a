"""Runs of repeated words against a search at every place and period."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm.periodic_runs import periodic_runs, run_summary, texts_with_runs


def plain_runs(words, least):
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                runs.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in runs.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def looping_text(size):
    words = [b"%d" % random.randrange(random.choice([1, 2, 3, 30])) for _ in range(size)]
    if size > 3 and random.random() < 0.6:
        start = random.randrange(size)
        period = 1 + random.randrange(max(1, (size - start) // 2))
        for i in range(start + period, size):
            words[i] = words[i - period]
        if random.random() < 0.5:
            words[random.randrange(size)] = b"other"
    return words


@pytest.mark.parametrize("least", [2, 12])
def test_equal_to_a_search_at_every_place(least):
    random.seed(least)
    for _ in range(60):
        texts = [looping_text(random.choice([0, 1, 2, 5, 13, 40, 150, 400])) for _ in range(random.randrange(1, 12))]
        for words, (runs, collapsed) in zip(texts, texts_with_runs(texts, least), strict=True):
            want = plain_runs(words, least)
            assert [tuple(r) for r in runs.tolist()] == want
            assert collapsed == b" ".join(plain_collapse(words, want))


def test_documents(spark):
    loop = "so  it\tgoes\non "
    docs = [(1, "a " + loop * 5 + "end"), (2, None), (3, ""), (None, "x " * 20_000), (2**60 + 1, "No loop\x1chere"), (4, loop * 3), (4, loop * 3)]
    rows = periodic_runs(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, runs int")).collect()
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in rows), key=str)
    want = [
        (1, [(1, 20, 4)], "a so it goes on end"), (2, [], ""), (3, [], ""), (None, [(0, 20_000, 1)], "x"),
        (2**60 + 1, [], "No loop\x1chere"), (4, [(0, 12, 4)], "so it goes on"), (4, [(0, 12, 4)], "so it goes on"),
    ]
    assert got == sorted(want, key=str)


def test_longest_run_is_the_first_of_equals(spark):
    text = "a b " * 6 + "x " + "c d e " * 4 + "y " + "f " * 11
    (row,) = run_summary(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_runs, row.start, row.length, row.period, row.exponent_milli) == (2, 0, 12, 2, 6000)


def test_empty_table(spark):
    assert run_summary(spark.createDataFrame([], "doc_id long, text string")).count() == 0
