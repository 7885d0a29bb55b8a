"""Poisson replication: exact inverse, shares near their targets, whole rows."""

from __future__ import annotations

import math
import time
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from statistics import pstdev

import pytest
from pyspark.sql import functions as F

from ledgerline.llm.mixing import SEED, least_copies, mix_sources, poisson_inverse, poisson_terms, uniform


def plain_terms(rate):
    """Probabilities of 0, 1, 2, ... copies."""
    last = int(rate + 12 * math.sqrt(rate) + 21)
    return [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) if rate else float(k == 0) for k in range(last + 1)]


def test_poisson_distribution(spark):
    for rate in (0.0, 0.3, 4.0, 21.5, 900.0, 20_000.0):
        row = spark.range(1).select(least_copies(F.lit(rate)).alias("least"), poisson_terms(F.lit(rate)).alias("terms")).first()
        want = plain_terms(rate)
        assert sum(want[: row.least]) < 1e-12
        assert row.terms == pytest.approx(want[row.least : row.least + len(row.terms)], abs=1e-9)
        assert sum(row.terms) == pytest.approx(1, abs=1e-9)


def test_copies_equal_a_plain_inverse(spark):
    docs = documents(spark).where("text != ''")
    uniforms = {r[0]: r[1] for r in docs.select("doc_id", uniform(F.lit(SEED), F.col("doc_id"))).collect()}
    copies = Counter(r.doc_id for r in mix_sources(docs, volume=3.0).collect())
    rates = {"big": 3 * 2000 / 4200, "small": 3 * 2000 / 1200, None: 3 * 2000 / 600}
    sums = {source: list(accumulate(plain_terms(rate))) for source, rate in rates.items()}
    for r in docs.collect():
        assert copies[r.doc_id] == bisect_right(sums[r.source], uniforms[r.doc_id])


def test_a_tiny_source_among_millions_of_characters(spark):
    rate = F.lit(5_000_000.0)
    table = spark.range(1).select(least_copies(rate).alias("least"), poisson_terms(rate).alias("terms")).crossJoin(spark.range(200))
    begin = time.monotonic()
    drawn = [r.n for r in table.select(poisson_inverse(uniform("id"), F.col("least"), F.col("terms")).alias("n")).collect()]
    assert time.monotonic() - begin < 30
    assert abs(sum(drawn) / 200 - 5_000_000) < 1000 and 1500 < pstdev(drawn) < 3000


def documents(spark):
    """Made-up documents: one source holds most rows, one has no name, one only empty texts."""
    rows = [(i, "x" * 10, "big" if i % 10 < 7 else "small" if i % 10 < 9 else None, i) for i in range(6000)]
    return spark.createDataFrame([*rows, (9000, "", "void", 0), (9001, None, "void", 0)], "doc_id long, text string, source string, copy long")


def test_sources_reach_equal_shares(spark):
    docs = documents(spark)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    counts = Counter(r.source for r in rows)
    assert set(counts) == {"big", "small", None}
    assert all(abs(n - 2000) < 250 for n in counts.values())
    assert {tuple(r) for r in rows} <= {tuple(r) for r in docs.collect()}
    ids = [r.doc_id for r in rows]
    assert ids != sorted(ids)
    assert sorted(ids) == sorted(r.doc_id for r in mix_sources(docs.repartition(7)).collect())


def test_given_weights_and_copy_numbers(spark):
    rows = mix_sources(documents(spark), {"big": 3, "small": 1, "void": 5}, volume=2.0, copy_col="copy").collect()
    counts = Counter(r.source for r in rows)
    assert set(counts) == {"big", "small"}
    assert counts["big"] / counts["small"] == pytest.approx(3, rel=0.15)
    copies = Counter(r.doc_id for r in rows)
    assert Counter((r.doc_id, r.copy) for r in rows) == {(i, c): 1 for i, n in copies.items() for c in range(1, n + 1)}


def test_empty_table(spark):
    assert mix_sources(documents(spark).limit(0)).count() == 0
