"""Nearest neighbours against a comparison of all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import vector_search
from ledgerline.llm.vector_search import build_index, nearest_lists, nearest_vectors, unit


def test_queries_of_a_large_table_reach_the_lists_of_their_neighbours():
    vectors = unit(np.random.default_rng(1).standard_normal((400_000, 64)))
    index = build_index(vectors[-vector_search.SAMPLE_ROWS :], len(vectors) // vector_search.LIST_ROWS)
    queries = vectors[:200]
    near = np.argpartition(-(queries @ vectors.T), 6, axis=1)[:, :6]
    row, rank = np.nonzero(near != np.arange(len(queries))[:, None])
    neighbours = near[row, rank]

    read = np.zeros((len(queries), len(index.centroids)), dtype=bool)
    read[nearest_lists(queries, index, vector_search.SEARCH_RATIO, vector_search.lists_to_search(index))] = True
    held = np.zeros((len(neighbours), len(index.centroids)), dtype=bool)
    held[nearest_lists(vectors[neighbours], index, vector_search.STORE_RATIO, vector_search.STORE_LISTS)] = True
    assert (read[row] & held).any(axis=1).mean() >= 0.95


def test_equal_to_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(rng.integers(-4, 5, (300, 6)).astype(float)) if v.any()}
    # Forty vectors of one direction, in lengths that leave the cosine exact, and ten equal ones.
    vectors |= {1000 + i: [2.0**i, 0.0, 0.0, 2.0**i, 0.0, 0.0] for i in range(40)} | {2000 + i: [1.0, 5.0, 5.0, 5.0, 9.0, 9.0] for i in range(10)}
    odd = {5000: None, 5010: [0.0] * 6, 5020: [1.0, None, 0.0, 0.0, 0.0, 0.0], 5030: [float("nan")] * 6, 5040: [float("inf"), 1.0, 1.0, 1.0, 1.0, 1.0]}
    rows = [(i, v, 1.0) for i, v in (vectors | odd).items()]
    got = nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double").repartition(4), query_step=10).collect()

    ids, table = np.array(list(vectors)), np.array(list(vectors.values()))
    want = []
    for i in ids[ids % 10 == 0]:
        a = np.array(vectors[i])
        score = (a * table).sum(axis=1) / (np.sqrt((a * a).sum()) * np.sqrt((table * table).sum(axis=1)))
        order = [k for k in np.lexsort((ids, -score)) if ids[k] != i][:5]
        want += [(i, rank, ids[k], score[k]) for rank, k in enumerate(order, 1)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (50, [1.0, 1.0])], "vec_id long, embedding array<double>")
    assert sorted((r.query_id, r.rank, r.vec_id) for r in nearest_vectors(table).collect()) == [(0, 1, 50), (50, 1, 0)]
    assert nearest_vectors(table.limit(0)).count() == 0
