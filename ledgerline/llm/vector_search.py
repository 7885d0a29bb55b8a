"""Approximate nearest neighbours with balanced posting lists.

Vectors are assigned to the lists of their nearest centroids; one near a boundary is
replicated to several lists. Centroids come from a bounded sample, which is halved again
and again so that lists are equally long, and are searched over a neighbour graph held
in memory. A query reads only the lists whose centroid is not much farther than the
nearest one. Lists and their queries meet in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.stored import stored
from ledgerline.sources.tables import read_table

QUERY_STEP = 50
NEIGHBOURS = 5
#: Bound on the vectors that centroids are fitted on: those with the lowest hashed ids.
SAMPLE_ROWS = 20_000
LIST_ROWS = 400
MAX_LISTS = 2048
GRAPH_DEGREE = 16
#: Least number of centroids whose neighbours are looked at; a search for more lists looks at as many as it wants.
GRAPH_STEPS = 48
#: A vector goes to every list at most this much farther than its nearest, and to so many lists at most.
STORE_RATIO, STORE_LISTS = 1.1, 4
#: A query reads lists within this ratio: up to so many, or this share of all lists if that is more.
SEARCH_RATIO, SEARCH_LISTS, SEARCH_SHARE = 1.4, 48, 0.15
BLOCK_ROWS = 2048


class Index(NamedTuple):
    """Unit centroids and, for each, the centroids nearest to it."""

    centroids: np.ndarray
    graph: np.ndarray


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Centres of ``lists`` equally large groups: the largest group is halved between two far centres."""
    random = np.random.default_rng(7)
    groups = [unit(sample.astype(float))]
    while len(groups) < min(lists, len(sample)):
        group = groups.pop(int(np.argmax([len(g) for g in groups])))
        pair = group[random.choice(len(group), 2, replace=False)]
        for _ in range(8):
            side = group @ (pair[0] - pair[1])
            half = np.argsort(side, kind="stable")
            parts = group[half[len(half) // 2 :]], group[half[: len(half) // 2]]
            pair = np.array([p.mean(axis=0) for p in parts])
        groups += parts
    centres = np.array([g.mean(axis=0) for g in groups])
    return centres / np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)


def build_index(sample: np.ndarray, lists: int) -> Index:
    centroids = balanced_centroids(sample, lists)
    near = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")
    return Index(centroids, near[:, : GRAPH_DEGREE + 1])


def nearest_lists(vectors: np.ndarray, index: Index, ratio: float, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and list numbers: for each vector the lists within ``ratio`` of its nearest centroid's distance.

    All vectors walk the graph at once, each from its best unvisited centroid to that
    one's neighbours, starting at centroids spread over the index.
    """
    rows, lists = np.arange(len(vectors)), len(index.centroids)
    known = np.full((len(vectors), lists), -np.inf)
    entry = np.unique(np.linspace(0, lists - 1, min(lists, GRAPH_DEGREE)).astype(int))
    known[:, entry] = vectors @ index.centroids[entry].T
    open_ = known.copy()
    for _ in range(min(max(GRAPH_STEPS, most), lists)):
        best = open_.argmax(axis=1)
        open_[rows, best] = -np.inf
        near = index.graph[best]
        score = np.einsum("rd,rnd->rn", vectors, index.centroids[near])
        fresh = np.isneginf(known[rows[:, None], near])
        known[rows[:, None], near] = score
        open_[rows[:, None], near] = np.where(fresh, score, open_[rows[:, None], near])
    distance = np.sqrt(np.maximum(0, 2 - 2 * known))
    chosen = np.argsort(distance, axis=1, kind="stable")[:, :most]
    far = np.take_along_axis(distance, chosen, axis=1)
    row, rank = np.nonzero((far <= ratio * far[:, :1] + 1e-9) & np.isfinite(far))
    return row, chosen[row, rank]


def lists_to_search(index: Index) -> int:
    """Most lists that a query reads.

    It grows with the index: in many dimensions near vectors are spread over a share of
    the lists, not over a fixed number.
    """
    return max(SEARCH_LISTS, math.ceil(SEARCH_SHARE * len(index.centroids)))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """vec_id and vector (doubles) of the rows that can be compared.

    Left out are null and zero vectors, those with null or non-finite components, and
    those whose dimension is not the table's most common one.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector")).where(
        F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (common.n if common else 0))


def in_lists(vectors: DataFrame, index: Index, ratio: float, most: int) -> DataFrame:
    """``vectors`` (key, vector) with a row for each list they belong to."""

    def assign(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for at in range(0, len(part), 1024):
                some = part.iloc[at : at + 1024]
                row, which = nearest_lists(unit(np.stack(some["vector"])), index, ratio, most)
                yield pd.DataFrame({"list": which, "key": some["key"].to_numpy()[row], "vector": some["vector"].to_numpy()[row]})

    return vectors.mapInPandas(assign, "list int, key long, vector array<double>")


def search_blocks(postings: DataFrame, queries: DataFrame, wanted: int) -> DataFrame:
    """query_key, key and score of each query's ``wanted`` best vectors in each block it meets.

    Lists of any length are dealt into blocks, queries likewise, and each pair of blocks of
    one list is a group of bounded size.
    """
    blocks = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    # One row per list, of which there are MAX_LISTS at most.
    sizes = F.broadcast(stored(blocks(postings, "blocks").join(blocks(queries, "query_blocks"), "list"), "list-sizes"))
    own = lambda count: F.pmod(F.xxhash64("key"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    left = postings.join(sizes, "list").select("list", own("blocks").alias("block"), every("query_blocks").alias("query_block"), "key", "vector")
    right = queries.join(sizes, "list").select("list", every("blocks").alias("block"), own("query_blocks").alias("query_block"), "key", "vector")

    def best(vectors: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or asked.empty:
            return pd.DataFrame({"query_key": [], "key": [], "score": []})
        a, b = np.stack(asked["vector"]), np.stack(vectors["vector"])
        near = unit(a) @ unit(b).T
        last = min(wanted, near.shape[1]) - 1
        least = -np.partition(-near, last, axis=1)[:, last]
        # All vectors as near as the last one wanted, but for rounding: ties are settled by the final score.
        row, col = np.nonzero(near >= least[:, None] - 1e-12)
        score = (a[row] * b[col]).sum(axis=1) / (np.sqrt((a * a).sum(axis=1))[row] * np.sqrt((b * b).sum(axis=1))[col])
        key = vectors["key"].to_numpy()[col]
        order = np.lexsort((key, -score, row))
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = order[place < wanted]
        return pd.DataFrame({"query_key": asked["key"].to_numpy()[row[kept]], "key": key[kept], "score": score[kept]})

    keys = ["list", "block", "query_block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(best, "query_key long, key long, score double")


def nearest_vectors(
    table: DataFrame, query_step: int = QUERY_STEP, neighbours: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The nearest rows found for every row whose id is divisible by ``query_step``.

    Nearness is the cosine, in double precision; ties go to the smaller id, and a query
    never finds its own id. Returns query_id, rank (from 1), vec_id and score. Equal
    vectors are searched as one: of each, only the smallest ids can be among the nearest.
    """
    spark = table.sparkSession
    rows = usable_vectors(table, id_col, vector_col).distinct()
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(
        rows.withColumn("n", F.row_number().over(first))
        .where(F.col("n") <= neighbours + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("key"), F.collect_list("vec_id").alias("ids")),
        "distinct-vectors",
    )
    count = distinct.count()
    if count == 0:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = distinct.orderBy(F.xxhash64("key"), "key").limit(SAMPLE_ROWS).select("vector").toPandas()
    index = build_index(np.stack(sample["vector"]), min(MAX_LISTS, -(-count // LIST_ROWS)))

    asked = stored(rows.where(F.col("vec_id") % query_step == 0).join(distinct, "vector").select(F.col("vec_id").alias("query_id"), "key"), "vector-queries")
    vectors = distinct.select("key", "vector")
    postings = stored(in_lists(vectors, index, STORE_RATIO, STORE_LISTS), "postings")
    queries = stored(in_lists(vectors.join(asked.select("key").distinct(), "key"), index, SEARCH_RATIO, lists_to_search(index)), "query-lists")
    found = search_blocks(postings, queries, neighbours + 1).distinct()

    by_query = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    top = (
        found.join(distinct.select("key", "ids"), "key")
        .select("query_key", "score", F.explode("ids").alias("vec_id"))
        .withColumn("n", F.row_number().over(by_query))
        .where(F.col("n") <= neighbours + 1)
    )
    by_id = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        asked.join(top, asked["key"] == top["query_key"])
        .where("query_id != vec_id")
        .withColumn("rank", F.row_number().over(by_id))
        .where(F.col("rank") <= neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """:func:`nearest_vectors` over the whole embeddings table."""
    return nearest_vectors(read_table(spark, root, "embeddings"))
