"""Ordered selections: global top-k and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows of ``df`` under ``order``.

    ``orderBy`` directly followed by ``limit`` plans as ``TakeOrderedAndProject``:
    every task keeps only its own k best rows, so nothing but k rows per task is
    shuffled, whatever the input size.
    """
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Keep the best ``k`` rows of every group, numbered 1..k in ``rank_name``.

    ``order`` must be a total order within a group (end it with a unique column).
    A ``row_number`` filtered to ``<= k`` lets Catalyst plan a partial
    ``WindowGroupLimit`` before the shuffle: every task forwards at most k rows
    per group, so even a group holding most of the rows moves only k rows per
    task, and the final window sees at most k times the number of tasks.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)
