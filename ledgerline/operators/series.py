"""Cumulative series turned into per-report increments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_to_increments(
    df: DataFrame,
    value: str,
    order_col: str,
    keys: Sequence[str] = (),
    block: Column | None = None,
    name: str = "increment",
) -> DataFrame:
    """Add ``name`` = value minus the value of the previous row of the same series.

    The series is ``keys``; rows are ordered by ``order_col``, which must be unique
    within a series. The first row keeps its own value; a NULL value on either
    side gives NULL; negative differences are kept and gaps are not filled.

    A window over a whole series would send a long or hot series to one task.
    Rows are instead split into blocks (by default calendar months of
    ``order_col``): the previous row is looked up inside the block, and the first
    row of a block takes the last value of the series' previous block from a small
    per-block summary (one row per series and block).
    """
    blk = block if block is not None else F.trunc(F.col(order_col), "month")
    keyed = df.withColumn("_blk", blk)
    inner = Window.partitionBy(*keys, "_blk").orderBy(order_col)
    rows = keyed.withColumn("_prev", F.lag(value).over(inner)).withColumn(
        "_has_prev", F.lag(F.col(order_col)).over(inner).isNotNull()
    )
    summary = keyed.groupBy(*keys, "_blk").agg(F.max_by(F.col(value), F.col(order_col)).alias("_last"))
    outer = Window.partitionBy(*keys).orderBy("_blk")
    carry = summary.select(
        *keys, "_blk",
        F.lag("_last").over(outer).alias("_carry"),
        F.lag("_blk").over(outer).isNotNull().alias("_has_carry"),
    )
    joined = rows.join(carry, [*keys, "_blk"], "left")
    v = F.col(value)
    inc = (
        F.when(F.col("_has_prev"), v - F.col("_prev"))
        .when(F.col("_has_carry"), v - F.col("_carry"))
        .otherwise(v)
    )
    return joined.withColumn(name, inc).drop("_blk", "_prev", "_has_prev", "_carry", "_has_carry")


def case_increments(reports: DataFrame) -> DataFrame:
    """Per-area case increments from ``(area, date, cases)`` cumulative reports.

    Reports stored twice count once; ``date`` is 'yyyy-MM-dd' text or a date.
    """
    dated = reports.select(
        "area",
        (F.col("date") if dict(reports.dtypes)["date"] == "date" else F.try_to_date("date", "yyyy-MM-dd")).alias("date"),
        F.col("cases").cast("bigint").alias("cases"),
    ).distinct()
    out = cumulative_to_increments(dated, "cases", "date", ["area"])
    return out.select("area", "date", "cases", F.col("increment").cast("bigint").alias("increment"))
