"""Consecutive numbering of rows in a global order, without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import ensure_checkpoint_dir

_POSITION_BITS = 33


def assign_serial_ids(
    df: DataFrame,
    order_cols: Sequence[str],
    start: int = 1,
    name: str = "serial",
    partitions: int | None = None,
) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in the order of ``order_cols``.

    ``order_cols`` must be a total order (unique per row); the numbers then do not
    depend on how the input is partitioned.

    A window without partition keys would put every row into one task. Instead
    the rows are range-partitioned on the order and sorted inside each range; a
    row's position inside its range comes from ``monotonically_increasing_id``
    (range index in the high bits, position in the low bits). That numbered
    result is checkpointed to the shared checkpoint folder, so a lost executor
    cannot recompute different ranges; then only one count per range (a table
    as small as the number of ranges, hence safe to broadcast) is summed into
    range offsets and added back.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    mid = F.monotonically_increasing_id()
    tagged = (
        ordered.withColumn("_mid", mid)
        .withColumn("_range", F.shiftright(F.col("_mid"), _POSITION_BITS))
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)))
        .drop("_mid")
    )
    ensure_checkpoint_dir(spark)
    tagged = tagged.checkpoint(eager=True)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy("_range")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_range", "_offset")
    )
    numbered = tagged.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")
    )
    return numbered.drop("_range", "_pos", "_offset")


def running_sum(
    df: DataFrame,
    order_cols: Sequence[str],
    value: str,
    name: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all rows up to and including this one in
    the order of ``order_cols`` (a total order).

    Like :func:`assign_serial_ids`, the rows are range-partitioned on the order
    and checkpointed; each range computes its own running sum (one task per
    range, never one task for everything), and the totals of the earlier ranges
    (one row per range, safe to broadcast) are added.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_range", F.spark_partition_id())
    )
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_range")
        .agg(F.sum(value).alias("_total"))
        .withColumn("_offset", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .select("_range", "_offset")
    )
    inside = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.withColumn("_local", F.sum(value).over(inside))
        .join(F.broadcast(offsets), "_range")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_range", "_local", "_offset")
    )
