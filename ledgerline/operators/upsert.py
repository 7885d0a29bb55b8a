"""Idempotent merge of member changes into a current member table keyed by id.

The member table is Parquet in versions, each split by a hash bucket of the id. A merge
touches only the buckets its incoming rows fall in: it reads their newest files, keeps per
id the row with the latest version time, and writes those buckets once, as a new version.
The table is the newest complete version of every bucket, so a merge that dies halfway
changes nothing. The reduction is a ``max_by`` over an ordering of whole rows: commutative,
associative and idempotent, so batches may arrive in any order and a batch applied twice
changes nothing. ``max_by`` aggregates map-side, so an id with very many rows does not
gather them in one task.

Merges into one table run one after another. Older versions stay until someone removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import complete_versions, write_kept

MEMBER_COLUMNS = (
    "id", "username", "password", "first_name", "last_name", "mobile", "email", "birthday",
    "created_at", "created_by", "modified_at", "modified_by",
)
BUCKETS = 64


def latest_per_key(rows: DataFrame, key: str = "id", columns=MEMBER_COLUMNS) -> DataFrame:
    """One row per ``key``: the latest by coalesce(modified_at, created_at), ties broken
    by larger username, password, email (NULL smallest), then the remaining columns."""
    rest = [c for c in columns if c not in (key, "username", "password", "email")]
    order = F.struct(
        F.coalesce(F.col("modified_at"), F.col("created_at")).alias("_v"),
        "username", "password", "email", *rest,
    )
    picked = rows.groupBy(key).agg(F.max_by(F.struct(*columns), order).alias("_row"))
    return picked.select("_row.*")


def _bucket(buckets: int = BUCKETS):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def _newest_buckets(spark: SparkSession, table_dir: str) -> dict[int, str]:
    """The folder that holds each bucket's current rows."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    newest = {}
    for version in complete_versions(spark, table_dir):
        folders = path(f"{version}/bucket=*")
        for found in folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folders) or []:
            newest[int(found.getPath().getName().removeprefix("bucket="))] = found.getPath().toString()
    return newest


def current_members(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The merged member table, or None before the first merge."""
    folders = _newest_buckets(spark, table_dir)
    return spark.read.parquet(*folders.values()).select(*MEMBER_COLUMNS) if folders else None


def merge_members(spark: SparkSession, table_dir: str, changes: DataFrame, buckets: int = BUCKETS) -> DataFrame | None:
    """Apply ``changes`` to the member table under ``table_dir``; returns the table.

    ``buckets`` must stay the same for all merges into one table.
    """
    rows = changes.select(*MEMBER_COLUMNS)
    touched = {r[0] for r in rows.select(_bucket(buckets)).distinct().collect()}
    if not touched:
        return current_members(spark, table_dir)
    held = [folder for bucket, folder in _newest_buckets(spark, table_dir).items() if bucket in touched]
    if held:
        rows = rows.unionByName(spark.read.parquet(*held))
    merged = latest_per_key(rows).withColumn("bucket", _bucket(buckets))
    # Rebalancing gives a small bucket one file and deals a large one to several tasks.
    write_kept(merged.hint("rebalance", "bucket"), table_dir, ("bucket",))
    return current_members(spark, table_dir)
