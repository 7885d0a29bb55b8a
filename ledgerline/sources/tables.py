"""Stored tables: one Parquet dataset per table under a root folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Columns are not selected here; Catalyst prunes the scan to what the plan uses
    and pushes filters into the Parquet reader.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables (checkpoints, stream state, merged
    tables) put them here, so every executor sees them and a lost executor does not
    lose them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder there")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under :func:`shared_dir` for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under :func:`shared_dir` and read back, for a result that a job uses several times."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under :func:`shared_dir`."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def complete_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the versions under ``table_dir`` that were written to their end, oldest first."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/version=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def read_kept(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The table that :func:`write_kept` last finished under ``table_dir``, or an empty one."""
    versions = complete_versions(spark, table_dir)
    return spark.read.schema(schema).parquet(versions[-1]) if versions else spark.createDataFrame([], schema)


def write_kept(df: DataFrame, table_dir: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as the next version of a table that later runs read and replace.

    ``df`` may read the version before. Readers see a version once it is complete, so a run
    that dies halfway changes nothing. Old versions stay until someone removes them.
    """
    number = len(complete_versions(df.sparkSession, table_dir)) + 1
    df.write.partitionBy(*partition_by).parquet(f"{table_dir.rstrip('/')}/version={number:09d}-{uuid.uuid4().hex}")
