"""Intermediate tables of the text jobs, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.sources.tables import fresh_dir


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    The plan is cut there, a lost executor loses nothing, and Catalyst knows the real
    size of the table, so it broadcasts it only below the session's own threshold.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)
