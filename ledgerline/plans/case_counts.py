"""Case-count jobs: cumulative totals per area turned into per-report increments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.series import case_increments as increments_of
from ledgerline.sources.files import json_array_scan
from ledgerline.sources.tables import read_table

# Objects in the landed JSON arrays.
CASE_JSON_SCHEMA = "Area string, Date string, Cases bigint"


def case_increments(spark: SparkSession, root: str) -> DataFrame:
    """Per-area increments of the stored ``case_counts`` table."""
    return increments_of(read_table(spark, root, "case_counts"))


def load_case_files(spark: SparkSession, inbox: str, out_path: str) -> DataFrame:
    """Read every JSON array file in ``inbox``, write per-report increments to ``out_path``.

    Order comes from the dates, not from positions in the files. Returns the
    written table read back.
    """
    raw = json_array_scan(spark, f"{inbox.rstrip('/')}/*.json", CASE_JSON_SCHEMA)
    reports = raw.selectExpr("Area AS area", "Date AS date", "Cases AS cases")
    increments_of(reports).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


CASE_INCREMENTS_SQL = """
WITH r AS (SELECT DISTINCT area, CAST(date AS DATE) AS date, cases FROM case_counts)
SELECT area, date, cases,
       CASE WHEN LAG(date) OVER w IS NULL THEN cases ELSE cases - LAG(cases) OVER w END AS increment
FROM r WINDOW w AS (PARTITION BY area ORDER BY date)
"""
