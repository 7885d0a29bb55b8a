"""Constraint checks of the shop tables stored under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import constraints as cons
from ledgerline.sources.tables import fresh_dir, read_table


def shop_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {s.name: read_table(spark, root, s.name) for s in cons.SHOP_SPECS}


def not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """Missing values in required columns."""
    return cons.not_null_violations(shop_tables(spark, root))


def primary_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """NULL or repeated ids."""
    return cons.primary_key_violations(shop_tables(spark, root))


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    """References naming no parent row."""
    return cons.foreign_key_violations(shop_tables(spark, root))


def commerce_table_conform(spark: SparkSession, root: str) -> DataFrame:
    """Values beyond declared lengths and ranges."""
    return cons.conform_violations(shop_tables(spark, root))


def commerce_constraint_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All rules in one job; writes the report, quarantine and clean copies under ``out_dir``."""
    return cons.audit(shop_tables(spark, root), out_dir or fresh_dir(spark, "constraint-audit"))


_AUDIT_REFS = [("created_by", "shop_users"), ("modified_by", "shop_users")]

NOT_NULL_VIOLATIONS_SQL = """
SELECT table_name, row_id, column_name, COUNT(*) AS occurrences FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{s.name}' AS table_name, CAST(id AS VARCHAR) AS row_id, '{c}' AS column_name "
    f"FROM {s.name} WHERE {c} IS NULL"
    for s in cons.SHOP_SPECS for c in s.required
) + """
) GROUP BY table_name, row_id, column_name
"""

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, CAST(id AS VARCHAR) AS key_value, COUNT(*) AS rows, "
    f"COUNT(DISTINCT t) AS distinct_rows FROM {s.name} t GROUP BY id HAVING id IS NULL OR COUNT(*) > 1"
    for s in cons.SHOP_SPECS
)

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT table_name, row_id, column_name, missing_value, COUNT(*) AS occurrences FROM (
""" + "\nUNION ALL\n".join(
    f"  SELECT '{s.name}' AS table_name, CAST(c.id AS VARCHAR) AS row_id, '{col}' AS column_name, "
    f"CAST(c.{col} AS VARCHAR) AS missing_value FROM {s.name} c "
    f"WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
    for s in cons.SHOP_SPECS for col, parent in s.references
) + """
) GROUP BY table_name, row_id, column_name, missing_value
"""

COMMERCE_TABLE_CONFORM_SQL = """
SELECT table_name, row_id, column_name, rule, value, COUNT(*) AS occurrences FROM (
""" + "\nUNION ALL\n".join(
    [
        f"  SELECT '{s.name}' AS table_name, CAST(id AS VARCHAR) AS row_id, '{c}' AS column_name, "
        f"'too long' AS rule, CAST({c} AS VARCHAR) AS value FROM {s.name} WHERE length({c}) > {n}"
        for s in cons.SHOP_SPECS for c, n in s.max_length.items()
    ]
    + [
        f"  SELECT '{s.name}' AS table_name, CAST(id AS VARCHAR) AS row_id, '{c}' AS column_name, "
        f"'out of range' AS rule, CAST({c} AS VARCHAR) AS value FROM {s.name} WHERE abs({c}) >= {b}"
        for s in cons.SHOP_SPECS for c, b in s.max_abs.items()
    ]
) + """
) GROUP BY table_name, row_id, column_name, rule, value
"""
