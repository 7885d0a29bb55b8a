"""Declared constraints of the shop tables, checked as Spark jobs over whole tables.

A relational database refuses a bad row when it is inserted; here the tables
arrive as raw extracts, so every rule becomes a query that returns the rows
breaking it: required columns (one scan per table, NULL cells exploded into
rows), primary keys (a grouped count), references (anti joins) and declared
lengths and ranges (one scan per table). ``audit`` puts all of them in one table
and splits every table into a quarantine part and a clean part.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.shop_schema import SHOP_SPECS, TableSpec
from ledgerline.sources.tables import written


def _text(c: Column) -> Column:
    """A value as text; decimals keep their declared scale (two places for money)."""
    return c.cast("string")


def _union(parts: list[DataFrame], spark, schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def not_null_cells(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, row_id, column_name)`` per NULL required cell, from one scan."""
    cols = [c for c in spec.required if c in df.columns]
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, row_id string, column_name string")
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
    return df.select(
        F.lit(spec.name).alias("table_name"),
        _text(F.col(spec.key)).alias("row_id"),
        F.explode(missing).alias("column_name"),
    )


def not_null_violations(tables: Mapping[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """One row per (table_name, row_id, column_name) with a NULL required value; rows counted."""
    spark = next(iter(tables.values())).sparkSession
    parts = [not_null_cells(tables[s.name], s) for s in specs if s.name in tables]
    cells = _union(parts, spark, "table_name string, row_id string, column_name string")
    return cells.groupBy("table_name", "row_id", "column_name").agg(F.count(F.lit(1)).alias("occurrences"))


def duplicate_keys(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``(table_name, key_value, rows, distinct_rows)`` for NULL keys and keys on several rows.

    Keys are counted first, so only they are shuffled. Whole rows are then read again
    for the few keys on several rows; copies of one row collapse before they move.
    """
    key = _text(F.col(spec.key))
    repeated = df.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    repeated = repeated.where(F.col("key_value").isNull() | (F.col("rows") > 1))
    whole = df.select(key.alias("_key"), F.struct("*").alias("_row"))
    compared = whole.join(repeated, F.col("_key").eqNullSafe(F.col("key_value"))).groupBy("key_value", "rows")
    return compared.agg(F.count_distinct("_row").alias("distinct_rows")).select(F.lit(spec.name).alias("table_name"), "key_value", "rows", "distinct_rows")


def primary_key_violations(tables: Mapping[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    spark = next(iter(tables.values())).sparkSession
    parts = [duplicate_keys(tables[s.name], s) for s in specs if s.name in tables]
    return _union(parts, spark, "table_name string, key_value string, rows bigint, distinct_rows bigint")


def _parent_keys(parent: DataFrame, key: str = "id") -> DataFrame:
    return parent.select(F.col(key).alias("_parent")).where(F.col("_parent").isNotNull())


REFERENCE = "table_name string, row_id string, parent string, column_name string, value string"


def reference_cells(tables: Mapping[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """``(table_name, row_id, parent, column_name, value)`` for every non-NULL reference to a known table.

    One scan per child table. The value is text, so that references of every key type
    share one column.
    """
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for s in specs:
        if s.name not in tables:
            continue
        df = tables[s.name]
        cells = [
            F.when(F.col(c).isNotNull(), F.struct(F.lit(p).alias("parent"), F.lit(c).alias("column_name"), _text(F.col(c)).alias("value")))
            for c, p in s.references
            if p in tables and c in df.columns
        ]
        if cells:
            rows = df.select(F.lit(s.name).alias("table_name"), _text(F.col(s.key)).alias("row_id"), F.explode(F.array_compact(F.array(*cells))).alias("r"))
            parts.append(rows.select("table_name", "row_id", "r.*"))
    return _union(parts, spark, REFERENCE)


def foreign_key_violations(tables: Mapping[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """One row per (table_name, row_id, column_name, missing_value) with its count of child rows.

    All references are checked together. Referenced values and the keys of all parents are
    grouped (copies and hot values collapse before the shuffle); values without a key are
    missing. These few are written, so that their size is known when they are matched back
    to the child rows: mostly without a shuffle. A table is so read at most three times,
    whatever the number of references.
    """
    spark = next(iter(tables.values())).sparkSession
    parents = sorted({p for s in specs if s.name in tables for _, p in s.references if p in tables})
    keys = [_parent_keys(tables[p]).select(F.lit(p).alias("parent"), _text(F.col("_parent")).alias("value")) for p in parents]
    cells = reference_cells(tables, specs)
    known = _union(keys, spark, "parent string, value string").withColumn("exists", F.lit(True))
    values = cells.select("parent", "value", F.lit(False).alias("exists")).unionByName(known)
    missing = values.groupBy("parent", "value").agg(F.max("exists").alias("exists")).where("not exists").drop("exists")
    rows = cells.join(written(missing, "missing-parents"), ["parent", "value"])
    return rows.groupBy("table_name", "row_id", "column_name", F.col("value").alias("missing_value")).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def _limit_checks(spec: TableSpec, df: DataFrame) -> list[tuple[str, str, Column, Column]]:
    """``(column, rule, broken?, value text)`` for every declared limit present in ``df``."""
    checks = []
    for c, n in spec.max_length.items():
        if c in df.columns:
            checks.append((c, "too long", F.length(F.col(c)) > n, F.col(c).cast("string")))
    for c, bound in spec.max_abs.items():
        if c in df.columns:
            checks.append((c, "out of range", F.abs(F.col(c)) >= bound, F.col(c).cast("string")))
    return checks


def limit_cells(df: DataFrame, spec: TableSpec) -> DataFrame:
    checks = _limit_checks(spec, df)
    schema = "table_name string, row_id string, column_name string, rule string, value string"
    if not checks:
        return df.sparkSession.createDataFrame([], schema)
    cells = F.filter(
        F.array(*[
            F.when(bad, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"), text.alias("value")))
            for c, rule, bad, text in checks
        ]),
        lambda x: x.isNotNull(),
    )
    return df.select(
        F.lit(spec.name).alias("table_name"), _text(F.col(spec.key)).alias("row_id"), F.explode(cells).alias("v")
    ).select("table_name", "row_id", "v.column_name", "v.rule", "v.value")


def conform_violations(tables: Mapping[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """One row per (table_name, row_id, column_name, rule, value) breaking a length or range limit."""
    spark = next(iter(tables.values())).sparkSession
    parts = [limit_cells(tables[s.name], s) for s in specs if s.name in tables]
    cells = _union(parts, spark, "table_name string, row_id string, column_name string, rule string, value string")
    return cells.groupBy("table_name", "row_id", "column_name", "rule", "value").agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def all_violations(tables: Mapping[str, DataFrame], specs=SHOP_SPECS) -> DataFrame:
    """Every violation of every rule in one table with a ``rule`` column."""
    nn = not_null_violations(tables, specs).select(
        "table_name", "row_id", "column_name", F.lit("not null").alias("rule"),
        F.lit(None).cast("string").alias("value"), "occurrences",
    )
    pk = primary_key_violations(tables, specs).select(
        "table_name", F.col("key_value").alias("row_id"), F.lit("id").alias("column_name"),
        F.lit("duplicate key").alias("rule"), F.col("key_value").alias("value"), F.col("rows").alias("occurrences"),
    )
    fk = foreign_key_violations(tables, specs).select(
        "table_name", "row_id", "column_name", F.lit("missing parent").alias("rule"),
        F.col("missing_value").alias("value"), "occurrences",
    )
    lim = conform_violations(tables, specs)
    return nn.unionByName(pk).unionByName(fk).unionByName(lim)


PROBLEM = "struct<column_name: string, value: string, problem: string>"


def value_problem(value: Column, kind: str, longest: int | None = None) -> Column:
    """Why text ``value`` doesn't fit type ``kind``, or NULL if it does.

    'too long' for text beyond ``longest`` characters, 'out of range' for numbers too large
    for their type, 'wrong type' for everything else that the type can't hold as it is: a
    number with more decimal places, white space around it, an impossible day. NULL fits.
    """
    if kind == "string":
        return F.when(F.length(value) > longest, F.lit("too long")) if longest else F.lit(None).cast("string")
    written = {
        "bigint": r"[+-]?\d+",
        "int": r"[+-]?\d+",
        "boolean": r"(?i)true|false",
        "date": r"\d{4}-\d\d-\d\d",
        "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?",
    }
    places = kind.removesuffix(")").split(",")[-1].strip()
    form = value.rlike(f"^({written.get(kind) or rf'[+-]?[0-9]+([.][0-9]{{0,{places}}}0*)?'})$")
    too_large = "out of range" if kind.startswith(("bigint", "int", "decimal")) else "wrong type"
    return F.when(~form, F.lit("wrong type")).when(value.isNotNull() & value.try_cast(kind).isNull(), F.lit(too_large))


def conform_table(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with the columns and types declared by ``spec``, and what didn't fit.

    Declared columns come first, in declared order; one that ``df`` lacks is NULL
    throughout. Other columns of ``df`` follow as they are. ``problems`` lists each value
    that doesn't fit, as it was, with the reason (:func:`value_problem`); the typed column is
    then NULL, or the whole text if it is only too long.
    """
    given = {c: F.col(c) for c in df.columns}
    typed = [given[c].try_cast(t).alias(c) if c in given else F.lit(None).cast(t).alias(c) for c, t in spec.types.items()]
    problems = []
    for c, t in spec.types.items():
        if c in given:
            text = _text(given[c])
            why = value_problem(text, t, spec.max_length.get(c))
            problems.append(F.struct(F.lit(c).alias("column_name"), text.alias("value"), why.alias("problem")))
    rest = [F.col(c) for c in df.columns if c not in spec.types]
    found = F.filter(F.array(*problems).cast(f"array<{PROBLEM}>"), lambda p: p["problem"].isNotNull())
    return df.select(*typed, *rest, found.alias("problems"))


def flag_bad_rows(df: DataFrame, spec: TableSpec, violations: DataFrame) -> DataFrame:
    """The table with ``_violates``: true when the row breaks any rule of ``spec``.

    ``violations`` is the report of :func:`all_violations`. Its row ids tell all: rows that
    share an id, or have none, break a rule themselves. So the table is matched once,
    whatever the number of its references.
    """
    bad = violations.where(F.col("table_name") == spec.name).select(F.col("row_id").alias("_bad_id")).distinct().withColumn("_violates", F.lit(True))
    flagged = df.join(bad, _text(F.col(spec.key)).eqNullSafe(F.col("_bad_id")), "left").drop("_bad_id")
    return flagged.withColumn("_violates", F.coalesce("_violates", F.lit(False)))


def audit(tables: Mapping[str, DataFrame], out_dir: str, specs=SHOP_SPECS) -> DataFrame:
    """Write the violation report, and each table split into quarantine and clean parts.

    ``<out_dir>/violations`` holds the report; ``<out_dir>/quarantine/<table>``
    the rows that break any rule and ``<out_dir>/clean/<table>`` all others, so
    each row lands in exactly one of the two. Returns the report read back.
    """
    all_violations(tables, specs).write.mode("overwrite").parquet(f"{out_dir}/violations")
    violations = next(iter(tables.values())).sparkSession.read.parquet(f"{out_dir}/violations")
    for spec in specs:
        if spec.name not in tables:
            continue
        flagged = flag_bad_rows(tables[spec.name], spec, violations).persist()
        flagged.where(F.col("_violates")).drop("_violates").write.mode("overwrite").parquet(
            f"{out_dir}/quarantine/{spec.name}"
        )
        flagged.where(~F.col("_violates")).drop("_violates").write.mode("overwrite").parquet(
            f"{out_dir}/clean/{spec.name}"
        )
        flagged.unpersist()
    return violations
