"""Shop tables delivered as text exports: loaded into their declared types, misfits set aside.

An export holds one JSON object of texts per line, so a NULL (no such field) differs from
an empty text, and a line break inside a value does not end the line.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.constraints import PROBLEM, conform_table
from ledgerline.operators.shop_schema import SHOP_SPECS, TableSpec

BROKEN = "_broken"


def parsed_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """``line`` as it was, the typed columns of ``spec`` and ``problems`` for each line of text.

    A line that is no JSON object has NULL columns and one problem, without a column name.
    """
    schema = ", ".join(f"{c} string" for c in [*spec.types, BROKEN])
    row = F.from_json("value", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": BROKEN})
    # As a generated column: conditions on the fields are then checked on the parsed row. Otherwise
    # they are moved below the parsing, and every mention of a field parses the line again.
    texts = lines.select(F.col("value").alias("line"), F.explode(F.array(row)).alias("row")).select("line", F.col(f"row.{spec.key}").alias("row_id"), "row.*")
    typed = conform_table(texts, spec)
    broken = F.struct(F.lit(None).cast("string").alias("column_name"), F.col("line").alias("value"), F.lit("not an object").alias("problem"))
    whole = F.when(F.col(BROKEN).isNotNull(), F.array(broken.cast(PROBLEM))).otherwise(F.col("problems"))
    return typed.withColumn("problems", whole).drop(BROKEN)


def load_exports(spark: SparkSession, folder: str, out_dir: str, specs: Sequence[TableSpec] = SHOP_SPECS) -> DataFrame:
    """Load ``<folder>/<table>`` for every table of ``specs`` and report what doesn't fit.

    ``<out_dir>/loaded/<table>`` gets the lines whose values all fit, as a typed table, and
    ``<out_dir>/set_aside/<table>`` all others, each as the unchanged ``line`` with its
    ``row_id`` and ``problems``. Returns table_name, row_id, column_name, value, problem and
    occurrences, read from what was set aside.
    """
    reports = []
    for spec in specs:
        fits = F.size("problems") == 0
        # Parsed once for both outputs; a line that fits is needed in its typed form only.
        lines = parsed_lines(spark.read.text(f"{folder}/{spec.name}"), spec).withColumn("line", F.when(~fits, F.col("line"))).persist()
        lines.where(fits).select(*spec.types).write.parquet(f"{out_dir}/loaded/{spec.name}")
        aside = f"{out_dir}/set_aside/{spec.name}"
        lines.where(~fits).select("line", "row_id", "problems").write.parquet(aside)
        lines.unpersist()
        misfits = spark.read.parquet(aside).select(F.lit(spec.name).alias("table_name"), "row_id", F.explode("problems").alias("p"))
        reports.append(misfits.select("table_name", "row_id", "p.*"))
    return reduce(DataFrame.unionByName, reports).groupBy("table_name", "row_id", "column_name", "value", "problem").agg(F.count("*").alias("occurrences"))
