"""Declared types of the shop tables, and text exports loaded into them."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.constraints import conform_table, value_problem
from ledgerline.operators.shop_schema import ACCOUNT_SPECS, SHOP_SPECS
from ledgerline.sources.exports import load_exports, parsed_lines
from ledgerline.sources.tables import read_table
from tests.conftest import sf_dir

VALUES = [
    ("bigint", ["5", "-007", "+9223372036854775807", None], {"9223372036854775808": "out of range", "5x": "wrong type", " 5": "wrong type", "": "wrong type", "1.0": "wrong type"}),
    ("int", ["2147483647"], {"2147483648": "out of range", "1e3": "wrong type"}),
    ("decimal(3,2)", ["9.99", "-9.99", "1", "1.5000", "0.1"], {"10.00": "out of range", "1.005": "wrong type", "1,5": "wrong type"}),
    ("decimal(38,2)", ["9" * 36 + ".99"], {"9" * 37: "out of range", "NaN": "wrong type"}),
    ("boolean", ["true", "FALSE"], {"yes": "wrong type", "1": "wrong type"}),
    ("date", ["2024-02-29"], {"2023-02-29": "wrong type", "2024-02": "wrong type"}),
    ("timestamp_ntz", ["2024-02-29 23:59:59", "2024-02-29T00:00:00.123456"], {"2024-02-30 10:00:00": "wrong type", "2024-02-29": "wrong type", "2024-02-29 24:00:00": "wrong type"}),
]


@pytest.mark.parametrize("kind,fitting,misfits", VALUES, ids=[v[0] for v in VALUES])
def test_values_that_fit_a_type(spark, kind, fitting, misfits):
    rows = spark.createDataFrame([(v,) for v in [*fitting, *misfits]], "v string")
    assert {r.v: r.why for r in rows.withColumn("why", value_problem(F.col("v"), kind)).collect()} == dict.fromkeys(fitting) | misfits


def test_over_long_text(spark):
    rows = spark.createDataFrame([("é" * 8,), ("é" * 9,), (None,)], "v string")
    assert [r[0] for r in rows.select(value_problem(F.col("v"), "string", 8)).collect()] == [None, "too long", None]


@pytest.mark.parametrize("spec", [*SHOP_SPECS, *ACCOUNT_SPECS], ids=lambda s: s.name)
def test_every_declared_table_has_all_columns(spark, spec):
    declared = conform_table(spark.createDataFrame([("1", "kept")], "id string, more string"), spec)
    assert [t for t in declared.dtypes if t[0] not in ("more", "problems")] == list(spec.types.items())
    (row,) = declared.collect()
    assert (str(row.id), row.more, row.problems) == ("1", "kept", [])
    assert {*spec.required, *spec.max_length, *spec.max_abs, *[c for c, _ in spec.references]} <= set(spec.types)


def test_given_tables_have_the_declared_types(spark):
    for spec in SHOP_SPECS:
        given = dict(read_table(spark, sf_dir("sf0.001"), spec.name).dtypes)
        wider = {"discount_percent": "decimal(5,2)"}
        assert given == {c: wider.get(c, t) for c, t in spec.types.items()}


def test_lines_that_do_not_fit_are_set_aside_unchanged(spark, scratch_dir):
    # Made-up export lines: a line break in a name, an empty name, a wrong id and a line cut off in transfer.
    good = [{"id": "1", "name": "two\nlines"}, {"id": "2", "name": "", "created_at": "2024-01-01 10:00:00.5"}]
    bad = ['{"id": "3x", "name": "n", "modified_at": "today"}', '{"id": "3x", "name": "n", "modified_at": "today"}', '{"id": "4", "na']
    lines = [json.dumps(g) for g in good] + bad
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch_dir}/in/shop_users")
    report = {tuple(r) for r in load_exports(spark, f"{scratch_dir}/in", scratch_dir, SHOP_SPECS[:1]).collect()}
    assert report == {
        ("shop_users", "3x", "id", "3x", "wrong type", 2),
        ("shop_users", "3x", "modified_at", "today", "wrong type", 2),
        ("shop_users", None, None, '{"id": "4", "na', "not an object", 1),
    }
    loaded = spark.read.parquet(f"{scratch_dir}/loaded/shop_users")
    assert loaded.dtypes == list(SHOP_SPECS[0].types.items())
    assert sorted((r.id, r.name, str(r.created_at)) for r in loaded.collect()) == [(1, "two\nlines", "None"), (2, "", "2024-01-01 10:00:00.500000")]
    assert sorted(r.line for r in spark.read.parquet(f"{scratch_dir}/set_aside/shop_users").collect()) == sorted(bad)


def test_a_condition_on_the_fields_does_not_parse_lines_again(spark):
    lines = spark.createDataFrame([('{"id": "1", "name": "n"}',)], "value string")
    fitting = parsed_lines(lines, SHOP_SPECS[0]).where(F.size("problems") == 0)
    assert fitting._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
    assert fitting.count() == 1
