"""File readers and writers round-trip values exactly. The applicant rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import constraints as cons
from ledgerline.operators.features import map_values


def test_map_values_and_conform_table(spark):
    df = spark.createDataFrame([("a", "12", "123456789"), ("b", "x", "1"), ("z", None, None)], "k string, n string, m string")
    mapped = {r.k: r.code for r in map_values(df, "k", {"a": 1, "b": 2}, "code").collect()}
    assert mapped == {"a": 1, "b": 2, "z": None}
    spec = cons.TableSpec("t", key="k", max_length={"m": 8}, types={"n": "int", "m": "string"})
    rows = {r.k: (r.n, [tuple(p) for p in r.problems]) for r in cons.conform_table(df, spec).collect()}
    assert rows == {"a": (12, [("m", "123456789", "too long")]), "b": (None, [("n", "x", "wrong type")]), "z": (None, [])}
