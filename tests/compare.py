"""Helpers that compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb


def duck(sf_path: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in ``sf_path``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in os.listdir(sf_path):
        if name.endswith(".parquet"):
            table = name[: -len(".parquet")]
            con.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(sf_path, name)}')"
            )
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in row)


def same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9, abs_: float = 1e-9):
    """Assert two row lists are equal as multisets (or lists when ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for ra, rb in zip(a, b):
        assert len(ra) == len(rb)
        for va, vb in zip(ra, rb):
            if isinstance(va, float) or isinstance(vb, float):
                if va is None or vb is None:
                    assert va is None and vb is None, (ra, rb)
                elif math.isnan(va) or math.isnan(vb):
                    assert math.isnan(va) and math.isnan(vb), (ra, rb)
                else:
                    assert math.isclose(va, vb, rel_tol=rel, abs_tol=abs_), (ra, rb)
            else:
                assert va == vb, (ra, rb)
