"""Increments of cumulative series and consecutive serial numbers."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators.sequence import assign_serial_ids
from ledgerline.operators.series import case_increments, cumulative_to_increments


def test_increments_example(spark):
    rows = [("a", f"2020-01-0{i + 1}", v) for i, v in enumerate([3, 3, 10, 8, 15])]
    out = case_increments(spark.createDataFrame(rows, "area string, date string, cases long"))
    got = [r.increment for r in out.orderBy("date").collect()]
    assert got == [3, 0, 7, -2, 7]


def test_increments_across_months_gaps_copies_and_nulls(spark):
    rows = [
        ("a", "2020-01-30", 5), ("a", "2020-01-31", 6), ("a", "2020-01-31", 6),  # a copy
        ("a", "2020-03-02", 9),  # a gap over a whole month
        ("a", "2020-03-03", None), ("a", "2020-03-04", 12),
        ("b", "2020-02-01", 1),
    ]
    df = spark.createDataFrame(rows[::-1], "area string, date string, cases long")  # stored out of order
    got = {(r.area, str(r.date)): r.increment for r in case_increments(df).collect()}
    assert got == {
        ("a", "2020-01-30"): 5, ("a", "2020-01-31"): 1, ("a", "2020-03-02"): 3,
        ("a", "2020-03-03"): None, ("a", "2020-03-04"): None, ("b", "2020-02-01"): 1,
    }


def test_increments_sum_to_last_total(spark):
    rows = [("x", dt.date(2021, 1, 1) + dt.timedelta(days=3 * i), (i * 7) % 50 + i) for i in range(200)]
    df = spark.createDataFrame(rows, "area string, d date, v long")
    out = cumulative_to_increments(df, "v", "d", ["area"])
    assert sum(r.increment for r in out.collect()) == rows[-1][2]


def test_empty_series(spark):
    df = spark.createDataFrame([], "area string, date string, cases long")
    assert case_increments(df).count() == 0


def test_serial_ids_are_consecutive_and_partition_independent(spark):
    rows = [(f"f{i % 7}", i // 7, i) for i in range(500)]
    df = spark.createDataFrame(rows, "source_file string, line_no int, k int")
    a = assign_serial_ids(df.repartition(5), ["source_file", "line_no"], start=10)
    b = assign_serial_ids(df.repartition(3), ["source_file", "line_no"], start=10, partitions=4)
    ga = {(r.source_file, r.line_no): r.serial for r in a.collect()}
    gb = {(r.source_file, r.line_no): r.serial for r in b.collect()}
    assert ga == gb
    assert sorted(ga.values()) == list(range(10, 510))
    ordered = sorted(ga, key=lambda key: key)
    assert [ga[key] for key in ordered] == list(range(10, 510))


def test_running_sum_matches_cumsum(spark):
    from ledgerline.operators.sequence import running_sum

    rows = [(i % 3, i, (i * 37) % 11) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, k int, v int").repartition(7)
    got = {(r.g, r.k): r.running for r in running_sum(df, ["g", "k"], "v", partitions=5).collect()}
    total = 0
    for g, k, v in sorted(rows):
        total += v
        assert got[(g, k)] == total
