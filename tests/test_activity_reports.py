"""Session and basket reports against plain SQL, and on made-up tables with hot members, days and orders."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators import baskets, sessions
from ledgerline.plans import activity_reports as r
from ledgerline.sources.tables import read_table
from tests.compare import duck, same_rows
from tests.conftest import sf_dir

CASES = [
    (r.monthly_member_retention, r.MONTHLY_MEMBER_RETENTION_SQL),
    (r.session_duration_by_member, r.SESSION_DURATION_BY_MEMBER_SQL),
    (r.payment_session_match, r.PAYMENT_SESSION_MATCH_SQL),
    (r.peak_open_sessions, r.PEAK_OPEN_SESSIONS_SQL),
    (r.products_bought_together, r.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (r.category_month_sales, r.CATEGORY_MONTH_SALES_SQL),
]
SESSIONS = "id long, member_id string, created_at timestamp_ntz, modified_at timestamp_ntz"
START = dt.datetime(2024, 1, 31, 22)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, query, sql):
    same_rows(query(spark, sf_dir(scale)).collect(), duck(sf_dir(scale)).execute(sql).fetchall())


def made_up_sessions(n):
    random.seed(n)
    rows = []
    for i in range(n):
        start = START + dt.timedelta(seconds=random.randrange(0, 20_000, 500))
        end = random.choice([None, start, start + dt.timedelta(microseconds=random.choice([1, 500_000_000, 10**10, -3, random.randrange(10**9)]))])
        rows.append((i, random.choice(["hot", "hot", "hot", "b", "c", None]), start, end))
    return rows + rows[:20]


def test_quartiles_equal_numpy(spark):
    rows = made_up_sessions(3000)
    got = {x.member_id: tuple(x)[1:] for x in sessions.session_duration_by_member(spark.createDataFrame(rows, SESSIONS)).collect()}
    lengths = {}
    for _, member, start, end in set(rows):
        if member and end:
            lengths.setdefault(member, []).append((end - start) / dt.timedelta(seconds=1))
    assert got.keys() == lengths.keys()
    for member, x in lengths.items():
        np.testing.assert_allclose(got[member], [len(x), *np.quantile(x, [0, 0.25, 0.5, 0.75, 1]), np.mean(x)], rtol=1e-12)


def test_payments_find_the_latest_session(spark):
    visits = made_up_sessions(200)
    payments = [(i, random.choice(["hot", "b", "nobody", None]), START + dt.timedelta(seconds=500 * i - 3000, days=i % 3)) for i in range(60)]
    table = spark.createDataFrame(payments, "id long, member_id string, created_at timestamp_ntz")
    got = sessions.payment_session_match(table, spark.createDataFrame(visits, SESSIONS)).collect()
    want = []
    for i, member, at in payments:
        started, visit = max(((s, v) for v, m, s, _ in visits if m and m == member and s <= at), default=(None, None))
        want.append((i, member, visit, started))
    assert sorted(map(tuple, got)) == sorted(want)


def test_peak_equals_a_count_at_every_instant(spark):
    rows = made_up_sessions(150)
    got = {tuple(x) for x in sessions.peak_open_sessions(spark.createDataFrame(rows, SESSIONS)).collect()}
    spans = [(s, e) for _, _, s, e in set(rows) if e and e > s]
    want = set()
    for day in {s.date() for s, _ in spans}:
        instants = sorted({dt.datetime.combine(day, dt.time()), *(x for span in spans for x in span if x.date() == day)})
        open_ = [(sum(s <= at < e for s, e in spans), at) for at in instants]
        want.add((day, *max(open_, key=lambda x: x[0])))
    assert got == want


def test_one_very_large_order(spark):
    lines = [(1, p) for p in range(120)] + [(2, 5), (2, 90), (3, 5), (3, 90), (3, 7), (4, 7), (None, 1), (5, None)]
    table = spark.createDataFrame(lines * 2, "order_id long, product_id long")
    whole, cut = (sorted(map(tuple, baskets.products_bought_together(table, part_products=n).collect())) for n in (500, 10))
    assert whole == cut and len(whole) == 360
    assert {x for x in whole if x[0] == 5} == {(5, 90, 3, 1), (5, 7, 2, 2), (5, 0, 1, 3)}


def test_summaries_take_in_late_sessions(spark, scratch_dir):
    visits = read_table(spark, sf_dir("sf0.01"), "member_sessions")
    late = F.pmod("id", F.lit(3)) == 0
    sessions.add_to_summaries(spark, visits.where(~late), f"{scratch_dir}/summaries")
    sessions.add_to_summaries(spark, visits.where(late), f"{scratch_dir}/summaries")
    kept = sessions.add_to_summaries(spark, visits.where(late), f"{scratch_dir}/summaries")
    days = kept.count()
    exact = duck(sf_dir("sf0.01"))
    rolling = exact.execute("""
        WITH days AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM member_sessions)
        SELECT day, COUNT(DISTINCT member_id) FROM days JOIN member_sessions ON CAST(created_at AS DATE) BETWEEN day - 29 AND day GROUP BY day
    """).fetchall()
    months = exact.execute("SELECT CAST(date_trunc('month', created_at) AS DATE), COUNT(DISTINCT member_id) FROM member_sessions GROUP BY 1").fetchall()
    by_month = sessions.active_members_by(kept, F.array(F.trunc("day", "month")), "month")
    assert days == len(rolling)
    for got, want in ((sessions.rolling_active_members(kept), rolling), (by_month, months)):
        got = dict(map(tuple, got.collect()))
        assert got.keys() == dict(want).keys()
        assert all(abs(got[span] - n) <= max(2, 0.05 * n) for span, n in want)
