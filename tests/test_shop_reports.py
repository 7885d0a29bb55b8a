"""Shop reports against plain SQL over the same tables, and their plans."""

from __future__ import annotations

import pytest

from ledgerline.plans import shop_reports as r
from tests.compare import duck, same_rows
from tests.conftest import sf_dir

CASES = [
    (r.top_members_by_spend, r.TOP_MEMBERS_BY_SPEND_SQL, True),
    (r.top_products_by_quantity, r.TOP_PRODUCTS_BY_QUANTITY_SQL, True),
    (r.top_categories_by_quantity, r.TOP_CATEGORIES_BY_QUANTITY_SQL, True),
    (r.top_products_per_category, r.TOP_PRODUCTS_PER_CATEGORY_SQL, False),
    (r.daily_active_users_last_month, r.DAILY_ACTIVE_USERS_LAST_MONTH_SQL, True),
    (r.weekly_active_users, r.WEEKLY_ACTIVE_USERS_SQL, False),
    (r.monthly_active_users, r.MONTHLY_ACTIVE_USERS_SQL, False),
    (r.order_payment_reconciliation, r.ORDER_PAYMENT_RECONCILIATION_SQL, False),
    (r.completed_revenue_by_day, r.COMPLETED_REVENUE_BY_DAY_SQL, False),
    (r.first_purchase_lag_by_signup_month, r.FIRST_PURCHASE_LAG_BY_SIGNUP_MONTH_SQL, False),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, query, sql, ordered):
    got = query(spark, sf_dir(scale)).collect()
    want = duck(sf_dir(scale)).execute(sql).fetchall()
    same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_daily_active_users_within_bound(spark, scale):
    got = {r.day: r.approx_dau for r in r_approx(spark, scale)}
    exact = duck(sf_dir(scale)).execute(
        "SELECT CAST(created_at AS DATE), COUNT(DISTINCT member_id) FROM member_sessions GROUP BY 1"
    ).fetchall()
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= max(2, 0.05 * n)


def r_approx(spark, scale):
    return r.approx_daily_active_users(spark, sf_dir(scale)).collect()


def test_top_k_per_group_with_one_hot_group(spark):
    from pyspark.sql import functions as F

    from ledgerline.operators.ranking import top_k_per_group

    # One group holds almost every row; the best three per group must still be exact.
    rows = [(1, i, (i * 7919) % 1000) for i in range(3000)] + [(2, 5000 + i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "g int, item int, qty int").repartition(6)
    out = top_k_per_group(df, ["g"], [F.col("qty").desc(), F.col("item").asc()], 3).collect()
    got = sorted((r.g, r["rank"], r.item) for r in out)
    want = []
    for g in (1, 2):
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        want += [(g, i + 1, r[1]) for i, r in enumerate(ranked)]
    assert got == sorted(want)
