"""Analyst questions over the shop tables: spend, units sold and active members.

Every aggregate is written so that Spark combines rows map-side before the
shuffle (sum, max, count distinct), and facts are reduced to one row per key
before they meet a dimension table, so a hot member or product never becomes a
hot join key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.ranking import top_k, top_k_per_group

COMPLETED = "completed"


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _ts_literal(df: DataFrame, value, column: str = "created_at"):
    """A constant of ``column``'s own timestamp type, built from text so no time zone
    shifts it; the comparison then folds to a literal bound the scan can push down."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    text = value.isoformat(sep=" ") if isinstance(value, dt.datetime) else str(value)
    return F.lit(text).cast(df.schema[column].dataType)


def completed_spend_by_member(payments: DataFrame, status: str = COMPLETED) -> DataFrame:
    """``(member_id, payments, total_spent)`` over payments whose status equals ``status`` exactly."""
    return (
        payments.where(F.col("status") == F.lit(status))
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("total_spent"),
        )
    )


def top_members_by_spend(
    members: DataFrame, payments: DataFrame, k: int = 10, status: str = COMPLETED
) -> DataFrame:
    """The ``k`` members with the largest total of payments in ``status``.

    Payments are summed per member first (partial aggregation absorbs very active
    members), then kept only when their member id exists (a semi join, so a member
    id stored on several member rows still counts each payment once). Ties break
    on the ascending id; members whose amounts are all NULL rank last.
    """
    spend = completed_spend_by_member(payments, status)
    known = spend.join(members.select(F.col("id").alias("member_id")), "member_id", "left_semi")
    ranked = top_k(
        known,
        k,
        [F.col("total_spent").desc_nulls_last(), F.col("member_id").asc()],
    )
    return ranked.select(F.col("member_id").alias("id"), "total_spent")


def units_by_product(order_lines: DataFrame) -> DataFrame:
    """``(product_id, quantity)``: summed units per product over all order lines."""
    return order_lines.groupBy("product_id").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("quantity")
    )


def top_products_by_quantity(order_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the most units ordered, whatever the payment status."""
    return top_k(
        units_by_product(order_lines),
        k,
        [F.col("quantity").desc_nulls_last(), F.col("product_id").asc()],
    )


def _units_with_category(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    # Reduce the fact table to one row per product before the join: the join then
    # sees at most one row per product however skewed the order lines are.
    return units_by_product(order_lines).join(
        products.select(F.col("id").alias("product_id"), "category_id"), "product_id", "inner"
    )


def top_categories_by_quantity(products: DataFrame, order_lines: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` product categories with the most units ordered.

    Lines naming no product drop out; products without a category form one
    group whose category is NULL.
    """
    per_category = (
        _units_with_category(products, order_lines)
        .groupBy(F.col("category_id").alias("category"))
        .agg(F.sum("quantity").alias("quantity"))
    )
    return top_k(
        per_category,
        k,
        [F.col("quantity").desc_nulls_last(), F.col("category").asc_nulls_last()],
    )


def top_products_per_category(products: DataFrame, order_lines: DataFrame, k: int = 3) -> DataFrame:
    """For each category, the ``k`` products with the most units, ranked 1..k."""
    ranked = top_k_per_group(
        _units_with_category(products, order_lines),
        ["category_id"],
        [F.col("quantity").desc_nulls_last(), F.col("product_id").asc()],
        k,
    )
    return ranked.select(
        "category_id", "product_id", "quantity", F.col("rank").cast("int").alias("rank")
    )


def previous_month_bounds(as_of) -> tuple[dt.datetime, dt.datetime]:
    """Start of the calendar month before ``as_of``'s month, and start of ``as_of``'s month."""
    day = _as_date(as_of)
    end = dt.date(day.year, day.month, 1)
    start = dt.date(end.year - 1, 12, 1) if end.month == 1 else dt.date(end.year, end.month - 1, 1)
    return dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time())


def daily_active_users_last_month(sessions: DataFrame, as_of="2025-01-15") -> DataFrame:
    """Distinct active members per day over the calendar month before ``as_of``.

    The month bounds are computed once and compared with the raw ``created_at``
    so the range filter reaches the Parquet scan. ``day`` is written dd:MM:yyyy;
    rows come latest day first.
    """
    start, end = previous_month_bounds(as_of)
    ts = F.col("created_at")
    in_month = sessions.where((ts >= _ts_literal(sessions, start)) & (ts < _ts_literal(sessions, end)))
    daily = in_month.groupBy(F.to_date(ts).alias("d")).agg(
        F.count_distinct("member_id").alias("DAU")
    )
    return daily.orderBy(F.col("d").desc()).select(
        F.date_format("d", "dd:MM:yyyy").alias("day"), "DAU"
    )


def active_users_by_period(sessions: DataFrame, grain: str, start=None, end=None) -> DataFrame:
    """Distinct active members per ``grain`` ('day', 'week' or 'month') period.

    Weeks start on Monday. Periods without sessions are absent. Optional
    ``start``/``end`` bound ``created_at`` (start inclusive, end exclusive).
    """
    ts = F.col("created_at")
    if start is not None:
        sessions = sessions.where(ts >= _ts_literal(sessions, start))
    if end is not None:
        sessions = sessions.where(ts < _ts_literal(sessions, end))
    if grain == "day":
        period = F.to_date(ts)
    elif grain in ("week", "month"):
        period = F.to_date(F.date_trunc(grain, ts))
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return sessions.groupBy(period.alias("period_start")).agg(
        F.count_distinct("member_id").alias("active_users")
    )


def weekly_active_users(sessions: DataFrame) -> DataFrame:
    """Distinct active members per Monday-started calendar week."""
    return active_users_by_period(sessions, "week").select(
        F.col("period_start").alias("week_start"), F.col("active_users").alias("WAU")
    )


def monthly_active_users(sessions: DataFrame) -> DataFrame:
    """Distinct active members per calendar month."""
    return active_users_by_period(sessions, "month").select(
        F.col("period_start").alias("month_start"), F.col("active_users").alias("MAU")
    )


def approx_daily_active_users(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active members per day with a HyperLogLog++ sketch.

    Each task keeps a fixed-size sketch per day instead of the set of members, so
    memory and shuffle do not grow with the number of members. ``rsd`` is the
    relative standard deviation; 0.01 keeps days well inside a 5% error.
    """
    return sessions.groupBy(F.to_date("created_at").alias("day")).agg(
        F.approx_count_distinct("member_id", rsd).alias("approx_dau")
    )


def order_payment_reconciliation(orders: DataFrame, payments: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Orders whose payments in ``status`` do not add up to the order total.

    ``state`` is 'unknown' (no total), 'unpaid', 'under' or 'over'. Payments are
    summed per order before the join, and payments naming no order fall away in
    the left join from the orders side.
    """
    paid = (
        payments.where(F.col("status") == F.lit(status))
        .groupBy(F.col("order_id"))
        .agg(F.sum("amount").alias("paid_sum"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    joined = orders.select(F.col("id").alias("order_id"), "member_id", "total").join(
        paid, "order_id", "left"
    )
    paid_col = F.coalesce(F.col("paid_sum"), zero).cast("decimal(38,2)")
    out = joined.withColumn("paid", paid_col).where(
        F.col("total").isNull() | (F.col("paid") != F.col("total"))
    )
    state = (
        F.when(F.col("total").isNull(), "unknown")
        .when(F.col("paid") > F.col("total"), "over")
        .when(F.col("paid") == zero, "unpaid")
        .otherwise("under")
    )
    return out.select("order_id", "member_id", "total", "paid", state.alias("state"))


def completed_revenue_by_day(payments: DataFrame, status: str = COMPLETED) -> DataFrame:
    """``(day, payments, amount, paying_members)`` over payments in ``status``, per calendar day."""
    return (
        payments.where(F.col("status") == F.lit(status))
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.sum("amount").alias("amount"),
            F.count_distinct("member_id").alias("paying_members"),
        )
    )


def first_purchase_lag_by_signup_month(members: DataFrame, payments: DataFrame, status: str = COMPLETED) -> DataFrame:
    """Per signup month: members, members who paid, and mean days from signup to first payment.

    A member's signup is the earliest ``created_at`` among its rows (ids may
    repeat); its first payment is the earliest payment in ``status``. Both sides
    are reduced to one row per member id before they are joined.
    """
    signups = members.groupBy("id").agg(F.min("created_at").alias("signed_up"))
    first_paid = (
        payments.where(F.col("status") == F.lit(status))
        .groupBy(F.col("member_id").alias("id"))
        .agg(F.min("created_at").alias("first_paid"))
    )
    joined = signups.join(first_paid, "id", "left")
    lag = (F.unix_micros(F.col("first_paid").cast("timestamp")) - F.unix_micros(F.col("signed_up").cast("timestamp")))
    days = lag / F.lit(86_400_000_000.0)
    return joined.groupBy(F.to_date(F.trunc(F.col("signed_up").cast("date"), "month")).alias("signup_month")).agg(
        F.count(F.lit(1)).alias("members"),
        F.count("first_paid").alias("buyers"),
        F.avg(days).alias("mean_days_to_first_payment"),
    )
