"""Shop analyst reports, each reading the stored tables under ``root``.

Each function takes ``(spark, root)`` where ``root`` holds one ``<table>.parquet``
per table, and returns the report as a DataFrame. The SQL constants state the
same reports in plain SQL over tables of the same names; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import commerce
from ledgerline.sources.tables import read_table


def top_members_by_spend(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten members with the largest total of completed payments."""
    return commerce.top_members_by_spend(
        read_table(spark, root, "members"), read_table(spark, root, "payments"), k
    )


def top_products_by_quantity(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three products with the most units ordered."""
    return commerce.top_products_by_quantity(read_table(spark, root, "order_lines"), k)


def top_categories_by_quantity(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The three categories with the most units ordered."""
    return commerce.top_categories_by_quantity(
        read_table(spark, root, "products"), read_table(spark, root, "order_lines"), k
    )


def top_products_per_category(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per category, the three products with the most units ordered."""
    return commerce.top_products_per_category(
        read_table(spark, root, "products"), read_table(spark, root, "order_lines"), k
    )


def daily_active_users_last_month(spark: SparkSession, root: str, as_of="2025-01-15") -> DataFrame:
    """Distinct active members per day of the month before ``as_of``, latest first."""
    return commerce.daily_active_users_last_month(read_table(spark, root, "member_sessions"), as_of)


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active members per calendar week."""
    return commerce.weekly_active_users(read_table(spark, root, "member_sessions"))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active members per calendar month."""
    return commerce.monthly_active_users(read_table(spark, root, "member_sessions"))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct active members per day."""
    return commerce.approx_daily_active_users(read_table(spark, root, "member_sessions"))


def order_payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose completed payments differ from the order total."""
    return commerce.order_payment_reconciliation(
        read_table(spark, root, "shop_orders"), read_table(spark, root, "payments")
    )


TOP_MEMBERS_BY_SPEND_SQL = """
SELECT p.member_id AS id, SUM(p.amount) AS total_spent
FROM payments p
WHERE p.status = 'completed' AND p.member_id IN (SELECT id FROM members)
GROUP BY p.member_id
ORDER BY total_spent DESC NULLS LAST, id
LIMIT 10
"""

TOP_PRODUCTS_BY_QUANTITY_SQL = """
SELECT product_id, CAST(SUM(quantity) AS BIGINT) AS quantity
FROM order_lines
GROUP BY product_id
ORDER BY quantity DESC NULLS LAST, product_id
LIMIT 3
"""

TOP_CATEGORIES_BY_QUANTITY_SQL = """
SELECT p.category_id AS category, CAST(SUM(ol.quantity) AS BIGINT) AS quantity
FROM order_lines ol JOIN products p ON ol.product_id = p.id
GROUP BY p.category_id
ORDER BY quantity DESC NULLS LAST, category NULLS LAST
LIMIT 3
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
WITH units AS (
  SELECT p.category_id, ol.product_id, CAST(SUM(ol.quantity) AS BIGINT) AS quantity
  FROM order_lines ol JOIN products p ON ol.product_id = p.id
  GROUP BY p.category_id, ol.product_id
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY category_id
                               ORDER BY quantity DESC NULLS LAST, product_id) AS r
  FROM units
)
SELECT category_id, product_id, quantity, CAST(r AS INTEGER) AS rank FROM ranked WHERE r <= 3
"""

DAILY_ACTIVE_USERS_LAST_MONTH_SQL = """
SELECT strftime(d, '%d:%m:%Y') AS day, DAU FROM (
  SELECT CAST(created_at AS DATE) AS d, COUNT(DISTINCT member_id) AS DAU
  FROM member_sessions
  WHERE created_at >= TIMESTAMP '2024-12-01 00:00:00' AND created_at < TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY CAST(created_at AS DATE)
) ORDER BY d DESC
"""

WEEKLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start, COUNT(DISTINCT member_id) AS WAU
FROM member_sessions GROUP BY 1
"""

MONTHLY_ACTIVE_USERS_SQL = """
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month_start, COUNT(DISTINCT member_id) AS MAU
FROM member_sessions GROUP BY 1
"""

ORDER_PAYMENT_RECONCILIATION_SQL = """
WITH paid AS (
  SELECT order_id, SUM(amount) AS s FROM payments WHERE status = 'completed' GROUP BY order_id
)
SELECT o.id AS order_id, o.member_id, o.total,
       CAST(COALESCE(paid.s, 0) AS DECIMAL(38,2)) AS paid,
       CASE WHEN o.total IS NULL THEN 'unknown'
            WHEN COALESCE(paid.s, 0) > o.total THEN 'over'
            WHEN COALESCE(paid.s, 0) = 0 THEN 'unpaid'
            ELSE 'under' END AS state
FROM shop_orders o LEFT JOIN paid ON paid.order_id = o.id
WHERE o.total IS NULL OR COALESCE(paid.s, 0) <> o.total
"""


def completed_revenue_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day of payment: completed payments, their amount and the distinct paying members."""
    return commerce.completed_revenue_by_day(read_table(spark, root, "payments"))


COMPLETED_REVENUE_BY_DAY_SQL = """
SELECT CAST(created_at AS DATE) AS day, COUNT(*) AS payments, SUM(amount) AS amount,
       COUNT(DISTINCT member_id) AS paying_members
FROM payments WHERE status = 'completed'
GROUP BY 1
"""


def first_purchase_lag_by_signup_month(spark: SparkSession, root: str) -> DataFrame:
    """Per signup month: members, buyers and mean days from signup to the first completed payment."""
    return commerce.first_purchase_lag_by_signup_month(
        read_table(spark, root, "members"), read_table(spark, root, "payments")
    )


FIRST_PURCHASE_LAG_BY_SIGNUP_MONTH_SQL = """
WITH s AS (SELECT id, MIN(created_at) AS signed_up FROM members GROUP BY id),
     f AS (SELECT member_id AS id, MIN(created_at) AS first_paid FROM payments
           WHERE status = 'completed' GROUP BY member_id)
SELECT CAST(date_trunc('month', s.signed_up) AS DATE) AS signup_month, COUNT(*) AS members,
       COUNT(f.first_paid) AS buyers,
       AVG((epoch_us(f.first_paid) - epoch_us(s.signed_up)) / 86400000000.0) AS mean_days_to_first_payment
FROM s LEFT JOIN f ON s.id = f.id
GROUP BY 1
"""
