"""Reports on sessions and baskets, each reading the stored tables under ``root``.

The SQL constants state the same reports over tables of the same names; tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import baskets, sessions
from ledgerline.sources.tables import fresh_dir, read_table


def monthly_member_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many members of each first-session month come back in later months."""
    return sessions.monthly_member_retention(read_table(spark, root, "member_sessions"))


def session_duration_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Least, mean, greatest and quartile session lengths per member."""
    return sessions.session_duration_by_member(read_table(spark, root, "member_sessions"))


def payment_session_match(spark: SparkSession, root: str) -> DataFrame:
    """Each payment with the member's latest session before it."""
    return sessions.payment_session_match(read_table(spark, root, "payments"), read_table(spark, root, "member_sessions"))


def peak_open_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The most sessions open at once on each day."""
    return sessions.peak_open_sessions(read_table(spark, root, "member_sessions"))


def rolling_active_members(spark: SparkSession, root: str, summary_dir: str | None = None) -> DataFrame:
    """Estimated members of the last 30 days, from daily summaries kept under ``summary_dir``."""
    kept = sessions.add_to_summaries(spark, read_table(spark, root, "member_sessions"), summary_dir or fresh_dir(spark, "daily-members"))
    return sessions.rolling_active_members(kept)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the three others most often in one order with it."""
    return baskets.products_bought_together(read_table(spark, root, "order_lines"))


def category_month_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per category and month, with subtotals."""
    return baskets.category_month_sales(read_table(spark, root, "products"), read_table(spark, root, "order_lines"))


MONTHLY_MEMBER_RETENTION_SQL = """
WITH visits AS (SELECT DISTINCT member_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM member_sessions WHERE member_id IS NOT NULL),
cohorts AS (SELECT member_id, MIN(month) AS cohort_month FROM visits GROUP BY member_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, COUNT(*) AS active_members,
       cohort_size, COUNT(*) / cohort_size AS retention
FROM visits JOIN cohorts USING (member_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month, cohort_size
"""

SESSION_DURATION_BY_MEMBER_SQL = """
SELECT member_id, COUNT(*) AS sessions, MIN(s), quantile_cont(s, 0.25), quantile_cont(s, 0.5), quantile_cont(s, 0.75), MAX(s), AVG(s)
FROM (
  SELECT member_id, (epoch_us(modified_at) - epoch_us(created_at)) / 1e6 AS s
  FROM (SELECT DISTINCT * FROM member_sessions) WHERE member_id IS NOT NULL AND modified_at IS NOT NULL)
GROUP BY member_id
"""

PAYMENT_SESSION_MATCH_SQL = """
SELECT p.id AS payment_id, p.member_id, s.id AS session_id, s.created_at AS session_started
FROM payments p ASOF LEFT JOIN (
  SELECT member_id, created_at, MAX(id) AS id FROM member_sessions WHERE member_id IS NOT NULL GROUP BY ALL) s
ON p.member_id = s.member_id AND p.created_at >= s.created_at
"""

PEAK_OPEN_SESSIONS_SQL = """
WITH closed AS (SELECT DISTINCT id, member_id, created_at, modified_at FROM member_sessions WHERE modified_at > created_at),
days AS (SELECT DISTINCT CAST(created_at AS DATE) AS day FROM closed),
changes AS (
  SELECT created_at AS instant, 1 AS change FROM closed UNION ALL SELECT modified_at, -1 FROM closed
  UNION ALL SELECT CAST(day AS TIMESTAMP), 0 FROM days),
running AS (SELECT instant, SUM(SUM(change)) OVER (ORDER BY instant) AS open FROM changes GROUP BY instant),
peaks AS (SELECT CAST(instant AS DATE) AS day, MAX(open) AS peak FROM running GROUP BY 1)
SELECT day, CAST(peak AS BIGINT) AS peak, MIN(instant) AS peak_at
FROM peaks JOIN running ON open = peak AND CAST(instant AS DATE) = day
WHERE day IN (SELECT day FROM days)
GROUP BY day, peak
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, COUNT(*) AS orders
  FROM bought a JOIN bought b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY orders DESC, other_product_id) AS INTEGER) AS rank
FROM pairs QUALIFY rank <= 3
"""

CATEGORY_MONTH_SALES_SQL = """
SELECT CASE GROUPING(category_id, month) WHEN 0 THEN 'category and month' WHEN 1 THEN 'category' WHEN 2 THEN 'month' ELSE 'all' END AS level,
       category_id, month, COUNT(DISTINCT order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM(quantity * cost_usd) AS DECIMAL(38, 2)) AS value_usd
FROM (
  SELECT category_id, CAST(date_trunc('month', l.created_at) AS DATE) AS month, order_id, quantity, cost_usd
  FROM order_lines l JOIN products p ON p.id = l.product_id)
GROUP BY CUBE (category_id, month) HAVING COUNT(*) > 0
"""
