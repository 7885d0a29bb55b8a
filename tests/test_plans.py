"""Physical plans: filters reach the scan, scans read only needed columns, hot paths stay in the JVM."""

from __future__ import annotations

from ledgerline.plans import application_reports, case_counts, shop_reports
from tests.conftest import sf_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def test_month_bounds_are_pushed_to_the_scan(spark):
    text = formatted(shop_reports.daily_active_users_last_month(spark, sf_dir("sf0.01")))
    assert "GreaterThanOrEqual(created_at,2024-12-01" in text
    assert "LessThan(created_at,2025-01-01" in text
    assert "ReadSchema: struct<member_id:string,created_at:timestamp_ntz>" in text


def test_spend_reads_only_needed_columns_and_pushes_status(spark):
    text = formatted(shop_reports.top_members_by_spend(spark, sf_dir("sf0.01")))
    assert "EqualTo(status,completed)" in text
    assert "ReadSchema: struct<member_id:string,amount:decimal(38,2),status:string>" in text
    assert "TakeOrderedAndProject" in text


def test_annotation_is_one_codegen_stage_without_shuffle(spark):
    text = plan_text(application_reports.application_annotation(spark, sf_dir("sf0.01")))
    assert "Exchange" not in text and "Python" not in text


def test_increments_never_window_over_the_whole_table(spark):
    text = formatted(case_counts.case_increments(spark, sf_dir("sf0.01")))
    windows = [line for line in text.splitlines() if "windowspecdefinition(" in line]
    assert windows and all("windowspecdefinition(area" in line for line in windows)


def test_top_k_per_group_limits_rows_before_the_shuffle(spark):
    text = plan_text(shop_reports.top_products_per_category(spark, sf_dir("sf0.01")))
    before_exchange = text.split("Exchange hashpartitioning(category_id")[1]
    assert "WindowGroupLimit" in before_exchange and "Partial" in before_exchange
