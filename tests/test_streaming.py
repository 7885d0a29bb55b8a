"""Streaming tables and the file ingest, fed small made-up files, with restarts."""

from __future__ import annotations

import datetime as dt
import os

from ledgerline.operators.upsert import current_members, merge_members
from ledgerline.streaming import tables as st


def _land(spark, df, source, k):
    df.coalesce(1).write.mode("overwrite").parquet(f"{source}/inc={k:04d}")


def test_case_stream_late_report_fixes_next_increment(spark, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/job"
    first = spark.createDataFrame([("a", "2020-01-01", 3), ("a", "2020-01-03", 10)], st.CASE_SCHEMA)
    late = spark.createDataFrame([("a", "2020-01-02", 4), ("a", "2020-01-03", 10)], st.CASE_SCHEMA)
    _land(spark, first, src, 0)
    st.update_case_increments(spark, f"{src}/*/*.parquet", work)
    _land(spark, late, src, 1)
    st.update_case_increments(spark, f"{src}/*/*.parquet", work)  # a restart from the checkpoint
    st.update_case_increments(spark, f"{src}/*/*.parquet", work)  # nothing new: no change
    got = {str(r.date): r.increment for r in st.case_increments_table(spark, work).collect()}
    assert got == {"2020-01-01": 3, "2020-01-02": 1, "2020-01-03": 6}


def test_session_stream_counts_late_rows_once(spark, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/job"
    t = dt.datetime(2024, 1, 10, 12)
    schema = st.SESSION_SCHEMA
    a = spark.createDataFrame([(1, "m1", None, t, 1, None, 1), (2, "m2", None, t, 1, None, 1)], schema)
    b = spark.createDataFrame([(3, "m1", None, t + dt.timedelta(days=5), 1, None, 1),
                               (1, "m1", None, t, 1, None, 1),  # a repeated row
                               (4, "m3", None, t - dt.timedelta(days=6), 1, None, 1),  # a late row
                               (5, None, None, t + dt.timedelta(days=1), 1, None, 1)], schema)
    _land(spark, a, src, 0)
    st.update_daily_active_users(spark, f"{src}/*/*.parquet", work)
    _land(spark, b, src, 1)
    st.update_daily_active_users(spark, f"{src}/*/*.parquet", work)
    got = {str(r.day): r.DAU for r in st.daily_active_users_table(spark, work).collect()}
    assert got == {"2024-01-10": 2, "2024-01-15": 1, "2024-01-04": 1, "2024-01-11": 0}


def test_session_stream_with_many_files_and_an_old_one(spark, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/job"
    t = dt.datetime(2024, 1, 1, 12)
    rows = [(i, f"m{i}", None, t + dt.timedelta(days=i), 1, None, 1) for i in range(40)]
    spark.createDataFrame(rows, st.SESSION_SCHEMA).repartition(8).write.parquet(f"{src}/inc=0000")
    files = [os.path.join(f"{src}/inc=0000", f) for f in sorted(os.listdir(f"{src}/inc=0000")) if f.endswith(".parquet")]
    month_ago = os.path.getmtime(files[0]) - 30 * 86400
    os.utime(files[0], (month_ago, month_ago))
    st.update_daily_active_users(spark, f"{src}/*/*.parquet", work)
    assert [r.DAU for r in st.daily_active_users_table(spark, work).collect()] == [1] * 40


def test_payment_stream_totals(spark, scratch_dir):
    from decimal import Decimal

    src, work = f"{scratch_dir}/src", f"{scratch_dir}/job"
    t = dt.datetime(2024, 1, 1)
    rows = [
        (1, 1, "m1", Decimal("10.00"), "card", "completed", t, 1, None, 1),
        (2, 2, "m1", Decimal("5.50"), "card", "Completed", t, 1, None, 1),
        (3, 3, "m2", None, "card", "completed", t, 1, None, 1),
        (4, 4, None, Decimal("1.00"), "card", "completed", t, 1, None, 1),
    ]
    _land(spark, spark.createDataFrame(rows[:2], st.PAYMENT_SCHEMA), src, 0)
    st.update_member_spend(spark, f"{src}/*/*.parquet", work)
    _land(spark, spark.createDataFrame(rows[2:] + rows[:1], st.PAYMENT_SCHEMA), src, 1)
    st.update_member_spend(spark, f"{src}/*/*.parquet", work)
    got = {r.member_id: (r.payments, r.total_spent) for r in st.member_spend_table(spark, work).collect()}
    assert got == {"m1": (2, Decimal("20.00")), "m2": (1, None)}


def test_payment_batch_logs_one_file_per_bucket(spark, scratch_dir):
    src, work = f"{scratch_dir}/src", f"{scratch_dir}/job"
    rows = spark.range(3000).selectExpr("id", "id AS order_id", "concat('m', id) AS member_id", "CAST(1 AS decimal(38,2)) AS amount", "'completed' AS status")
    _land(spark, rows, src, 0)
    st.update_member_spend(spark, f"{src}/*/*.parquet", work)
    for table in ("log/batch_id=0", "result"):
        files = {d: len([f for f in os.listdir(f"{work}/{table}/{d}") if f.endswith(".parquet")]) for d in os.listdir(f"{work}/{table}") if d.startswith("bucket=")}
        assert files == {f"bucket={b}": 1 for b in range(st.MEMBER_BUCKETS)}
    assert st.member_spend_table(spark, work).count() == 3000


def _write(path, text, when):
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (when.timestamp(), when.timestamp()))


def test_member_merge_is_idempotent_and_order_free(spark, scratch_dir):
    # Made-up member rows: two versions of m1, and an exact copy of m2.
    cols = ("id string, username string, password string, first_name string, last_name string, mobile string, "
            "email string, birthday string, created_at timestamp_ntz, created_by long, modified_at timestamp_ntz, "
            "modified_by long")
    t = dt.datetime(2024, 1, 1)
    r1 = ("m1", "u", "p", "a", "b", "1", "e", "19900101", t, 1, None, 1)
    r2 = ("m1", "u2", "p", "a", "b", "1", "e", "19900101", t, 1, t + dt.timedelta(days=1), 1)
    r3 = ("m2", "v", "q", None, "c", "2", "f", "19910101", t, 1, None, 1)
    b1 = spark.createDataFrame([r1, r3, r3], cols)
    b2 = spark.createDataFrame([r2], cols)
    merge_members(spark, f"{scratch_dir}/x", b1)
    merge_members(spark, f"{scratch_dir}/x", b2)
    merge_members(spark, f"{scratch_dir}/x", b1)
    merge_members(spark, f"{scratch_dir}/y", b2)
    merge_members(spark, f"{scratch_dir}/y", b1)
    x = sorted(map(tuple, current_members(spark, f"{scratch_dir}/x").collect()))
    y = sorted(map(tuple, current_members(spark, f"{scratch_dir}/y").collect()))
    assert x == y
    assert [r[1] for r in x] == ["u2", "v"]
