"""Tables kept current from streams of stored rows.

Each job reads Parquet files landing in a folder as a stream and keeps a
result table under ``work_dir`` up to date (see :mod:`ledgerline.streaming.logged`):

* ``case_increments``: per-area increments; a late report also corrects the
  next date's increment, because its whole bucket of areas is recomputed.
* ``daily_active_users``: distinct members per day; streaming state drops
  repeated (day, member) pairs under a watermark and the log, partitioned by
  month, keeps the first-seen pairs.
* ``member_spend``: completed payments per member; the log keeps per-batch
  partial sums, so the recomputation reads one row per member and batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.series import case_increments as increments_of
from ledgerline.sources.files import ANY_AGE
from ledgerline.streaming.logged import LoggedRecompute, bucket_of, read_result, run_until_caught_up

CASE_SCHEMA = "area string, date string, cases bigint"
SESSION_SCHEMA = (
    "id bigint, member_id string, total decimal(38,2), created_at timestamp_ntz, created_by bigint, "
    "modified_at timestamp_ntz, modified_by bigint"
)
PAYMENT_SCHEMA = (
    "id bigint, order_id bigint, member_id string, amount decimal(38,2), provider string, status string, "
    "created_at timestamp_ntz, created_by bigint, modified_at timestamp_ntz, modified_by bigint"
)
AREA_BUCKETS = 64
MEMBER_BUCKETS = 64


def _stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _dirs(work_dir: str) -> tuple[str, str, str]:
    w = work_dir.rstrip("/")
    return f"{w}/log", f"{w}/result", f"{w}/checkpoint"


# ------------------------------------------------------------------ case increments


def update_case_increments(spark: SparkSession, source: str, work_dir: str, files_per_batch: int = 1) -> None:
    """Consume newly landed case reports and bring the increment table up to date."""
    log_dir, result_dir, checkpoint = _dirs(work_dir)

    def reduce(batch: DataFrame) -> DataFrame:
        return batch.select("area", "date", "cases").withColumn("bucket", bucket_of("area", AREA_BUCKETS))

    def recompute(log: DataFrame) -> DataFrame:
        return increments_of(log.select("area", "date", "cases")).withColumn("bucket", bucket_of("area", AREA_BUCKETS))

    handler = LoggedRecompute(spark, log_dir, result_dir, reduce, recompute)
    run_until_caught_up(_stream(spark, source, CASE_SCHEMA, files_per_batch), handler, checkpoint)


def case_increments_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_result(spark, _dirs(work_dir)[1], "area string, date date, cases bigint, increment bigint").select(
        "area", "date", "cases", "increment"
    )


# ------------------------------------------------------------------ daily active users


def update_daily_active_users(
    spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None, lateness: str = "8 days"
) -> None:
    """Consume newly landed sessions and bring the per-day distinct member counts up to date.

    The stream keeps, as Structured Streaming state, the (day, member) pairs it
    has seen, with a watermark on the day: a session arriving up to ``lateness``
    after later sessions still counts, and pairs of days older than the
    watermark leave the state, which keeps it bounded. Only first-seen pairs
    reach the change log (partitioned by month), so a day's count is the number of
    its logged pairs with a member, recomputed for the months a batch touched.
    """
    log_dir, result_dir, checkpoint = _dirs(work_dir)

    def reduce(batch: DataFrame) -> DataFrame:
        day = F.to_date("day_ts")
        return batch.select(F.trunc(day, "month").alias("bucket"), day.alias("day"), "member_id")

    def recompute(log: DataFrame) -> DataFrame:
        return log.groupBy("bucket", "day").agg(F.count("member_id").alias("DAU"))

    pairs = (
        _stream(spark, source, SESSION_SCHEMA, files_per_batch)
        .select(F.date_trunc("day", F.col("created_at")).cast("timestamp").alias("day_ts"), "member_id")
        .withWatermark("day_ts", lateness)
        .dropDuplicates(["day_ts", "member_id"])
    )
    run_until_caught_up(pairs, LoggedRecompute(spark, log_dir, result_dir, reduce, recompute), checkpoint)


def daily_active_users_table(spark: SparkSession, work_dir: str) -> DataFrame:
    result = read_result(spark, _dirs(work_dir)[1], "bucket date, day date, DAU bigint")
    return result.select(F.col("day").cast("date").alias("day"), F.col("DAU").cast("bigint").alias("DAU"))


# ------------------------------------------------------------------ member spend


def update_member_spend(
    spark: SparkSession, source: str, work_dir: str, files_per_batch: int = 1, status: str = "completed"
) -> None:
    """Consume newly landed payments and bring per-member completed totals up to date."""
    log_dir, result_dir, checkpoint = _dirs(work_dir)

    def reduce(batch: DataFrame) -> DataFrame:
        return (
            batch.where((F.col("status") == F.lit(status)) & F.col("member_id").isNotNull())
            .groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("total_spent"))
            .withColumn("bucket", bucket_of("member_id", MEMBER_BUCKETS))
        )

    def recompute(log: DataFrame) -> DataFrame:
        return log.groupBy("bucket", "member_id").agg(
            F.sum("payments").alias("payments"), F.sum("total_spent").cast("decimal(38,2)").alias("total_spent")
        )

    handler = LoggedRecompute(spark, log_dir, result_dir, reduce, recompute)
    run_until_caught_up(_stream(spark, source, PAYMENT_SCHEMA, files_per_batch), handler, checkpoint)


def member_spend_table(spark: SparkSession, work_dir: str) -> DataFrame:
    return read_result(
        spark, _dirs(work_dir)[1], "member_id string, payments bigint, total_spent decimal(38,2)"
    ).select("member_id", "payments", "total_spent")
