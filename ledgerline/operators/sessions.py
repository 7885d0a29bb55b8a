"""Site sessions: who comes back, how long they stay, how many at once, and which visit led to a payment.

One member may own a large part of all sessions, and one day may hold most of them. So
nothing here sorts a member's or a day's rows in one task: work is cut by day, hour or
length, and small tables of totals carry over what lies before each part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.tables import read_kept, write_kept

BEFORE = (Window.unboundedPreceding, -1)
SO_FAR = (Window.unboundedPreceding, Window.currentRow)


def monthly_member_retention(sessions: DataFrame) -> DataFrame:
    """Per month of members' first sessions, how many of them have a session in each later month."""
    month = F.trunc(F.col("created_at").cast("date"), "month")
    months = sessions.where("member_id is not null").groupBy("member_id").agg(F.collect_set(month).alias("months"))
    visits = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int")
    active = visits.groupBy("cohort_month", since.alias("months_since")).agg(F.count("*").alias("active_members"))
    # Everyone is active in the month of the first session, which gives the cohort's size.
    sized = active.withColumn("cohort_size", F.max("active_members").over(Window.partitionBy("cohort_month")))
    return sized.withColumn("retention", F.col("active_members") / F.col("cohort_size"))


def session_duration_by_member(sessions: DataFrame) -> DataFrame:
    """Number, least, greatest and mean length, and exact quartiles, of each member's closed sessions.

    Lengths are counted in bands that are one percent wide. The counts tell in which bands a
    member's quartiles lie, and only lengths in these bands are put in order.
    """
    seconds = F.expr("cast(cast(modified_at - created_at as interval second) as decimal(20, 6))")
    closed = sessions.where("member_id is not null and modified_at is not null").select("id", "member_id", "created_at", "modified_at").distinct()
    length = (seconds * 1_000_000).cast("long")
    band = (F.signum("length") * F.floor(F.log2(F.abs("length") + F.lit(1.0)) * 64)).cast("int")
    lengths = closed.groupBy("member_id", length.alias("length")).agg(F.count("*").alias("n")).withColumn("band", band)

    member = Window.partitionBy("member_id")
    bands = (
        lengths.groupBy("member_id", "band")
        .agg(F.sum("n").alias("size"), F.min("length").alias("least"), F.max("length").alias("greatest"), F.sum(F.col("length").cast("decimal(38,0)") * F.col("n")).alias("total"))
        .withColumn("before", F.coalesce(F.sum("size").over(member.orderBy("band").rowsBetween(*BEFORE)), F.lit(0)))
        .withColumns({"sessions": F.sum("size").over(member), "min": F.min("least").over(member), "max": F.max("greatest").over(member), "sum": F.sum("total").over(member)})
    )
    # Quarter k lies at place k (n - 1) / 4, between the lengths at that place rounded down and the next.
    place = {k: F.expr(f"{k} * (sessions - 1) div 4") for k in (1, 2, 3)}
    places = [place[k] + step for k in place for step in (0, 1)]
    holds = F.lit(False)
    for at in places:
        holds |= (at >= F.col("before")) & (at < F.col("before") + F.col("size"))
    wanted = bands.where(holds).select("member_id", "band", "before", "sessions", "min", "max", "sum")
    end = F.col("before") + F.sum("n").over(Window.partitionBy("member_id", "band").orderBy("length").rowsBetween(*SO_FAR))
    ordered = lengths.join(wanted, ["member_id", "band"]).withColumn("end", end)

    def at(where: Column) -> Column:
        return F.max(F.when((where >= F.col("end") - F.col("n")) & (where < F.col("end")), F.col("length")))

    found = ordered.groupBy("member_id", "sessions", "min", "max", "sum").agg(*[at(place[k] + step).alias(f"q{k}_{step}") for k in place for step in (0, 1)])

    def quartile(k: int) -> Column:
        low, high = F.col(f"q{k}_0"), F.coalesce(f"q{k}_1", f"q{k}_0")
        return ((low + (high - low) * ((k * (F.col("sessions") - 1)) % 4) / 4) / 1e6).cast("double")

    return found.select(
        "member_id",
        "sessions",
        (F.col("min") / 1e6).alias("min_seconds"),
        quartile(1).alias("q1_seconds"),
        quartile(2).alias("median_seconds"),
        quartile(3).alias("q3_seconds"),
        (F.col("max") / 1e6).alias("max_seconds"),
        (F.col("sum").cast("double") / F.col("sessions") / 1e6).alias("mean_seconds"),
    )


def payment_session_match(payments: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each payment with the member's latest session that started no later.

    Payments and sessions of one member and day are passed once in order of time. Each day
    begins with the latest session of the days before.
    """
    visit = F.struct(F.col("created_at").alias("started"), F.col("id").alias("id"))
    day = F.col("created_at").cast("date").alias("day")
    # At one instant, kind 0 (a session) comes before kind 1 (a payment).
    visits = sessions.where("member_id is not null").select("member_id", day, F.col("created_at").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("payment_id"), visit.alias("visit"))
    paid = payments.select("member_id", day, F.col("created_at").alias("at"), F.lit(1).alias("kind"), F.col("id").alias("payment_id"), F.lit(None).cast(visits.schema["visit"].dataType).alias("visit"))
    events = visits.unionByName(paid)
    latest = events.groupBy("member_id", "day").agg(F.max("visit").alias("visit"), F.max("payment_id").isNotNull().alias("pays"))
    carried = (
        latest.withColumn("visit", F.max("visit").over(Window.partitionBy("member_id").orderBy("day").rowsBetween(*BEFORE)))
        .where("pays and visit is not null")
        .select("member_id", "day", F.col("visit.started").alias("at"), F.lit(0).alias("kind"), F.lit(None).cast("long").alias("payment_id"), "visit")
    )
    in_order = Window.partitionBy("member_id", "day").orderBy("at", "kind").rowsBetween(*SO_FAR)
    matched = events.unionByName(carried).withColumn("visit", F.max("visit").over(in_order)).where("kind = 1")
    return matched.select("payment_id", "member_id", F.col("visit.id").alias("session_id"), F.col("visit.started").alias("session_started"))


def peak_open_sessions(sessions: DataFrame) -> DataFrame:
    """For each day with a new session, the most sessions open at once and when that was first so.

    A session counts from its start up to, but not including, its end. Starts and ends are
    added up in order of time within each hour; the hours' sums tell how many were open before.
    """
    closed = sessions.where("modified_at > created_at").select("id", "member_id", "created_at", "modified_at").distinct()
    midnight = F.col("created_at").cast("date").cast(closed.schema["created_at"].dataType)
    # Nothing changes at midnight, but the peak may be carried over from the day before.
    events = [(F.col("created_at"), 1, 1), (F.col("modified_at"), -1, 0), (midnight, 0, 0)]
    changes = closed.select(F.inline(F.array(*[F.struct(at.alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts")) for at, change, starts in events])))
    instants = changes.groupBy("at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    instants = instants.withColumns({"day": F.col("at").cast("date"), "hour": F.hour("at")})
    # One row per hour of the whole history: some 9,000 a year, however many sessions there are.
    hours = instants.groupBy("day", "hour").agg(F.sum("change").alias("sum"))
    before = F.coalesce(F.sum("sum").over(Window.orderBy("day", "hour").rowsBetween(*BEFORE)), F.lit(0))
    in_order = Window.partitionBy("day", "hour").orderBy("at").rowsBetween(*SO_FAR)
    running = instants.join(hours.select("day", "hour", before.alias("before")), ["day", "hour"]).withColumn("open", F.col("before") + F.sum("change").over(in_order))
    peaks = running.groupBy("day").agg(F.sum("starts").alias("starts"), F.min(F.struct((-F.col("open")).alias("less"), "at")).alias("first"))
    return peaks.where("starts > 0").select("day", (-F.col("first.less")).alias("peak"), F.col("first.at").alias("peak_at"))


SUMMARIES = "day date, members binary"
#: Base-2 logarithm of a sketch's size: 16 KB at most, and a standard error of 0.8 %.
SKETCH_SIZE = 14


def add_to_summaries(spark: SparkSession, sessions: DataFrame, summary_dir: str) -> DataFrame:
    """Take new ``sessions`` into the daily summaries kept under ``summary_dir``; returns them all.

    A summary is a sketch of the day's distinct members. Sessions may arrive late and more
    than once: their day's sketch is merged with theirs, and no earlier session is read again.
    """
    new = sessions.groupBy(F.col("created_at").cast("date").alias("day")).agg(F.hll_sketch_agg("member_id", F.lit(SKETCH_SIZE)).alias("members"))
    merged = read_kept(spark, summary_dir, SUMMARIES).unionByName(new).groupBy("day").agg(F.hll_union_agg("members").alias("members"))
    write_kept(merged, summary_dir)
    return read_kept(spark, summary_dir, SUMMARIES)


def active_members_by(summaries: DataFrame, spans: Column, name: str) -> DataFrame:
    """Estimated distinct members per span of days; ``spans`` lists those that a day belongs to."""
    return summaries.select(F.explode(spans).alias(name), "members").groupBy(name).agg(F.hll_sketch_estimate(F.hll_union_agg("members")).alias("active_members"))


def rolling_active_members(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Estimated distinct members over the ``days`` days up to each day that has sessions."""
    until = F.sequence("day", F.date_add("day", days - 1))
    return active_members_by(summaries, until, "day").join(summaries.select("day"), "day", "left_semi")
