"""Accepted applications become members, unless their id is taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.constraints import conform_table
from ledgerline.operators.shop_schema import SHOP_SPECS
from ledgerline.sources.tables import read_kept, write_kept

MEMBERS = next(s for s in SHOP_SPECS if s.name == "members")
OUTCOMES = ("source_file", "line_no", "outcome", "id", "first_name", "last_name", "mobile", "email", "birthday")


def application_outcomes(annotated: DataFrame, members: DataFrame) -> DataFrame:
    """Each accepted application with its ``outcome`` and the fields of a member row.

    'incomplete' without an id, mobile number or email; 'id taken' if a member has the id or
    an earlier complete application claims it; else 'new'. Claims are reduced to the first one
    per id before they are compared, so an id that many claim is no large group.
    """
    accepted = annotated.where("not unsuccessful").select(
        "source_file",
        "line_no",
        "landed_at",
        F.col("membership_id").alias("id"),
        "first_name",
        "last_name",
        F.regexp_replace("mobile_no", r"\s", "").alias("mobile"),
        "email",
        F.col("birthday_formatted").alias("birthday"),
    )
    complete = F.col("id").isNotNull() & F.col("mobile").isNotNull() & F.col("email").isNotNull()
    claim = F.struct("landed_at", "source_file", "line_no")
    first = accepted.where(complete).groupBy("id").agg(F.min(claim).alias("first"))
    free = first.join(members.select("id"), "id", "left_anti").select("first.source_file", "first.line_no", F.lit(True).alias("free"))
    outcome = F.when(~complete, "incomplete").when(F.col("free"), "new").otherwise("id taken")
    return accepted.join(free, ["source_file", "line_no"], "left").withColumn("outcome", outcome).select(*OUTCOMES, "landed_at")


def onboard_members(spark: SparkSession, annotated: DataFrame, members: DataFrame, out_dir: str) -> DataFrame:
    """Write new member rows and the applications set aside; returns all outcomes.

    ``<out_dir>/new_members`` keeps every member added so far, with the member table's
    columns (those that an application doesn't give are NULL). Their ids are taken for later
    runs, so a second run over the same applications adds nobody.
    ``<out_dir>/outcomes`` keeps the last run's outcomes, those set aside included.
    """
    schema = ", ".join(f"{c} {t}" for c, t in MEMBERS.types.items())
    added = read_kept(spark, f"{out_dir}/new_members", schema)
    write_kept(application_outcomes(annotated, members.select("id").unionByName(added.select("id"))), f"{out_dir}/outcomes")
    outcomes = read_kept(spark, f"{out_dir}/outcomes", "source_file string, line_no int, outcome string, id string, first_name string, last_name string, mobile string, email string, birthday string, landed_at timestamp_ntz")
    new = outcomes.where("outcome = 'new'").withColumnRenamed("landed_at", "created_at").dropDuplicates(["id"])
    write_kept(added.unionByName(conform_table(new, MEMBERS).select(*MEMBERS.types)), f"{out_dir}/new_members")
    return outcomes.select(*OUTCOMES)
