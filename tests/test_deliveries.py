"""Files recognised by their contents, across runs, and members added once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from ledgerline.operators.onboarding import MEMBERS, onboard_members
from ledgerline.plans import application_reports as r
from ledgerline.sources.tables import read_kept
from tests.compare import duck, same_rows
from tests.conftest import sf_dir

NOON = dt.datetime(2024, 5, 1, 12)


def put(folder, name, text, hours):
    path = os.path.join(folder, name)
    with open(path, "w") as out:
        out.write(text)
    landed = (NOON + dt.timedelta(hours=hours)).replace(tzinfo=dt.UTC).timestamp()
    os.utime(path, (landed, landed))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_onboarding_matches_sql(spark, scale):
    got = r.member_onboarding(spark, sf_dir(scale))
    same_rows(got.collect(), duck(sf_dir(scale)).execute(r.MEMBER_ONBOARDING_SQL).fetchall())


def test_nobody_is_added_twice(spark, scratch_dir):
    # Made-up applications: two claims on one id in one batch, a taken id, and one without a mobile number.
    rows = [("f", 1, "x_1", "81234567"), ("f", 2, "x_1", "8123 4567"), ("f", 3, "taken", "81234567"), ("f", 4, "y_2", None), ("f", 5, "z_3", " 8\t1234567")]
    applications = (
        spark.createDataFrame(rows, "source_file string, line_no int, membership_id string, mobile_no string")
        .withColumns({c: F.lit(c) for c in ("first_name", "last_name", "email")})
        .withColumns({"birthday_formatted": F.lit("19900101"), "landed_at": F.lit(NOON), "unsuccessful": F.lit(False)})
    )
    members = spark.createDataFrame([("taken",)], "id string")
    outcomes = [{x.line_no: x.outcome for x in onboard_members(spark, applications, members, scratch_dir).collect()} for _ in range(2)]
    assert outcomes[0] == {1: "new", 2: "id taken", 3: "id taken", 4: "incomplete", 5: "new"}
    assert "new" not in outcomes[1].values()
    added = read_kept(spark, f"{scratch_dir}/new_members", ", ".join(f"{c} {t}" for c, t in MEMBERS.types.items()))
    assert sorted((m.id, m.mobile, m.created_at) for m in added.collect()) == [("x_1", "81234567", NOON), ("z_3", "81234567", NOON)]
