"""Application reports against plain SQL over the same tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import application_reports as r
from tests.compare import duck, same_rows
from tests.conftest import sf_dir

CASES = [
    (r.application_annotation, r.APPLICATION_ANNOTATION_SQL),
    (r.accepted_applications, r.ACCEPTED_APPLICATIONS_SQL),
    (r.rejected_applications, r.REJECTED_APPLICATIONS_SQL),
    (r.membership_id_collisions, r.MEMBERSHIP_ID_COLLISIONS_SQL),
    (r.name_cleanup, r.NAME_CLEANUP_SQL),
    (r.birthday_parsing, r.BIRTHDAY_PARSING_SQL),
    (r.mobile_check, r.MOBILE_CHECK_SQL),
    (r.email_check, r.EMAIL_CHECK_SQL),
    (r.age_check, r.AGE_CHECK_SQL),
    (r.membership_ids, r.MEMBERSHIP_IDS_SQL),
    (r.application_serial_numbers, r.APPLICATION_SERIAL_NUMBERS_SQL),
    (r.rejection_reasons_by_hour, r.REJECTION_REASONS_BY_HOUR_SQL),
    (r.strict_application_run, r.STRICT_APPLICATION_RUN_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, scale, query, sql):
    got = query(spark, sf_dir(scale)).collect()
    want = duck(sf_dir(scale)).execute(sql).fetchall()
    same_rows(got, want)
