"""Application reports over the stored ``applications`` table under ``root``.

The table holds the landed CSV rows with their file name and line number; each
report keys its rows by ``(source_file, line_no)`` or returns the outputs the
hourly job writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import validation
from ledgerline.operators import applications as apps
from ledgerline.operators.onboarding import onboard_members
from ledgerline.operators.sequence import assign_serial_ids
from ledgerline.sources.tables import fresh_dir, read_table

KEY = ("source_file", "line_no")


def _applications(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "applications")


def application_annotation(spark: SparkSession, root: str) -> DataFrame:
    """Every application row with cleaned names, birthday key, flags, reason and id."""
    annotated = apps.annotate_applications(_applications(spark, root))
    return annotated.select(
        *KEY, "first_name", "last_name", "birthday_formatted", "invalid_name", "invalid_mobile",
        "invalid_email", "below_18", "above_18", "unsuccessful", "unsuccessful_reason", "membership_id",
    )


def accepted_applications(spark: SparkSession, root: str) -> DataFrame:
    """Accepted applications with the five output columns."""
    return apps.accepted_rows(apps.annotate_applications(_applications(spark, root)))


def rejected_applications(spark: SparkSession, root: str) -> DataFrame:
    """Rejected applications with the raw fields and the first failed rule."""
    return apps.rejected_rows(apps.annotate_applications(_applications(spark, root)))


def strict_application_run(spark: SparkSession, root: str) -> DataFrame:
    """The validation in strict mode, one row per application."""
    annotated = apps.annotate_applications(_applications(spark, root), strict=True)
    return annotated.select(
        *KEY, "first_name", "last_name", "birthday_formatted", "above_18", "membership_id",
        "unsuccessful", "unsuccessful_reason",
    )


def membership_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Membership ids shared by several accepted rows, or left NULL."""
    return apps.membership_id_collisions(accepted_applications(spark, root))


def application_serial_numbers(spark: SparkSession, root: str, start: int = 1) -> DataFrame:
    """Consecutive serial numbers in landing order (landed_at, source_file, line_no)."""
    rows = _applications(spark, root).select("landed_at", *KEY)
    numbered = assign_serial_ids(rows, ["landed_at", *KEY], start=start)
    return numbered.select(*KEY, "serial")


def name_cleanup(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned name and its first and last tokens."""
    return apps.clean_names(_applications(spark, root)).select(
        *KEY, "name_formatted", "first_name", "last_name"
    )


def birthday_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Parsed birthday and its yyyyMMdd key."""
    return apps.parse_birthdays(_applications(spark, root)).select(*KEY, "birthday", "birthday_formatted")


def mobile_check(spark: SparkSession, root: str) -> DataFrame:
    """Mobile numbers that are not eight digits once whitespace is removed."""
    return _applications(spark, root).select(
        *KEY, validation.invalid_mobile(F.col("mobile_no")).alias("invalid_mobile")
    )


def email_check(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that break the address rule."""
    return _applications(spark, root).select(
        *KEY, validation.invalid_email(F.col("email")).alias("invalid_email")
    )


def age_check(spark: SparkSession, root: str, as_of="2022-01-01", years: int = 18) -> DataFrame:
    """Whether each applicant was under ``years`` on ``as_of``."""
    return apps.check_age(apps.parse_birthdays(_applications(spark, root)), as_of, years).select(
        *KEY, "below_18", "above_18"
    )


def membership_ids(spark: SparkSession, root: str) -> DataFrame:
    """Membership id from the cleaned last name and the hashed birthday key."""
    annotated = apps.parse_birthdays(apps.clean_names(_applications(spark, root)))
    return annotated.select(
        *KEY,
        validation.membership_id(F.col("last_name"), F.col("birthday_formatted")).alias("membership_id"),
    )


def member_onboarding(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Accepted applications as new member rows, or set aside; both are written under ``out_dir``."""
    annotated = apps.annotate_applications(_applications(spark, root))
    return onboard_members(spark, annotated, read_table(spark, root, "members"), out_dir or fresh_dir(spark, "onboarding"))


# The same rules in SQL over a table named ``applications``.
_BIRTHDAY_SQL = " ".join(
    f"WHEN regexp_matches(date_of_birth, '{p}') AND try_strptime("
    f"regexp_extract(date_of_birth, '{p}', {y}) || '-' || regexp_extract(date_of_birth, '{p}', {m})"
    f" || '-' || regexp_extract(date_of_birth, '{p}', {d}), '%Y-%m-%d') IS NOT NULL THEN CAST(try_strptime("
    f"regexp_extract(date_of_birth, '{p}', {y}) || '-' || regexp_extract(date_of_birth, '{p}', {m})"
    f" || '-' || regexp_extract(date_of_birth, '{p}', {d}), '%Y-%m-%d') AS DATE)"
    for p, y, m, d in (
        (r"^(\d{4})-(\d{1,2})-(\d{1,2})", 1, 2, 3),
        (r"^(\d{1,2})-(\d{1,2})-(\d{4})", 3, 2, 1),
        (r"^(\d{4})/(\d{1,2})/(\d{1,2})", 1, 2, 3),
        (r"^(\d{4}) (\d{1,2}) (\d{1,2})", 1, 2, 3),
        (r"^(\d{1,2})/(\d{1,2})/(\d{4})", 3, 1, 2),
        (r"^(\d{4})(\d{2})(\d{2})", 1, 2, 3),
    )
)

ANNOTATED_APPLICATIONS_SQL = f"""
WITH cleaned AS (
  SELECT *,
    NULLIF(trim(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(replace(
      lower(name), '.', ''), 'mrs', ''), 'mr', ''), 'miss', ''), 'dvm', ''), 'md', ''), 'dr', ''),
      'jr', ''), 'sir', ''), 'lady', ''), 'lord', ''), ' '), '') AS name_formatted,
    CASE {_BIRTHDAY_SQL} END AS birthday
  FROM applications
), flagged AS (
  SELECT *,
    split_part(name_formatted, ' ', 1) AS first_name,
    string_split(name_formatted, ' ')[-1] AS last_name,
    strftime(birthday, '%Y%m%d') AS birthday_formatted,
    coalesce(trim(name, ' ') = '', true) AS invalid_name,
    coalesce(NOT regexp_full_match(regexp_replace(mobile_no, '\\s', '', 'g'), '[0-9]{{8}}'), false) AS invalid_mobile,
    coalesce(NOT (NOT starts_with(email, '.') AND NOT ends_with(email, '.') AND NOT contains(email, '..')
      AND regexp_full_match(email, '[a-zA-Z0-9._%+-]+[^.]@[^.][a-zA-Z0-9.+-]+(\\.com|\\.net)')), false) AS invalid_email,
    coalesce(birthday > DATE '2004-01-01', false) AS below_18
  FROM cleaned
), annotated AS (
  SELECT *, NOT below_18 AS above_18,
    CASE WHEN invalid_name THEN 'invalid name' WHEN invalid_mobile THEN 'invalid mobile'
         WHEN invalid_email THEN 'invalid email' WHEN below_18 THEN 'below 18' END AS unsuccessful_reason,
    invalid_name OR invalid_mobile OR invalid_email OR below_18 AS unsuccessful,
    last_name || '_' || substr(sha256(birthday_formatted), 1, 5) AS membership_id
  FROM flagged
)
"""

APPLICATION_ANNOTATION_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT source_file, line_no, first_name, last_name, birthday_formatted, invalid_name, invalid_mobile,
       invalid_email, below_18, above_18, unsuccessful, unsuccessful_reason, membership_id
FROM annotated
"""

ACCEPTED_APPLICATIONS_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT first_name, last_name, birthday_formatted, above_18, membership_id FROM annotated WHERE NOT unsuccessful
"""

REJECTED_APPLICATIONS_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT name, email, date_of_birth, mobile_no, unsuccessful_reason FROM annotated WHERE unsuccessful
"""

MEMBERSHIP_ID_COLLISIONS_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT membership_id, COUNT(*) AS rows,
       COUNT(DISTINCT struct_pack(f := first_name, l := last_name, b := birthday_formatted)) AS people
FROM annotated WHERE NOT unsuccessful
GROUP BY membership_id
HAVING membership_id IS NULL OR COUNT(*) > 1
"""

NAME_CLEANUP_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT source_file, line_no, name_formatted, first_name, last_name FROM annotated
"""

BIRTHDAY_PARSING_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT source_file, line_no, birthday, birthday_formatted FROM annotated
"""

MOBILE_CHECK_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT source_file, line_no, invalid_mobile FROM annotated
"""

EMAIL_CHECK_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT source_file, line_no, invalid_email FROM annotated
"""

AGE_CHECK_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT source_file, line_no, below_18, above_18 FROM annotated
"""

MEMBERSHIP_IDS_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT source_file, line_no, membership_id FROM annotated
"""

MEMBER_ONBOARDING_SQL = ANNOTATED_APPLICATIONS_SQL + """
, claims AS (
  SELECT *, membership_id IS NOT NULL AND mobile_no IS NOT NULL AND email IS NOT NULL AS complete
  FROM annotated WHERE NOT unsuccessful
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY complete, membership_id ORDER BY landed_at, source_file, line_no) AS claim FROM claims
)
SELECT source_file, line_no,
  CASE WHEN NOT complete THEN 'incomplete' WHEN claim > 1 OR membership_id IN (SELECT id FROM members) THEN 'id taken' ELSE 'new' END AS outcome,
  membership_id AS id, first_name, last_name, regexp_replace(mobile_no, '\\s', '', 'g') AS mobile, email, birthday_formatted AS birthday
FROM ranked
"""

APPLICATION_SERIAL_NUMBERS_SQL = """
SELECT source_file, line_no,
       CAST(ROW_NUMBER() OVER (ORDER BY landed_at, source_file, line_no) AS BIGINT) AS serial
FROM applications
"""


def rejection_reasons_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Rejected applications per landing hour and first failed rule, for monitoring the hourly job."""
    annotated = apps.annotate_applications(_applications(spark, root)).where(F.col("unsuccessful"))
    return annotated.groupBy(
        F.date_trunc("hour", F.col("landed_at")).alias("landed_hour"), "unsuccessful_reason"
    ).agg(F.count(F.lit(1)).alias("applications"))


REJECTION_REASONS_BY_HOUR_SQL = ANNOTATED_APPLICATIONS_SQL + """
SELECT date_trunc('hour', landed_at) AS landed_hour, unsuccessful_reason, COUNT(*) AS applications
FROM annotated WHERE unsuccessful
GROUP BY 1, 2
"""


STRICT_APPLICATION_RUN_SQL = f"""
WITH cleaned AS (
  SELECT *,
    NULLIF(array_to_string(list_filter(string_split(trim(replace(lower(name), '.', ''), ' '), ' '),
      lambda x: x NOT IN ('mrs', 'mr', 'ms', 'miss', 'dvm', 'md', 'dr', 'jr', 'sir', 'lady', 'lord', 'phd', 'dds', 'ii')),
      ' '), '') AS name_formatted,
    CASE {_BIRTHDAY_SQL} END AS birthday
  FROM applications
), flagged AS (
  SELECT *,
    split_part(name_formatted, ' ', 1) AS first_name,
    string_split(name_formatted, ' ')[-1] AS last_name,
    strftime(birthday, '%Y%m%d') AS birthday_formatted,
    name_formatted IS NULL AS invalid_name,
    NOT coalesce(regexp_full_match(regexp_replace(mobile_no, '\\s', '', 'g'), '[0-9]{{8}}'), false) AS invalid_mobile,
    NOT coalesce(NOT starts_with(email, '.') AND NOT ends_with(email, '.') AND NOT contains(email, '..')
      AND NOT contains(email, '.@') AND NOT contains(email, '@.')
      AND regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]*\\.(com|net)'), false) AS invalid_email,
    birthday IS NULL AS invalid_birthday,
    coalesce(birthday > DATE '2004-01-01', false) AS below_18
  FROM cleaned
)
SELECT source_file, line_no, first_name, last_name, birthday_formatted, NOT below_18 AS above_18,
       last_name || '_' || substr(sha256(birthday_formatted), 1, 5) AS membership_id,
       invalid_name OR invalid_mobile OR invalid_email OR invalid_birthday OR below_18 AS unsuccessful,
       CASE WHEN invalid_name THEN 'invalid name' WHEN invalid_mobile THEN 'invalid mobile'
            WHEN invalid_email THEN 'invalid email' WHEN invalid_birthday THEN 'invalid birthday'
            WHEN below_18 THEN 'below 18' END AS unsuccessful_reason
FROM flagged
"""
