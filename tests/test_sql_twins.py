"""Every job equals its SQL statement, run in DuckDB over the same raw tables."""

import os

import pytest
from compare import diff, duck_rows, spark_rows

from crowdspark.plans import jobs
from crowdspark.plans.platform_sql import statements
from crowdspark.schema import RAW_TABLES

STATEMENTS = statements()

# The odd copy of the tables carries NULLs, resent rows and repeated keys; the
# load and the questions that read most rules are checked there as well.
ODD = [
    "ingest_employees", "ingest_project_types", "ingest_users", "ingest_verifications",
    "ingest_projects", "ingest_pledges", "apply_refund_requests", "ingest_refunds",
    "ingest_updates", "rejection_report", "load_platform", "find_top_success",
    "closest_date_goal", "find_top_popular", "superbacker_measures", "superbackers_by_month",
    "check_not_null", "check_predicates", "check_primary_key", "check_foreign_keys",
    "check_refund", "refund_cycle", "cascade_email_rename", "pledge_velocity",
    "delete_inactive_users", "project_payouts", "platform_sql_views",
    "update_response", "archive_closed_projects",
]


def _check(spark, raw_dir, name):
    got = spark_rows(getattr(jobs, name)(spark, raw_dir))
    want = duck_rows(STATEMENTS[name], raw_dir, RAW_TABLES)
    assert got == want, diff(got, want)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, small_dir, name):
    _check(spark, small_dir, name)


@pytest.mark.parametrize("name", ODD)
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    _check(spark, os.path.join(data_root, "odd"), name)
