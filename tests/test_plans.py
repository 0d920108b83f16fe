"""Physical plans stay JVM-side, avoid all-pairs joins, and push filters into the scans."""

import contextlib
import io

import pytest

from crowdspark.operators import validate
from crowdspark.operators.ingest import ingest_pledges
from crowdspark.plans import jobs
from crowdspark.sources.raw import read_raw

BATCH_JOBS = [
    "find_superbackers", "find_top_success", "closest_date_goal", "find_top_popular", "successful_projects",
    "diverse_backers", "high_value_backers", "recent_refund_activity", "project_funding", "late_refund_requests",
    "approx_backers_per_type", "approx_pledge_quantiles_by_type", "top_success_per_type", "top_popular_per_type",
    "superbacker_measures", "funding_curve", "project_status_snapshot", "superbackers_by_month",
    "ingest_pledges", "ingest_refunds", "ingest_projects", "ingest_users", "check_foreign_keys",
    "check_primary_key", "late_refund_report", "cascade_email_rename", "delete_rewards",
]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_udf_or_all_pairs_join(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_date_filters_reach_the_scan(spark, small_dir):
    plan = _plan(jobs.successful_projects(spark, small_dir))
    assert "PushedFilters: [IsNotNull(deadline), GreaterThanOrEqual(deadline" in plan


def test_pledge_check_broadcasts_small_sides(spark, small_dir, monkeypatch):
    """With small lookups and few contested keys, pledges are checked without being shuffled."""
    p = jobs.state(spark, small_dir, "projects")
    write, plans = validate.written, {}

    def written(df, name):
        plans[name] = _plan(df)
        return write(df, name)

    monkeypatch.setattr(validate, "written", written)
    checked = ingest_pledges(read_raw(spark, small_dir, "pledges"), p.projects, p.rewards, p.backers)
    plan = plans["judged"] + _plan(checked.rows)
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 3
