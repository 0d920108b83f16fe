"""Forecasts against what became of the projects."""

import datetime as dt
import os
import statistics

import pytest
from pyspark.sql import functions as F

from crowdspark.operators import forecast
from crowdspark.operators.analytics import goal_reached_on
from crowdspark.plans import jobs

TODAY = dt.date(2025, 1, 1)


@pytest.fixture(scope="module")
def p(spark, data_root):
    return jobs.state(spark, os.path.join(data_root, "sf0.01"))


def test_forecasts_beat_what_is_usual(spark, p):
    reached = goal_reached_on(p.backs, p.projects).select("id", F.col("days").alias("real"))
    rows = forecast.first_weeks(p).join(reached, "id", "left").collect()
    past = [r.real for r in rows if r.deadline < TODAY]
    new = {r.id: r.real for r in rows if r.created >= TODAY}
    found = {r.id: (r.chance, r.days) for r in forecast.forecast_days_to_goal(p, TODAY).collect()}
    assert set(found) == set(new) and len(found) > 100
    assert all(0 <= chance <= 1 and days >= forecast.WEEK for chance, days in found.values())

    usual = sum(r is not None for r in past) / len(past)
    errors = [((found[i][0] - (r is not None)) ** 2, (usual - (r is not None)) ** 2) for i, r in new.items()]
    assert sum(e for e, _ in errors) <= 0.7 * sum(e for _, e in errors)
    middle = statistics.median(r for r in past if r is not None)
    errors = [(abs(found[i][1] - r), abs(middle - r)) for i, r in new.items() if r is not None]
    assert sum(e for e, _ in errors) < sum(e for _, e in errors)


def test_later_pledges_change_nothing(spark, p):
    started = p.projects.select("id", F.col("created").alias("_start"))
    late = (F.col("_start") >= F.lit(TODAY)) & (F.col("backing") >= F.date_add("_start", forecast.WEEK))
    early = p.backs.join(started, "id").filter(~late).select(p.backs.columns)
    want, found = (sorted(forecast.forecast_days_to_goal(q, TODAY).collect()) for q in (p, p.with_tables(backs=early)))
    assert [x for row in found for x in row] == pytest.approx([x for row in want for x in row])


def test_nothing_to_learn_from(spark, p):
    first = dt.date(2000, 1, 1)
    rows = forecast.forecast_days_to_goal(p, first).collect()
    assert rows and all(r.chance == 0.5 and r.days >= forecast.WEEK for r in rows)
    assert forecast.forecast_days_to_goal(p, dt.date(2100, 1, 1)).count() == 0


def test_pledges_of_the_first_week_are_added_up_once(spark, p):
    plan = forecast.forecast_days_to_goal(p, TODAY)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
