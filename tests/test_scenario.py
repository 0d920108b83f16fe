"""The platform's questions and refund rules at their boundaries."""

import datetime as dt

import pytest
import scenario
from pyspark.sql import functions as F
from scenario import TODAY, b

from crowdspark.operators import analytics as A
from crowdspark.operators import ingest as I
from crowdspark.operators import maintenance as M
from crowdspark.schema import RAW_SCHEMAS

D = dt.date


@pytest.fixture(scope="module")
def p(spark):
    return scenario.platform(spark)


def test_recently_successful_projects(p):
    assert {r.id for r in A.successful_projects(p, TODAY).collect()} == {11, 12, 13, 14, 15, 16}


def test_superbackers(p):
    assert [r.email for r in A.diverse_backers(p, TODAY).collect()] == [b(1)]
    assert {r.email for r in A.high_value_backers(p, TODAY).collect()} == {b(4), b(9)}
    assert [r.email for r in A.find_superbackers(p, TODAY).collect()] == [b(1), b(4), b(9)]
    # A day earlier, backer 1 is not verified yet.
    assert b(1) not in {r.email for r in A.find_superbackers(p, "2025-6-30").collect()}
    assert A.superbackers_by_month(p, "2030-02-01", "2030-01-01").count() == 0


@pytest.mark.parametrize(
    "n, today, expected",
    [(None, TODAY, [34, 32, 33, 31]), (3, TODAY, [34, 32, 33]), (9, D(2025, 6, 30), [32, 33, 31]), (0, TODAY, [])],
)
def test_top_success_breaks_ties_by_deadline_and_id(p, n, today, expected):
    rows = A.find_top_success(p, n, today, "Music").orderBy("rank").collect()
    assert [(r.rank, r.id) for r in rows] == list(enumerate(expected, 1))


def test_a_negative_number_of_ranks_is_refused(p):
    with pytest.raises(ValueError):
        A.find_top_success(p, -1, TODAY, "Music")


@pytest.mark.parametrize(
    "today, expected",
    [(TODAY, [(32, 0), (35, 2), (31, 9), (33, 9), (34, 40)]), (D(2024, 10, 9), [(32, 0), (35, 2)])],
)
def test_top_popular(p, today, expected):
    rows = A.find_top_popular(p, 7, today, "Music").orderBy("rank").collect()
    assert [(r.id, r.days) for r in rows] == expected


def test_late_requests_are_rejected_once(p):
    assert {r.email for r in A.late_refund_requests(p).collect()} == {b(11), b(12)}
    changed, added = M.auto_reject_late_refunds(p, 1, TODAY)
    assert {(r.email, r.pid, r.eid, r.date, r.accepted) for r in added.collect()} == {
        (b(n), 41, 1, TODAY, False) for n in (11, 12)
    }
    assert M.auto_reject_late_refunds(changed, 1, TODAY)[1].count() == 0
    # Requests of a later day wait.
    assert [r.email for r in M.auto_reject_late_refunds(p, 1, D(2025, 4, 1))[1].collect()] == [b(11)]
    with pytest.raises(M.UnknownEmployee):
        M.auto_reject_late_refunds(p, 99, TODAY)
    assert M.auto_reject_late_refunds(p, 99, D(2025, 3, 31))[1].count() == 0


def test_refund_decisions(spark, p):
    rows = [
        (b(13), 41, 1, D(2025, 2, 1), True, 1),  # no request
        (b(1), 41, 1, D(2025, 2, 1), True, 2),  # no pledge
        (b(10), 41, 2, D(2025, 3, 31), True, 3),  # on the day of the request
        (b(10), 41, 2, D(2025, 3, 30), True, 4),  # a day before it
        (b(11), 41, 2, D(2025, 5, 1), True, 5),  # late request
        (b(14), 41, 2, D(2025, 2, 1), None, 6),  # no decision
        (b(15), 41, 9, D(2025, 2, 1), True, 7),  # unknown employee
        (b(12), 41, 2, D(2025, 5, 1), None, 8),  # a late request needs no decision
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["refunds"])
    out = {r._seq: r for r in I.ingest_refunds(raw, p.backs, p.projects, p.employees).rows.collect()}
    assert {k: r.reason for k, r in out.items()} == {
        1: "refund_rule", 2: "refund_rule", 3: None, 4: "refund_rule", 5: None, 6: "not_null", 7: "foreign_key", 8: None,
    }
    assert [out[k].accepted for k in (3, 5, 8)] == [True, False, False]
    assert {out[k].severity for k in (1, 2, 4)} == {"skipped"}


def test_refund_requests(spark, p):
    rows = [
        (b(13), 42, D(2025, 1, 5), 1),  # not funded
        (b(13), 41, D(2025, 1, 1), 2),  # the day after the deadline
        (b(14), 41, D(2024, 12, 31), 3),  # the deadline itself
        (b(15), 41, D(2025, 2, 9), 5),  # the largest valid _seq wins
        (b(15), 41, D(2025, 2, 2), 4),
        (b(15), 41, None, 6),  # never clears a request
    ]
    checked = I.apply_refund_requests(spark.createDataFrame(rows, RAW_SCHEMAS["refund_requests"]), p.backs, p.projects)
    reasons = {r._seq: r.reason for r in checked.rows.collect()}
    assert reasons == {1: "refund_rule", 2: None, 3: "refund_rule", 4: None, 5: None, 6: "refund_rule"}
    after = {(r.email, r.id): r.request for r in checked.tables["backs"].collect()}
    assert (after[b(13), 41], after[b(14), 41], after[b(15), 41]) == (D(2025, 1, 1), D(2025, 1, 15), D(2025, 2, 9))
    assert after[b(13), 42] is None


def test_rename_project_ids(spark, p):
    mapping = spark.createDataFrame([(20, 300), (41, 400), (21, 11), (22, 500), (42, 500)], "old_id long, new_id long")
    changed, report = M.rename_project_ids(p, mapping)
    got = {r.old_id: r.reason for r in report.collect()}
    assert got == {20: None, 41: "blocked", 21: "collision", 22: "collision", 42: "blocked"}
    ids = {r.id for r in changed.projects.collect()}
    assert ids == {*scenario.PROJECTS, 300} - {20}
    assert {r.id for r in changed.rewards.collect()} == ids
