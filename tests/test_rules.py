"""Boundary and NULL cases of the ingestion rules, on small made-up batches."""

import datetime as dt
from decimal import Decimal

import pytest
import scenario

from crowdspark.operators import ingest as I
from crowdspark.operators.constraints import insert_rows
from crowdspark.schema import PLATFORM, RAW_SCHEMAS

D = dt.date
M = Decimal


@pytest.fixture(scope="module")
def p(spark):
    return scenario.platform(spark)


def _verdicts(checked, key="_seq"):
    return {r[key]: r.reason for r in checked.rows.collect()}


def test_pledge_rules(spark, p):
    b = scenario.b
    rows = [
        (b(1), "bronze", 20, D(2024, 3, 1), None, M(5), 1),  # on the creation day, at the minimum
        (b(2), "bronze", 20, D(2025, 12, 31), None, M(5), 2),  # on the deadline day
        (b(3), "bronze", 20, D(2024, 2, 29), None, M(5), 3),  # a day before creation
        (b(4), "bronze", 20, D(2026, 1, 1), None, M(5), 4),  # a day after the deadline
        (b(5), "bronze", 20, None, None, M(5), 5),  # no pledge date
        (b(6), "bronze", 99, D(2024, 6, 1), None, M(5), 6),  # unknown project
        (b(7), "bronze", 20, D(2024, 6, 1), None, M("4.99"), 7),  # below the minimum
        (b(8), "Bronze", 20, D(2024, 6, 1), None, M(5), 8),  # tier names compare exactly
        (b(9), "bronze", 20, D(2024, 6, 1), None, None, 9),  # no amount
        ("nobody@example.com", "bronze", 20, D(2024, 6, 1), None, M(5), 10),  # not a backer
        (b(11), "gold", 20, D(2024, 6, 1), None, M(300), 12),  # later _seq loses ...
        (b(11), "silver", 20, D(2024, 6, 1), None, M(120), 11),  # ... to this one, stored later in the file
        (b(12), "bronze", 20, D(2021, 1, 1), None, M(5), 13),  # skipped, so the key stays free ...
        (b(12), "bronze", 20, D(2024, 6, 1), None, M(5), 14),  # ... for this later row
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["pledges"])
    checked = I.ingest_pledges(raw, p.projects, p.rewards, p.backers)
    assert _verdicts(checked) == {
        1: None, 2: None, 3: "backing_window", 4: "backing_window", 5: "backing_window",
        6: "backing_window", 7: "reward_amount", 8: "reward_amount", 9: "reward_amount",
        10: "foreign_key", 11: None, 12: "duplicate_key", 13: "backing_window", 14: None,
    }
    sev = {r._seq: r.severity for r in checked.rows.collect()}
    assert sev[3] == "skipped" and sev[7] == "skipped" and sev[10] == "error" and sev[1] is None
    assert checked.rows.count() == raw.count()  # every input row keeps its verdict


def test_copies_keep_one(spark, p):
    row = (scenario.b(1), "bronze", 20, D(2024, 6, 1), None, M(5), 1)
    raw = spark.createDataFrame([row, row, row], RAW_SCHEMAS["pledges"])
    checked = I.ingest_pledges(raw, p.projects, p.rewards, p.backers)
    reasons = sorted(r.reason or "" for r in checked.rows.collect())
    assert reasons == ["", "duplicate_key", "duplicate_key"]
    assert checked.tables["backs"].count() == 1


def test_stored_keys_reject_later_batches(spark, p):
    row = (scenario.b(10), "bronze", 41, D(2024, 6, 1), None, M(5), 100)
    raw = spark.createDataFrame([row], RAW_SCHEMAS["pledges"])
    checked = I.ingest_pledges(raw, p.projects, p.rewards, p.backers, stored_backs=p.backs)
    assert _verdicts(checked) == {100: "duplicate_key"}


def test_signup_rules(spark):
    def su(email, kind, seq, cc1="tok-1", cc2=None, street="Main St", name="Someone"):
        return (email, name, cc1, cc2, street, "1", "12345", "Norland", kind, seq)

    rows = [
        su("a@example.com", "BACKER", 1),
        su("b@example.com", "backer", 2),  # kind matches exactly
        su("c@example.com", "BOTH ", 3),
        su("d@example.com", None, 4),
        su("e@example.com", "CREATOR", 5, street=None),  # a creator needs no street
        su("f@example.com", "BACKER", 6, street=None),  # a backer does
        su("g@example.com", "BOTH", 7, cc2="tok-1"),  # the two cards must differ
        su("h@example.com", "BOTH", 8, cc2="tok-2"),
        su("a@example.com", "CREATOR", 9),  # the email is taken by _seq 1
        su("i@example.com", "BACKER", 10, name=None),
        su("", "BACKER", 11, name=""),  # empty strings are values, not NULLs
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["signups"])
    checked = I.ingest_users(raw)
    assert _verdicts(checked) == {
        1: None, 2: "role", 3: "role", 4: "role", 5: None, 6: "not_null", 7: "check", 8: None,
        9: "duplicate_key", 10: "not_null", 11: None,
    }
    t = checked.tables
    assert {r.email for r in t["backers"].collect()} == {"a@example.com", "h@example.com", ""}
    assert {r.email for r in t["creators"].collect()} == {"e@example.com", "h@example.com"}


def test_project_rules(spark, p):
    def pr(pid, seq, names, amounts, ptype="Craft", goal=M(100), created=D(2023, 1, 1), deadline=D(2023, 6, 1)):
        return (pid, scenario.CREATOR, ptype, created, f"P{pid}", deadline, goal, names, amounts, seq)

    rows = [
        pr(100, 1, ["a", "b"], [M(1), M(2)]),
        pr(101, 2, ["a", "b"], [M(1)]),  # too few amounts
        pr(102, 3, ["a"], [M(1), M(2)]),  # surplus amounts are ignored
        pr(103, 4, [], []),
        pr(104, 5, None, None),
        pr(105, 6, ["a", "a"], [M(1), M(2)]),
        pr(106, 7, ["a", "b"], [M(1), M(0)]),
        pr(107, 8, ["a", None], [M(1), M(2)]),
        pr(108, 9, ["a"], [M(1)], ptype="craft"),  # types compare exactly
        pr(109, 10, ["a"], [M(1)], goal=M(0)),
        pr(110, 11, ["a"], [M(1)], deadline=D(2022, 12, 31)),
        pr(111, 12, ["a"], [M(1)], deadline=D(2023, 1, 1)),  # deadline on the creation day
        pr(100, 13, ["z"], [M(5)]),  # the id is taken by _seq 1
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["projects"])
    checked = I.ingest_projects(raw, p.creators, p.project_types)
    assert _verdicts(checked) == {
        1: None, 2: "reward_not_null", 3: None, 4: "no_reward", 5: "no_reward", 6: "reward_duplicate",
        7: "reward_check", 8: "reward_not_null", 9: "foreign_key", 10: "check", 11: "check", 12: None,
        13: "duplicate_key",
    }
    rewards = sorted((r.id, r.name, r.min_amt) for r in checked.tables["rewards"].collect())
    assert rewards == [(100, "a", M(1)), (100, "b", M(2)), (102, "a", M(1)), (111, "a", M(1))]


def test_update_rules(spark, p):
    t = dt.datetime(2023, 1, 1, 12, 0, 0, 123456)
    rows = [
        (t, 41, "b message"),
        (t, 41, "a message"),  # first by message in binary order
        (t, 41, "a message"),
        (t, 99, "unknown project"),
        (t, 42, None),
        (None, 42, "no time"),
        (t, 42, "  kept byte for byte  "),
    ]
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["updates"])
    checked = I.ingest_updates(raw, p.projects)
    got = sorted((r.id, r.message or "", r.reason or "") for r in checked.rows.collect())
    assert got == [
        (41, "a message", ""), (41, "a message", "duplicate_key"), (41, "b message", "duplicate_key"),
        (42, "", "not_null"), (42, "  kept byte for byte  ", ""), (42, "no time", "not_null"),
        (99, "unknown project", "foreign_key"),
    ]


def test_insert_rows_applies_the_table_rules(spark, p):
    rows = [
        ("diamond", 41, Decimal(9000), 1),  # a new tier for project 41
        ("ruby", 41, Decimal(0), 2),  # breaks min_amt > 0
        ("ruby", 999, Decimal(5), 3),  # no such project
        ("bronze", 41, Decimal(5), 4),  # the key (bronze, 41) is already stored
        (None, 42, Decimal(5), 5),
        ("emerald", 42, Decimal(5), 6),
        ("emerald", 42, Decimal(6), 7),  # the key is taken by _seq 6 of the same batch
    ]
    batch = spark.createDataFrame(rows, "name string, id bigint, min_amt decimal(18,2), _seq bigint")
    changed, checked = insert_rows(p, "rewards", batch)
    assert _verdicts(checked) == {1: None, 2: "check", 3: "foreign_key", 4: "duplicate_key", 5: "not_null", 6: None, 7: "duplicate_key"}
    assert changed.rewards.count() == p.rewards.count() + 2
    # A pledge must name a stored tier of its project and come from a stored backer.
    pledge = spark.createDataFrame(
        [
            (scenario.b(4), "diamond", 41, D(2024, 7, 1), None, Decimal(9500), 1),  # the tier added above
            (scenario.b(10), "diamond", 41, D(2024, 7, 1), None, Decimal(9500), 2),  # b10 already backs project 41
            ("stranger@example.com", "bronze", 42, D(2024, 7, 1), None, Decimal(9500), 3),
            (scenario.b(4), "ruby", 42, D(2024, 7, 1), None, Decimal(9500), 4),  # no such tier
            (scenario.b(4), "bronze", 42, D(2025, 7, 1), None, Decimal(9500), 5),  # after the deadline
            (scenario.b(4), "gold", 42, D(2024, 7, 1), None, Decimal(299), 6),  # below the tier's minimum
        ],
        "email string, name string, id bigint, backing date, request date, amount decimal(18,2), _seq bigint",
    )
    _, pledged = insert_rows(changed, "backs", pledge)
    assert _verdicts(pledged) == {
        1: None, 2: "duplicate_key", 3: "foreign_key", 4: "reward_amount", 5: "backing_window", 6: "reward_amount",
    }


def test_insert_rows_needs_no_sequence_and_forces_late_refunds(spark, p):
    rows = [(scenario.b(12), 41, 1, D(2025, 5, 1), True), (scenario.b(13), 41, 1, D(2025, 5, 1), True)]
    rows += [(scenario.b(14), 41, 1, D(2025, 5, 2), True), (scenario.b(14), 41, 1, D(2025, 5, 1), True)]
    changed, checked = insert_rows(p, "refunds", spark.createDataFrame(rows, PLATFORM["refunds"].schema))
    assert sorted((r.email, r.date.day, r.reason) for r in checked.rejected.collect()) == [
        (scenario.b(13), 1, "refund_rule"),  # nobody asked for this refund
        (scenario.b(14), 2, "duplicate_key"),  # without a sequence, the smaller row comes first
    ]
    assert {(r.email, r.accepted) for r in changed.refunds.collect()} == {(scenario.b(12), False), (scenario.b(14), True)}


def test_users_and_projects_need_companions(spark, p):
    users = spark.createDataFrame([("new@example.com", "New", "tok", None), (scenario.b(1), "Again", "tok", None)], PLATFORM["users"].schema)
    changed, checked = insert_rows(p, "users", users)
    assert _verdicts(checked, "name") == {"New": "role", "Again": "duplicate_key"}
    assert changed.users.count() == p.users.count()
    project = (77, scenario.CREATOR, "Games", D(2025, 1, 1), "No tiers", D(2025, 2, 1), M(10))
    _, checked = insert_rows(p, "projects", spark.createDataFrame([project], PLATFORM["projects"].schema))
    assert _verdicts(checked, "id") == {77: "no_reward"}
