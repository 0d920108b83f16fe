"""Repair of refused rows, against the rules applied row by row."""

import os
from collections import Counter, defaultdict

import pytest
from plain_platform import STEPS, PlainPlatform, read_rows, severity

from crowdspark.operators.audit import integrity_report
from crowdspark.operators.repair import respelled
from crowdspark.plans import jobs
from crowdspark.plans.load import VIOLATION_COLUMNS
from crowdspark.sources.store import ProgressLog, read_saved_platform


def plain(value):
    return value and value.strip(" ").lower()


def repair(source, row, stored):
    """The row as the stored tables spell it."""
    known = {
        "signups": {"kind": ["BACKER", "CREATOR", "BOTH"]},
        "verifies": {"email": stored["users"]},
        "projects": {"email": stored["creators"], "ptype": stored["project_types"]},
        "pledges": {"email": stored["backers"], "name": stored["tiers"][row.get("id")]},
        "refund_requests": {"email": stored["pledged"][row.get("id")]},
        "refunds": {"email": stored["pledged"][row.get("pid")]},
    }.get(source, {})
    out = dict(row)
    for column, values in known.items():
        same = stored["index"](source, column, row, values).get(plain(row[column]), ())
        if len(same) == 1:
            (out[column],) = same
    return out


def expected(raw_dir):
    p, refused, found = PlainPlatform(), {}, Counter()
    for name in STEPS:
        refused[name] = [row for row, reason in p.load(name, read_rows(raw_dir, name)) if reason]
    for name in STEPS:
        tables, cache = defaultdict(lambda: defaultdict(list)), {}
        for pid, tier in p.stored["rewards"]:
            tables["tiers"][pid].append(tier)
        for email, pid in p.stored["backs"]:
            tables["pledged"][pid].append(email)

        def index(source, column, row, values, cache=cache):
            key = column, row.get("id", row.get("pid")) if source in ("refunds", "refund_requests") or column == "name" else None
            if key not in cache:
                cache[key] = defaultdict(set)
                for value in values:
                    cache[key][plain(value)].add(value)
            return cache[key]

        stored = {**p.stored, "tiers": tables["tiers"], "pledged": tables["pledged"], "index": index}
        stored = defaultdict(dict, stored)
        rows = [(row, repair(name, row, stored)) for row in refused[name]]
        changed = {id(new): new != row for row, new in rows}
        for new, reason in p.load(name, [new for _, new in rows]):
            found[name, new.get("_seq"), changed[id(new)], reason, severity(reason)] += 1
    return found, p


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_repair_equals_the_rules_row_by_row(spark, data_root, scratch, size):
    raw_dir = os.path.join(data_root, size)
    want, plain_state = expected(raw_dir)
    found = Counter(tuple(r) for r in jobs.repair_rejected_rows(spark, raw_dir, scratch).collect())
    assert found == want, (list((found - want).items())[:5], list((want - found).items())[:5])
    assert any(repaired and not reason for _, _, repaired, reason, _ in found)

    state = read_saved_platform(spark, scratch)
    backs = {(r.email, r.id): r.request for r in state.backs.collect()}
    assert backs == {key: r["request"] for key, r in plain_state.stored["backs"].items()}
    assert not any(r[c] for r in integrity_report(state).collect() for c in VIOLATION_COLUMNS)
    refused = ProgressLog(spark, scratch).completed()["pledges"]["refused/pledges"]
    submitted = {(r["_seq"], r["email"], r["name"]) for r in read_rows(raw_dir, "pledges")}
    assert {(r["_seq"], r["email"], r["name"]) for r in spark.read.parquet(refused).collect()} <= submitted


def test_only_single_matches_are_used(spark):
    known = spark.createDataFrame([("Ann@x.org", 1), ("ann@x.org", 1), ("BOB@x.org", 1), ("Éva@x.org", 2), ("cy@x.org", 2)], "email string, id long")
    rows = ["ANN@x.org", "ann@x.org", " bob@X.org ", "éva@x.org", "cy@x.org", "dan@x.org", None, "b ob@x.org"]
    df = spark.createDataFrame([(i, e) for i, e in enumerate(rows)], "n long, email string")
    found = {r.n: r.email for r in respelled(df, "email", known, "email").collect()}
    assert found == {**dict(enumerate(rows)), 2: "BOB@x.org", 3: "Éva@x.org"}
