"""The alternate-schema load keeps its string limits, dense generated ids and references."""

import os
from collections import Counter

import pytest
from plain_platform import PlainPlatform, read_rows, severity
from pyspark.sql import functions as F
from test_validate import large_tables, plan

from crowdspark.plans import jobs
from crowdspark.plans.alternate import LIMITS, STEPS, alternate_verdicts, run_alternate_load


class BoundedPlatform(PlainPlatform):
    """The rules of the alternate schema."""

    TABLES = {"employees": ["employees"], "project_types": ["project_types"], "verifies": ["verifies"], "projects": ["projects"], "pledges": ["backs"], "refunds": ["refunds"]}

    def too_long(self, source, row):
        tables = self.TABLES.get(source, [])
        if source == "signups":
            tables = ["users", *{"BACKER": ["backers"], "CREATOR": ["creators"], "BOTH": ["backers", "creators"]}.get(row["kind"], [])]
        over = any(len(row[c] or "") > n for table in tables for c, n in LIMITS[table])
        return over or source == "projects" and any(len(n or "") > 20 for n in row["names"] or [])

    def __getattribute__(self, name):
        judge = super().__getattribute__(name)
        return (lambda row: "too_long" if self.too_long(name, row) else judge(row)) if name in STEPS else judge

    def signups(self, r):
        reason = PlainPlatform.signups(self, r | {"cc2": None})  # equal cards are allowed
        if not reason:
            self.stored["users"][r["email"]] = r
        return reason

    def pledges(self, r):
        least = self.stored["rewards"].get((r["id"], r["name"]))
        if least is None or r["amount"] is None or r["amount"] < least:
            return "reward_amount"
        return self.keep("backs", (r["email"], r["id"]), r) if r["email"] in self.stored["backers"] else "foreign_key"


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_every_row_keeps_its_key_and_gets_its_id(spark, data_root, scratch, size):
    raw_dir = os.path.join(data_root, size)
    p, judged = BoundedPlatform(), {}
    for name in STEPS:
        judged[name] = p.load(name, read_rows(raw_dir, name))
    employees = {i: n for n, i in enumerate(sorted(p.stored["employees"]), 1)}
    projects = {i: n for n, i in enumerate((row["id"] for row, reason in judged["projects"] if not reason), 1)}
    want = Counter()
    for name, rows in judged.items():
        ids = employees if name in ("employees", "project_types", "verifies") else projects
        for row, reason in rows:
            key = row.get("id", row.get("pid"))
            new = None if reason else ids.get(key)
            want[name, row.get("email"), row.get("name"), key, row.get("time"), row.get("_seq"), new, reason, severity(reason)] += 1
    found = Counter(tuple(r) for r in jobs.alternate_schema_state(spark, raw_dir, scratch).collect())
    assert found == want, (list((found - want).items())[:4], list((want - found).items())[:4])
    users = {r.email: (r.cc1, r.cc2) for r in spark.read.parquet(run_alternate_load(spark, raw_dir, scratch)["users"]).collect()}
    assert users == {email: (r["cc1"], r["cc2"]) for email, r in p.stored["users"].items()}
    assert size != "odd" or any(a == b for a, b in users.values())  # equal cards are allowed


def test_alternate_load(spark, small_dir, scratch):
    paths = run_alternate_load(spark, small_dir, os.path.join(scratch, "alt"))
    t = {name: spark.read.parquet(p) for name, p in paths.items()}
    for table, limits in LIMITS.items():
        for column, n in limits:
            assert t[table].filter(F.length(column) > n).count() == 0, (table, column)
    for name in ("projects", "employees"):
        ids = sorted(r.id for r in t[name].select("id").collect())
        assert ids == list(range(1, len(ids) + 1))
    assert "backing" not in t["backs"].columns
    assert t["backs"].join(t["rewards"], ["name", "id"], "left_anti").count() == 0
    assert t["rewards"].join(t["projects"], "id", "left_anti").count() == 0
    assert t["refunds"].join(t["backs"].withColumnRenamed("id", "pid"), ["email", "pid"], "left_anti").count() == 0
    assert t["updates"].join(t["projects"], "id", "left_anti").count() == 0
    for name, column in (("verifies", "id"), ("project_types", "id"), ("refunds", "eid")):
        assert t[name].join(t["employees"], t[name][column] == t["employees"]["id"], "left_anti").count() == 0
