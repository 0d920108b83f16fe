"""Maintenance jobs that build on each other, and single load steps."""

import os
import shutil

from pyspark.sql import functions as F

from crowdspark.operators import maintenance as M
from crowdspark.operators.audit import changed_row_violations, integrity_report
from crowdspark.plans import jobs
from crowdspark.plans.load import VIOLATION_COLUMNS, run_load
from crowdspark.sources.store import read_saved_platform, saved_paths


def test_maintenance_jobs_continue_from_the_saved_state(spark, small_dir, scratch):
    rows = jobs.run_maintenance(spark, small_dir, scratch).collect()
    assert len(rows) == 6 * 11
    found = {(r.step, r.table_name): (r.inserted, r.updated, r.deleted) for r in rows}
    assert all(found[key] == (0, 0, 0) for key in found if key[0] == 6)

    before, after = jobs.state(spark, small_dir), read_saved_platform(spark, scratch)
    for name, df in before.items():
        gained = sum(i - d for (_, table), (i, _, d) in found.items() if table == name)
        assert after[name].count() == df.count() + gained
    assert not any(r[c] for r in integrity_report(after).collect() for c in VIOLATION_COLUMNS)

    assert found[1, "refunds"] == (jobs.auto_reject_late_refunds(spark, small_dir).count(), 0, 0)
    renamed = jobs.rename_project_types(spark, small_dir).exceptAll(before.projects.select("id", "ptype"))
    assert found[2, "projects"] == (0, renamed.count(), 0)
    users = jobs.cascade_email_rename(spark, small_dir).filter("applied").count()
    assert found[3, "users"] == (0, users, 0)
    assert found[4, "rewards"] == (0, 0, jobs.delete_rewards(spark, small_dir).filter("deleted").count())


def test_added_refunds_are_a_part_of_their_own(spark, small_dir, scratch):
    before = jobs.loaded_platform(spark, small_dir)
    added = jobs.auto_reject_late_refunds(spark, small_dir, folder=scratch)
    state, paths = read_saved_platform(spark, scratch), saved_paths(spark, scratch)
    assert added.count() > 0
    assert state.refunds.count() == before.platform().refunds.count() + added.count()
    assert paths["refunds"].split("\n")[0] == before.table_paths()["refunds"]  # read where it was, not written again
    assert M.auto_reject_late_refunds(state)[1].count() == 0


def test_an_audit_of_changes_finds_what_they_broke(spark, small_dir):
    p = jobs.state(spark, small_dir)
    some, pledge = p.users.orderBy("email").first(), p.backs.orderBy("email").first()
    users = [tuple(some), tuple(some), ("no name", None, "tok", "tok"), (None, "No Email", "tok", None)]
    added = {"users": spark.createDataFrame(users, p.users.schema)}
    removed = {"backers": p.backers.filter(F.col("email") == pledge.email)}
    changed = p.with_tables(users=p.users.unionByName(added["users"]), backers=p.backers.filter(F.col("email") != pledge.email))
    found = {(r.table_name, r.rule, r.email, r.id): r.rows for r in changed_row_violations(changed, added, removed).collect()}
    orphans = p.backs.filter(F.col("email") == pledge.email).collect()
    assert found == {
        ("users", "key", some.email, None): 3, ("users", "key", None, None): 1, ("users", "null", "no name", None): 1,
        ("users", "check", "no name", None): 1, ("users", "null", None, None): 1,
        **{("backs", "reference", r.email, r.id): 1 for r in orphans},
    }
    assert changed_row_violations(p, {}, {}).count() == 0


def test_a_step_needs_only_the_batches_it_builds_on(spark, small_dir, scratch):
    for name in ("employees", "project_types"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch)
    want = jobs.ingest_project_types(spark, small_dir).count()
    assert jobs.ingest_project_types(spark, scratch).count() == want
    loaded = run_load(spark, scratch, os.path.join(scratch, "load"), only="employees")
    assert set(loaded.step_outputs) == {"employees"}
