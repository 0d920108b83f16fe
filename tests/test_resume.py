"""Stopped and restarted jobs end exactly as one uninterrupted run."""

import os

import pytest

from compare import spark_rows

from crowdspark.operators.ingest import ingest_pledges
from crowdspark.plans import incremental
from crowdspark.plans.incremental import load_pledges_in_pieces
from crowdspark.plans.load import STEPS, run_load
from crowdspark.schema import PLATFORM_TABLES
from crowdspark.sources.raw import read_raw
from crowdspark.sources.store import ProgressLog


def _same_tables(a, b):
    for name in PLATFORM_TABLES:
        assert spark_rows(a[name]) == spark_rows(b[name]), name


def test_load_resumes_after_a_stop(spark, small_dir, scratch):
    whole = run_load(spark, small_dir, os.path.join(scratch, "whole")).platform()

    folder = os.path.join(scratch, "stopped")
    run_load(spark, small_dir, folder, until="projects")  # the first run stops after the project step
    # A stop in the middle of the pledge step leaves a half-written attempt behind.
    spark.range(3).write.parquet(os.path.join(folder, "pledges", "attempt-interrupted", "tables", "backs"))
    resumed = run_load(spark, small_dir, folder)
    _same_tables(resumed.platform(), whole)
    again = run_load(spark, small_dir, folder)  # a rerun of a finished load changes nothing
    _same_tables(again.platform(), whole)

    # Every step was applied once, the audit included.
    rows = spark.read.json(ProgressLog(spark, folder).log_path).groupBy("step").count().collect()
    assert {r.step: r["count"] for r in rows} == {s: 1 for s in (*STEPS, "audit")}


def test_piecewise_pledge_load_resumes(spark, small_dir, scratch, monkeypatch):
    p = run_load(spark, small_dir, os.path.join(scratch, "state")).platform("projects")
    pledges = read_raw(spark, small_dir, "pledges")
    whole = ingest_pledges(pledges, p.projects, p.rewards, p.backers)

    folder = os.path.join(scratch, "pieces")
    calls = []

    def failing(*args, **kwargs):
        calls.append(args[0].count())
        assert kwargs["stored_backs"] is None  # a late piece reads no more than an early one
        if len(calls) == 3:
            raise InterruptedError
        return ingest_pledges(*args, **kwargs)

    with monkeypatch.context() as m, pytest.raises(InterruptedError):
        m.setattr(incremental, "ingest_pledges", failing)
        load_pledges_in_pieces(spark, pledges, p.projects, p.rewards, p.backers, folder, pieces=5)
    assert max(calls) < pledges.count() / 3
    done = load_pledges_in_pieces(spark, pledges, p.projects, p.rewards, p.backers, folder, pieces=5)
    assert done.complete
    assert spark_rows(done.backs) == spark_rows(whole.tables["backs"])
    cols = [c for c in whole.rejected.columns]
    assert spark_rows(done.rejected(whole.rejected.schema).select(*cols)) == spark_rows(whole.rejected)
