"""The platform load: every raw batch validated parent-first into the eleven tables.

The load is a sequence of steps, one per raw batch.  Each step reads the
tables written by earlier steps (never their lazy plans, so lineage stays
short), writes its own tables and its rejected rows, and commits through the
progress log.  A stopped load rerun with the same folder resumes at the first
uncommitted step; a half-written step is never read.  Rerunning over the same
input gives the same tables, because every rule is deterministic.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdspark.operators import ingest
from crowdspark.operators.audit import integrity_report
from crowdspark.operators.validate import ROW_ID, Checked, rejected_of
from crowdspark.schema import PLATFORM_TABLES, RAW_TABLES
from crowdspark.sources.raw import read_raw
from crowdspark.sources.store import (
    Platform,
    ProgressLog,
    empty_platform,
    input_fingerprint,
    read_table,
    run_staged_step,
    run_step,
    work_root,
)

# Load order; each step names the raw batch it validates.
STEPS = (
    "employees",
    "project_types",
    "signups",
    "verifies",
    "projects",
    "pledges",
    "refund_requests",
    "refunds",
    "updates",
)

# The steps whose tables each step reads.
PARENTS = {
    "project_types": ("employees",),
    "verifies": ("employees", "signups"),
    "projects": ("project_types", "signups"),
    "pledges": ("projects",),
    "refund_requests": ("pledges",),
    "refunds": ("refund_requests",),
    "updates": ("projects",),
}


VIOLATION_COLUMNS = ("key_violations", "reference_violations", "null_violations", "check_violations")


class IntegrityError(RuntimeError):
    """The written tables break a key, reference, NOT NULL or CHECK rule."""


@dataclass(frozen=True)
class LoadedPlatform:
    """A completed load: paths of the tables after each step, and of the rejected rows."""

    spark: SparkSession
    raw_dir: str
    folder: str
    step_outputs: Mapping[str, Mapping[str, str]]

    def table_paths(self, upto: str | None = None) -> dict[str, str]:
        """Table name -> path, as the state stood after step ``upto`` (default: the end)."""
        paths: dict[str, str] = {}
        for step in STEPS:
            for name, path in self.step_outputs.get(step, {}).items():
                if name.startswith("tables/"):
                    paths[name.removeprefix("tables/")] = path
            if step == upto:
                break
        return paths

    def platform(self, upto: str | None = None) -> Platform:
        paths = self.table_paths(upto)
        empty = empty_platform(self.spark)
        return empty.with_tables(**{n: read_table(self.spark, p, n) for n, p in paths.items()})

    def rejected(self, source: str) -> DataFrame:
        """The rows of raw batch ``source`` that the load rejected or skipped, with reason and severity."""
        return self.spark.read.parquet(self.step_outputs[source][f"rejected/{source}"])

    def verdicts(self, source: str) -> DataFrame:
        """Every row of raw batch ``source`` with its verdict (reason and severity NULL when accepted)."""
        return self.spark.read.parquet(self.step_outputs[source][f"verdicts/{source}"])


def _stage(make: Callable[[], Checked]):
    """Write a step's verdicts once, then derive its tables and rejected rows from the written copy."""

    def stage(write) -> None:
        checked = make()
        verdicts = write(f"verdicts/{checked.source}", checked.rows.drop(ROW_ID))
        for name, df in checked.derive(verdicts).items():
            write(f"tables/{name}", df)
        write(f"rejected/{checked.source}", rejected_of(verdicts))

    return stage


def _step_builders(spark: SparkSession, raw_dir: str, tables: Callable[[], dict[str, str]]):
    """Build functions per step; ``tables()`` gives the paths committed so far."""

    def t(name: str) -> DataFrame:
        return read_table(spark, tables()[name], name)

    def raw(name: str) -> DataFrame:
        return read_raw(spark, raw_dir, name)

    return {
        "employees": _stage(lambda: ingest.ingest_employees(raw("employees"))),
        "project_types": _stage(lambda: ingest.ingest_project_types(raw("project_types"), t("employees"))),
        "signups": _stage(lambda: ingest.ingest_users(raw("signups"))),
        "verifies": _stage(lambda: ingest.ingest_verifications(raw("verifies"), t("users"), t("employees"))),
        "projects": _stage(lambda: ingest.ingest_projects(raw("projects"), t("creators"), t("project_types"))),
        "pledges": _stage(lambda: ingest.ingest_pledges(raw("pledges"), t("projects"), t("rewards"), t("backers"))),
        "refund_requests": _stage(
            lambda: ingest.apply_refund_requests(raw("refund_requests"), t("backs"), t("projects"))
        ),
        "refunds": _stage(lambda: ingest.ingest_refunds(raw("refunds"), t("backs"), t("projects"), t("employees"))),
        "updates": _stage(lambda: ingest.ingest_updates(raw("updates"), t("projects"))),
    }


def _lineage(step: str) -> set[str]:
    """``step`` and every step it builds on."""
    return {step}.union(*(_lineage(parent) for parent in PARENTS.get(step, ())))


def run_load(
    spark: SparkSession,
    raw_dir: str,
    folder: str,
    *,
    until: str | None = None,
    only: str | None = None,
    audit: bool = True,
) -> LoadedPlatform:
    """Run (or resume) the platform load into ``folder``.

    ``until`` stops after the named step (used to build the state as it stood
    mid-load).  ``only`` runs the named step and those it builds on, so raw
    batches that it doesn't need may be missing.  With ``audit`` the finished tables are checked against every
    key, reference, NOT NULL and CHECK rule, and any violation fails the load.
    """
    log = ProgressLog(spark, folder)
    done = log.completed()

    def committed_tables() -> dict[str, str]:
        return LoadedPlatform(spark, raw_dir, folder, done).table_paths()

    builders = _step_builders(spark, raw_dir, committed_tables)
    for step in STEPS:
        if only is None or step in _lineage(only):
            run_staged_step(log, step, builders[step], done)
        if step in (until, only):
            return LoadedPlatform(spark, raw_dir, folder, dict(done))
    loaded = LoadedPlatform(spark, raw_dir, folder, dict(done))
    if audit and "audit" not in done:
        report = integrity_report(loaded.platform())
        rows = report.collect()  # eleven rows, one per table
        bad = [r.asDict() for r in rows if any(r[c] for c in VIOLATION_COLUMNS)]
        if bad:
            raise IntegrityError(f"platform tables break schema rules: {bad}")
        run_step(log, "audit", lambda: {"report": spark.createDataFrame(rows, report.schema)}, done)
    return LoadedPlatform(spark, raw_dir, folder, dict(done))


def default_folder(spark: SparkSession, raw_dir: str) -> str:
    """The load folder for ``raw_dir`` under the session's shared work folder."""
    return f"{work_root(spark)}/crowdspark/platform-{input_fingerprint(raw_dir, RAW_TABLES)}"


def loaded_platform(spark: SparkSession, raw_dir: str, until: str | None = None) -> LoadedPlatform:
    """The load of ``raw_dir``, run once and then reused from its folder."""
    return run_load(spark, raw_dir, default_folder(spark, raw_dir), until=until)


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name and row_count, as one lazy union of counts."""
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def row_counts(loaded: LoadedPlatform) -> DataFrame:
    """One row per platform table: table_name and row_count."""
    p = loaded.platform()
    return table_counts({name: p[name] for name in PLATFORM_TABLES})
