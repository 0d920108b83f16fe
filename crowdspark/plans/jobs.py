"""Runnable jobs: each takes a Spark session and the folder of raw batches.

Jobs that work "over the state" first make sure the platform load of that
folder exists (running or resuming it under the session's shared work folder,
``spark.checkpoint.dir``), then read the written tables.  The load runs once
per input; later jobs reuse it.  Dates and thresholds are keyword arguments
with the platform's usual defaults.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdspark.operators import analytics as A
from crowdspark.operators import checks as C
from crowdspark.operators import ingest as I
from crowdspark.operators import forecast, related
from crowdspark.operators import maintenance as M
from crowdspark.operators.audit import integrity_report
from crowdspark.plans.alternate import alternate_row_counts, alternate_verdicts, run_alternate_load
from crowdspark.plans.archive import archive_closed
from crowdspark.plans.incremental import load_pledges_in_pieces, seq_bounds
from crowdspark.plans.load import default_folder, loaded_platform, row_counts, run_load, table_counts
from crowdspark.plans.repair import repair_refused
from crowdspark.schema import PLATFORM_TABLES, RAW_TABLES
from crowdspark.sources import raw as R
from crowdspark.sources.raw import read_raw
from crowdspark.streaming import streams as S
from crowdspark.streaming.sink import raw_stream
from crowdspark.sources.store import (
    Platform,
    input_fingerprint,
    last_part,
    read_platform,
    read_saved_platform,
    read_table,
    save_added,
    save_changes,
    save_platform,
    saved_paths,
    work_root,
)

TODAY = "2025-07-01"
REFUND_DAY = "2026-07-01"


def state(spark: SparkSession, raw_dir: str, until: str | None = None) -> Platform:
    """The platform tables loaded from ``raw_dir`` (as they stood after step ``until``)."""
    return loaded_platform(spark, raw_dir, until).platform(until)


# ---------------------------------------------------------------- loading


def read_raw_batches(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read the nine raw tables with their declared schemas; row count per table."""
    return R.raw_row_counts(R.read_raw_batches(spark, raw_dir))


def load_platform(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """Full load of the raw batches into the eleven platform tables; row count per table."""
    return row_counts(run_load(spark, raw_dir, folder or default_folder(spark, raw_dir)))


def resume_load_platform(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """The full load, resumed from its progress log if an earlier run stopped part way."""
    return load_platform(spark, raw_dir, folder)


def alternate_folder(spark: SparkSession, raw_dir: str) -> str:
    return f"{work_root(spark)}/crowdspark/alternate-{input_fingerprint(raw_dir, RAW_TABLES)}"


def alternate_schema_load(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """Full load under the length-bounded alternate schema; row count per written table."""
    return alternate_row_counts(spark, run_alternate_load(spark, raw_dir, folder or alternate_folder(spark, raw_dir)))


def alternate_schema_state(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """That load row by row: the ids it generated, and why it refused the others."""
    folder = folder or alternate_folder(spark, raw_dir)
    run_alternate_load(spark, raw_dir, folder)
    return alternate_verdicts(spark, folder)


def verify_state_integrity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Audit the loaded tables: per table, rows and the rows breaking a key, reference, NOT NULL or CHECK rule."""
    return integrity_report(state(spark, raw_dir))


def save_and_reload_state(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """Save the platform tables to ``folder`` (replacing any earlier save) and read them back."""
    folder = folder or f"{work_root(spark)}/crowdspark/saved-{input_fingerprint(raw_dir, RAW_TABLES)}"
    save_platform(state(spark, raw_dir), folder)
    saved = read_saved_platform(spark, folder)
    return table_counts({n: saved[n] for n in PLATFORM_TABLES})


def platform_sql_views(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Open the loaded tables to SQL in this session; per view and column, the number of values.

    The views carry the tables' names, except ``projecttypes``.
    """
    p, parts = state(spark, raw_dir), []
    for name in PLATFORM_TABLES:
        view = name.replace("_", "")
        p[name].createOrReplaceTempView(view)
        columns = p[name].columns
        counted = spark.table(view).agg(*(F.count(c).alias(c) for c in columns))
        rows = F.array(
            *(
                F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"), F.col(c).alias("filled"))
                for i, c in enumerate(columns, 1)
            )
        )
        parts.append(counted.select(F.lit(view).alias("view_name"), F.inline(rows)))
    return reduce(DataFrame.unionByName, parts)


def _verdicts(spark: SparkSession, raw_dir: str, source: str, *columns: str) -> DataFrame:
    """The load's verdict on every row of raw batch ``source``: the given columns, reason, severity."""
    loaded = run_load(spark, raw_dir, default_folder(spark, raw_dir), only=source)
    return loaded.verdicts(source).select(*columns, "reason", "severity")


def ingest_employees(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on every employee row: id, name, salary, reason, severity."""
    return _verdicts(spark, raw_dir, "employees", "id", "name", "salary")


def ingest_project_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on every project-type row, checked against the stored employees."""
    return _verdicts(spark, raw_dir, "project_types", "name", "id")


def ingest_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on every sign-up call (a user plus its backer and/or creator role)."""
    return _verdicts(spark, raw_dir, "signups", "email", "_seq", "kind")


def ingest_verifications(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on every identity verification, checked against users and employees."""
    return _verdicts(spark, raw_dir, "verifies", "email", "id", "verified", "_seq")


def ingest_projects(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on every project submission with its reward tiers."""
    return _verdicts(spark, raw_dir, "projects", "id", "_seq")


def ingest_pledges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on every pledge: window and tier minimum (skipped), then the table's rules."""
    return _verdicts(spark, raw_dir, "pledges", "email", "id", "_seq")


def apply_refund_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """backs after the refund-request updates: email, id, request."""
    return state(spark, raw_dir, "refund_requests").backs.select("email", "id", "request")


def ingest_refunds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on every refund decision, with late requests forced to rejected."""
    return _verdicts(spark, raw_dir, "refunds", "email", "pid", "_seq", "accepted")


def ingest_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on every news-log row, one message per (time, project)."""
    return _verdicts(spark, raw_dir, "updates", "time", "id", "message")


# ---------------------------------------------------------------- analytics


def find_superbackers(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """Stored backers who, as of ``today``, backed many recently successful projects across
    types, or pledged a lot to them without recent refund activity."""
    return A.find_superbackers(state(spark, raw_dir), today)


def find_top_success(
    spark: SparkSession, raw_dir: str, n: int | None = 10, today: str | _dt.date = TODAY, ptype: str = "Games"
) -> DataFrame:
    """Top ``n`` finished projects of ``ptype`` by pledged total relative to goal, ties by later deadline then id."""
    return A.find_top_success(state(spark, raw_dir), n, today, ptype)


def closest_date_goal(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """Per project, days from creation until pledges dated up to ``today`` first reached the goal."""
    return A.closest_date_goal(state(spark, raw_dir), today)


def find_top_popular(
    spark: SparkSession, raw_dir: str, n: int | None = 10, today: str | _dt.date = TODAY, ptype: str = "Games"
) -> DataFrame:
    """Top ``n`` projects of ``ptype`` that reached their goal fastest after creation."""
    return A.find_top_popular(state(spark, raw_dir), n, today, ptype)


def successful_projects(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY, days: int = 30) -> DataFrame:
    """Projects whose deadline fell in the ``days`` before ``today`` and whose pledges reached the goal."""
    return A.successful_projects(state(spark, raw_dir), today, days)


def verified_users(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """Users verified on or before ``today``."""
    return A.verified_users(state(spark, raw_dir), today)


def diverse_backers(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """Verified users who backed at least five recently successful projects of at least three types."""
    return A.diverse_backers(state(spark, raw_dir), today)


def high_value_backers(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """Verified users who pledged at least 1500 to recently successful projects, without recent refund activity."""
    return A.high_value_backers(state(spark, raw_dir), today)


def recent_refund_activity(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY, days: int = 30) -> DataFrame:
    """Users with a refund request or decision dated on or after ``today - days``."""
    return A.recent_refund_activity(state(spark, raw_dir), today, days)


def project_funding(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pledged total per project against its goal, and whether the goal was reached."""
    return A.project_funding(state(spark, raw_dir))


def project_payouts(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """What each successful project's creator is due after refunds and open claims."""
    return A.project_payouts(state(spark, raw_dir), today)


def pledge_velocity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pledges and amount that each project gathers in its first week."""
    return A.pledge_velocity(state(spark, raw_dir))


def update_response(spark: SparkSession, raw_dir: str, days: int = 7) -> DataFrame:
    """Per news message, the pledges that followed it within ``days`` days and before the next one."""
    return A.update_response(state(spark, raw_dir), days)


def forecast_days_to_goal(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """One week after each project's start: its chance to reach the goal, and the days that takes."""
    return forecast.forecast_days_to_goal(state(spark, raw_dir), today)


def related_projects(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """For every project, the ``k`` others that share most of its backers."""
    return related.related_projects(state(spark, raw_dir), k)


def late_refund_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pledges whose refund request came more than 90 days after the deadline."""
    return A.late_refund_requests(state(spark, raw_dir))


def approx_backers_per_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct backers per project type (within 5%; exact below 1000)."""
    return A.approx_backers_per_type(state(spark, raw_dir))


def approx_pledge_quantiles_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pledge count and approximate median and 90th percentile amount per project type."""
    return A.approx_pledge_quantiles_by_type(state(spark, raw_dir))


def top_success_per_type(spark: SparkSession, raw_dir: str, n: int | None = 10, today: str | _dt.date = TODAY) -> DataFrame:
    """The ``find_top_success`` ranking for every project type at once."""
    return A.top_success_per_type(state(spark, raw_dir), n, today)


def top_popular_per_type(spark: SparkSession, raw_dir: str, n: int | None = 10, today: str | _dt.date = TODAY) -> DataFrame:
    """The ``find_top_popular`` ranking for every project type at once."""
    return A.top_popular_per_type(state(spark, raw_dir), n, today)


def superbacker_measures(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """Per backer of a recently successful project, the measures behind the superbacker test."""
    return A.superbacker_measures(state(spark, raw_dir), today)


def funding_curve(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily pledged amounts and running totals per project."""
    return A.funding_curve(state(spark, raw_dir))


def project_status_snapshot(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """One status line per project as of ``today``."""
    return A.project_status_snapshot(state(spark, raw_dir), today)


def superbackers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The superbacker list on the first day of every month from 2023-02 to 2026-07."""
    return A.superbackers_by_month(state(spark, raw_dir))


def rejection_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rejected and skipped raw rows of the full load, counted per source table, reason and severity."""
    loaded = loaded_platform(spark, raw_dir)
    parts = [
        loaded.rejected(source).groupBy(F.lit(source).alias("source_table"), "reason", "severity").agg(
            F.count(F.lit(1)).alias("rows")
        )
        for source in ("employees", "project_types", "signups", "verifies", "projects", "pledges", "refund_requests", "refunds", "updates")
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repair_rejected_rows(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """Recover rows refused only for case, outer spaces or a refused parent; the new verdict on each."""
    folder = folder or f"{work_root(spark)}/crowdspark/repaired-{input_fingerprint(raw_dir, RAW_TABLES)}"
    return repair_refused(loaded_platform(spark, raw_dir), folder)


# ---------------------------------------------------------------- data quality


def check_user_role(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per sign-up row, whether its kind is exactly BACKER, CREATOR or BOTH."""
    return C.check_user_role(read_raw(spark, raw_dir, "signups"))


def check_project_reward(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per project submission, whether it names at least one reward tier."""
    return C.check_project_reward(read_raw(spark, raw_dir, "projects"))


def check_reward_amount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per pledge, whether its tier exists and the amount meets the tier minimum."""
    return C.check_reward_amount(read_raw(spark, raw_dir, "pledges"), state(spark, raw_dir, "projects").rewards)


def check_backing_window(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per pledge, whether its date lies within its stored project's window."""
    return C.check_backing_window(read_raw(spark, raw_dir, "pledges"), state(spark, raw_dir, "projects").projects)


def check_refund(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per refund decision: skipped, forced to rejected (late request) or kept."""
    p = state(spark, raw_dir, "refund_requests")
    return C.check_refund(read_raw(spark, raw_dir, "refunds"), p.backs, p.projects)


def check_refund_request(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The load's verdict on each refund-request update, as passed / not passed."""
    verdicts = _verdicts(spark, raw_dir, "refund_requests", "email", "id", "_seq")
    return verdicts.select("email", "id", "_seq", F.col("reason").isNull().alias("passed"))


def check_not_null(spark: SparkSession, raw_dir: str) -> DataFrame:
    """NULL count of every raw column that feeds a NOT NULL platform column."""
    return C.check_not_null(R.read_raw_batches(spark, raw_dir), RAW_TABLES)


def check_predicates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw rows breaking each of the six CHECK rules (NULL passes)."""
    return C.check_predicates(R.read_raw_batches(spark, raw_dir))


def check_primary_key(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw table, rows repeating the key of an earlier row."""
    return C.check_primary_key(R.read_raw_batches(spark, raw_dir))


def check_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per reference, raw rows whose reference finds no raw parent."""
    return C.check_foreign_keys(R.read_raw_batches(spark, raw_dir))


def check_max_length(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per sign-up and project row, the columns over the alternate schema's length limits."""
    return C.check_max_length(R.read_raw_batches(spark, raw_dir))


# ---------------------------------------------------------------- maintenance


def _write_changes(spark: SparkSession, raw_dir: str, job: str, before: Platform, after: Platform) -> Platform:
    """Write the tables a job changed into a new folder of their own and read them back.

    The loaded state is shared by every job over the same input, so a change
    never rewrites it; the changed tables go to ``<work>/crowdspark/<job>-...``.
    """
    folder = f"{work_root(spark)}/crowdspark/{job}-{input_fingerprint(raw_dir, RAW_TABLES)}-{uuid.uuid4().hex[:8]}"
    changed = {}
    for name, df in after.items():
        if df is not before[name]:
            path = f"{folder}/{name}"
            df.write.parquet(path)
            changed[name] = read_table(spark, path, name)
    return after.with_tables(**changed)


def rejection_folder(spark: SparkSession, raw_dir: str) -> str:
    """Where :func:`auto_reject_late_refunds` leaves its state; open it with ``read_saved_platform``."""
    return f"{work_root(spark)}/crowdspark/auto-rejected-{input_fingerprint(raw_dir, RAW_TABLES)}"


def auto_reject_late_refunds(
    spark: SparkSession, raw_dir: str, eid: int = 1, today: str | _dt.date = REFUND_DAY, folder: str | None = None
) -> DataFrame:
    """Append a rejected refund (eid, today) for every undecided late request; returns the added rows.

    Only these are written, as a new part of the refunds table in the state saved to ``folder``.
    """
    loaded = loaded_platform(spark, raw_dir)
    _, added = M.auto_reject_late_refunds(loaded.platform(), eid, today)
    paths = save_added({"refunds": added}, loaded.table_paths(), folder or rejection_folder(spark, raw_dir))
    return read_table(spark, last_part(paths, "refunds"), "refunds")


def archive_closed_projects(
    spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY, folder: str | None = None
) -> DataFrame:
    """Move projects past their refund period, and accounts that only they used, to an archive; reports each project and user.

    Name a ``folder`` to go on from the state and the archive that earlier runs left there; else a new one is begun.
    """
    name = f"archive-{input_fingerprint(raw_dir, RAW_TABLES)}-{uuid.uuid4().hex[:8]}"
    paths = loaded_platform(spark, raw_dir).table_paths()
    return archive_closed(spark, paths, folder or f"{work_root(spark)}/crowdspark/{name}", today)


def late_refund_report(spark: SparkSession, raw_dir: str, eid: int = 1, today: str | _dt.date = REFUND_DAY) -> DataFrame:
    """Late refund requests with their decision before and after the automatic rejection run."""
    before = state(spark, raw_dir)
    after, _ = M.auto_reject_late_refunds(before, eid, today)
    late = A.late_refund_requests(before).join(before.projects.select(F.col("id").alias("pid"), "deadline"), "pid")
    decided_before = before.refunds.select("email", "pid", F.lit(True).alias("_before"))
    decision = after.refunds.select("email", "pid", "accepted", F.col("date").alias("decision_date"))
    return (
        late.join(decided_before, ["email", "pid"], "left")
        .join(decision, ["email", "pid"], "left")
        .select(
            "email",
            "pid",
            "request",
            "deadline",
            (F.datediff("request", "deadline") - F.lit(90)).cast("int").alias("days_late"),
            F.col("_before").isNotNull().alias("decided_before"),
            "accepted",
            "decision_date",
        )
    )


def refund_cycle(spark: SparkSession, raw_dir: str, eid: int = 1, today: str | _dt.date = REFUND_DAY) -> DataFrame:
    """Nightly refund maintenance over the state after the pledge load: apply the refund
    requests, auto-reject late ones, then load the refund decisions.  Keys the automatic
    run decided reject later decisions as duplicates.  Returns the final refunds table."""
    start = state(spark, raw_dir, "pledges")  # no refund is stored yet
    requests = I.apply_refund_requests(read_raw(spark, raw_dir, "refund_requests"), start.backs, start.projects)
    p = _write_changes(spark, raw_dir, "refund_cycle", start, start.with_tables(backs=requests.tables["backs"]))
    p, _ = M.auto_reject_late_refunds(p, eid, today)
    decided = I.ingest_refunds(read_raw(spark, raw_dir, "refunds"), p.backs, p.projects, p.employees, p.refunds)
    final = p.with_tables(refunds=p.refunds.unionByName(decided.tables["refunds"]))
    p = _write_changes(spark, raw_dir, "refund_cycle", start, final)
    return p.refunds.select("email", "pid", "eid", "date", "accepted")


def cascade_email_rename(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Lower-case stored emails with upper-case letters, cascading to backers, creators and
    projects where no reference blocks it."""
    before = state(spark, raw_dir)
    after, report = M.cascade_email_rename(before)
    _write_changes(spark, raw_dir, "email_rename", before, after)
    return report


def rename_project_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Upper-case project type names, cascading to projects, unless the new name collides."""
    before = state(spark, raw_dir)
    after, _ = M.rename_project_types(before)
    return _write_changes(spark, raw_dir, "type_rename", before, after).projects.select("id", "ptype")


def delete_rewards(spark: SparkSession, raw_dir: str, cutoff: str | _dt.date = "2024-01-01") -> DataFrame:
    """Delete the tiers of projects whose deadline is before ``cutoff``, unless a pledge refers to them."""
    before = state(spark, raw_dir)
    after, report = M.delete_rewards(before, cutoff)
    _write_changes(spark, raw_dir, "delete_rewards", before, after)
    return report


def delete_unbacked_projects(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """Try to delete finished projects without pledges; refused while rewards, updates or pledges refer to them."""
    before = state(spark, raw_dir)
    after, report = M.delete_unbacked_projects(before, today)
    _write_changes(spark, raw_dir, "delete_projects", before, after)
    return report


def delete_inactive_users(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delete the accounts that nothing refers to, with their roles; one row per user."""
    before = state(spark, raw_dir)
    after, report = M.delete_inactive_users(before)
    _write_changes(spark, raw_dir, "delete_users", before, after)
    return report


def maintenance_folder(spark: SparkSession, raw_dir: str) -> str:
    """Where :func:`run_maintenance` leaves its state; open it with ``read_saved_platform``."""
    return f"{work_root(spark)}/crowdspark/maintained-{input_fingerprint(raw_dir, RAW_TABLES)}"


def run_maintenance(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """Run the maintenance jobs one after another, each on the state that the one before saved.

    Returns, per step and table, how many rows were inserted, updated and deleted.  Every step
    writes only the tables it changed.
    """
    jobs = (
        M.auto_reject_late_refunds,
        M.rename_project_types,
        M.cascade_email_rename,
        M.delete_rewards,
        M.delete_unbacked_projects,
        M.auto_reject_late_refunds,
    )
    folder = folder or maintenance_folder(spark, raw_dir)
    paths, log = loaded_platform(spark, raw_dir).table_paths(), []
    for step, job in enumerate(jobs, 1):
        before = read_platform(spark, paths)
        after, report = job(before)
        if job is M.auto_reject_late_refunds:
            paths = save_added({"refunds": report}, paths, folder)
        else:
            paths = save_changes(before, after, paths, folder)
        log.append(M.change_counts(before, read_platform(spark, paths), [n for n, df in after.items() if df is not before[n]], step))
    return reduce(DataFrame.unionByName, log)


def rename_project_ids(spark: SparkSession, folder: str, mapping: DataFrame, target: str) -> DataFrame:
    """Move the projects of the state saved in ``folder`` to new ids, with their tiers and news, and save it to ``target``."""
    paths = saved_paths(spark, folder)
    before = read_platform(spark, paths)
    after, report = M.rename_project_ids(before, mapping)
    save_changes(before, after, paths, target)
    return report


def assign_project_ids(spark: SparkSession, raw_dir: str, start: int = 1) -> DataFrame:
    """Dense ids in arrival order for the projects the load accepted."""
    accepted = _verdicts(spark, raw_dir, "projects", "id", "_seq").filter(F.col("reason").isNull())
    return M.assign_project_ids(accepted.select("id", "_seq"), start)


# ---------------------------------------------------------------- incremental pledge loads


PLEDGES_PER_PIECE = 50_000_000


def resume_pledge_load(
    spark: SparkSession, raw_dir: str, folder: str | None = None, pieces: int | None = None
) -> DataFrame:
    """Pledge ingestion in resumable arrival-ordered pieces; the final backs table.

    By default a piece holds about 50 million pledges (at least two pieces),
    so a restart repeats at most one piece's work.
    """
    p = state(spark, raw_dir, "projects")
    pledges = read_raw(spark, raw_dir, "pledges")
    if pieces is None:
        pieces = max(2, -(-pledges.count() // PLEDGES_PER_PIECE))  # a count from Parquet metadata
    folder = folder or f"{work_root(spark)}/crowdspark/pledge-pieces-{input_fingerprint(raw_dir, RAW_TABLES)}"
    loaded = load_pledges_in_pieces(spark, pledges, p.projects, p.rewards, p.backers, folder, pieces)
    return loaded.backs


def ingest_next_batch(spark: SparkSession, raw_dir: str, folder: str | None = None) -> DataFrame:
    """Two pledge batches, split at the median _seq: the second is checked against the
    pledges the first stored.  Returns backs after both batches."""
    p = state(spark, raw_dir, "projects")
    pledges = read_raw(spark, raw_dir, "pledges")
    median = seq_bounds(pledges, 2)
    folder = folder or f"{work_root(spark)}/crowdspark/pledge-batches-{input_fingerprint(raw_dir, RAW_TABLES)}"
    loaded = load_pledges_in_pieces(spark, pledges, p.projects, p.rewards, p.backers, folder, bounds=median)
    return loaded.backs


# ---------------------------------------------------------------- streams


def _stream_folder(spark: SparkSession, raw_dir: str, name: str) -> str:
    return f"{work_root(spark)}/crowdspark/stream-{name}-{input_fingerprint(raw_dir, RAW_TABLES)}"


def _pledge_sink(spark: SparkSession, raw_dir: str):
    p = state(spark, raw_dir, "projects")
    return S.pledge_stream(spark, raw_stream(spark, raw_dir, "pledges"), p, _stream_folder(spark, raw_dir, "pledges"))


def _signup_sink(spark: SparkSession, raw_dir: str):
    return S.signup_stream(spark, raw_stream(spark, raw_dir, "signups"), _stream_folder(spark, raw_dir, "signups"))


def _refund_sink(spark: SparkSession, raw_dir: str):
    p = state(spark, raw_dir, "refund_requests")
    return S.refund_stream(spark, raw_stream(spark, raw_dir, "refunds"), p, _stream_folder(spark, raw_dir, "refunds"))


def _update_sink(spark: SparkSession, raw_dir: str):
    projects = state(spark, raw_dir, "projects").projects
    stream = raw_stream(spark, raw_dir, "updates")
    return S.update_stream(spark, stream, projects, _stream_folder(spark, raw_dir, "updates"))


def _request_sink(spark: SparkSession, raw_dir: str):
    p = state(spark, raw_dir, "pledges")
    stream = raw_stream(spark, raw_dir, "refund_requests")
    return S.refund_request_stream(spark, stream, p, _stream_folder(spark, raw_dir, "refund_requests"))


def stream_pledges(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pledges validated into backs as a stream; the backs table once the input is consumed."""
    return S.stored(_pledge_sink(spark, raw_dir), "backs")


def stream_signups(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sign-ups processed as a stream; the users table once the input is consumed."""
    return _signup_sink(spark, raw_dir).read("users")


def stream_refund_requests(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refund-request updates applied as a stream; backs (email, id, request) once consumed."""
    backs = state(spark, raw_dir, "pledges").backs
    return S.requested_backs(_request_sink(spark, raw_dir), backs).select("email", "id", "request")


def stream_refunds(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refund decisions loaded as a stream; the refunds table once consumed."""
    return S.stored(_refund_sink(spark, raw_dir), "refunds")


def stream_updates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The news log appended as a stream; one (time, id) per stored message once consumed."""
    return _update_sink(spark, raw_dir).read("updates").select("time", "id")


def stream_project_funding(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Running pledged total per project from the pledge stream."""
    return S.running_funding(_pledge_sink(spark, raw_dir), state(spark, raw_dir, "projects").projects)


def stream_goal_reached(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per project, the pledge day its streamed pledges first reached the goal."""
    return S.goal_reached(_pledge_sink(spark, raw_dir), state(spark, raw_dir, "projects").projects)


def stream_late_refund_watch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pledges whose current refund request, as streamed, is more than 90 days past the deadline."""
    p = state(spark, raw_dir, "pledges")
    return S.late_watch(_request_sink(spark, raw_dir), p.backs, p.projects)


def stream_rejection_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rejected and skipped rows of the sign-up, pledge, refund and news-log streams."""
    return S.rejection_counts(
        _signup_sink(spark, raw_dir), _pledge_sink(spark, raw_dir), _refund_sink(spark, raw_dir), _update_sink(spark, raw_dir)
    )


# ---------------------------------------------------------------- further reports


def refund_outcomes_by_type(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Refund decisions per project type and month: accepted, rejected, rejected as late."""
    return A.refund_outcomes_by_type(state(spark, raw_dir))


def creator_track_record(spark: SparkSession, raw_dir: str, today: str | _dt.date = TODAY) -> DataFrame:
    """Per creator: projects launched, finished, funded and median days to goal."""
    return A.creator_track_record(state(spark, raw_dir), today)
