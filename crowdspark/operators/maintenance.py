"""Maintenance jobs that change the platform tables.

Every function takes a :class:`Platform` and returns the changed bundle plus a
report DataFrame; nothing is modified in place.  Key renames and deletes
follow the schema's reference rules: renames cascade only along references
declared ON UPDATE CASCADE and are refused where another reference would be
left dangling; deletes never cascade and are refused while any row refers to
the key.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.functions.rules import LATE_REFUND_DAYS, date_lit
from crowdspark.operators.analytics import late_refund_requests
from crowdspark.operators.ranking import number_rows
from crowdspark.operators.validate import shared, stored_for
from crowdspark.schema import PLATFORM
from crowdspark.sources.store import Platform


class UnknownEmployee(ValueError):
    """The deciding employee of an automatic rejection is not stored."""


def _cols(name: str) -> list[str]:
    return PLATFORM[name].columns


def late_candidates(p: Platform, days: int = LATE_REFUND_DAYS) -> DataFrame:
    """Late refund requests that have no stored refund decision yet."""
    decided = p.refunds.select("email", "pid")
    return late_refund_requests(p, days).join(decided, ["email", "pid"], "left_anti")


def auto_reject_late_refunds(
    p: Platform, eid: int = 1, today: str | _dt.date = "2026-07-01", days: int = LATE_REFUND_DAYS
) -> tuple[Platform, DataFrame]:
    """Record a rejected refund (eid, today) for every undecided late request dated on or before today.

    If any row would be added and ``eid`` is not a stored employee, nothing is
    added and :class:`UnknownEmployee` is raised.  Running it again on the
    returned bundle adds nothing.
    """
    added = (
        late_candidates(p, days)
        .filter(F.col("request") <= date_lit(today))
        .select(
            "email", "pid", F.lit(eid).cast("bigint").alias("eid"), date_lit(today).alias("date"), F.lit(False).alias("accepted")
        )
    )
    known = p.employees.filter(F.col("id") == F.lit(eid)).limit(1).count() > 0
    if not known and added.limit(1).count() > 0:
        raise UnknownEmployee(f"employee {eid} is not stored; no refund was added")
    return p.with_tables(refunds=p.refunds.unionByName(added)), added


def cascade_email_rename(p: Platform, mapping: DataFrame | None = None) -> tuple[Platform, DataFrame]:
    """Rename user emails along users -> backers, creators -> projects.

    By default every stored email with an upper-case letter maps to its lower
    case.  A rename is refused as 'blocked' when verifies or backs still hold
    the old email (those references do not cascade), and as 'collision' when
    the new email is already a user or the target of another rename.
    """
    if mapping is None:
        mapping = p.users.filter(F.col("email").rlike(r"\p{Lu}")).select(
            F.col("email").alias("old_email"), F.lower("email").alias("new_email")
        )
    held = p.verifies.select(F.col("email").alias("old_email")).unionByName(p.backs.select(F.col("email").alias("old_email")))
    blockers = stored_for(mapping, held, [("old_email", "old_email")]).distinct().withColumn("_blocked", F.lit(True))
    taken = p.users.select(F.col("email").alias("new_email")).withColumn("_taken", F.lit(True))
    targets = mapping.groupBy("new_email").agg(F.count(F.lit(1)).alias("_targets"))
    judged = (
        mapping.join(blockers, "old_email", "left")
        .join(taken, "new_email", "left")
        .join(targets, "new_email", "left")
    )
    reason = (
        F.when(F.col("_blocked").isNotNull(), F.lit("blocked"))
        .when(F.col("_taken").isNotNull() | (F.col("_targets") > 1), F.lit("collision"))
        .otherwise(F.lit(None).cast("string"))
    )
    report = judged.select("old_email", "new_email", reason.isNull().alias("applied"), reason.alias("reason"))
    applied = shared(report.filter("applied").select(F.col("old_email").alias("_old"), F.col("new_email").alias("_new")), "renamed")

    def rename(df: DataFrame, col: str, name: str) -> DataFrame:
        out = df.join(applied, df[col] == applied["_old"], "left")
        return out.withColumn(col, F.coalesce(F.col("_new"), F.col(col))).select(*_cols(name))

    changed = p.with_tables(
        users=rename(p.users, "email", "users"),
        backers=rename(p.backers, "email", "backers"),
        creators=rename(p.creators, "email", "creators"),
        projects=rename(p.projects, "email", "projects"),
    )
    return changed, report


def rename_project_types(p: Platform, mapping: DataFrame | None = None) -> tuple[Platform, DataFrame]:
    """Rename project types and carry the names into projects.ptype.

    By default every type name that is not already upper case maps to its
    upper case.  A rename is refused when its new name is already a type or
    the target of another rename.  Returns the projects' (id, ptype) after.
    """
    if mapping is None:
        mapping = p.project_types.filter(F.col("name") != F.upper("name")).select(
            F.col("name").alias("old_name"), F.upper("name").alias("new_name")
        )
    taken = p.project_types.select(F.col("name").alias("new_name")).withColumn("_taken", F.lit(True))
    targets = mapping.groupBy("new_name").agg(F.count(F.lit(1)).alias("_targets"))
    applied = (
        mapping.join(taken, "new_name", "left")
        .join(targets, "new_name", "left")
        .filter(F.col("_taken").isNull() & (F.col("_targets") == 1))
        .select(F.col("old_name").alias("_old"), F.col("new_name").alias("_new"))
    )
    types = p.project_types.join(applied, F.col("name") == F.col("_old"), "left").withColumn(
        "name", F.coalesce(F.col("_new"), F.col("name"))
    )
    projects = p.projects.join(applied, F.col("ptype") == F.col("_old"), "left").withColumn(
        "ptype", F.coalesce(F.col("_new"), F.col("ptype"))
    )
    changed = p.with_tables(
        project_types=types.select(*_cols("project_types")), projects=projects.select(*_cols("projects"))
    )
    return changed, changed.projects.select("id", "ptype")


def rename_project_ids(p: Platform, mapping: DataFrame) -> tuple[Platform, DataFrame]:
    """Renumber projects (``mapping``: old_id, new_id), carrying the ids into rewards and updates.

    Pledges refer to reward tiers without cascading, so a project with pledges
    is refused as 'blocked'; a new id that is already a project, or the target
    of another row, is refused as 'collision'.  The report also counts the ``rewards`` and ``updates`` that moved.
    """
    blocked = p.backs.select(F.col("id").alias("old_id")).distinct().withColumn("_blocked", F.lit(True))
    taken = p.projects.select(F.col("id").alias("new_id")).withColumn("_taken", F.lit(True))
    targets = mapping.groupBy("new_id").agg(F.count(F.lit(1)).alias("_targets"))
    judged = mapping.join(blocked, "old_id", "left").join(taken, "new_id", "left").join(targets, "new_id", "left")
    reason = (
        F.when(F.col("_blocked").isNotNull(), F.lit("blocked"))
        .when(F.col("_taken").isNotNull() | (F.col("_targets") > 1), F.lit("collision"))
        .otherwise(F.lit(None).cast("string"))
    )
    report = judged.select("old_id", "new_id", reason.isNull().alias("applied"), reason.alias("reason"))
    for name in ("rewards", "updates"):
        rows = p[name].groupBy(F.col("id").alias("old_id")).agg(F.count("*").alias(name))
        moved = F.when(F.col("applied"), F.col(name))
        report = report.join(rows, "old_id", "left").withColumn(name, F.coalesce(moved, F.lit(0)))
    applied = report.filter("applied").select(F.col("old_id").alias("_old"), F.col("new_id").alias("_new"))

    def renumber(df: DataFrame, name: str) -> DataFrame:
        out = df.join(applied, df["id"] == applied["_old"], "left")
        return out.withColumn("id", F.coalesce(F.col("_new"), F.col("id"))).select(*_cols(name))

    changed = p.with_tables(
        projects=renumber(p.projects, "projects"),
        rewards=renumber(p.rewards, "rewards"),
        updates=renumber(p.updates, "updates"),
    )
    return changed, report


def delete_rewards(p: Platform, cutoff: str | _dt.date = "2024-01-01") -> tuple[Platform, DataFrame]:
    """Delete the reward tiers of projects with deadline < cutoff, except tiers a pledge refers to."""
    old = p.projects.filter(F.col("deadline") < date_lit(cutoff)).select("id")
    keys = p.rewards.join(old, "id", "left_semi").select("name", "id")
    used = p.backs.select("name", "id").distinct().withColumn("_used", F.lit(True))
    report = keys.join(used, ["name", "id"], "left").select("name", "id", F.col("_used").isNull().alias("deleted"))
    gone = report.filter("deleted").select("name", "id")
    return p.with_tables(rewards=p.rewards.join(gone, ["name", "id"], "left_anti")), report


def delete_unbacked_projects(p: Platform, today: str | _dt.date = "2025-07-01") -> tuple[Platform, DataFrame]:
    """Try to delete finished projects without pledges; refuse any project still referenced."""
    keys = p.projects.filter(F.col("deadline") < date_lit(today)).select("id").join(
        p.backs.select("id"), "id", "left_anti"
    )
    refs = (
        p.rewards.select("id")
        .unionByName(p.updates.select("id"))
        .unionByName(p.backs.select("id"))
        .distinct()
        .withColumn("_ref", F.lit(True))
    )
    judged = keys.join(refs, "id", "left")
    report = judged.select(
        "id",
        F.col("_ref").isNull().alias("deleted"),
        F.when(F.col("_ref").isNotNull(), F.lit("referenced")).alias("reason"),
    )
    gone = report.filter("deleted").select("id")
    return p.with_tables(projects=p.projects.join(gone, "id", "left_anti")), report


def delete_inactive_users(p: Platform) -> tuple[Platform, DataFrame]:
    """Delete users that no verification, project or pledge refers to, together with their roles.

    The report lists every user with the tables that refer to them (``referenced_by``) and ``deleted``.
    """
    tables = ("verifies", "projects", "backs")
    refs = [p[name].groupBy("email").agg(F.lit(name).alias("_table")) for name in tables]
    found = refs[0].unionByName(refs[1]).unionByName(refs[2]).groupBy("email").agg(F.collect_set("_table").alias("_tables"))
    named = F.array_intersect(F.array(*map(F.lit, tables)), F.coalesce("_tables", F.array().cast("array<string>")))
    report = p.users.select("email").join(found, "email", "left").select(
        "email", named.alias("referenced_by"), F.col("_tables").isNull().alias("deleted")
    )
    gone = report.filter("deleted").select("email")
    kept = {name: p[name].join(gone, "email", "left_anti") for name in ("users", "backers", "creators")}
    return p.with_tables(**{name: df.select(*_cols(name)) for name, df in kept.items()}), report


def change_counts(before: Platform, after: Platform, changed: Sequence[str], step: int) -> DataFrame:
    """Per table, the rows that a job inserted, updated and deleted; ``changed`` names those it may have touched.

    A job either adds or removes rows of a table, so a row that went and one that came are one update.
    """
    parts = []
    for name, _ in before.items():
        if name in changed:
            columns = _cols(name)
            both = after[name].select(*columns, F.lit(1).alias("_n")).union(before[name].select(*columns, F.lit(-1).alias("_n")))
            moved = both.groupBy(*columns).agg(F.sum("_n").alias("_n"))
            came, went = (F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0)) for n in (F.col("_n"), -F.col("_n")))
            counts = moved.agg(came.alias("came"), went.alias("went"))
        else:
            counts = before.employees.sparkSession.range(0, 1, 1, 1).select(F.lit(0).alias("came"), F.lit(0).alias("went"))
        same = F.least("came", "went")
        parts.append(
            counts.select(
                F.lit(step).alias("step"),
                F.lit(name).alias("table_name"),
                (F.col("came") - same).cast("bigint").alias("inserted"),
                same.cast("bigint").alias("updated"),
                (F.col("went") - same).cast("bigint").alias("deleted"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def assign_project_ids(accepted: DataFrame, start: int = 1) -> DataFrame:
    """Dense generated ids in arrival order: new_id = start + accepted projects with a smaller _seq."""
    ranked = number_rows(accepted.select("id", "_seq"), [F.col("_seq").asc(), F.col("id").asc()], "new_id", start)
    return ranked.select("id", "_seq", F.col("new_id").cast("bigint"))
