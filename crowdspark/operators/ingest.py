"""Constraint-checked ingestion of the raw batches into the platform tables.

Each function takes one raw batch plus the platform tables it is checked
against, and returns a :class:`Checked`: every input row with its verdict and
the rows to write.  Rules follow the platform's schema and business rules; the
first failing rule names the reason.  Rules that the platform applies before a
row reaches its table (pledge window, reward minimum, refund validity) skip a
row; the rest reject it as an error.

Each batch is judged once and its rows are written with their ids, so the repeats of a key
are found and rejected on the same copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.functions.rules import LATE_REFUND_DAYS, any_null, fails, match_flag, not_passes
from crowdspark.operators.validate import (
    ROW_ID,
    Checked,
    accepted_of,
    apply_rules,
    finish,
    flag_known,
    mark_repeats,
    shared,
    stored_for,
    with_row_id,
)
from crowdspark.schema import PLATFORM
from crowdspark.sources.store import Platform

ROLES = ("BACKER", "CREATOR", "BOTH")


def _prepare(raw: DataFrame) -> DataFrame:
    return raw if ROW_ID in raw.columns else with_row_id(raw)


def _cols(name: str) -> list[str]:
    return PLATFORM[name].columns


def _arrival(df: DataFrame, table: str) -> Sequence[str]:
    """What puts the rows of a batch in order: ``_seq``, or all columns if it has none."""
    return ["_seq"] if "_seq" in df.columns else _cols(table)


def ingest_employees(raw: DataFrame, stored_employees: DataFrame | None = None) -> Checked:
    """Employees: NOT NULL, positive salary, one row per id (first by all columns)."""
    df = apply_rules(
        _prepare(raw),
        [
            ("not_null", any_null("id", "name", "salary")),
            ("check", fails(F.col("salary") <= 0)),
        ],
    )
    df = finish(mark_repeats(df, ["id"], ["id", "name", "salary"], stored_employees))
    return Checked("employees", df, lambda rows: {"employees": accepted_of(rows).select(*_cols("employees"))})


def ingest_project_types(raw: DataFrame, employees: DataFrame, stored_types: DataFrame | None = None) -> Checked:
    """Project types, each owned by a stored employee; one row per name."""
    df = match_flag(_prepare(raw), employees, [("id", "id")], "_emp", unique=True)
    df = apply_rules(
        df,
        [
            ("not_null", any_null("name", "id")),
            ("foreign_key", ~F.col("_emp")),
        ],
    ).drop("_emp")
    df = finish(mark_repeats(df, ["name"], ["name", "id"], stored_types))
    return Checked("project_types", df, lambda rows: {"project_types": accepted_of(rows).select(*_cols("project_types"))})


def ingest_users(raw: DataFrame, stored_users: DataFrame | None = None, check_cards: bool = True) -> Checked:
    """Sign-up calls: a user plus a backer role, a creator role or both, all or nothing.

    ``kind`` is matched exactly.  A backer needs the full postal address, a
    creator only the country; a pure creator's street address is dropped.
    ``check_cards`` applies the rule that the two payment cards differ.
    """
    kind = F.col("kind")
    backer = kind.isin("BACKER", "BOTH")
    creator = kind.isin("CREATOR", "BOTH")
    df = apply_rules(
        _prepare(raw),
        [
            (
                "not_null",
                any_null("email", "name", "cc1")
                | (F.coalesce(backer, F.lit(False)) & any_null("street", "num", "zip", "country"))
                | (F.coalesce(creator, F.lit(False)) & F.col("country").isNull()),
            ),
            ("check", fails(F.col("cc1") == F.col("cc2")) & F.lit(check_cards)),
            ("role", not_passes(kind.isin(*ROLES))),
        ],
    )
    df = finish(mark_repeats(df, ["email"], ["_seq"], stored_users))

    def derive(rows: DataFrame) -> dict[str, DataFrame]:
        ok = accepted_of(rows)
        return {
            "users": ok.select(*_cols("users")),
            "backers": ok.filter(backer).select(*_cols("backers")),
            "creators": ok.filter(creator).select(*_cols("creators")),
        }

    return Checked("signups", df, derive)


def ingest_verifications(
    raw: DataFrame, users: DataFrame, employees: DataFrame, stored_verifies: DataFrame | None = None
) -> Checked:
    """Identity checks: known user and employee, one verification per user."""
    df = match_flag(_prepare(raw), users, [("email", "email")], "_user", unique=True)
    df = match_flag(df, employees, [("id", "id")], "_emp", unique=True)
    df = apply_rules(
        df,
        [
            ("not_null", any_null("email", "id", "verified")),
            ("foreign_key", ~(F.col("_user") & F.col("_emp"))),
        ],
    ).drop("_user", "_emp")
    df = finish(mark_repeats(df, ["email"], _arrival(df, "verifies"), stored_verifies))
    return Checked("verifies", df, lambda rows: {"verifies": accepted_of(rows).select(*_cols("verifies"))})


def _tier_rules():
    """Per-position checks of the reward arrays; tier i is (names[i], amounts[i])."""

    def amount_at(i):
        return F.try_element_at(F.col("amounts"), i + 1)

    missing = F.exists(F.transform("names", lambda n, i: n.isNull() | amount_at(i).isNull()), lambda b: b)
    not_positive = F.exists(F.transform("names", lambda n, i: amount_at(i) <= 0), lambda b: F.coalesce(b, F.lit(False)))
    repeated = F.size(F.array_distinct("names")) < F.size("names")
    return missing, not_positive, repeated


def ingest_projects(
    raw: DataFrame, creators: DataFrame, project_types: DataFrame, stored_projects: DataFrame | None = None
) -> Checked:
    """Project submissions: each project with its reward tiers, all or nothing."""
    df = match_flag(_prepare(raw), creators, [("email", "email")], "_creator", unique=True)
    df = match_flag(df, project_types, [("ptype", "name")], "_type", unique=True)
    missing, not_positive, repeated = _tier_rules()
    df = apply_rules(
        df,
        [
            ("not_null", any_null("id", "email", "ptype", "created", "name", "deadline", "goal")),
            ("check", fails((F.col("deadline") < F.col("created")) | (F.col("goal") <= 0))),
            ("foreign_key", ~(F.col("_creator") & F.col("_type"))),
            ("reward_not_null", fails(missing)),
            ("reward_check", fails(not_positive)),
            ("reward_duplicate", fails(repeated)),
            ("no_reward", F.coalesce(F.size("names"), F.lit(0)) == 0),
        ],
    ).drop("_creator", "_type")
    df = finish(mark_repeats(df, ["id"], ["_seq"], stored_projects))

    def derive(rows: DataFrame) -> dict[str, DataFrame]:
        ok = accepted_of(rows)
        tiers = F.transform(
            "names",
            lambda n, i: F.struct(n.alias("name"), F.try_element_at(F.col("amounts"), i + 1).alias("min_amt")),
        )
        rewards = ok.select("id", F.inline(tiers)).select(*_cols("rewards"))
        return {"projects": ok.select(*_cols("projects")), "rewards": rewards}

    return Checked("projects", df, derive)


def project_windows(projects: DataFrame, rewards: DataFrame) -> DataFrame:
    """One row per project: its pledge window and a map tier name -> minimum amount.

    Folding the tiers into the project row lets a pledge batch be checked with
    one join on the project id instead of two.  A project has a handful of
    tiers, so each collected map is small.
    """
    tiers = rewards.groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("name", "min_amt"))).alias("tiers"))
    return projects.select("id", "created", "deadline").join(tiers, "id", "left")


def ingest_pledges(
    raw: DataFrame,
    projects: DataFrame,
    rewards: DataFrame,
    backers: DataFrame,
    stored_backs: DataFrame | None = None,
    check_window: bool = True,
) -> Checked:
    """Pledges into backs: pledge window and reward minimum (skipped), then table rules.

    ``stored_backs`` holds pledges written by earlier batches; their keys
    reject new rows as ``duplicate_key``.  Without ``check_window`` the pledge
    date is not judged (a schema that stores no pledge date).
    """
    win = shared(project_windows(projects, rewards).withColumnRenamed("id", "_pid"), "windows", width=3)
    df = flag_known(_prepare(raw), backers, "email", "_backer")
    df = df.join(win.withColumn("_known", F.lit(True)), F.col("id") == F.col("_pid"), "left")
    min_amt = F.try_element_at(F.col("tiers"), F.col("name"))
    df = apply_rules(
        df,
        [
            (
                "backing_window",
                not_passes(F.col("_known") & (F.col("created") <= F.col("backing")) & (F.col("backing") <= F.col("deadline")))
                & F.lit(check_window),
            ),
            ("reward_amount", not_passes(F.col("amount") >= min_amt)),
            ("not_null", any_null("email", "name")),
            ("check", fails(F.col("amount") <= 0)),
            ("foreign_key", ~F.col("_backer")),
        ],
    ).drop("_pid", "_known", "created", "deadline", "tiers", "_backer")
    df = finish(mark_repeats(df, ["email", "id"], _arrival(df, "backs"), stored_backs))
    return Checked("pledges", df, lambda rows: {"backs": accepted_of(rows).select(*_cols("backs"))})


def project_totals(backs: DataFrame) -> DataFrame:
    """Pledged total per project (all its backs rows; refunds never subtracted)."""
    return backs.groupBy("id").agg(F.sum("amount").alias("total"))


def check_refund_requests(requests: DataFrame, backs: DataFrame, projects: DataFrame) -> DataFrame:
    """Judge refund-request updates: the pledge exists, its project is funded and
    the new request is after the deadline.  Totals are taken before the update."""
    funding = project_totals(backs).join(projects.select("id", "goal", "deadline"), "id")
    df, key = _prepare(requests), [("email", "email"), ("id", "id")]
    df = match_flag(df, stored_for(df, backs.select("email", "id"), key), key, "_pledge", unique=True)
    df = df.join(funding.withColumnRenamed("id", "_fid"), F.col("id") == F.col("_fid"), "left")
    ok = F.col("_pledge") & (F.col("total") >= F.col("goal")) & (F.col("request") > F.col("deadline"))
    df = apply_rules(df, [("refund_rule", not_passes(ok))])
    return finish(df.drop("_pledge", "_fid", "total", "goal", "deadline"))


def apply_refund_requests(
    requests: DataFrame, backs: DataFrame, projects: DataFrame, applied: DataFrame | None = None
) -> Checked:
    """Keyed update of backs.request: per pledge, the valid request with the largest _seq wins.

    Rows matching no pledge, or breaking the rule, change nothing and are kept
    aside as skipped.  A stored request is never cleared.  ``applied`` holds the requests that
    earlier batches applied; a request that comes late never replaces one of them with a larger _seq.
    """
    judged = check_refund_requests(requests, backs, projects)

    def derive(rows: DataFrame) -> dict[str, DataFrame]:
        valid = accepted_of(rows).select("email", "id", "request", "_seq")
        if applied is not None:
            earlier = applied.join(valid.select("email", "id").distinct(), ["email", "id"], "left_semi")
            valid = valid.unionByName(earlier.select(valid.columns))
        latest = shared(valid.groupBy("email", "id").agg(F.max_by("request", "_seq").alias("_new_request")), "requested")
        updated = backs.join(latest, ["email", "id"], "left").withColumn(
            "request", F.coalesce(F.col("_new_request"), F.col("request"))
        )
        return {"backs": updated.select(*_cols("backs"))}

    return Checked("refund_requests", judged, derive)


def ingest_refunds(
    raw: DataFrame,
    backs: DataFrame,
    projects: DataFrame,
    employees: DataFrame,
    stored_refunds: DataFrame | None = None,
) -> Checked:
    """Refund decisions: dropped without a valid earlier request; a request more
    than 90 days past the deadline forces the decision to rejected."""
    df = _prepare(raw)
    pledge = stored_for(df, backs.select("email", "id", "request"), [("email", "email"), ("pid", "id")])
    pledge = pledge.select(F.col("email").alias("_bemail"), F.col("id").alias("_bid"), F.col("request").alias("_request"))
    df = df.join(pledge, (F.col("email") == F.col("_bemail")) & (F.col("pid") == F.col("_bid")), "left")
    df = df.join(
        projects.select(F.col("id").alias("_prj"), F.col("deadline").alias("_deadline")),
        F.col("pid") == F.col("_prj"),
        "left",
    )
    df = match_flag(df, employees, [("eid", "id")], "_emp", unique=True)
    late = fails(F.col("_request") > F.date_add(F.col("_deadline"), LATE_REFUND_DAYS))
    df = df.withColumn("_given", F.col("accepted")).withColumn(
        "accepted", F.when(late, F.lit(False)).otherwise(F.col("accepted"))
    )
    df = apply_rules(
        df,
        [
            ("refund_rule", not_passes(F.col("date") >= F.col("_request"))),
            ("not_null", any_null("eid", "accepted", "email", "pid")),
            ("foreign_key", ~F.col("_emp")),
        ],
    )
    stored = stored_refunds.select(F.col("email"), F.col("pid")) if stored_refunds is not None else None
    df = finish(mark_repeats(df, ["email", "pid"], _arrival(df, "refunds"), stored))
    # A rejected row reports the decision as it was given.
    df = df.withColumn("accepted", F.when(F.col("reason").isNull(), F.col("accepted")).otherwise(F.col("_given")))
    df = df.drop("_bemail", "_bid", "_request", "_prj", "_deadline", "_emp", "_given")
    return Checked("refunds", df, lambda rows: {"refunds": accepted_of(rows).select(*_cols("refunds"))})


def ingest_updates(
    raw: DataFrame,
    projects: DataFrame,
    stored_updates: DataFrame | None = None,
    first_by: tuple[str, ...] = ("time", "id", "message"),
) -> Checked:
    """Project news log: one message per (time, project).

    Among valid rows of one (time, id) the first by ``first_by`` wins (binary
    string order); an empty ``first_by`` keeps the first to arrive.  Keys in
    ``stored_updates`` reject every new row.
    """
    df = match_flag(_prepare(raw), projects, [("id", "id")], "_prj", unique=True)
    df = apply_rules(
        df,
        [
            ("not_null", any_null("time", "id", "message")),
            ("foreign_key", ~F.col("_prj")),
        ],
    ).drop("_prj")
    df = finish(mark_repeats(df, ["time", "id"], list(first_by), stored_updates))
    return Checked("updates", df, lambda rows: {"updates": accepted_of(rows).select(*_cols("updates"))})


#: Per raw batch, its rules against a stored platform: all stored parents count, stored keys reject.
_RULES = {
    "employees": lambda raw, p, _: ingest_employees(raw, p.employees),
    "project_types": lambda raw, p, _: ingest_project_types(raw, p.employees, p.project_types),
    "signups": lambda raw, p, _: ingest_users(raw, p.users),
    "verifies": lambda raw, p, _: ingest_verifications(raw, p.users, p.employees, p.verifies),
    "projects": lambda raw, p, _: ingest_projects(raw, p.creators, p.project_types, p.projects),
    "pledges": lambda raw, p, _: ingest_pledges(raw, p.projects, p.rewards, p.backers, p.backs),
    "refund_requests": lambda raw, p, applied: apply_refund_requests(raw, p.backs, p.projects, applied),
    "refunds": lambda raw, p, _: ingest_refunds(raw, p.backs, p.projects, p.employees, p.refunds),
    "updates": lambda raw, p, _: ingest_updates(raw, p.projects, p.updates),
}


def judge(source: str, raw: DataFrame, p: Platform, applied: DataFrame | None = None) -> Checked:
    """The rows of raw batch ``source`` under its business rules, added to the stored platform ``p``.

    ``applied``: the refund requests that earlier batches applied, needed for late ones only.
    """
    return _RULES[source](raw, p, applied)


def updates_rows(source: str) -> bool:
    """Whether the batch changes stored rows; its tables then replace those stored, and else add to them."""
    return source == "refund_requests"


def with_rows(p: Platform, source: str, tables: Mapping[str, DataFrame]) -> Platform:
    """The platform after batch ``source`` gave ``tables``."""
    if updates_rows(source):
        return p.with_tables(**tables)
    return p.with_tables(**{name: p[name].unionByName(df) for name, df in tables.items()})
