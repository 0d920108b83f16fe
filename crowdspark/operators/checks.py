"""Data-quality reports over raw batches, and single-rule verdicts per row.

The counting reports (NULLs, CHECK rules, repeated keys, orphans) read raw,
unvalidated tables and return one small row per rule; each is a single
aggregate per table, pre-aggregated on the map side.  The per-row checks
apply one business rule in isolation and keep every input row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.functions.rules import LATE_REFUND_DAYS, match_flag, not_passes
from crowdspark.operators import ingest
from crowdspark.operators.ingest import ROLES
from crowdspark.sources.raw import RawBatches

# Raw columns that may be NULL without breaking a NOT NULL rule of the platform schema.
NULLABLE_RAW = {
    "signups": ("cc2",),
    "pledges": ("request",),
    "refund_requests": ("request",),
    "projects": ("names", "amounts"),
}

# Primary key each raw batch feeds.
RAW_KEYS = {
    "employees": ("id",),
    "project_types": ("name",),
    "signups": ("email",),
    "verifies": ("email",),
    "projects": ("id",),
    "pledges": ("email", "id"),
    "refunds": ("email", "pid"),
    "updates": ("time", "id"),
}

# String limits (characters) of the length-bounded alternate schema, in column order.
MAX_LENGTHS = {
    "signups": (("email", 50), ("name", 50), ("cc1", 19), ("cc2", 19), ("street", 20), ("num", 7), ("zip", 6), ("country", 20)),
    "projects": (("email", 50), ("ptype", 50), ("name", 50), ("names", 20)),
}


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_not_null(raw: RawBatches, tables: tuple[str, ...]) -> DataFrame:
    """NULL count of every raw column that feeds a NOT NULL platform column."""
    parts = []
    for name in tables:
        df = raw[name]
        cols = [c for c in df.columns if c != "_seq" and c not in NULLABLE_RAW.get(name, ())]
        counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
        parts.append(
            counts.unpivot([], cols, "column_name", "null_rows").select(
                F.lit(name).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
            )
        )
    return _union(parts)


def check_predicates(raw: RawBatches) -> DataFrame:
    """Rows (tier elements for min_amt_positive) breaking each CHECK rule; NULL passes."""

    def failing(df: DataFrame, check: str, cond) -> DataFrame:
        return df.agg(F.count(F.when(F.coalesce(cond, F.lit(False)), 1)).cast("bigint").alias("failing")).select(
            F.lit(check).alias("check_name"), "failing"
        )

    p = raw.projects
    bad_tiers = p.agg(
        F.coalesce(F.sum(F.size(F.filter(F.coalesce("amounts", F.array()), lambda x: x <= 0))), F.lit(0))
        .cast("bigint")
        .alias("failing")
    ).select(F.lit("min_amt_positive").alias("check_name"), "failing")
    return _union(
        [
            failing(raw.employees, "salary_positive", F.col("salary") <= 0),
            failing(raw.signups, "cards_differ", F.col("cc1") == F.col("cc2")),
            failing(p, "deadline_after_created", F.col("deadline") < F.col("created")),
            failing(p, "goal_positive", F.col("goal") <= 0),
            bad_tiers,
            failing(raw.pledges, "amount_positive", F.col("amount") <= 0),
        ]
    )


def check_primary_key(raw: RawBatches) -> DataFrame:
    """Per raw table: rows, and rows repeating the key of an earlier row (NULL key parts never repeat)."""
    parts = []
    for name, key in RAW_KEYS.items():
        df = raw[name]
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(complete, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("repeated"),
            )
        )
    return _union(parts)


def _orphans(name: str, child: DataFrame, parent: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c, _ in pairs])
    flagged = match_flag(child.filter(complete).select(*[c for c, _ in pairs]), parent, pairs, "_found")
    return flagged.agg(F.count(F.when(~F.col("_found"), 1)).cast("bigint").alias("orphans")).select(
        F.lit(name).alias("fk_name"), "orphans"
    )


def check_foreign_keys(raw: RawBatches) -> DataFrame:
    """Per reference: child rows whose non-NULL reference finds no row in the raw parent table."""
    s = raw.signups
    tiers = raw.projects.select("id", F.explode("names").alias("name"))
    return _union(
        [
            _orphans("project_types.id", raw.project_types, raw.employees, [("id", "id")]),
            _orphans("verifies.id", raw.verifies, raw.employees, [("id", "id")]),
            _orphans("refunds.eid", raw.refunds, raw.employees, [("eid", "id")]),
            _orphans("verifies.email", raw.verifies, s, [("email", "email")]),
            _orphans("projects.email", raw.projects, s.filter(F.col("kind").isin("CREATOR", "BOTH")), [("email", "email")]),
            _orphans("pledges.email", raw.pledges, s.filter(F.col("kind").isin("BACKER", "BOTH")), [("email", "email")]),
            _orphans("projects.ptype", raw.projects, raw.project_types, [("ptype", "name")]),
            _orphans("pledges.name", raw.pledges, tiers, [("name", "name"), ("id", "id")]),
            _orphans("refunds.email", raw.refunds, raw.pledges, [("email", "email"), ("pid", "id")]),
            _orphans("updates.id", raw.updates, raw.projects, [("id", "id")]),
        ]
    )


def check_max_length(raw: RawBatches) -> DataFrame:
    """Per sign-up and project row: the columns longer than the alternate schema allows, in column order."""

    def too_long(name: str) -> DataFrame:
        flags = []
        for col, limit in MAX_LENGTHS[name]:
            if col == "names":
                over = F.exists(F.coalesce(F.col("names"), F.array()), lambda x: F.length(x) > limit)
            else:
                over = F.length(col) > limit
            flags.append(F.when(F.coalesce(over, F.lit(False)), F.lit(col)))
        return raw[name].select(
            F.lit(name).alias("table_name"), "_seq", F.filter(F.array(*flags), lambda x: x.isNotNull()).alias("too_long")
        )

    return too_long("signups").unionByName(too_long("projects"))


def check_user_role(signups: DataFrame) -> DataFrame:
    """A sign-up passes if kind is exactly BACKER, CREATOR or BOTH."""
    return signups.select("email", "_seq", "kind", F.coalesce(F.col("kind").isin(*ROLES), F.lit(False)).alias("passed"))


def check_project_reward(projects: DataFrame) -> DataFrame:
    """A submission passes if it names at least one reward tier."""
    return projects.select("id", "_seq", (F.coalesce(F.size("names"), F.lit(0)) > 0).alias("passed"))


def check_reward_amount(pledges: DataFrame, rewards: DataFrame) -> DataFrame:
    """A pledge passes if its (name, id) tier exists and amount >= the tier minimum."""
    tiers = rewards.select(F.col("name").alias("_tn"), F.col("id").alias("_tid"), "min_amt")
    df = pledges.join(tiers, (F.col("name") == F.col("_tn")) & (F.col("id") == F.col("_tid")), "left")
    return df.select("email", "id", "name", "_seq", (~not_passes(F.col("amount") >= F.col("min_amt"))).alias("passed"))


def check_backing_window(pledges: DataFrame, projects: DataFrame) -> DataFrame:
    """A pledge passes if its project is stored and created <= backing <= deadline."""
    win = projects.select(F.col("id").alias("_pid"), "created", "deadline")
    df = pledges.join(win, F.col("id") == F.col("_pid"), "left")
    ok = (F.col("created") <= F.col("backing")) & (F.col("backing") <= F.col("deadline"))
    return df.select("email", "id", "_seq", F.coalesce(ok, F.lit(False)).alias("passed"))


def check_refund(refunds: DataFrame, backs: DataFrame, projects: DataFrame, days: int = LATE_REFUND_DAYS) -> DataFrame:
    """Classify refund decisions as skipped, forced_false (late request) or kept."""
    pledge = backs.select(F.col("email").alias("_be"), F.col("id").alias("_bid"), F.col("request").alias("_req"))
    df = refunds.join(pledge, (F.col("email") == F.col("_be")) & (F.col("pid") == F.col("_bid")), "left")
    df = df.join(projects.select(F.col("id").alias("_prj"), "deadline"), F.col("pid") == F.col("_prj"), "left")
    skipped = not_passes(F.col("date") >= F.col("_req"))
    late = F.coalesce(F.col("_req") > F.date_add("deadline", days), F.lit(False))
    outcome = F.when(skipped, "skipped").when(late, "forced_false").otherwise("kept")
    accepted = F.when(skipped, F.lit(None).cast("boolean")).when(late, F.lit(False)).otherwise(F.col("accepted"))
    return df.select("email", "pid", "_seq", outcome.alias("outcome"), accepted.alias("accepted_out"))


def check_refund_request(requests: DataFrame, backs: DataFrame, projects: DataFrame) -> DataFrame:
    """A refund-request update passes if the pledge exists, its project is funded and request > deadline."""
    judged = ingest.check_refund_requests(requests, backs, projects)
    return judged.select("email", "id", "_seq", F.col("reason").isNull().alias("passed"))

