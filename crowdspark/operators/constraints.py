"""Schema-driven checks and inserts for any platform table.

The rules come from the table's declaration in :mod:`crowdspark.schema`:
NOT NULL on every column not declared nullable, the CHECK rules (an unknown
result passes), the references to parent tables (a row whose reference is
complete but finds no parent fails) and the primary key (a key already stored,
or taken by an earlier row of the batch, fails).  They apply in that order and
the first failure names the reason, exactly as the batch-specific ingestion
steps do for the platform's raw batches.  Inserts also apply the business rules of
the table they go to.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.functions.rules import fails, match_flag
from crowdspark.operators.ingest import judge
from crowdspark.operators.validate import ROW_ID, Checked, accepted_of, apply_rules, finish, mark_repeats, with_row_id
from crowdspark.schema import PLATFORM
from crowdspark.sources.store import Platform


def check_table_rules(df: DataFrame, table: str, p: Platform, stored: DataFrame | None = None) -> Checked:
    """Every row of ``df`` with its verdict under ``table``'s declared rules.

    Rows are "earlier" by ``_seq`` when the batch carries one, else by all
    columns.  ``stored`` holds rows already in the table; their keys reject
    new rows.
    """
    spec = PLATFORM[table]
    rows = df if ROW_ID in df.columns else with_row_id(df)
    orphan = F.lit(False)
    for i, fk in enumerate(spec.foreign_keys):
        flag = f"_parent{i}"
        unique = tuple(fk.parent_columns) == PLATFORM[fk.parent].key
        rows = match_flag(rows, p[fk.parent], zip(fk.columns, fk.parent_columns), flag, unique=unique)
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
        orphan = orphan | (complete & ~F.col(flag))
    required = [c for c in spec.columns if c not in spec.nullable]
    broken = reduce(lambda a, b: a | b, [fails(~F.expr(rule)) for rule in spec.checks.values()], F.lit(False))
    rows = apply_rules(
        rows,
        [
            ("not_null", reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])),
            ("check", broken),
            ("foreign_key", orphan),
        ],
    ).drop(*[f"_parent{i}" for i in range(len(spec.foreign_keys))])
    order = ["_seq"] if "_seq" in rows.columns else spec.columns
    rows = finish(mark_repeats(rows, list(spec.key), order, stored))
    return Checked(table, rows, lambda verdicts: {table: accepted_of(verdicts).select(*spec.columns)})


#: Tables whose rows arrive in a raw batch of the same columns, with business rules of its own.
BATCHES = {
    "employees": "employees",
    "project_types": "project_types",
    "verifies": "verifies",
    "backs": "pledges",
    "refunds": "refunds",
    "updates": "updates",
}

#: A row of the first table needs one in any of the others, by these columns; else it fails for this reason.
COMPANIONS = {
    "users": ("role", ("backers", "creators"), "email"),
    "projects": ("no_reward", ("rewards",), "id"),
}


def insert_rows(p: Platform, table: str, df: DataFrame) -> tuple[Platform, Checked]:
    """Append the rows of ``df`` that pass ``table``'s rules; returns the new bundle and every verdict.

    Pledges, refunds and the other tables with business rules are judged by these, as in the load:
    a pledge outside its project's window is skipped, a refund of a late request is rejected.
    A user needs a role and a project a reward tier.  These refer to their user or project, so on its own
    such a row always fails: add users with their roles as sign-ups, and projects with their tiers as submissions.
    """
    if table in BATCHES:
        checked = judge(BATCHES[table], df, p)
    else:
        rows = with_row_id(df)
        if table in COMPANIONS:
            reason, others, key = COMPANIONS[table]
            found = reduce(DataFrame.union, [p[name].select(key) for name in others])
            rows = match_flag(rows, found, [(key, key)], "_companion")
        checked = check_table_rules(rows, table, p, stored=p[table])
        if table in COMPANIONS:
            lacking = F.when(~F.col("_companion"), F.lit(reason))
            judged = checked.rows.withColumn("reason", F.coalesce("reason", lacking)).drop("_companion", "severity")
            checked = Checked(table, finish(judged), checked.derive)
    return p.with_tables(**{table: p[table].unionByName(checked.tables[table])}), checked
