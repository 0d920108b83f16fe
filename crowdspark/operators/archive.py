"""Split the platform into what is still live and what can go to an archive."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.functions.rules import LATE_REFUND_DAYS, date_lit
from crowdspark.schema import PLATFORM
from crowdspark.sources.store import Platform

#: Tables that go with a project, by their column with its id, and those that make up an account.
OF_PROJECT = {"projects": "id", "rewards": "id", "updates": "id", "backs": "id", "refunds": "pid"}
OF_ACCOUNT = ("users", "backers", "creators", "verifies")


def closed_accounts(p: Platform, closed: DataFrame) -> DataFrame:
    """Emails that created or backed projects, all of which are in ``closed`` (``id``).

    Each task reduces its pledges to one row per backer before the shuffle, so an active backer sends few rows.
    """
    flags = closed.withColumn("_closed", F.lit(True))
    used = p.projects.select("email", "id").union(p.backs.select("email", "id")).join(flags, "id", "left")
    return used.groupBy("email").agg(F.bool_and(F.coalesce("_closed", F.lit(False))).alias("_all")).filter("_all").select("email")


def split_closed(
    p: Platform, today: str | _dt.date, days: int = LATE_REFUND_DAYS
) -> tuple[Platform, dict[str, DataFrame], DataFrame]:
    """Take out the projects whose deadline is more than ``days`` days before ``today``, with all that belongs to them.

    Accounts go with them if they have no other project, neither as creator nor as backer.  Returns the live
    tables, the rows taken out by table, and a report with one row per project and per user: ``table_name``, ``id``
    (null for users), ``email``, ``archived`` and ``moved_rows``, the rows that go with it, itself included.
    """
    closed = p.projects.filter(F.date_add("deadline", days) < date_lit(today)).select("id")
    moving = {**dict.fromkeys(OF_PROJECT, closed), **dict.fromkeys(OF_ACCOUNT, closed_accounts(p, closed))}
    live, taken, counts = {}, {}, {"id": [], "email": []}
    for name, keys in moving.items():
        key = keys.columns[0]
        column = OF_PROJECT.get(name, key)
        keys = keys.withColumnRenamed(key, column)
        columns = PLATFORM[name].columns
        live[name] = p[name].join(keys, column, "left_anti").select(*columns)
        taken[name] = p[name].join(keys, column, "left_semi").select(*columns)
        counts[key].append(taken[name].groupBy(F.col(column).alias(key)).agg(F.count(F.lit(1)).alias("n")))
    parts = []
    for name, key in (("projects", "id"), ("users", "email")):
        moved = reduce(DataFrame.unionByName, counts[key]).groupBy(key).agg(F.sum("n").alias("n"))
        number = F.col("id") if key == "id" else F.lit(None).cast("long").alias("id")
        parts.append(
            p[name].join(moved, key, "left").select(
                F.lit(name).alias("table_name"),
                number,
                "email",
                F.col("n").isNotNull().alias("archived"),
                F.coalesce("n", F.lit(0)).alias("moved_rows"),
            )
        )
    return p.with_tables(**live), taken, parts[0].unionByName(parts[1])
