"""Repair of refused rows whose references differ from stored values only in case or outer spaces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdspark.operators.ingest import ROLES
from crowdspark.sources.store import Platform

#: Per raw batch, the columns to repair: the column, the stored table and column that know its values, and
#: the row's and the table's column that must agree too.
REFERENCES: dict[str, tuple[tuple[str, str, str, tuple[str, str] | None], ...]] = {
    "verifies": (("email", "users", "email", None),),
    "projects": (("email", "creators", "email", None), ("ptype", "project_types", "name", None)),
    "pledges": (("email", "backers", "email", None), ("name", "rewards", "name", ("id", "id"))),
    "refund_requests": (("email", "backs", "email", ("id", "id")),),
    "refunds": (("email", "backs", "email", ("pid", "id")),),
}


def plain(value: str | Column) -> Column:
    return F.lower(F.trim(value))


def respelled(rows: DataFrame, column: str, known: DataFrame, value: str, within: tuple[str, str] | None = None) -> DataFrame:
    """``rows`` with each ``column`` spelled like the one ``value`` of ``known`` that is the same in plain spelling.

    If several known values are the same in plain spelling, or none is, it stays.  Only known values that a row
    may mean are compared, so a large table of them is read but not shuffled.
    """
    keys = ["_plain", *(["_within"] if within else [])]
    asked = rows.withColumns({"_plain": plain(column), **({"_within": F.col(within[0])} if within else {})})
    known = known.select(
        F.col(value).alias("_value"), plain(value).alias("_plain"), *([F.col(within[1]).alias("_within")] if within else [])
    )
    meant = known.join(asked.select(*keys).distinct(), keys, "left_semi").distinct()
    single = meant.groupBy(*keys).agg(F.min("_value").alias("_value"), F.count("*").alias("_values")).filter("_values = 1")
    found = asked.join(single, keys, "left")
    return found.withColumn(column, F.coalesce("_value", column)).select(rows.columns)


def repaired(source: str, rows: DataFrame, p: Platform) -> DataFrame:
    """Rows of a raw batch with references as the stored platform spells them.

    ``repaired`` tells whether a value changed, and ``submitted`` holds those that may change as they came.
    """
    columns: Sequence[str] = ["kind"] if source == "signups" else [c for c, *_ in REFERENCES.get(source, ())]
    if not columns:
        return rows.withColumn("repaired", F.lit(False))
    rows = rows.withColumn("submitted", F.struct(*columns))
    if source == "signups":
        role = F.upper(F.trim("kind"))
        rows = rows.withColumn("kind", F.when(role.isin(*ROLES) & (F.lower(role) == plain("kind")), role).otherwise(F.col("kind")))
    for column, table, value, within in REFERENCES.get(source, ()):
        rows = respelled(rows, column, p[table], value, within)
    return rows.withColumn("repaired", ~F.struct(*columns).eqNullSafe(F.col("submitted")))


def as_submitted(rows: DataFrame) -> DataFrame:
    """Rows of :func:`repaired` with the values that they came with."""
    if "submitted" not in rows.columns:
        return rows
    names = [f.name for f in rows.schema["submitted"].dataType.fields]
    return rows.withColumns({name: F.col("submitted")[name] for name in names}).drop("submitted")
