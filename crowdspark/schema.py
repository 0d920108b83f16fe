"""Declared schemas of the raw batches and of the eleven platform tables.

Raw batches are what the platform's jobs receive: nothing in them has been
validated.  Platform tables are what the load writes; every key, reference,
NOT NULL and CHECK rule below holds for them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, D = T.StringType(), T.LongType(), T.DateType()

RAW_SCHEMAS: dict[str, T.StructType] = {
    "employees": _struct(("id", L), ("name", S), ("salary", MONEY)),
    "project_types": _struct(("name", S), ("id", L)),
    "signups": _struct(
        ("email", S), ("name", S), ("cc1", S), ("cc2", S), ("street", S),
        ("num", S), ("zip", S), ("country", S), ("kind", S), ("_seq", L),
    ),
    "verifies": _struct(("email", S), ("id", L), ("verified", D), ("_seq", L)),
    "projects": _struct(
        ("id", L), ("email", S), ("ptype", S), ("created", D), ("name", S),
        ("deadline", D), ("goal", MONEY), ("names", T.ArrayType(S)),
        ("amounts", T.ArrayType(MONEY)), ("_seq", L),
    ),
    "pledges": _struct(
        ("email", S), ("name", S), ("id", L), ("backing", D), ("request", D),
        ("amount", MONEY), ("_seq", L),
    ),
    "refunds": _struct(
        ("email", S), ("pid", L), ("eid", L), ("date", D),
        ("accepted", T.BooleanType()), ("_seq", L),
    ),
    "refund_requests": _struct(("email", S), ("id", L), ("request", D), ("_seq", L)),
    "updates": _struct(("time", T.TimestampNTZType()), ("id", L), ("message", S)),
}

# Load order of the raw batches: parents before children.
RAW_TABLES = tuple(RAW_SCHEMAS)


@dataclass(frozen=True)
class ForeignKey:
    columns: tuple[str, ...]
    parent: str
    parent_columns: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    # CHECK rules as SQL predicates; an unknown (NULL) result passes.
    checks: dict[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


FK = ForeignKey

PLATFORM: dict[str, TableSpec] = {
    "employees": TableSpec(
        "employees", _struct(("id", L), ("name", S), ("salary", MONEY)), ("id",),
        checks={"salary_positive": "salary > 0"},
    ),
    "users": TableSpec(
        "users", _struct(("email", S), ("name", S), ("cc1", S), ("cc2", S)), ("email",),
        nullable=("cc2",), checks={"cards_differ": "cc1 <> cc2"},
    ),
    "verifies": TableSpec(
        "verifies", _struct(("email", S), ("id", L), ("verified", D)), ("email",),
        foreign_keys=(FK(("email",), "users", ("email",)), FK(("id",), "employees", ("id",))),
    ),
    "backers": TableSpec(
        "backers",
        _struct(("email", S), ("street", S), ("num", S), ("zip", S), ("country", S)),
        ("email",), foreign_keys=(FK(("email",), "users", ("email",)),),
    ),
    "creators": TableSpec(
        "creators", _struct(("email", S), ("country", S)), ("email",),
        foreign_keys=(FK(("email",), "users", ("email",)),),
    ),
    "project_types": TableSpec(
        "project_types", _struct(("name", S), ("id", L)), ("name",),
        foreign_keys=(FK(("id",), "employees", ("id",)),),
    ),
    "projects": TableSpec(
        "projects",
        _struct(("id", L), ("email", S), ("ptype", S), ("created", D), ("name", S),
                ("deadline", D), ("goal", MONEY)),
        ("id",),
        foreign_keys=(FK(("email",), "creators", ("email",)),
                      FK(("ptype",), "project_types", ("name",))),
        checks={"deadline_after_created": "deadline >= created", "goal_positive": "goal > 0"},
    ),
    "updates": TableSpec(
        "updates", _struct(("time", T.TimestampNTZType()), ("id", L), ("message", S)),
        ("time", "id"), foreign_keys=(FK(("id",), "projects", ("id",)),),
    ),
    "rewards": TableSpec(
        "rewards", _struct(("name", S), ("id", L), ("min_amt", MONEY)), ("name", "id"),
        foreign_keys=(FK(("id",), "projects", ("id",)),),
        checks={"min_amt_positive": "min_amt > 0"},
    ),
    "backs": TableSpec(
        "backs",
        _struct(("email", S), ("name", S), ("id", L), ("backing", D), ("request", D),
                ("amount", MONEY)),
        ("email", "id"), nullable=("request",),
        foreign_keys=(FK(("email",), "backers", ("email",)),
                      FK(("name", "id"), "rewards", ("name", "id"))),
        checks={"amount_positive": "amount > 0"},
    ),
    "refunds": TableSpec(
        "refunds",
        _struct(("email", S), ("pid", L), ("eid", L), ("date", D), ("accepted", T.BooleanType())),
        ("email", "pid"),
        foreign_keys=(FK(("eid",), "employees", ("id",)),
                      FK(("email", "pid"), "backs", ("email", "id"))),
    ),
}

# Write order of the platform tables: every parent precedes its children.
PLATFORM_TABLES = (
    "employees", "project_types", "users", "backers", "creators", "verifies",
    "projects", "rewards", "backs", "refunds", "updates",
)
