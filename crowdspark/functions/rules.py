"""Column expressions shared by the validators and the analytics."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdspark.schema import MONEY

# Reasons whose rows are skipped silently (the platform's BEFORE-trigger rules);
# every other reason is an error.
SKIPPED_REASONS = ("backing_window", "reward_amount", "refund_rule")

LATE_REFUND_DAYS = 90
RECENT_DAYS = 30


def fails(cond: Column) -> Column:
    """A failure condition where an unknown (NULL) result counts as passing."""
    return F.coalesce(cond, F.lit(False))


def not_passes(cond: Column) -> Column:
    """A failure condition for a rule that must hold; an unknown result fails."""
    return ~F.coalesce(cond, F.lit(False))


def any_null(*cols: str | Column) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | (F.col(c) if isinstance(c, str) else c).isNull()
    return out


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """The reason of the first rule whose failure condition is true, else NULL."""
    return F.coalesce(*[F.when(cond, F.lit(reason)) for reason, cond in rules], F.lit(None).cast("string"))


def severity_of(reason: Column) -> Column:
    return (
        F.when(reason.isin(*SKIPPED_REASONS), F.lit("skipped"))
        .when(reason.isNotNull(), F.lit("error"))
        .otherwise(F.lit(None).cast("string"))
    )


def as_date(value: str | _dt.date) -> _dt.date:
    """A date, from year-month-day text if need be; months and days may lack leading zeros."""
    return value if isinstance(value, _dt.date) else _dt.datetime.strptime(value, "%Y-%m-%d").date()


def date_lit(value: str | _dt.date) -> Column:
    return F.lit(as_date(value))


def money(c: Column) -> Column:
    """Money back to the platform's decimal(18,2); ANSI casts fail rather than round."""
    return c.cast(MONEY)


# Euclid's algorithm on amounts below 10^18 cents ends within 90 steps.
_RATIO_TERMS = 100
_RATIO_END = "10000000000000000000000000000000000000"  # 10^37, larger than any term


def ratio_key(total: str, goal: str) -> Column:
    """An exact sort key for the fraction total / goal, two positive money columns named here.

    The key is the fraction's continued-fraction expansion [q0; q1, q2, ...]
    found with Euclid's algorithm on the amounts in cents.  A larger q0 means
    a larger fraction, a larger q1 a smaller one, and so on alternately, so
    the terms are stored with alternating signs.  A closing term stands for
    the infinite term after the last one.  Comparing two keys element by
    element then orders the fractions exactly, with equal fractions giving
    equal keys.
    """
    cents = "CAST(`{}` * 100 AS DECIMAL(38,0))"
    a0, b0 = cents.format(total), cents.format(goal)
    expr = f"""
        aggregate(
          sequence(1, {_RATIO_TERMS}),
          named_struct('a', {a0}, 'b', {b0}, 'k', CAST(array() AS ARRAY<DECIMAL(38,0)>)),
          (acc, i) -> IF(acc.b = 0, acc, named_struct(
            'a', acc.b,
            'b', acc.a - CAST(acc.a div acc.b AS DECIMAL(38,0)) * acc.b,
            'k', concat(acc.k, array(CAST(IF(i % 2 = 1, 1, -1) * CAST(acc.a div acc.b AS DECIMAL(38,0)) AS DECIMAL(38,0)))))),
          acc -> concat(acc.k, array(CAST(IF(size(acc.k) % 2 = 0, 1, -1) * {_RATIO_END} AS DECIMAL(38,0)))))
    """
    return F.expr(expr)


def match_flag(
    df: DataFrame, parent: DataFrame, pairs: Iterable[tuple[str, str]], flag: str, unique: bool = False
) -> DataFrame:
    """Add boolean ``flag``: whether the row's reference finds a parent row.

    Unless the referenced columns are already ``unique`` in ``parent`` (a
    platform table's key), the parent is reduced to its distinct key values
    first, so the left join never multiplies rows.  A NULL reference part
    finds no parent.
    """
    pairs = list(pairs)
    keys = parent.select(*[F.col(p).alias(f"_{flag}_{i}") for i, (_, p) in enumerate(pairs)])
    if not unique:
        keys = keys.distinct()
    keys = keys.withColumn(flag, F.lit(True))
    cond = None
    for i, (c, _) in enumerate(pairs):
        e = df[c] == keys[f"_{flag}_{i}"]
        cond = e if cond is None else cond & e
    out = df.join(keys, cond, "left").drop(*[f"_{flag}_{i}" for i in range(len(pairs))])
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
