"""Post-load audit of the platform tables against the schema's declared rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.functions.rules import match_flag
from crowdspark.operators.validate import stored_for
from crowdspark.schema import PLATFORM, PLATFORM_TABLES
from crowdspark.sources.store import Platform


def _suspicions(platform: Platform) -> set[tuple[str, str]]:
    """Tables with the kinds of rules that they may break: ``key`` or ``reference``.  No other table breaks these.

    Keys are compared by a hash, and references after each task has dropped its repeats, so few bytes
    are shuffled for tables in order.
    """
    found = []
    for name in PLATFORM_TABLES:
        spec, df = PLATFORM[name], platform[name]
        null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.key])
        hashes = df.groupBy(F.xxhash64(*spec.key).alias("hash")).agg(F.count(F.lit(1)).alias("n"), F.max(null_key).alias("null"))
        found.append(hashes.filter((F.col("n") > 1) | F.col("null")).agg(F.count("*").alias("n")).select(F.lit(name), F.lit("key"), "n"))
        for fk in spec.foreign_keys:
            own = df.select(*fk.columns).dropna().distinct()
            parent = platform[fk.parent].select(*(F.col(c).alias(o) for o, c in zip(fk.columns, fk.parent_columns, strict=True)))
            if fk.parent == "backs":
                parent = stored_for(own, parent, [(c, c) for c in fk.columns])
            orphans = own.join(parent, list(fk.columns), "left_anti")
            found.append(orphans.agg(F.count("*").alias("n")).select(F.lit(name), F.lit("reference"), "n"))
    return {(name, rule) for name, rule, n in reduce(DataFrame.union, found).collect() if n}


def _table_report(platform: Platform, name: str, suspicions: set[tuple[str, str]]) -> DataFrame:
    spec = PLATFORM[name]
    df = platform[name]
    # Key violations: rows with a NULL key part, or sharing their key with another row.
    key_cols = list(spec.key)
    keyed = (df if (name, "key") in suspicions else df.limit(0)).groupBy(*key_cols).agg(F.count(F.lit(1)).alias("n"))
    null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in key_cols])
    key_bad = keyed.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum(F.when(null_key | (F.col("n") > 1), F.col("n"))), F.lit(0)).cast("bigint").alias("key_violations")
    )
    # Reference violations: a fully non-NULL reference without a parent row.
    ref_bad = F.lit(False)
    for i, fk in enumerate(spec.foreign_keys if (name, "reference") in suspicions else ()):
        flag = f"_fk{i}"
        df = match_flag(df, platform[fk.parent], zip(fk.columns, fk.parent_columns), flag)
        complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
        ref_bad = ref_bad | (complete & ~F.col(flag))
    required = [c for c in spec.columns if c not in spec.nullable]
    null_bad = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    check_bad = F.lit(False)
    for predicate in spec.checks.values():
        check_bad = check_bad | ~F.coalesce(F.expr(predicate), F.lit(True))
    counts = df.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(ref_bad, 1)).alias("reference_violations"),
        F.count(F.when(null_bad, 1)).alias("null_violations"),
        F.count(F.when(check_bad, 1)).alias("check_violations"),
    )
    return counts.join(key_bad, "table_name").select(
        "table_name",
        "rows",
        "key_violations",
        "reference_violations",
        "null_violations",
        "check_violations",
    )


def integrity_report(platform: Platform) -> DataFrame:
    """One row per table: rows and the count of rows breaking each kind of rule.

    For a correct load every count except ``rows`` is zero.
    """
    suspicions = _suspicions(platform)
    return reduce(DataFrame.unionByName, [_table_report(platform, n, suspicions) for n in PLATFORM_TABLES])


def _same(a: DataFrame, b: DataFrame, columns: Sequence[str], how: str) -> DataFrame:
    """Join on ``columns``, where two nulls are the same."""
    other = b.select(*(F.col(c).alias(f"_{c}") for c in columns)).distinct()
    return a.join(other, reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]), how)


def touched_rows(p: Platform, name: str, added: Mapping[str, DataFrame], removed: Mapping[str, DataFrame]) -> DataFrame:
    """The rows of a table that a change may have broken: those with the key of an added row, and those that refer to a removed one."""
    spec = PLATFORM[name]
    keys = [added[name].select(*spec.key)] if name in added else []
    for fk in spec.foreign_keys:
        if fk.parent in removed:
            gone = removed[fk.parent].select(*(F.col(c).alias(own) for own, c in zip(fk.columns, fk.parent_columns, strict=True)))
            keys.append(p[name].join(gone.distinct(), list(fk.columns), "left_semi").select(*spec.key))
    if not keys:
        return p[name].filter(F.lit(False))
    return _same(p[name], reduce(DataFrame.unionByName, keys), spec.key, "left_semi")


def changed_row_violations(p: Platform, added: Mapping[str, DataFrame], removed: Mapping[str, DataFrame]) -> DataFrame:
    """The rows that a change made break the schema's rules, if none did before: one row per table, rule and key.

    ``p`` is the state after the change; ``added`` and ``removed`` hold its rows by table.  Only rows that the change
    touches are checked: an added row, others with its key, and those that referred to a removed row.  So the
    effort follows the change, apart from one pass over the tables concerned.  Columns: ``table_name``, ``rule`` (``key``,
    ``reference``, ``null`` or ``check``), the key (``email``, ``name``, ``id``, ``time``; a refund's ``pid`` as
    ``id``) and ``rows``, how many rows with this key break the rule.
    """
    parts = []
    for name in PLATFORM_TABLES:
        spec = PLATFORM[name]
        if name not in added and not any(fk.parent in removed for fk in spec.foreign_keys):
            continue
        rows = touched_rows(p, name, added, removed)
        orphan = F.lit(False)
        for i, fk in enumerate(spec.foreign_keys):
            rows = match_flag(rows, p[fk.parent], zip(fk.columns, fk.parent_columns), f"_fk{i}")
            complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in fk.columns])
            orphan = orphan | (complete & ~F.col(f"_fk{i}"))
        null_key = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in spec.key])
        required = [F.col(c).isNull() for c in spec.columns if c not in spec.nullable]
        broken = {
            "reference": orphan,
            "null": reduce(lambda a, b: a | b, required),
            "check": reduce(lambda a, b: a | b, [~F.coalesce(F.expr(c), F.lit(True)) for c in spec.checks.values()], F.lit(False)),
        }
        counts = rows.groupBy(*spec.key).agg(F.count("*").alias("_n"), *(F.count(F.when(c, 1)).alias(rule) for rule, c in broken.items()))
        counts = counts.withColumn("key", F.when(null_key | (F.col("_n") > 1), F.col("_n")).otherwise(F.lit(0)))
        found = F.array(*(F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("rows")) for rule in ("key", *broken)))
        kinds = {"email": "string", "name": "string", "id": "long", "time": "timestamp_ntz"}
        own = {("id" if c == "pid" else c): F.col(c) for c in spec.key}
        key = [own.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        listed = counts.select(F.lit(name).alias("table_name"), *key, F.inline(found)).filter("rows > 0")
        parts.append(listed.select("table_name", "rule", *kinds, "rows"))
    none = "table_name string, rule string, email string, name string, id long, time timestamp_ntz, rows long"
    return reduce(DataFrame.unionByName, parts) if parts else p.users.sparkSession.createDataFrame([], none)
