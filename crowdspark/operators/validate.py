"""Set-based validation: every input row gets a verdict, none is lost.

A checked batch is the input plus ``reason`` (NULL when accepted) and
``severity``.  Rules are applied in a fixed order and the first failure wins;
the key rule comes last: among rows that pass every other rule, the first one
per key in the batch's order is kept and the others are rejected as
``duplicate_key``.

The first row per key is found with a grouped ``min`` over (order..., row id),
which Spark pre-aggregates on the map side, so a key, or a group of resent
copies holding a large share of the batch, never lands whole in one task.
Keys that have a contest (several valid rows, or a key already stored) are
looked for among those whose hash recurs, so that the other keys are never
shuffled.  Only the ids of rows that lose are joined back to the batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdspark.functions.rules import first_failure, severity_of
from crowdspark.sources.store import work_root

ROW_ID = "_row"

#: The most rows of a written table that go whole to every executor; with a key of two columns, some 300 MB.
SHARED = 3_000_000
#: The space of a single number beside that of such a key.
ID_WIDTH = 0.5


def with_row_id(df: DataFrame) -> DataFrame:
    """Tag each raw row with a unique id, so identical copies stay distinguishable.

    A second read may number rows anew, as the partitions of a scan follow the cluster's
    size.  So whatever compares ids reads them from a written copy.
    """
    return df.withColumn(ROW_ID, F.monotonically_increasing_id())


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and return it as read from there."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/crowdspark/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def shared(df: DataFrame, name: str, width: float = 1) -> DataFrame:
    """Write ``df`` once, for a join with a larger table, which stays unshuffled unless ``df`` has too many rows to broadcast.

    ``width``: as many keys take the space of one row.
    """
    return everywhere(written(df, name), width)


def everywhere(table: DataFrame, width: float = 1) -> DataFrame:
    """The written ``table``, sent whole to every executor when it is joined, unless it has too many rows."""
    return F.broadcast(table) if table.count() * width <= SHARED else table  # a count from Parquet metadata


def flag_known(df: DataFrame, parents: DataFrame, column: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` has a value of the same column in ``parents``.

    For batches in which nearly all rows do.  Only the column is compared with all of ``parents``; the few values that
    are missing there are then looked up, so the batch itself is not shuffled.
    """
    own = df.select(column).filter(F.col(column).isNotNull())
    missing = shared(own.join(parents.select(column), column, "left_anti").distinct(), "missing")
    out = df.join(missing.withColumn("_missing", F.lit(True)), column, "left")
    return out.withColumn(flag, F.col(column).isNotNull() & F.col("_missing").isNull()).drop("_missing")


def stored_for(batch: DataFrame, stored: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """The rows of ``stored`` that a row of ``batch`` refers to; each pair names a column of the batch and one of the stored table."""
    keys = shared(batch.select(*(F.col(own).alias(name) for own, name in pairs)).distinct(), "referred")
    return stored.join(keys, [name for _, name in pairs], "left_semi")


def apply_rules(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Set ``reason`` to the first failing rule; a reason the input already carries comes first."""
    reason = first_failure(rules)
    if "reason" in df.columns:
        reason = F.coalesce(F.col("reason"), reason)
    return df.withColumn("reason", reason)


def flag_too_long(df: DataFrame, limits: Sequence[tuple[str, int, Column | None]]) -> DataFrame:
    """Give ``too_long`` to rows whose strings exceed a column's length limit in characters.

    Each limit is (column, characters, applies) where ``applies`` limits the
    rule to some rows (NULL means every row).  NULL values never fail.
    """
    over = F.lit(False)
    for col, limit, applies in limits:
        exceeded = F.coalesce(F.length(col) > limit, F.lit(False))
        over = over | (exceeded if applies is None else (exceeded & F.coalesce(applies, F.lit(False))))
    reason = F.when(over, F.lit("too_long"))
    if "reason" in df.columns:
        reason = F.coalesce(F.col("reason"), reason)
    return df.withColumn("reason", reason)


_ROW_SPAN = "9223372036854775808"  # 2^63: row ids are non-negative longs


def _first_key(order: Sequence[str]) -> tuple:
    """An aggregate picking the first row per key, and how to read the row id back from it.

    Ordered by ``_seq`` alone, the pair (_seq, row id) packs into one
    decimal(38,0), so ``min`` stays a hash aggregate; other orders take the
    ``min`` of a struct.
    """
    if list(order) == ["_seq"]:
        span = F.lit(_ROW_SPAN).cast("decimal(38,0)")
        packed = F.col("_seq").cast("decimal(38,0)") * span + F.col(ROW_ID).cast("decimal(38,0)")
        return F.min(packed), lambda first: F.pmod(first, span).cast("bigint")
    return F.min(F.struct(*[F.col(c) for c in order], F.col(ROW_ID))), lambda first: first[ROW_ID]


def mark_repeats(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    stored_keys: DataFrame | None = None,
) -> DataFrame:
    """Reject as ``duplicate_key`` every otherwise-valid row that is not first for its key.

    ``order`` gives "first"; the row id breaks ties between copies.  Keys in
    ``stored_keys`` (rows an earlier batch wrote to a table keyed on ``key``,
    so each key once) reject every row.

    Only keys with more than one valid row, or already stored, need a verdict
    from a join; a key with a single valid row keeps it.  Equal keys have equal hashes, so these
    alone are shuffled to find such keys; keys that only share a hash are told apart afterwards.
    The rows that lose are usually few; their ids are written first and broadcast unless there are
    too many, which leaves the batch unshuffled.
    """
    key = list(key)
    df = written(df, "judged")  # with its row ids, and so that the other rules run once
    valid = df.filter(F.col("reason").isNull())
    types = valid.select(*key)
    if stored_keys is not None:
        types = types.union(stored_keys.select(*key))  # only values of one type hash alike
    hashed = F.xxhash64(*(F.col(c).cast(types.schema[c].dataType) for c in key)).alias("_hash")
    hashes = valid.select(hashed)
    if stored_keys is not None:
        stored = stored_keys.select(*key, hashed)
        near = stored.select("_hash")
        if df.count() * ID_WIDTH <= SHARED:  # a small batch: the stored table is read, but not shuffled
            near = near.join(F.broadcast(hashes), "_hash", "left_semi")
        hashes = hashes.union(near)
    recurring = hashes.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_hash")
    recurring = shared(recurring, "recurring", ID_WIDTH)
    valid = valid.select("*", hashed).join(recurring, "_hash", "left_semi").select(*dict.fromkeys([*key, *order, ROW_ID]))
    valid = written(valid, "rivals")
    first, row_of = _first_key(order)
    winners = valid.groupBy(*key).agg(row_of(first).alias("_winner"))
    losers = valid.join(winners, key).filter(F.col(ROW_ID) != F.col("_winner")).select(ROW_ID)
    if stored_keys is not None:
        taken = stored.join(recurring, "_hash", "left_semi").select(*key)
        losers = losers.union(valid.join(taken, key, "left_semi").select(ROW_ID))
    losers = shared(losers.distinct(), "losers", ID_WIDTH)
    out = df.join(losers.withColumn("_loses", F.lit(True)), ROW_ID, "left")
    out = out.withColumn("reason", F.when(F.col("_loses"), F.lit("duplicate_key")).otherwise(F.col("reason")))
    return out.select(*dict.fromkeys([*key, *df.columns]))


def finish(df: DataFrame) -> DataFrame:
    return df.withColumn("severity", severity_of(F.col("reason")))


@dataclass(frozen=True)
class Checked:
    """One ingestion step: every input row with its verdict, and how to derive the rows it writes.

    ``derive`` maps verdict rows (the input columns plus reason and severity)
    to the tables the step writes, so a job can persist the verdicts once and
    derive its tables from the written copy.
    """

    source: str
    rows: DataFrame  # input columns + reason + severity (+ row id)
    derive: Callable[[DataFrame], dict[str, DataFrame]]

    @property
    def tables(self) -> dict[str, DataFrame]:
        return self.derive(self.rows)

    @property
    def accepted(self) -> DataFrame:
        return self.rows.filter(F.col("reason").isNull())

    @property
    def rejected(self) -> DataFrame:
        return rejected_of(self.rows)

    def verdicts(self, *columns: str) -> DataFrame:
        return self.rows.select(*columns, "reason", "severity")


def rejected_of(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("reason").isNotNull()).drop(ROW_ID)


def accepted_of(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("reason").isNull())
