"""Ranked outputs without funnelling a whole table through one task.

* ``top_n`` keeps the first ``n`` rows of an ordering.  With a bound, Spark
  plans ``orderBy().limit(n)`` as a per-partition top-n followed by a merge of
  at most n rows per partition.  Without a bound every row is numbered with
  ``number_rows``.
* ``top_n_per_group`` ranks inside groups with ``row_number() <= n``, which
  Spark turns into a partial group limit before the shuffle, so a hot group
  only ships n rows per input partition.  Without a bound it numbers every
  row of every group with ``number_rows``.
* ``number_rows`` assigns dense 1-based positions: range-partition by the
  ordering, number rows inside each partition, and shift each partition by
  the row count of the partitions before it (one small row per partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdspark.sources.store import work_root


def _check_n(n: int | None) -> None:
    if n is not None and n < 0:
        raise ValueError("n must be NULL (all rows) or a non-negative number")


def number_rows(
    df: DataFrame, order: Sequence[Column], name: str = "rank", start: int = 1, group: Sequence[str] = ()
) -> DataFrame:
    """Add dense positions ``start, start+1, ...`` following ``order`` (which must be total),
    restarting in every ``group`` when one is given.

    Rows are range-partitioned by (group, order), so even a group holding a
    large share of the rows spreads over many partitions.  Each partition
    numbers its rows, and every (partition, group) piece is shifted by the
    rows of its group in earlier partitions; that offset table has about one
    row per partition and group.
    """
    work_root(df.sparkSession)  # checkpoints go to the session's shared folder
    keys = [F.col(g) for g in group]
    parts = df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id())
    parts = parts.checkpoint()  # pin the range split: both passes below must see the same partitions
    sizes = parts.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part") if group else Window.orderBy("_part")
    offsets = sizes.select(
        "_part",
        *group,
        F.coalesce(F.sum("_n").over(before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
    )
    numbered = parts.withColumn("_pos", F.row_number().over(Window.partitionBy("_part", *keys).orderBy(*order)))
    # Without groups the offsets hold one row per partition, a size bounded by the partition count.
    out = numbered.join(offsets if group else F.broadcast(offsets), ["_part", *group])
    return out.withColumn(name, (F.col("_offset") + F.col("_pos") + F.lit(start - 1)).cast("bigint")).drop(
        "_part", "_pos", "_offset"
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int | None, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of ``order`` with their 1-based rank; ``n=None`` keeps all."""
    _check_n(n)
    if n is None:
        return number_rows(df, order, name)
    head = df.orderBy(*order).limit(n)
    # At most n rows remain, so one ordered window over them is cheap.
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int | None, name: str = "rank"
) -> DataFrame:
    """Per group, the first ``n`` rows of ``order`` with their rank inside the group."""
    _check_n(n)
    if n is None:
        return number_rows(df, order, name, group=group)
    ranked = df.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
    return ranked.filter(F.col(name) <= n)
