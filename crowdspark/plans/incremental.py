"""Pledge ingestion in pieces that can stop and resume.

A whole batch is dealt into pieces by key: all pledges of one backer to one project are in the same
piece.  So no piece needs to know what others stored, and the last costs no more than the first.

Batches that arrive one after another are cut by ``_seq`` instead.  Each is checked against the pledges already
stored (a key stored before rejects every later row as ``duplicate_key``).

Either way the result equals one whole ingestion, first-by-``_seq`` included.  Each piece is written and
committed through the progress log.  A stopped run resumes at the first uncommitted piece; one that was being
written when the run stopped is simply written again into a new attempt.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdspark.operators.ingest import ingest_pledges
from crowdspark.schema import PLATFORM
from crowdspark.sources.store import ProgressLog, run_step

PIECE = "_piece"


def seq_bounds(pledges: DataFrame, pieces: int, accuracy: int = 10000) -> list[int]:
    """Cut points that split ``_seq`` into about ``pieces`` ranges of similar size."""
    if pieces <= 1:
        return []
    probs = [i / pieces for i in range(1, pieces)]
    row = pledges.agg(F.percentile_approx("_seq", probs, accuracy).alias("q")).first()  # one small row
    return sorted({int(v) for v in (row.q or [])})


@dataclass(frozen=True)
class PieceLoad:
    spark: SparkSession
    folder: str
    outputs: dict[str, dict[str, str]]
    pieces: int

    def _read(self, name: str, schema) -> DataFrame:
        paths = [o[name] for step, o in sorted(self.outputs.items()) if step.startswith("piece-")]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    @property
    def complete(self) -> bool:
        return sum(1 for s in self.outputs if s.startswith("piece-")) == self.pieces

    @property
    def backs(self) -> DataFrame:
        return self._read("backs", PLATFORM["backs"].schema)

    def rejected(self, schema) -> DataFrame:
        return self._read("rejected", schema)


def load_pledges_in_pieces(
    spark: SparkSession,
    pledges: DataFrame,
    projects: DataFrame,
    rewards: DataFrame,
    backers: DataFrame,
    folder: str,
    pieces: int = 8,
    bounds: list[int] | None = None,
) -> PieceLoad:
    """Ingest ``pledges`` piece by piece into ``folder``; resumable.

    Pieces are dealt by key, or cut at ``bounds`` of ``_seq`` if given.  How is committed first, so
    every rerun cuts the batch the same way.
    """
    log = ProgressLog(spark, folder)
    done = log.completed()
    if bounds is None:
        dealt = pledges.withColumn(PIECE, F.pmod(F.xxhash64("email", "id"), F.lit(pieces)).cast("int"))
        # Sorted by piece, so that reading one skips the row groups of all others.
        dealt = dealt.repartitionByRange(PIECE, "_seq").sortWithinPartitions(PIECE)
        plan = {"dealt": dealt, "plan": spark.range(1).select(F.lit(pieces).alias("pieces"))}
        paths = run_step(log, "plan", lambda: plan, done)
        pieces = spark.read.parquet(paths["plan"]).first().pieces
        dealt = spark.read.parquet(paths["dealt"])
        parts = [dealt.filter(F.col(PIECE) == i).drop(PIECE) for i in range(pieces)]
    else:
        cuts = run_step(log, "plan", lambda: {"bounds": spark.createDataFrame([(int(b),) for b in bounds], "bound bigint")}, done)
        cuts = sorted(r.bound for r in spark.read.parquet(cuts["bounds"]).collect())  # a few cut points
        parts = [
            pledges.filter(F.lit(lo is None) | (F.col("_seq") >= F.lit(lo))).filter(F.lit(hi is None) | (F.col("_seq") < F.lit(hi)))
            for lo, hi in zip([None, *cuts], [*cuts, None], strict=True)
        ]
    for i, part in enumerate(parts):
        step = f"piece-{i:05d}"
        if step in done:
            continue
        stored = None if bounds is None else PieceLoad(spark, folder, dict(done), len(parts)).backs

        def build(part=part, stored=stored) -> dict[str, DataFrame]:
            checked = ingest_pledges(part, projects, rewards, backers, stored_backs=stored)
            return {"backs": checked.tables["backs"], "rejected": checked.rejected}

        run_step(log, step, build, done)
    return PieceLoad(spark, folder, dict(done), len(parts))
