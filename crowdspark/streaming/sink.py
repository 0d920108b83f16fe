"""Exactly-once micro-batch sinks for the platform's streams.

Structured Streaming tracks which input each micro-batch covered (offsets in
the query's checkpoint).  ``foreachBatch`` then hands every micro-batch to
``EpochSink.commit``, which writes the batch's outputs into a fresh folder and
appends one record to the sink's progress log.  A micro-batch replayed after
a failure finds its record and writes nothing, so no row is stored twice.
Readers see only committed micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crowdspark.schema import RAW_SCHEMAS
from crowdspark.sources.raw import read_raw
from crowdspark.sources.store import ProgressLog, run_step


def raw_stream(
    spark: SparkSession, folder: str, name: str, pattern: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Stream one raw table from ``folder`` with its declared schema.

    The table ``<name>.parquet`` is one file or a folder of files.  All of its files that
    are there make one micro-batch, so their order does not matter.  For a folder that
    receives a file per delivery, pass a ``pattern`` such as ``delivery-*.parquet``: each
    micro-batch then takes ``files_per_trigger`` files, oldest first.
    """
    stream = spark.readStream.schema(RAW_SCHEMAS[name])
    if pattern is None:
        read_raw(spark, folder, name)  # fails fast on a missing column or a lossy type
        # As a pattern, which matches just this name: a stream takes a single file only by pattern.
        return stream.parquet(f"{folder}/{name}.parque[t]")
    return stream.option("pathGlobFilter", pattern).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


class EpochSink:
    """Committed micro-batch outputs of one stream, by output name.

    Every ``compact_every`` micro-batches the outputs so far are rewritten as
    one compacted copy (committed like a micro-batch), so a reader lists the
    latest compaction plus the few micro-batches after it, not every folder
    the stream ever wrote.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schemas: Mapping[str, T.StructType], compact_every: int = 50
    ):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.schemas = dict(schemas)
        self.compact_every = compact_every
        self.log = ProgressLog(spark, self.folder)

    @staticmethod
    def _number(step: str) -> int:
        return int(step.rsplit("-", 1)[1])

    def _visible(self) -> tuple[dict[str, str] | None, list[dict[str, str]]]:
        """The latest compaction (if any) and the micro-batches committed after it."""
        done = self.log.completed()
        compactions = sorted((s for s in done if s.startswith("compact-")), key=self._number)
        base = self._number(compactions[-1]) if compactions else -1
        epochs = sorted(
            (s for s in done if s.startswith("epoch-") and self._number(s) > base), key=self._number
        )
        return (done[compactions[-1]] if compactions else None), [done[s] for s in epochs]

    def read(self, name: str) -> DataFrame:
        """Every committed micro-batch's ``name`` output, as one DataFrame."""
        compacted, epochs = self._visible()
        paths = ([compacted[name]] if compacted and name in compacted else []) + [
            out[name] for out in epochs if name in out
        ]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def commit(self, epoch_id: int, build: Callable[[], Mapping[str, DataFrame]]) -> None:
        run_step(self.log, f"epoch-{epoch_id:010d}", build)
        _, pending = self._visible()
        if len(pending) >= self.compact_every:
            # AQE sizes the rewritten files ("rebalance"), however many small ones went in.
            run_step(
                self.log,
                f"compact-{epoch_id:010d}",
                lambda: {name: self.read(name).hint("rebalance") for name in self.schemas},
            )

    @property
    def checkpoint(self) -> str:
        return f"{self.folder}/_checkpoint"


def drain(stream: DataFrame, sink: EpochSink, process: Callable[[DataFrame], Mapping[str, DataFrame]]) -> None:
    """Run ``stream`` until all input available now is consumed; each micro-batch goes to ``process``."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        sink.commit(epoch_id, lambda: process(batch))

    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", sink.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
