"""Recover rows that the load refused only for their spelling, or for want of a parent that was refused itself."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.operators.repair import as_submitted, repaired
from crowdspark.plans.delivery import Write, stored_platform, with_outputs, write_verdicts
from crowdspark.plans.load import STEPS, LoadedPlatform
from crowdspark.schema import RAW_SCHEMAS
from crowdspark.sources.store import ProgressLog, commit_save, run_staged_step


def repair_refused(loaded: LoadedPlatform, folder: str) -> DataFrame:
    """Repair and judge again every row that a load refused, parents before their children, and save the new state to ``folder``.

    Accepted rows are added to their tables.  The others are kept as they were submitted, in ``refused/<batch>``
    of each step.  Returns one row per row taken: ``source_table``, ``_seq`` (null if it has none),
    ``repaired``, ``reason`` and ``severity``.  A stopped run goes on where it stood.
    """
    spark, log, parts = loaded.spark, ProgressLog(loaded.spark, folder), []
    done, paths = log.completed(), loaded.table_paths()
    p = stored_platform(spark, paths)
    for source in STEPS:
        refused = loaded.rejected(source).select(*RAW_SCHEMAS[source].names)
        applied = loaded.verdicts(source).filter(F.col("reason").isNull()) if source == "refund_requests" else None

        def stage(write: Write, source=source, refused=refused, p=p, applied=applied) -> None:
            verdicts = write_verdicts(write, source, repaired(source, refused, p), p, applied)
            write(f"refused/{source}", as_submitted(verdicts.filter(F.col("reason").isNotNull())))

        outputs = run_staged_step(log, source, stage, done)
        p, paths = with_outputs(p, paths, source, outputs)
        verdicts = spark.read.parquet(outputs[f"verdicts/{source}"])
        seq = F.col("_seq") if "_seq" in verdicts.columns else F.lit(None).cast("long")
        parts.append(verdicts.select(F.lit(source).alias("source_table"), seq.alias("_seq"), "repaired", "reason", "severity"))
    if "finished" not in done:
        commit_save(log, paths)
        log.commit("finished", paths)
    return reduce(DataFrame.unionByName, parts)
