"""Move closed projects from the live tables to an archive kept in the same folder."""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from crowdspark.operators.archive import split_closed
from crowdspark.sources.store import ProgressLog, commit_save, read_platform, read_table, with_part

ARCHIVED = "archived/"


def archive_closed(spark: SparkSession, paths: Mapping[str, str], folder: str, today: str | _dt.date) -> DataFrame:
    """Archive what :func:`split_closed` takes out of the state saved in ``folder``, or else of the tables at ``paths``.

    Live and archived rows become visible with one record in the folder's progress log.  A run that stops before
    it has changed nothing, so the next one neither loses nor repeats rows.  The archive grows by one part for each run
    that moves anything; earlier parts stay as they are.  Returns the report of :func:`split_closed`.
    """
    log = ProgressLog(spark, folder)
    paths = log.latest("save-") or dict(paths)
    live, taken, report = split_closed(read_platform(spark, paths), today)
    version = f"{folder.rstrip('/')}/save-{uuid.uuid4().hex}"
    report.write.parquet(f"{version}/report")
    report = spark.read.schema(report.schema).parquet(f"{version}/report")
    if report.filter("archived").limit(1).count():
        for name, rows in taken.items():
            rows.write.parquet(f"{version}/{ARCHIVED}{name}")
            live[name].write.parquet(f"{version}/{name}")
            paths = with_part(paths, ARCHIVED + name, f"{version}/{ARCHIVED}{name}") | {name: f"{version}/{name}"}
    commit_save(log, paths)
    return report


def read_archive(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The archived rows in ``folder``, by table; empty if nothing was archived yet."""
    paths = ProgressLog(spark, folder).latest("save-") or {}
    names = [name.removeprefix(ARCHIVED) for name in paths if name.startswith(ARCHIVED)]
    return {name: read_table(spark, paths[ARCHIVED + name], name) for name in names}
