"""Where the platform's tables live, and how multi-step jobs record progress.

Parquet files cannot be updated in place, so every step of a job writes its
outputs into a fresh attempt folder and only then appends one commit record to
the job's progress log.  Readers follow the log, never the folders, so a step
that was stopped half way is simply invisible: a rerun writes a new attempt
and nothing is read twice or half.  The log is itself an append-only JSON
dataset written through Spark, so it lives on the same shared storage as the
data.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import tempfile
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, fields, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdspark.schema import PLATFORM, PLATFORM_TABLES

WORK_DIR_CONF = "spark.checkpoint.dir"

# Version of the folder layout this code writes; folders of another layout are never reused.
LAYOUT = "v7"


def work_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and derived tables, also used for checkpoints.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a private temporary folder; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(WORK_DIR_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(f"set {WORK_DIR_CONF} to a shared folder before running crowdspark jobs")
        root = tempfile.mkdtemp(prefix="crowdspark-")
        spark.conf.set(WORK_DIR_CONF, root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def input_fingerprint(raw_dir: str, names: tuple[str, ...]) -> str:
    """Identify a set of raw inputs by the path, size and time of each of their files, on any storage."""
    tables = F.regexp_extract("path", rf"/({'|'.join(names)})\.parquet(?:/[^/]+)?$", 1)
    files = (
        SparkSession.active()
        .read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(raw_dir)
        .select("path", "length", "modificationTime")  # contents are not read
        .filter(tables != "")
    )
    hashes = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = files.agg(F.count("*"), F.sum(hashes)).first()
    return hashlib.sha1(f"{LAYOUT}:{raw_dir}:{state[0]}:{state[1]}".encode()).hexdigest()[:16]


_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("outputs", T.MapType(T.StringType(), T.StringType())),
        T.StructField("committed_at", T.StringType()),
    ]
)


class ProgressLog:
    """Append-only record of the completed steps of one job folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_progress"

    def completed(self) -> dict[str, dict[str, str]]:
        try:
            rows = self.spark.read.schema(_PROGRESS_SCHEMA).json(self.log_path).collect()
        except AnalysisException:
            return {}
        done: dict[str, tuple[str, dict[str, str]]] = {}
        for r in rows:
            # Two racing writers may both commit a step; the earliest record wins.
            if r.step not in done or r.committed_at < done[r.step][0]:
                done[r.step] = (r.committed_at, dict(r.outputs))
        return {step: outputs for step, (_, outputs) in done.items()}

    def latest(self, prefix: str) -> dict[str, str] | None:
        """Outputs of the most recent record whose step starts with ``prefix``."""
        try:
            rows = self.spark.read.schema(_PROGRESS_SCHEMA).json(self.log_path).filter(
                f"startswith(step, '{prefix}')"
            ).collect()
        except AnalysisException:
            return None
        if not rows:
            return None
        return dict(max(rows, key=lambda r: (r.committed_at, r.step)).outputs)

    def commit(self, step: str, outputs: Mapping[str, str]) -> None:
        stamp = _dt.datetime.now(_dt.UTC).isoformat()
        entries = [F.lit(text) for entry in outputs.items() for text in entry]
        record = self.spark.range(0, 1, 1, 1).select(
            F.lit(step).alias("step"),
            F.create_map(*entries).cast("map<string, string>").alias("outputs"),
            F.lit(stamp).alias("committed_at"),
        )
        record.write.mode("append").json(self.log_path)

    def new_attempt(self, step: str) -> str:
        return f"{self.root}/{step}/attempt-{uuid.uuid4().hex}"


def run_step(
    log: ProgressLog,
    step: str,
    build: Callable[[], Mapping[str, DataFrame]],
    completed: dict[str, dict[str, str]] | None = None,
) -> dict[str, str]:
    """Run ``build`` and persist its outputs once; return output name -> path.

    A step already in the log is skipped.  Outputs go to a new attempt folder,
    and the commit record is appended only after every output is written.
    """
    done = log.completed() if completed is None else completed
    if step in done:
        return done[step]
    attempt = log.new_attempt(step)
    paths = {}
    for name, df in build().items():
        path = f"{attempt}/{name}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        paths[name] = path
    log.commit(step, paths)
    done[step] = paths
    return paths


def run_staged_step(
    log: ProgressLog,
    step: str,
    stage: Callable[[Callable[[str, DataFrame], DataFrame]], None],
    completed: dict[str, dict[str, str]] | None = None,
) -> dict[str, str]:
    """Like :func:`run_step`, for steps whose later outputs derive from earlier ones.

    ``stage`` receives ``write(name, df)``, which writes ``df`` into the
    attempt folder and returns the written data read back, so each later
    output reads a finished file instead of recomputing its inputs.
    """
    done = log.completed() if completed is None else completed
    if step in done:
        return done[step]
    attempt = log.new_attempt(step)
    paths: dict[str, str] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        path = f"{attempt}/{name}"
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        paths[name] = path
        return log.spark.read.schema(df.schema).parquet(path)

    stage(write)
    log.commit(step, paths)
    done[step] = paths
    return paths


@dataclass(frozen=True)
class Platform:
    """The eleven platform tables as one immutable bundle; a change returns a new bundle."""

    employees: DataFrame
    users: DataFrame
    verifies: DataFrame
    backers: DataFrame
    creators: DataFrame
    project_types: DataFrame
    projects: DataFrame
    updates: DataFrame
    rewards: DataFrame
    backs: DataFrame
    refunds: DataFrame

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def with_tables(self, **changes: DataFrame) -> Platform:
        return replace(self, **changes)

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


def empty_platform(spark: SparkSession) -> Platform:
    return Platform(**{n: spark.createDataFrame([], PLATFORM[n].schema) for n in PLATFORM_TABLES})


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a written platform table back with its declared types; ``path`` may list several parts, one a line."""
    return spark.read.schema(PLATFORM[name].schema).parquet(*path.split("\n"))


def with_part(paths: Mapping[str, str], name: str, path: str) -> dict[str, str]:
    """``paths`` with one more part of table ``name``; what is stored stays as it is."""
    return {**paths, name: "\n".join(filter(None, [paths.get(name), path]))}


def last_part(paths: Mapping[str, str], name: str) -> str:
    """The part that was added to table ``name`` last."""
    return paths[name].split("\n")[-1]


def read_platform(spark: SparkSession, paths: Mapping[str, str]) -> Platform:
    return Platform(**{n: read_table(spark, paths[n], n) for n in PLATFORM_TABLES})


def save_platform(platform: Platform, folder: str) -> dict[str, str]:
    """Save every table under ``folder``; a later save to the same folder replaces this one.

    Each save writes a new version folder and then commits it in the folder's
    progress log, so readers always see one complete save.  Earlier versions
    stay on disk untouched.
    """
    log = ProgressLog(platform.employees.sparkSession, folder)
    version = f"{folder.rstrip('/')}/save-{uuid.uuid4().hex}"
    paths = {}
    for name in PLATFORM_TABLES:
        path = f"{version}/{name}"
        platform[name].select(*PLATFORM[name].columns).write.mode("errorifexists").parquet(path)
        paths[name] = path
    return commit_save(log, paths)


def commit_save(log: ProgressLog, paths: Mapping[str, str]) -> dict[str, str]:
    """Make the tables at ``paths`` the saved state of the log's folder."""
    stamp = _dt.datetime.now(_dt.UTC).strftime("%Y%m%dT%H%M%S%f")
    log.commit(f"save-{stamp}", paths)
    return dict(paths)


def save_added(added: Mapping[str, DataFrame], paths: Mapping[str, str], folder: str) -> dict[str, str]:
    """Add rows to the state whose tables lie at ``paths`` and save the result to ``folder``.

    Only the added rows are written, as new parts of their tables.
    """
    version, paths = f"{folder.rstrip('/')}/save-{uuid.uuid4().hex}", dict(paths)
    for name, df in added.items():
        df.select(*PLATFORM[name].columns).write.mode("errorifexists").parquet(f"{version}/{name}")
        paths = with_part(paths, name, f"{version}/{name}")
    return commit_save(ProgressLog(SparkSession.active(), folder), paths)


def save_changes(before: Platform, after: Platform, paths: Mapping[str, str], folder: str) -> dict[str, str]:
    """Save ``after`` to ``folder`` as the state that follows ``before``, whose tables lie at ``paths``.

    Only tables that differ are written; the others stay where they are.
    :func:`read_saved_platform` opens the result.
    """
    version, paths = f"{folder.rstrip('/')}/save-{uuid.uuid4().hex}", dict(paths)
    for name, df in after.items():
        if df is not before[name]:
            paths[name] = f"{version}/{name}"
            df.select(*PLATFORM[name].columns).write.mode("errorifexists").parquet(paths[name])
    return commit_save(ProgressLog(before.employees.sparkSession, folder), paths)


def read_saved_platform(spark: SparkSession, folder: str) -> Platform:
    """The most recent complete save in ``folder``, read with the declared types."""
    return read_platform(spark, saved_paths(spark, folder))


def saved_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Where the tables of the most recent save in ``folder`` lie, for jobs that go on from it."""
    paths = ProgressLog(spark, folder).latest("save-")
    if paths is None:
        raise FileNotFoundError(f"no saved platform in {folder}")
    return paths
