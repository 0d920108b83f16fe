"""The full load under the length-bounded alternate schema.

The alternate schema differs from the platform schema in four ways:
strings are bounded (VARCHAR limits, counted in characters), employee and
project ids are generated, the two payment cards may be equal, and a pledge
stores no date, so the pledge-window rule cannot apply.  A string over its
limit rejects the row as ``too_long`` before any other rule.  Refund requests
are not part of this load.

Rows are judged under the ids that they were submitted with, so refused rows
keep these.  The last step writes the accepted rows with generated ids, also
where they refer to others.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdspark.operators import ingest
from crowdspark.operators.maintenance import assign_project_ids
from crowdspark.operators.ranking import number_rows
from crowdspark.operators.validate import ROW_ID, Checked, everywhere, flag_too_long, rejected_of, with_row_id
from crowdspark.schema import PLATFORM, PLATFORM_TABLES
from crowdspark.sources.raw import read_raw
from crowdspark.sources.store import ProgressLog, read_table, run_staged_step

# Character limits of the alternate schema's bounded columns.
LIMITS = {
    "employees": (("name", 50),),
    "project_types": (("name", 50),),
    "users": (("email", 50), ("name", 50), ("cc1", 19), ("cc2", 19)),
    "backers": (("street", 20), ("num", 7), ("zip", 6), ("country", 20)),
    "creators": (("country", 20),),
    "verifies": (("email", 50),),
    "projects": (("email", 50), ("ptype", 50), ("name", 50)),
    "rewards": (("name", 20),),
    "backs": (("email", 50), ("name", 20)),
    "refunds": (("email", 50),),
}

STEPS = ("employees", "project_types", "signups", "verifies", "projects", "pledges", "refunds", "updates")
NUMBERED = "numbered"


def _limits(table: str, applies=None) -> list:
    return [(c, n, applies) for c, n in LIMITS[table]]


def _pre(raw: DataFrame, *limits) -> DataFrame:
    return flag_too_long(with_row_id(raw), [rule for group in limits for rule in group])


def _tier_names_too_long(df: DataFrame) -> DataFrame:
    (limit,) = [n for c, n in LIMITS["rewards"] if c == "name"]
    over = F.coalesce(F.exists(F.coalesce("names", F.array()), lambda x: F.length(x) > limit), F.lit(False))
    return df.withColumn("reason", F.coalesce(F.col("reason"), F.when(over, F.lit("too_long"))))


#: Per table, its columns that hold ids of employees and of projects.
EMPLOYEE_IDS = {"employees": "id", "project_types": "id", "verifies": "id", "refunds": "eid"}
PROJECT_IDS = {"projects": "id", "rewards": "id", "updates": "id", "backs": "id", "refunds": "pid"}


def _renumbered(df: DataFrame, ids: DataFrame, column: str, new: str | None = None) -> DataFrame:
    """Put the generated id for ``column`` into ``new``, by default into the column itself."""
    ids = ids.select(F.col("id").alias("_submitted"), F.col("new_id").alias("_generated"))
    out = df.join(ids, df[column] == ids["_submitted"], "left")
    return out.withColumn(new or column, F.col("_generated")).drop("_submitted", "_generated")


def _stage(make: Callable[[], Checked]):
    def stage(write) -> None:
        checked = make()
        verdicts = write(f"verdicts/{checked.source}", checked.rows.drop(ROW_ID))
        for name, df in checked.derive(verdicts).items():
            write(f"submitted/{name}", df)
        write(f"rejected/{checked.source}", rejected_of(verdicts))

    return stage


def run_alternate_load(spark: SparkSession, raw_dir: str, folder: str) -> dict[str, str]:
    """Run (or resume) the alternate load into ``folder``; returns table name -> path."""
    log = ProgressLog(spark, folder)
    done = log.completed()

    def t(name: str) -> DataFrame:
        return read_table(spark, next(done[step][f"submitted/{name}"] for step in STEPS if f"submitted/{name}" in done.get(step, {})), name)

    def raw(name: str) -> DataFrame:
        return read_raw(spark, raw_dir, name)

    kind = F.col("kind")
    backer, creator = kind.isin("BACKER", "BOTH"), kind.isin("CREATOR", "BOTH")

    def projects() -> Checked:
        pre = _tier_names_too_long(_pre(raw("projects"), _limits("projects")))
        return ingest.ingest_projects(pre, t("creators"), t("project_types"))

    def numbered(write) -> None:
        """Employees get ids in the order of their own, projects in the order they arrived."""
        employees = write("employee_ids", number_rows(t("employees").select("id"), [F.col("id").asc()], "new_id"))
        accepted = spark.read.parquet(done["projects"]["verdicts/projects"]).filter(F.col("reason").isNull())
        ids = write("project_ids", assign_project_ids(accepted.select("id", "_seq")))
        employees, ids = everywhere(employees), everywhere(ids)
        for name in PLATFORM_TABLES:
            df = t(name)
            for columns, generated in ((EMPLOYEE_IDS, employees), (PROJECT_IDS, ids)):
                df = _renumbered(df, generated, columns[name]) if name in columns else df
            columns = [c for c in PLATFORM[name].columns if (name, c) != ("backs", "backing")]
            write(f"tables/{name}", df.select(*columns))

    builders = {
        "employees": _stage(lambda: ingest.ingest_employees(_pre(raw("employees"), _limits("employees")))),
        "project_types": _stage(
            lambda: ingest.ingest_project_types(_pre(raw("project_types"), _limits("project_types")), t("employees"))
        ),
        "signups": _stage(
            lambda: ingest.ingest_users(
                _pre(
                    raw("signups"),
                    _limits("users"),
                    _limits("backers", backer),
                    _limits("creators", creator),
                ),
                check_cards=False,
            )
        ),
        "verifies": _stage(
            lambda: ingest.ingest_verifications(_pre(raw("verifies"), _limits("verifies")), t("users"), t("employees"))
        ),
        "projects": _stage(projects),
        "pledges": _stage(
            lambda: ingest.ingest_pledges(
                _pre(raw("pledges"), _limits("backs")),
                t("projects"),
                t("rewards"),
                t("backers"),
                check_window=False,
            )
        ),
        "refunds": _stage(
            lambda: ingest.ingest_refunds(
                _pre(raw("refunds"), _limits("refunds")),
                t("backs"),
                t("projects"),
                t("employees"),
            )
        ),
        "updates": _stage(lambda: ingest.ingest_updates(raw("updates"), t("projects"))),
        NUMBERED: numbered,
    }
    for step in (*STEPS, NUMBERED):
        run_staged_step(log, step, builders[step], done)
    return {name: done[NUMBERED][f"tables/{name}"] for name in PLATFORM_TABLES}


def alternate_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """One row per raw row of a finished load: its key as submitted, the generated id, ``reason`` and ``severity``.

    ``new_id`` replaces ``id`` (a refund's ``pid``) in accepted rows, whether it is the row's own or a reference.
    """
    done, parts = ProgressLog(spark, folder).completed(), []
    employees, projects = (everywhere(spark.read.parquet(done[NUMBERED][name])) for name in ("employee_ids", "project_ids"))
    kinds = {"email": "string", "name": "string", "id": "long", "time": "timestamp_ntz", "_seq": "long"}
    for step in STEPS:
        rows = spark.read.parquet(done[step][f"verdicts/{step}"])
        if step == "refunds":
            rows = rows.withColumnRenamed("pid", "id")
        rows = rows.select(*(F.col(c) if c in rows.columns else F.lit(None).cast(kind).alias(c) for c, kind in kinds.items()), "reason", "severity")
        ids = employees if step in ("employees", "project_types", "verifies") else projects
        rows = _renumbered(rows, ids, "id", "_new").withColumn("new_id", F.when(F.col("reason").isNull(), F.col("_new")))
        parts.append(rows.select(F.lit(step).alias("source_table"), *kinds, "new_id", "reason", "severity"))
    return reduce(DataFrame.unionByName, parts)


def alternate_row_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """One row per table of the alternate load: table_name and row_count."""
    parts = [
        spark.read.parquet(p).agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name, p in paths.items()
    ]
    return reduce(DataFrame.unionByName, parts)
