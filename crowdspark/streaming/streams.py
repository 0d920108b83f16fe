"""Continuous ingestion of the platform's batches with Structured Streaming.

Each stream reads one raw table as a streaming DataFrame (see
``sink.raw_stream``) and validates every
micro-batch with the same rules as the batch ingestion, against the stored
parent tables and against the keys earlier micro-batches already wrote.

Pledges and refund decisions may arrive in any order: a row with a smaller
``_seq`` replaces the stored row with its key, which is then rejected and has
its amount taken back (see :func:`settle`).  Of sign-ups and news the first
arrival of a key wins, so these must arrive in order.  Then the final tables equal a
whole-table batch ingestion.  No row is dropped for arriving late.

Running views (totals per project, pledge curves, rejection counts, late
refund flags) are kept as small per-micro-batch deltas next to the rows;
reading a view folds the committed deltas, so it is current after every
micro-batch and exact at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdspark.functions.rules import LATE_REFUND_DAYS
from crowdspark.operators import ingest as I
from crowdspark.operators.analytics import goal_reached_on
from crowdspark.operators.validate import Checked, finish, written
from crowdspark.schema import MONEY, PLATFORM, RAW_SCHEMAS
from crowdspark.sources.store import Platform
from crowdspark.streaming.sink import EpochSink, drain

_VERDICT = [T.StructField("reason", T.StringType()), T.StructField("severity", T.StringType())]
COUNTS = T.StructType(
    [
        T.StructField("source_table", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("rows", T.LongType()),
    ]
)


def _rejected_schema(raw: str) -> T.StructType:
    return T.StructType(RAW_SCHEMAS[raw].fields + _VERDICT)


def _counts(source: str, rejected: DataFrame) -> DataFrame:
    return rejected.groupBy(F.lit(source).alias("source_table"), "reason", "severity").agg(
        F.count(F.lit(1)).alias("rows")
    )


def _fields(schema: T.StructType, *names: str) -> T.StructType:
    return T.StructType([schema[name] for name in names])


def current(sink: EpochSink, table: str) -> DataFrame:
    """The rows of ``table`` that hold their keys now, without those that an earlier row replaced."""
    replaced = sink.read("replaced")
    return sink.read(table).join(replaced, replaced.columns, "left_anti")


def stored(sink: EpochSink, table: str) -> DataFrame:
    """:func:`current`, with the columns of the platform table."""
    return current(sink, table).select(*PLATFORM[table].columns)


def settle(sink: EpochSink, table: str, checked: Checked) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Let the smallest ``_seq`` hold each key, in whatever order rows arrive.

    Returns every row of the micro-batch with its final verdict, its accepted rows, and the
    stored rows that these replace.  Stored rows are narrowed to the keys of the
    micro-batch, so they are read but not shuffled while it is small.
    """
    key = list(PLATFORM[table].key)
    rows = checked.rows.drop(I.ROW_ID)
    valid = rows.filter(F.col("reason").isNull()).select(*key, F.col("_seq").alias("_new"))
    met = written(current(sink, table).join(valid, key), "met")
    held = met.filter("_new >= _seq").select(*key, F.lit("duplicate_key").alias("_held"))
    reason = F.coalesce("reason", "_held")
    rows = finish(rows.join(held, key, "left").withColumn("reason", reason).drop("_held"))
    return rows, rows.filter(F.col("reason").isNull()), met.filter("_new < _seq").drop("_new")


def _refused(rows: DataFrame, replaced: DataFrame, raw: str) -> DataFrame:
    """Rejected rows of a micro-batch, and stored ones that lost their key to it."""
    late = finish(replaced.withColumn("reason", F.lit("duplicate_key")))
    columns = [*RAW_SCHEMAS[raw].names, "reason", "severity"]
    return rows.filter(F.col("reason").isNotNull()).select(*columns).unionByName(late.select(*columns))


def signup_stream(spark: SparkSession, stream: DataFrame, folder: str) -> EpochSink:
    """Sign-up calls into users, backers and creators as they arrive."""
    sink = EpochSink(
        spark,
        folder,
        {
            "users": PLATFORM["users"].schema,
            "backers": PLATFORM["backers"].schema,
            "creators": PLATFORM["creators"].schema,
            "rejected": _rejected_schema("signups"),
            "counts": COUNTS,
        },
    )

    def process(batch: DataFrame):
        checked = I.ingest_users(batch, stored_users=sink.read("users"))
        return {**checked.tables, "rejected": checked.rejected, "counts": _counts("signups", checked.rejected)}

    drain(stream, sink, process)
    return sink


def pledge_stream(
    spark: SparkSession, stream: DataFrame, p: Platform, folder: str, compact_every: int = 50
) -> EpochSink:
    """Pledges into backs as they arrive, against the stored projects, tiers and backers.

    Besides the rows, every micro-batch records its pledged amount per project
    and per (project, pledge day), the deltas behind the running views.
    """
    sink = EpochSink(
        spark,
        folder,
        {
            "backs": RAW_SCHEMAS["pledges"],
            "replaced": _fields(RAW_SCHEMAS["pledges"], "email", "id", "_seq"),
            "rejected": _rejected_schema("pledges"),
            "counts": COUNTS,
            "daily": T.StructType(
                [
                    T.StructField("id", T.LongType()),
                    T.StructField("backing", T.DateType()),
                    T.StructField("day_amount", T.DecimalType(28, 2)),
                    T.StructField("pledges", T.LongType()),
                ]
            ),
        },
        compact_every,
    )

    def process(batch: DataFrame):
        rows, backs, replaced = settle(sink, "backs", I.ingest_pledges(batch, p.projects, p.rewards, p.backers))
        changes = backs.select("id", "backing", "amount", F.lit(1).alias("n")).unionByName(
            replaced.select("id", "backing", (-F.col("amount")).alias("amount"), F.lit(-1).alias("n"))
        )
        daily = changes.groupBy("id", "backing").agg(
            F.sum("amount").cast(T.DecimalType(28, 2)).alias("day_amount"), F.sum("n").alias("pledges")
        )
        rejected = _refused(rows, replaced, "pledges")
        return {
            "backs": backs.select(*RAW_SCHEMAS["pledges"].names),
            "replaced": replaced.select("email", "id", "_seq"),
            "rejected": rejected,
            "counts": _counts("pledges", rejected),
            "daily": daily,
        }

    drain(stream, sink, process)
    return sink


def running_funding(sink: EpochSink, projects: DataFrame) -> DataFrame:
    """Current pledged total per project from the committed deltas: id, goal, total, funded."""
    totals = sink.read("daily").groupBy("id").agg(F.sum("day_amount").alias("total"))
    return projects.select("id", "goal").join(totals, "id").select(
        "id", "goal", F.col("total").cast(MONEY).alias("total"), (F.col("total") >= F.col("goal")).alias("funded")
    )


def goal_reached(sink: EpochSink, projects: DataFrame) -> DataFrame:
    """Per project whose accepted pledges reach the goal: the first day they did, and days from creation.

    Pledges arriving late with earlier dates are folded into their own day, so
    the date moves earlier when they change the crossing.
    """
    daily = sink.read("daily").groupBy("id", "backing").agg(F.sum("day_amount").alias("amount"))
    reached = goal_reached_on(daily, projects)
    return reached.select("id", "reached_on", F.col("days").cast("int"))


def refund_request_stream(spark: SparkSession, stream: DataFrame, p: Platform, folder: str) -> EpochSink:
    """Refund-request updates judged as they arrive against the pledges and project totals."""
    sink = EpochSink(
        spark,
        folder,
        {
            "requests": T.StructType(
                [
                    T.StructField("email", T.StringType()),
                    T.StructField("id", T.LongType()),
                    T.StructField("request", T.DateType()),
                    T.StructField("_seq", T.LongType()),
                ]
            ),
            "rejected": _rejected_schema("refund_requests"),
        },
    )

    def process(batch: DataFrame):
        judged = I.check_refund_requests(batch, p.backs, p.projects)
        valid = judged.filter(F.col("reason").isNull()).select("email", "id", "request", "_seq")
        rejected = judged.filter(F.col("reason").isNotNull()).drop(I.ROW_ID)
        return {"requests": valid, "rejected": rejected}

    drain(stream, sink, process)
    return sink


def requested_backs(sink: EpochSink, backs: DataFrame) -> DataFrame:
    """backs with every committed valid request applied: per pledge the largest _seq wins."""
    latest = sink.read("requests").groupBy("email", "id").agg(F.max_by("request", "_seq").alias("_new"))
    return backs.join(latest, ["email", "id"], "left").withColumn(
        "request", F.coalesce(F.col("_new"), F.col("request"))
    ).drop("_new")


def late_watch(sink: EpochSink, backs: DataFrame, projects: DataFrame, days: int = LATE_REFUND_DAYS) -> DataFrame:
    """Pledges whose current refund request is more than ``days`` days past the deadline."""
    current = requested_backs(sink, backs).filter(F.col("request").isNotNull())
    return (
        current.join(projects.select("id", "deadline"), "id")
        .filter(F.col("request") > F.date_add("deadline", days))
        .select("email", F.col("id").alias("pid"), "request")
    )


def refund_stream(spark: SparkSession, stream: DataFrame, p: Platform, folder: str) -> EpochSink:
    """Refund decisions as they arrive: late requests force a rejection, repeated keys are refused."""
    given = T.StructField("given", T.BooleanType())  # the decision as it came, for a row that is replaced later
    sink = EpochSink(
        spark,
        folder,
        {
            "refunds": T.StructType([*RAW_SCHEMAS["refunds"].fields, given]),
            "replaced": _fields(RAW_SCHEMAS["refunds"], "email", "pid", "_seq"),
            "rejected": _rejected_schema("refunds"),
            "counts": COUNTS,
        },
    )

    def process(batch: DataFrame):
        batch = batch.withColumn("given", F.col("accepted"))
        rows, refunds, replaced = settle(sink, "refunds", I.ingest_refunds(batch, p.backs, p.projects, p.employees))
        as_given = [df.withColumn("accepted", F.col("given")) for df in (rows, replaced)]
        rejected = _refused(*as_given, "refunds")
        return {
            "refunds": refunds.select(*RAW_SCHEMAS["refunds"].names, "given"),
            "replaced": replaced.select("email", "pid", "_seq"),
            "rejected": rejected,
            "counts": _counts("refunds", rejected),
        }

    drain(stream, sink, process)
    return sink


def update_stream(spark: SparkSession, stream: DataFrame, projects: DataFrame, folder: str) -> EpochSink:
    """The project news log as it arrives; the first message to arrive for a (time, project) wins."""
    sink = EpochSink(
        spark,
        folder,
        {"updates": PLATFORM["updates"].schema, "rejected": _rejected_schema("updates"), "counts": COUNTS},
    )

    def process(batch: DataFrame):
        checked = I.ingest_updates(batch, projects, stored_updates=sink.read("updates"), first_by=())
        return {
            "updates": checked.tables["updates"],
            "rejected": checked.rejected,
            "counts": _counts("updates", checked.rejected),
        }

    drain(stream, sink, process)
    return sink


def rejection_counts(*sinks: EpochSink) -> DataFrame:
    """Rejected and skipped rows so far, per source stream, reason and severity."""
    parts = [s.read("counts") for s in sinks]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("source_table", "reason", "severity").agg(F.sum("rows").cast("bigint").alias("rows"))
