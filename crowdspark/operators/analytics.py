"""The platform's questions, answered over the platform tables.

All functions are lazy: they take a :class:`Platform` bundle and return a
DataFrame.  Pledge totals never subtract refunds.  Dates are passed in by the
caller, never read from the clock, so results are reproducible.

Per-project work is pre-aggregated before anything is windowed or joined: a
project's pledges collapse to one row per pledge day, so even a project that
holds a large share of all pledges becomes a few thousand rows.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdspark.functions.rules import LATE_REFUND_DAYS, RECENT_DAYS, as_date, date_lit, money, ratio_key
from crowdspark.operators.ranking import top_n, top_n_per_group
from crowdspark.sources.store import Platform

MIN_PROJECTS = 5
MIN_TYPES = 3
HIGH_VALUE = 1500


def pledge_totals(backs: DataFrame) -> DataFrame:
    """id, total (decimal sum), pledges (row count), requests (rows with a refund request)."""
    return backs.groupBy("id").agg(
        F.sum("amount").alias("total"),
        F.count(F.lit(1)).alias("pledges"),
        F.count("request").alias("requests"),
    )


def project_funding(p: Platform) -> DataFrame:
    """Per project with pledges: goal, pledged total and whether the goal was reached."""
    totals = p.backs.groupBy("id").agg(F.sum("amount").alias("total"))
    return p.projects.select("id", "goal").join(totals, "id").select(
        "id", "goal", money(F.col("total")).alias("total"), (F.col("total") >= F.col("goal")).alias("funded")
    )


def project_payouts(p: Platform, today: str | _dt.date, days: int = LATE_REFUND_DAYS) -> DataFrame:
    """Settlement of the projects that ended before ``today`` with their goal reached.

    ``refunded`` adds up pledges with an accepted refund, ``pending`` those whose timely request is
    undecided, and ``payout`` is the rest.  Refunds and requests after ``today`` don't count.
    Pledges are added up per request day before they meet the projects.
    """
    now = date_lit(today)
    decided = p.refunds.filter(F.col("date") <= now).select("email", F.col("pid").alias("id"), "accepted")
    daily = (
        p.backs.join(decided, ["email", "id"], "left")
        .groupBy("id", "request")
        .agg(
            F.sum("amount").alias("amount"),
            F.sum(F.when(F.col("accepted"), F.col("amount"))).alias("returned"),
            F.sum(F.when(F.col("accepted").isNull(), F.col("amount"))).alias("undecided"),
        )
    )
    timely = (F.col("request") <= now) & (F.col("request") <= F.date_add("deadline", days))
    sums = {"pledged": F.col("amount"), "refunded": F.col("returned"), "pending": F.when(timely, F.col("undecided"))}
    return (
        p.projects.filter(F.col("deadline") < now)
        .join(daily, "id")
        .groupBy("id", "email", "goal")
        .agg(*(money(F.coalesce(F.sum(c), F.lit(0))).alias(name) for name, c in sums.items()))
        .filter("pledged >= goal")
        .select("id", "email", *sums, money(F.col("pledged") - F.col("refunded") - F.col("pending")).alias("payout"))
    )


def pledge_velocity(p: Platform, days: int = 7) -> DataFrame:
    """Per project: number and amount of the pledges in its first ``days`` days, the first being the day it was created.

    Pledges are added up per day before they meet the projects, so a popular project sends few rows.
    """
    daily = p.backs.groupBy("id", "backing").agg(F.count(F.lit(1)).alias("pledges"), F.sum("amount").alias("amount"))
    early = (
        daily.join(p.projects.select("id", "created"), "id")
        .filter(F.datediff("backing", "created").between(0, days - 1))
        .groupBy("id")
        .agg(F.sum("pledges").alias("pledges"), F.sum("amount").alias("amount"))
    )
    return p.projects.select("id").join(early, "id", "left").select(
        "id", F.coalesce("pledges", F.lit(0)).alias("pledges"), money(F.coalesce("amount", F.lit(0))).alias("amount")
    )


def update_response(p: Platform, days: int = 7) -> DataFrame:
    """Per news message: number and amount of the pledges that followed it.

    A pledge counts for the latest message of its project up to the end of its day, if that was posted on the
    same day or one of the ``days - 1`` before.  Pledges and messages are reduced to one row per project and day before
    they are put in order, so a project has no more rows there than days.
    """
    posted = p.updates.select("id", F.to_date("time").alias("day"), "time", F.lit(None).cast("decimal(18,2)").alias("amount"))
    pledged = p.backs.select("id", F.col("backing").alias("day"), F.lit(None).cast("timestamp_ntz").alias("time"), "amount")
    daily = posted.union(pledged).groupBy("id", "day").agg(
        F.max("time").alias("time"), F.count("amount").alias("pledges"), F.sum("amount").alias("amount")
    )
    so_far = Window.partitionBy("id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    credited = (
        daily.withColumn("time", F.last("time", ignorenulls=True).over(so_far))
        .filter((F.col("pledges") > 0) & (F.datediff("day", F.to_date("time")) < days))
        .groupBy("time", "id")
        .agg(F.sum("pledges").alias("pledges"), F.sum("amount").alias("amount"))
    )
    return p.updates.select("time", "id").join(credited, ["time", "id"], "left").select(
        "time", "id", F.coalesce("pledges", F.lit(0)).alias("pledges"), money(F.coalesce("amount", F.lit(0))).alias("amount")
    )


def _deadline_in_window(today: Column, days: int) -> Column:
    """today - days <= deadline < today: the deadline fell in the last ``days`` days."""
    return (F.col("deadline") >= F.date_sub(today, days)) & (F.col("deadline") < today)


def successful_projects(p: Platform, today: str | _dt.date, days: int = RECENT_DAYS) -> DataFrame:
    """Projects whose deadline fell in the last ``days`` days and whose pledges reached the goal."""
    recent = p.projects.filter(_deadline_in_window(date_lit(today), days)).select("id", "ptype", "goal")
    totals = p.backs.groupBy("id").agg(F.sum("amount").alias("total"))  # summed before the shuffle by project
    return recent.join(totals, "id").filter(F.col("total") >= F.col("goal")).select("id", "ptype")


def verified_users(p: Platform, today: str | _dt.date) -> DataFrame:
    return p.verifies.filter(F.col("verified") <= date_lit(today)).select("email")


def recent_refund_activity(p: Platform, today: str | _dt.date, days: int = RECENT_DAYS) -> DataFrame:
    """Emails with a refund request or decision dated on or after today - days (no upper bound)."""
    cutoff = F.date_sub(date_lit(today), days)
    asked = p.backs.filter(F.col("request") >= cutoff).select("email")
    decided = p.refunds.filter(F.col("date") >= cutoff).select("email")
    return asked.unionByName(decided).distinct()


def last_refund_activity(p: Platform) -> DataFrame:
    """Per email, the latest refund request or refund decision date on any project."""
    asked = p.backs.filter(F.col("request").isNotNull()).select("email", F.col("request").alias("day"))
    decided = p.refunds.filter(F.col("date").isNotNull()).select("email", F.col("date").alias("day"))
    return asked.unionByName(decided).groupBy("email").agg(F.max("day").alias("last_activity"))


def superbacker_measures_asof(
    p: Platform,
    dates: Sequence[str | _dt.date],
    days: int = RECENT_DAYS,
    min_projects: int = MIN_PROJECTS,
    min_types: int = MIN_TYPES,
    threshold: int | float = HIGH_VALUE,
) -> DataFrame:
    """Per (as_of, email) with pledges on projects that succeeded in the window before as_of.

    A project counts for every as_of with deadline < as_of <= deadline + days.
    The dates are a short literal list, so each project finds its as_of dates
    with an array filter; there is no join against the date list.
    """
    dates = sorted({as_date(d) for d in dates})
    any_dates = bool(dates)
    dates = dates or [_dt.date(1970, 1, 1)]  # placeholder; without dates the result is filtered empty
    grid = F.array(*[F.lit(d) for d in dates])

    def hits(deadline: Column) -> Column:
        return F.filter(grid, lambda d: (d > deadline) & (d <= F.date_add(deadline, days)))

    candidates = p.projects.filter(
        (F.col("deadline") < F.lit(dates[-1])) & (F.col("deadline") >= F.lit(dates[0] - _dt.timedelta(days=days)))
    ).select("id", "ptype", "goal", hits(F.col("deadline")).alias("as_of_dates"))
    candidates = candidates.filter((F.size("as_of_dates") > 0) & F.lit(any_dates))
    totals = p.backs.groupBy("id").agg(F.sum("amount").alias("total"))  # summed before the shuffle by project
    succeeded = (
        candidates.join(totals, "id")
        .filter(F.col("total") >= F.col("goal"))
        .select("id", "ptype", F.explode("as_of_dates").alias("as_of"))
    )
    per = (
        p.backs.select("email", "id", "amount")
        .join(succeeded, "id")
        .groupBy("email", "as_of")
        .agg(
            F.count(F.lit(1)).alias("projects"),  # backs holds one row per (email, project)
            F.countDistinct("ptype").alias("types"),
            money(F.sum("amount")).alias("amount"),
        )
    )
    per = per.join(p.verifies.select("email", "verified"), "email", "left").join(
        last_refund_activity(p), "email", "left"
    )
    verified = F.coalesce(F.col("verified") <= F.col("as_of"), F.lit(False))
    recent = F.coalesce(F.col("last_activity") >= F.date_sub(F.col("as_of"), days), F.lit(False))
    diverse = (F.col("projects") >= min_projects) & (F.col("types") >= min_types)
    high_value = (F.col("amount") >= F.lit(threshold)) & ~recent
    users = p.users.select("email", F.col("name"))
    backers = p.backers.select("email", F.lit(True).alias("_backer"))
    per = per.join(users, "email", "left").join(backers, "email", "left")
    stored = F.col("_backer").isNotNull() & F.col("name").isNotNull()
    return per.select(
        "as_of",
        "email",
        "name",
        verified.alias("verified"),
        "projects",
        "types",
        "amount",
        recent.alias("recent"),
        (verified & (diverse | high_value) & stored).alias("superbacker"),
        (verified & diverse).alias("diverse"),
        (verified & high_value).alias("high_value"),
    )


def diverse_backers(
    p: Platform,
    today: str | _dt.date,
    min_projects: int = MIN_PROJECTS,
    min_types: int = MIN_TYPES,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Verified users who backed >= min_projects recently successful projects of >= min_types types."""
    m = superbacker_measures_asof(p, [today], days, min_projects, min_types)
    return m.filter("diverse").select("email")


def high_value_backers(
    p: Platform, today: str | _dt.date, threshold: int | float = HIGH_VALUE, days: int = RECENT_DAYS
) -> DataFrame:
    """Verified users who pledged >= threshold to recently successful projects, without recent refund activity."""
    m = superbacker_measures_asof(p, [today], days, threshold=threshold)
    return m.filter("high_value").select("email")


def find_superbackers(p: Platform, today: str | _dt.date, days: int = RECENT_DAYS) -> DataFrame:
    """Stored backers who are diverse or high-value backers as of ``today``; email and name."""
    m = superbacker_measures_asof(p, [today], days)
    return m.filter("superbacker").select("email", "name").orderBy("email")


def superbacker_measures(p: Platform, today: str | _dt.date, days: int = RECENT_DAYS) -> DataFrame:
    """Per backer of a recently successful project, the measures behind the superbacker test."""
    m = superbacker_measures_asof(p, [today], days)
    return m.select("email", "verified", "projects", "types", "amount", "recent", "superbacker")


def month_starts(first: str | _dt.date, last: str | _dt.date) -> list[_dt.date]:
    d, last = as_date(first).replace(day=1), as_date(last)
    out = []
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
    return out


def superbackers_by_month(
    p: Platform, first: str | _dt.date = "2023-02-01", last: str | _dt.date = "2026-07-01", days: int = RECENT_DAYS
) -> DataFrame:
    """find_superbackers evaluated on the first day of every month in [first, last]."""
    m = superbacker_measures_asof(p, month_starts(first, last), days)
    return m.filter("superbacker").select("as_of", "email", "name")


def _success_candidates(p: Platform, today: str | _dt.date, ptype: str | None) -> DataFrame:
    projects = p.projects.filter(F.col("deadline") <= date_lit(today))
    if ptype is not None:
        projects = projects.filter(F.col("ptype") == ptype)
    projects = projects.select("id", "ptype", "name", "email", "goal", "deadline")
    totals = p.backs.groupBy("id").agg(F.sum("amount").alias("total"))
    return projects.join(totals, "id").withColumn("_ratio", ratio_key("total", "goal"))


def _success_order() -> list[Column]:
    return [F.col("_ratio").desc(), F.col("deadline").desc(), F.col("id").asc()]


def find_top_success(p: Platform, n: int | None = 10, today: str | _dt.date = "2025-07-01", ptype: str = "Games") -> DataFrame:
    """Top n finished projects of one type by pledged total / goal, then later deadline, then id."""
    ranked = top_n(_success_candidates(p, today, ptype), _success_order(), n)
    return ranked.select("rank", "id", "name", "email", money(F.col("total")).alias("amount"))


def top_success_per_type(p: Platform, n: int | None = 10, today: str | _dt.date = "2025-07-01") -> DataFrame:
    ranked = top_n_per_group(_success_candidates(p, today, None), ["ptype"], _success_order(), n)
    return ranked.select("ptype", "rank", "id", "name", "email", money(F.col("total")).alias("amount"))


def daily_pledges(backs: DataFrame) -> DataFrame:
    """One row per (project, pledge day): the day's amount and number of pledges."""
    return backs.groupBy("id", "backing").agg(F.sum("amount").alias("day_amount"), F.count(F.lit(1)).alias("pledges"))


def _cumulative(daily: DataFrame) -> DataFrame:
    w = Window.partitionBy("id").orderBy("backing").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("day_amount").over(w))


def goal_reached_on(backs: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project that reaches its goal: the first pledge day on which cumulative pledges reach it."""
    curve = _cumulative(daily_pledges(backs)).join(projects.select("id", "goal", "created"), "id")
    return (
        curve.filter(F.col("cumulative") >= F.col("goal"))
        .groupBy("id", "created")
        .agg(F.min("backing").alias("reached_on"))
        .select("id", "reached_on", F.datediff("reached_on", "created").alias("days"))
    )


def closest_date_goal(p: Platform, today: str | _dt.date = "2025-07-01", projects: DataFrame | None = None) -> DataFrame:
    """Per stored project, days from creation until pledges dated <= today first reached the goal (NULL if never)."""
    projects = p.projects if projects is None else projects
    backs = p.backs.filter(F.col("backing") <= date_lit(today))
    reached = goal_reached_on(backs, projects)
    return projects.select("id").join(reached.select("id", "days"), "id", "left").select("id", F.col("days").cast("int"))


def _popular_candidates(p: Platform, today: str | _dt.date, ptype: str | None) -> DataFrame:
    projects = p.projects.filter(F.col("created") < date_lit(today))
    if ptype is not None:
        projects = projects.filter(F.col("ptype") == ptype)
    days = closest_date_goal(p, today, projects).filter(F.col("days").isNotNull())
    return projects.select("id", "ptype", "name", "email").join(days, "id")


def _popular_order() -> list[Column]:
    return [F.col("days").asc(), F.col("id").asc()]


def find_top_popular(p: Platform, n: int | None = 10, today: str | _dt.date = "2025-07-01", ptype: str = "Games") -> DataFrame:
    """Top n projects of one type that reached their goal fastest after creation."""
    ranked = top_n(_popular_candidates(p, today, ptype), _popular_order(), n)
    return ranked.select("rank", "id", "name", "email", "days")


def top_popular_per_type(p: Platform, n: int | None = 10, today: str | _dt.date = "2025-07-01") -> DataFrame:
    ranked = top_n_per_group(_popular_candidates(p, today, None), ["ptype"], _popular_order(), n)
    return ranked.select("ptype", "rank", "id", "name", "email", "days")


def late_refund_requests(p: Platform, days: int = LATE_REFUND_DAYS) -> DataFrame:
    """Pledges whose refund request came more than ``days`` days after the project deadline."""
    return (
        p.backs.filter(F.col("request").isNotNull())
        .select("email", "id", "request")
        .join(p.projects.select("id", "deadline"), "id")
        .filter(F.col("request") > F.date_add(F.col("deadline"), days))
        .select("email", F.col("id").alias("pid"), "request")
    )


def funding_curve(p: Platform) -> DataFrame:
    """Per (project, pledge day): the day's amount and pledges, the running total, and whether it reached the goal."""
    curve = _cumulative(daily_pledges(p.backs)).join(p.projects.select("id", "goal"), "id")
    return curve.select(
        "id",
        "backing",
        money(F.col("day_amount")).alias("day_amount"),
        "pledges",
        money(F.col("cumulative")).alias("cumulative"),
        (F.col("cumulative") >= F.col("goal")).alias("reached"),
    )


def project_status_snapshot(p: Platform, today: str | _dt.date = "2025-07-01") -> DataFrame:
    """One status line per project as of ``today``."""
    totals = pledge_totals(p.backs)
    days = closest_date_goal(p, today)
    total = F.coalesce(F.col("total"), F.lit(0))
    return (
        p.projects.select("id", "ptype", "goal", "deadline")
        .join(totals, "id", "left")
        .join(days, "id", "left")
        .select(
            "id",
            "ptype",
            "goal",
            money(total).alias("total"),
            F.coalesce(F.col("pledges"), F.lit(0)).cast("bigint").alias("backers"),
            (total >= F.col("goal")).alias("funded"),
            (F.col("deadline") < date_lit(today)).alias("closed"),
            F.coalesce(F.col("requests"), F.lit(0)).cast("bigint").alias("requests"),
            F.col("days").alias("days_to_goal"),
        )
    )


def _typed_backs(p: Platform) -> DataFrame:
    return p.backs.select("email", "id", "amount").join(p.projects.select("id", "ptype"), "id")


def approx_backers_per_type(p: Platform, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Distinct backers per project type: a HyperLogLog estimate, made exact for small types.

    The estimate (relative standard deviation ``rsd``) is a map-side mergeable
    sketch.  Types whose estimate falls under ``exact_below`` plus a safety
    margin of many standard deviations are recounted exactly; only their rows
    take part in the exact distinct count.
    """
    typed = _typed_backs(p)
    est = typed.groupBy("ptype").agg(F.approx_count_distinct("email", rsd).alias("estimate"))
    margin = 1 + 10 * rsd
    small = est.filter(F.col("estimate") < F.lit(int(exact_below * margin) + 1)).select("ptype")
    exact = (
        typed.join(small, "ptype", "left_semi").groupBy("ptype").agg(F.countDistinct("email").alias("exact"))
    )
    return est.join(exact, "ptype", "left").select(
        "ptype", F.coalesce(F.col("exact"), F.col("estimate")).cast("bigint").alias("backers")
    )


def approx_pledge_quantiles_by_type(p: Platform, accuracy: int = 10000) -> DataFrame:
    """Per project type: pledge count and approximate median and 90th percentile of amounts.

    ``percentile_approx`` keeps a mergeable quantile summary per type whose rank
    error is at most N / accuracy.
    """
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return _typed_backs(p).groupBy("ptype").agg(F.count(F.lit(1)).alias("pledges"), q.alias("_q")).select(
        "ptype", "pledges", money(F.col("_q")[0]).alias("p50"), money(F.col("_q")[1]).alias("p90")
    )


def refund_outcomes_by_type(p: Platform, days: int = LATE_REFUND_DAYS) -> DataFrame:
    """Refund decisions per project type and decision month: accepted, rejected, and rejected
    because the request came more than ``days`` days after the deadline."""
    decided = (
        p.refunds.join(p.backs.select(F.col("email"), F.col("id").alias("pid"), "request"), ["email", "pid"])
        .join(p.projects.select(F.col("id").alias("pid"), "ptype", "deadline"), "pid")
        .withColumn("month", F.trunc("date", "month"))
    )
    late = F.col("request") > F.date_add("deadline", days)
    return decided.groupBy("ptype", "month").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.count(F.when(~F.col("accepted"), 1)).alias("rejected"),
        F.count(F.when(~F.col("accepted") & late, 1)).alias("rejected_late"),
    )


def creator_track_record(p: Platform, today: str | _dt.date = "2025-07-01") -> DataFrame:
    """Per creator: projects launched, finished by ``today``, funded among the finished, and the
    median days to goal (pledges dated <= today) over the projects that reached it.

    The median keeps a count per distinct day value, so its memory is bounded by
    the range of days, not by the creator's number of projects.
    """
    status = p.projects.select("id", "email", "goal", "deadline").join(
        p.backs.groupBy("id").agg(F.sum("amount").alias("total")), "id", "left"
    ).join(closest_date_goal(p, today), "id", "left")
    finished = F.col("deadline") < date_lit(today)
    return status.groupBy("email").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count(F.when(finished, 1)).alias("finished"),
        F.count(F.when(finished & (F.coalesce(F.col("total"), F.lit(0)) >= F.col("goal")), 1)).alias("funded"),
        F.median("days").alias("median_days_to_goal"),
    )
