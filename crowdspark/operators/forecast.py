"""Forecasts for running projects, learned from finished ones."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.functions.rules import date_lit
from crowdspark.operators.analytics import goal_reached_on, pledge_velocity
from crowdspark.operators.validate import written
from crowdspark.sources.store import Platform

WEEK = 7
#: What the first week tells about a project.
SIGNS = {
    "quiet": "double(pledges = 0)",
    "raised": "if(pledges = 0, 0, ln(double(amount) / double(goal)))",
    "backing": "ln(1 + pledges)",
    "size": "ln(double(goal))",
    "time": "ln(length)",
}


def first_weeks(p: Platform) -> DataFrame:
    """Projects that are still open and short of their goal after a week: dates, ``length`` in days, and ``signs``."""
    week = p.projects.select("id", "created", "deadline", "goal").join(pledge_velocity(p, WEEK), "id")
    running = week.filter((F.col("deadline") >= F.date_add("created", WEEK)) & (F.col("amount") < F.col("goal")))
    running = running.withColumn("length", F.datediff("deadline", "created").cast("double"))
    signs = running.select("id", "created", "deadline", "length", *(F.expr(e).alias(name) for name, e in SIGNS.items()))
    return VectorAssembler(inputCols=list(SIGNS), outputCol="signs").transform(signs).drop(*SIGNS)


def forecast_days_to_goal(p: Platform, today: str | _dt.date) -> DataFrame:
    """Per project that starts ``today`` or later: the ``chance`` to reach its goal, and in how many ``days`` if it does.

    Both follow from the project's first week; later pledges never matter.  A logistic regression learns the
    chance from all projects that ended before ``today``, whether or not they reached their goal, and a linear one
    learns from those that did which part of their time it took.  Spark adds up what both need over the
    projects.  If all finished projects fared alike, the chance is theirs (0.5 if there are none); if none
    reached its goal, ``days`` is half of the project's time.
    """
    now = date_lit(today)
    weeks = written(first_weeks(p), "weeks")  # finished and new projects both read it
    past = weeks.filter(F.col("deadline") < now)
    reached = goal_reached_on(p.backs, p.projects.filter(F.col("deadline") < now)).select("id", "days")
    past = past.join(reached, "id", "left").withColumns(
        {"funded": F.col("days").isNotNull().cast("double"), "part": F.ln(F.col("days") / F.col("length"))}
    )
    past = written(past.select("signs", "funded", "part"), "finished")  # both regressions read it many times
    n, funded = past.agg(F.count("*"), F.sum("funded")).first()
    new = weeks.filter(F.col("created") >= now)

    chance, part = F.lit(funded / n if n else 0.5), F.lit(0.5)
    if n and 0 < funded < n:
        expand = PolynomialExpansion(degree=2, inputCol="signs", outputCol="features")
        model = LogisticRegression(labelCol="funded", regParam=1 / n, predictionCol="_kind", rawPredictionCol="_raw")
        new = Pipeline(stages=[expand, model]).fit(past).transform(new)
        chance = vector_to_array("probability")[1]
    if funded:
        model = LinearRegression(featuresCol="signs", labelCol="part", regParam=1 / funded, predictionCol="_part", solver="normal")
        new = model.fit(past.filter("funded = 1")).transform(new)
        part = F.exp("_part")
    days = F.greatest(F.lit(float(WEEK)), F.least("length", part * F.col("length")))
    return new.select("id", chance.alias("chance"), days.alias("days"))
