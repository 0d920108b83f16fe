"""Distributed numbering against a plain sort, and the approximate reports against exact counts."""

import math
import random
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from crowdspark.functions.rules import ratio_key
from crowdspark.operators import analytics as A
from crowdspark.operators.ranking import number_rows, top_n, top_n_per_group
from crowdspark.plans import jobs


def test_number_rows_is_dense_and_ordered(spark):
    rng = random.Random(7)
    # Group 0 holds about half of the rows, like a hot project type.
    rows = [(i, 0 if rng.random() < 0.5 else rng.randint(1, 50), rng.random()) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, g long, v double").repartition(7)
    got = {r.id: r.rank for r in number_rows(df, [F.col("v").desc(), F.col("id")]).collect()}
    want = {row[0]: i + 1 for i, row in enumerate(sorted(rows, key=lambda r: (-r[2], r[0])))}
    assert got == want
    top = [r.id for r in top_n(df, [F.col("v").desc(), F.col("id")], 5).orderBy("rank").collect()]
    assert top == [row[0] for row in sorted(rows, key=lambda r: (-r[2], r[0]))[:5]]
    per = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 3).collect()
    by_group = {}
    for row in sorted(rows, key=lambda r: (-r[2], r[0])):
        by_group.setdefault(row[1], []).append(row[0])
    assert {(r.g, r.rank, r.id) for r in per} == {(g, i + 1, x) for g, ids in by_group.items() for i, x in enumerate(ids[:3])}
    every = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], None).collect()
    assert {(r.g, r.rank, r.id) for r in every} == {(g, i + 1, x) for g, ids in by_group.items() for i, x in enumerate(ids)}


def test_approx_backers_within_bounds(spark, small_dir):
    p = jobs.state(spark, small_dir)
    typed = p.backs.join(p.projects.select("id", "ptype"), "id")
    exact = {r.ptype: r.n for r in typed.groupBy("ptype").agg(F.countDistinct("email").alias("n")).collect()}
    got = {r.ptype: r.backers for r in A.approx_backers_per_type(p).collect()}
    assert set(got) == set(exact)
    for t, n in exact.items():
        if n < 1000:
            assert got[t] == n
        else:
            assert abs(got[t] - n) <= 0.05 * n


def test_approx_quantiles_rank_error(spark, small_dir):
    p = jobs.state(spark, small_dir)
    typed = p.backs.join(p.projects.select("id", "ptype"), "id").select("ptype", "amount")
    amounts = {}
    for r in typed.collect():
        amounts.setdefault(r.ptype, []).append(r.amount)
    for r in A.approx_pledge_quantiles_by_type(p).collect():
        values = sorted(amounts[r.ptype])
        n = len(values)
        assert r.pledges == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, "the estimate is an amount that occurs"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_ratio_key_orders_fractions_exactly(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        g = rng.choice([rng.randint(1, 10**4), rng.randint(1, 10**12), rng.randint(10**15, 10**18 - 1)])
        t = rng.choice([rng.randint(1, 10**6), g * rng.randint(1, 5), g + rng.choice([-1, 1]), rng.randint(1, 10**20)])
        rows.append((i, Decimal(t) / 100, Decimal(g) / 100))
    for j in range(100):  # neighbouring fractions with denominators near 10^17 cents
        g = 10**17 + j
        rows += [(10000 + j, Decimal(g - 1) / 100, Decimal(g) / 100), (20000 + j, Decimal(g) / 100, Decimal(g + 1) / 100)]
    df = spark.createDataFrame(rows, "id long, total decimal(28,2), goal decimal(18,2)")
    got = [r.id for r in df.orderBy(ratio_key("total", "goal").desc(), F.col("id")).collect()]
    want = [r[0] for r in sorted(rows, key=lambda r: (-Fraction(int(r[1] * 100), int(r[2] * 100)), r[0]))]
    assert got == want
