"""Properties on random made-up batches: brute force agrees, partitioning does not matter, no row is lost."""

import datetime as dt
import random
from decimal import Decimal

import scenario
from compare import spark_rows

from crowdspark.operators import analytics as A
from crowdspark.operators import ingest as I
from crowdspark.schema import PLATFORM, RAW_SCHEMAS

D = dt.date


def _random_backs(rng, projects, n):
    rows, seen = [], set()
    while len(rows) < n:
        email, pid = f"u{rng.randint(1, 40)}@example.com", rng.choice(projects)
        if (email, pid) in seen:
            continue
        seen.add((email, pid))
        day = D(2023, 1, 1) + dt.timedelta(days=rng.randint(0, 60))
        rows.append((email, "bronze", pid, day, None, Decimal(rng.randint(1, 400))))
    return rows


def test_days_to_goal_equals_a_plain_loop(spark):
    rng = random.Random(11)
    p = scenario.platform(spark)
    goals = {pid: rng.randint(200, 3000) for pid in range(100, 130)}
    created = {pid: D(2022, 12, 1) + dt.timedelta(days=rng.randint(0, 40)) for pid in goals}
    projects = spark.createDataFrame(
        [(pid, scenario.CREATOR, "Tech", created[pid], f"R{pid}", D(2024, 1, 1), Decimal(g)) for pid, g in goals.items()],
        PLATFORM["projects"].schema,
    )
    backs = _random_backs(rng, list(goals), 400)
    q = p.with_tables(projects=projects, backs=spark.createDataFrame(backs, PLATFORM["backs"].schema))
    today = D(2023, 2, 15)
    got = {r.id: r.days for r in A.closest_date_goal(q, today).collect()}

    want = {}
    for pid, goal in goals.items():
        total, want[pid] = Decimal(0), None
        for _, _, _, day, _, amount in sorted((b for b in backs if b[2] == pid and b[3] <= today), key=lambda b: b[3]):
            total += amount
            if total >= goal:
                want[pid] = (day - created[pid]).days
                break
    assert got == want


def test_verdicts_do_not_depend_on_partitioning(spark):
    rng = random.Random(5)
    p = scenario.platform(spark)
    rows = []
    for seq in range(600):
        n = rng.randint(1, 17)
        pid = rng.choice([11, 12, 13, 41, 42])
        tier = rng.choice(["bronze", "silver", "gold", "Bronze"])  # one made-up tier name that does not exist
        day = D(2024, 5, 1) + dt.timedelta(days=rng.randint(0, 500))
        amount = rng.choice([None, Decimal(0), Decimal(rng.randint(1, 700))])
        rows.append((scenario.b(n), tier, pid, day, None, amount, seq))
    rows += rows[:50]  # resent copies keep their _seq
    raw = spark.createDataFrame(rows, RAW_SCHEMAS["pledges"])
    results = []
    for parts in (1, 3, 8):
        checked = I.ingest_pledges(raw.repartition(parts), p.projects, p.rewards, p.backers)
        verdicts = checked.rows.drop("_row")
        assert verdicts.count() == len(rows)  # accepted and rejected together are the input
        results.append((spark_rows(checked.tables["backs"]), spark_rows(verdicts.groupBy("reason").count())))
    assert results[0] == results[1] == results[2]


def test_no_row_is_lost_when_the_cluster_changes_size(spark, scratch):
    """Scans are cut by the number of cores; executors that join between two reads change the partitions."""
    p = scenario.platform(spark)
    rows = [(scenario.b(1 + n % 17), "bronze", 20, D(2024, 6, 1), None, Decimal(9), n // 2) for n in range(400)]
    spark.createDataFrame(rows, RAW_SCHEMAS["pledges"]).repartition(8).write.parquet(f"{scratch}/pledges")
    cores = "spark.sql.leafNodeDefaultParallelism"
    try:
        spark.conf.set(cores, "2")
        checked = I.ingest_pledges(spark.read.parquet(f"{scratch}/pledges"), p.projects, p.rewards, p.backers)
        spark.conf.set(cores, "8")
        assert checked.tables["backs"].count() == 17
    finally:
        spark.conf.unset(cores)
