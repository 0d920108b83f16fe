"""A small platform built around the boundaries of its rules, as of 2025-07-01.

All people, projects and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from crowdspark.schema import PLATFORM
from crowdspark.sources.store import Platform

D = dt.date
TODAY = D(2025, 7, 1)
CREATOR = "maker@example.com"
TIERS = {"bronze": 5, "silver": 120, "gold": 300}
BACKERS = range(1, 18)
FUNDER = 8  # pays what makes a project succeed; never verified
UNVERIFIED = (7, FUNDER)
OPEN = 20  # a project without pledges


def b(n: int) -> str:
    return f"b{n:02d}@example.com"


# id: (type, created, deadline, goal)
PROJECTS = {
    # Deadlines 1 to 30 days back count as recent, today's and one 31 days back don't.
    11: ("Games", D(2025, 1, 1), D(2025, 6, 30), 1000),
    12: ("Games", D(2025, 1, 1), D(2025, 6, 1), 1000),
    13: ("Film", D(2025, 1, 1), D(2025, 6, 15), 1000),
    14: ("Film", D(2025, 1, 1), D(2025, 6, 15), 1000),
    15: ("Craft", D(2025, 1, 1), D(2025, 6, 15), 1000),
    16: ("Games", D(2025, 1, 1), D(2025, 6, 15), 1000),
    17: ("Craft", D(2025, 1, 1), D(2025, 7, 1), 1000),
    18: ("Craft", D(2025, 1, 1), D(2025, 5, 31), 1000),
    19: ("Craft", D(2025, 1, 1), D(2025, 6, 15), 1000),
    OPEN: ("Craft", D(2024, 3, 1), D(2025, 12, 31), 700),
    21: ("Craft", D(2024, 3, 1), D(2025, 12, 31), 700),
    22: ("Craft", D(2024, 3, 1), D(2025, 12, 31), 700),
    # Three of these reach one and a half times their goal.
    31: ("Music", D(2024, 10, 1), D(2025, 1, 10), 200),
    32: ("Music", D(2024, 10, 1), D(2025, 2, 10), 400),
    33: ("Music", D(2024, 10, 1), D(2025, 2, 10), 100),
    34: ("Music", D(2024, 10, 1), D(2025, 7, 1), 100),
    35: ("Music", D(2024, 10, 1), D(2025, 7, 2), 100),
    # For refunds: the first is funded, the second not.
    41: ("Books", D(2024, 6, 1), D(2024, 12, 31), 500),
    42: ("Books", D(2024, 6, 1), D(2024, 12, 31), 500),
}


def _pledges() -> list[tuple]:
    """(backer, project, day, request, amount)"""
    day = D(2025, 2, 1)
    rows = [(FUNDER, pid, day, None, 2000) for pid in (11, 12, 13, 14, 16, 17, 18)]
    rows += [(FUNDER, 15, day, None, 980), (FUNDER, 19, day, None, "989.99")]  # exactly the goal; a cent short
    rows += [(1, pid, day, None, 10) for pid in (11, 12, 13, 14, 15)]  # five projects of three types
    rows += [(2, pid, day, None, 10) for pid in (11, 12, 13, 15, 17, 18, 19)]  # only four count
    rows += [(3, pid, day, None, 10) for pid in (11, 12, 13, 14, 16)]  # five projects, but two types
    rows += [(4, 11, day, None, 700), (4, 12, day, None, 800)]
    rows += [(5, 11, day, None, 700), (5, 12, day, None, "799.99")]
    rows += [(6, 13, day, D(2025, 6, 1), 1500), (9, 13, day, D(2025, 5, 31), 1500), (7, 13, day, None, 1500)]
    start = D(2024, 10, 1)
    rows += [
        (pid_backer, pid, start + dt.timedelta(days), None, amount)
        for pid, pid_backer, days, amount in [
            (31, 10, 3, 100), (31, 11, 9, 200), (32, 10, 0, 600), (33, 10, 9, 150), (34, 10, 40, 400), (35, 10, 2, 500),
        ]
    ]
    # Requests 90, 91 and 92 days after the deadline, one soon after it, and none.
    requests = {10: D(2025, 3, 31), 11: D(2025, 4, 1), 12: D(2025, 4, 2), 13: None, 14: D(2025, 1, 15), 15: D(2025, 1, 15)}
    rows += [(n, 41, D(2024, 7, 1), request, 100) for n, request in requests.items()]
    return [*rows, (13, 42, D(2024, 7, 1), None, 100)]


def platform(spark) -> Platform:
    def df(name, rows):
        return spark.createDataFrame(rows, PLATFORM[name].schema)

    users = [(b(n), f"Backer {n}", f"tok-{n}", None) for n in BACKERS] + [(CREATOR, "Maker", "tok-m", None)]
    return Platform(
        employees=df("employees", [(i, f"Employee {i}", Decimal(4000 + i)) for i in (1, 2, 3)]),
        users=df("users", users),
        verifies=df("verifies", [(b(n), 1, TODAY if n == 1 else D(2024, 5, n)) for n in BACKERS if n not in UNVERIFIED]),
        backers=df("backers", [(b(n), "Main St", "1", "12345", "Norland") for n in BACKERS]),
        creators=df("creators", [(CREATOR, "Norland")]),
        project_types=df("project_types", [(t, 1) for t in sorted({v[0] for v in PROJECTS.values()})]),
        projects=df(
            "projects",
            [(pid, CREATOR, t, created, f"Project {pid}", end, Decimal(goal)) for pid, (t, created, end, goal) in PROJECTS.items()],
        ),
        updates=df("updates", []),
        rewards=df("rewards", [(name, pid, Decimal(least)) for pid in PROJECTS for name, least in TIERS.items()]),
        backs=df("backs", [(b(n), "bronze", pid, day, request, Decimal(amount)) for n, pid, day, request, amount in _pledges()]),
        refunds=df("refunds", []),
    )
