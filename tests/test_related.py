"""Related projects against all pairs, however few projects make a backer an active one."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F

from crowdspark.operators.related import related_projects
from crowdspark.plans import jobs


def all_pairs(backs, k):
    backers = {}
    for pid, email in backs:
        backers.setdefault(pid, set()).add(email)
    near = {pid: [] for pid in backers}
    for a, b in combinations(backers, 2):
        if shared := len(backers[a] & backers[b]):
            similarity = shared / len(backers[a] | backers[b])
            near[a].append((-similarity, b, shared))
            near[b].append((-similarity, a, shared))
    return {
        (pid, rank, other, shared, -similarity)
        for pid, found in near.items()
        for rank, (similarity, other, shared) in enumerate(sorted(found)[:k], 1)
    }


@pytest.mark.parametrize("k, active", [(10, 1000), (10, 5), (3, 12), (2, 1), (3, 0)])
def test_related_projects_equal_all_pairs(spark, small_dir, k, active):
    p = jobs.state(spark, small_dir)
    backs = [(r.id, r.email) for r in p.backs.select("id", "email").collect()]
    found = related_projects(p, k, active).collect()
    assert len(found) == len({(r.id, r.rank) for r in found})
    assert {tuple(r) for r in found} == all_pairs(backs, k)


@pytest.mark.parametrize("popular, listed", [(0, 0), (15, 100), (15, 10**6), (1000, 500), (1000, 10**6)])
def test_popular_projects_and_long_lists(spark, small_dir, popular, listed):
    p = jobs.state(spark, small_dir)
    backs = [(r.id, r.email) for r in p.backs.select("id", "email").collect()]
    found = related_projects(p, 4, popular=popular, listed=listed)
    assert {tuple(r) for r in found.collect()} == all_pairs(backs, 4)


def test_no_pledges(spark, small_dir):
    p = jobs.state(spark, small_dir)
    assert related_projects(p.with_tables(backs=p.backs.filter(F.lit(False)))).count() == 0
