"""Exact search against a plain loop over all pairs."""

import math
import random

import pytest

from crowdspark.llm import search


def brute_force(queries, vectors, k):
    def whole(v):
        return None if v is None or any(x is None or not math.isfinite(x) for x in v) else [math.floor(1024 * x) for x in v]

    out = set()
    for query_id in {i for i, _ in queries if i is not None}:
        asking = min((v for i, v in queries if i == query_id and whole(v) is not None), default=None)
        if asking is None:
            continue
        scores = []
        for vec_id, v in vectors:
            if vec_id not in (None, query_id) and whole(v) is not None:
                score = sum(a * b for a, b in zip(whole(asking), whole(v)))
                scores.append((-max(-(2**63), min(2**63 - 1, score)), vec_id))
        out |= {(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 0.3) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 360)]  # equal vectors, so equal scores
    rows += [(400, None), (401, []), (402, [1.0, None]), (403, [math.nan] * 8), (404, [math.inf] * 8), (None, [0.5] * 8)]
    return rows + [(405, [0.5] * 3), (406, [0.0] * 8), (407, [-1.0] * 12)]


def found(spark, queries, vectors, k):
    kind = "vec_id long, embedding array<float>, score string"
    queries, vectors = (spark.createDataFrame([(*r, "x") for r in t], kind) for t in (queries, vectors))
    out = search.top_k(queries, vectors, k)
    assert out.columns == ["query_id", "rank", "vec_id", "score"]
    rows = [tuple(r) for r in out.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def as_floats(rows):
    import numpy as np

    return [(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]


@pytest.mark.parametrize("sizes", [(4096, 4096, 256, 64), (7, 20, 3, 2)])
def test_search_equals_a_loop_over_all_pairs(spark, rows, monkeypatch, sizes):
    for name, size in zip(("BLOCK", "SHARD", "ROWS", "FAN"), sizes, strict=True):
        monkeypatch.setattr(search, name, size)
    rows = as_floats(rows)
    queries = [r for r in rows if r[0] is not None and r[0] % 10 in (0, 5)]
    assert found(spark, queries, rows, 10) == brute_force(queries, rows, 10)


def test_large_components_and_few_vectors(spark):
    rows = as_floats([(1, [3e30, 1.0]), (2, [-2e30, 5.0]), (3, [1e9, 7e8]), (4, [1e9, 7e8])])
    assert found(spark, rows, rows, 10) == brute_force(rows, rows, 10)
    assert found(spark, rows, rows[:1], 2) == brute_force(rows, rows[:1], 2)
    assert found(spark, rows, [], 2) == found(spark, [], rows, 2) == set()
