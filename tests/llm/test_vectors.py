"""Links between embeddings, against brute force."""

import numpy as np

from crowdspark.llm import vectors


def made(seed=5, n=700, size=16):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(60, size))
    points = centres[rng.integers(0, 60, n)] + rng.normal(size=(n, size)) * rng.choice([0.02, 0.2, 0.6], (n, 1))
    points[100:140] = points[100]  # copies
    points[200:400] = points[200] + rng.normal(size=(200, size)) * 0.05  # a large group
    return points.astype(np.float32)


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    points = made()
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [float("inf")] * 16, [], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i, p.tolist(), i) for i, p in enumerate(points)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int")
    unit = points.astype(float) / np.linalg.norm(points.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, True)
    first = np.arange(len(points))
    for _ in range(len(points)):
        first = np.array([first[row].min() for row in linked])
    for shard, queries in ((8192, 4096), (150, 64)):
        monkeypatch.setattr(vectors, "SHARD", shard)
        monkeypatch.setattr(vectors, "QUERIES", queries)
        found = {r.vec_id: r for r in vectors.near_duplicates(df).collect()}
        assert len(found) == len(rows)
        counts = np.array([found[i].n_links for i in range(len(points))])
        assert (counts <= linked.sum(axis=1) - 1).all()
        assert counts.sum() >= 0.99 * (linked.sum() - len(points))
        assert np.mean([found[i].component_id == first[i] for i in range(len(points))]) >= 0.99
        assert all(found[i].n_links == 0 and found[i].kept for i in range(1000, 1006))
        assert (found[1007].component_id, found[1007].n_links, found[1007].kept) == (1006, 1, False)
    assert vectors.near_duplicates(df.limit(0)).count() == 0


def test_beams_find_what_a_full_scan_finds():
    points = made(n=3000)
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    query, node = vectors.find_links(unit.astype(float), unit.astype(float), vectors.Graph(unit), 0.95)
    assert len(query) >= 0.99 * (unit.astype(float) @ unit.T.astype(float) >= 0.95).sum()
