"""Near duplicates and components, against brute force."""

import random

import pytest

from crowdspark.llm import minhash
from crowdspark.llm.components import components


def least_reachable(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(4)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 230)] + [(5, 5), (230, 159)]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    df = spark.createDataFrame([*edges, *edges[:9], (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(df).collect()}
    real = [(a, b) for a, b in edges if a != b]
    assert found == least_reachable({n for e in real for n in e}, real)
    assert components(df.limit(0)).count() == 0


def shingle_set(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)

    def prose(n):
        return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 5))) for _ in range(n)]

    found = ["", None, "  \n", "one", "One", "one two", "one  TWO", "one two three", " ".join(prose(20_000))]
    for _ in range(25):
        words = prose(rng.choice([8, 60, 200]))
        found.append(" ".join(words))
        for _ in range(rng.randint(0, 6)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = prose(1)[0]
            found.append(rng.choice([" ", "\n"]).join(copy))
    words = prose(150)  # a large group, each member with changes of its own
    for _ in range(60):
        copy = list(words)
        for _ in range(3):
            copy[rng.randrange(150)] = prose(1)[0]
        found.append(" ".join(copy))
    return found


@pytest.mark.parametrize("size, threshold", [(3, 0.85), (5, 0.8)])
def test_components_equal_those_of_all_pairs(spark, texts, size, threshold):
    sets = [shingle_set(t, size) for t in texts]
    links = [
        (i, j)
        for i in range(len(sets))
        for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= round(100 * threshold) * len(sets[i] | sets[j])
    ]
    expected = least_reachable(range(len(texts)), links)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, same string")
    for row in minhash.near_duplicates(df, size, threshold).collect():
        assert row.n_shingles == len(sets[row.doc_id])
        assert row.component_id == expected[row.doc_id]
        assert row.kept == (row.doc_id == row.component_id)


def test_a_family_split_into_blocks_gives_the_same(spark, texts, monkeypatch):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = sorted(minhash.near_duplicates(df, 3, 0.9).collect())
    monkeypatch.setattr(minhash, "BLOCK", 7)
    assert sorted(minhash.near_duplicates(df, 3, 0.9).collect()) == whole


def test_no_documents(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(df).count() == 0


def test_similar_signatures_survive_and_others_are_dropped_early():
    fewest = minhash.fewest_matches(0.85)
    assert fewest == sorted(fewest)
    assert 0 < fewest[0] < 0.85 * minhash.BATCH
    assert 0.5 * 100 < fewest[-1] < 0.85 * 100
