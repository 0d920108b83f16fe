"""Periodic runs against a search of every period at every place."""

import random

import pytest

from crowdspark.llm import periods


def brute_force(words):
    runs = {}
    for period in range(1, len(words) // periods.TIMES + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(periods.LEAST, periods.TIMES * period):
                runs.setdefault((start, length), period)  # the smallest comes first
            start = end + 1
    found = sorted((start, length, period) for (start, length), period in runs.items())
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return found, " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2)
    texts = ["", None, " \n ", "a", "a " * 23, "a " * 24, "A a " * 12, "a b " * 12, "one two three four five six seven eight " * 3]
    for n in range(250):
        words = []
        for _ in range(rng.randint(1, 5)):
            unit = rng.choices("abcdé🙂", k=rng.choice([1, 2, 3, 5, 8, 9, 16, 17, 33, 60]))
            if rng.random() < 0.4:
                unit = unit * 2 + rng.choices("ab", k=1)  # repeats inside the period
            words += (unit * 9)[: rng.randint(1, 4 * len(unit) + 20)]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    return texts


@pytest.mark.parametrize("piece", [1 << 20, 5])
def test_runs_equal_a_search_of_every_period(spark, texts, monkeypatch, piece):
    monkeypatch.setattr(periods, "PIECE", piece)
    for text in texts:
        words, names = periods.numbered_words((text or "").encode())
        runs = periods.find_runs(words)
        assert (runs, periods.collapsed(words, names, runs).decode()) == brute_force((text or "").split())


def test_documents(spark, texts):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, "a", "y")], "doc_id long, text string, runs string")
    rows = periods.periodic_runs(df).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert ([tuple(r) for r in row.runs], row.collapsed) == brute_force((texts[row.doc_id] or "").split())
    best = {r.doc_id: (r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periods.run_digests(df).collect()}
    assert best[0] == (0, None, None, None, None)
    assert best[5] == (1, 0, 24, 1, 24_000)
    assert periods.periodic_runs(df.limit(0)).count() == 0


def test_a_long_text_of_one_word(spark):
    words, _ = periods.numbered_words(b"so " * 300_000)
    assert periods.find_runs(words) == [(0, 300_000, 1)]
