"""Differences between sources against exact counts in dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crowdspark.llm import divergence


def brute_force(documents, least, top):
    seen, counts, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in documents:
        text, lang, source = (x or "" for x in (text, lang, source))
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        groups.add((lang, source))
        seen[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        sources = [s for g, s in groups if g == lang]
        counts[lang, None] = sum((counts[lang, s] for s in sources), Counter())
        share = {}
        for s in [*sources, None]:
            total = sum(counts[lang, s][t] for t in kept) + 5 * len(kept)
            share[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 5) // total for t in kept}
        for s in sources:
            pair = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            term = [(share[None][t] - share[s][t], t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > share[None][t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeéß🙂", k=rng.randint(1, 3))) for _ in range(60)]
    rows = [(None, None, None), ("", "aa", "s1"), ("1 2, 3", "bb", "s1"), ("rare words", "bb", None), ("x", "", "s2")]
    for _ in range(400):
        lang, source = rng.choice(["en", "de", None]), rng.choice(["s1", "s1", "s1", "s2", "s3", "é", "Z", None])
        text = "".join(rng.choice([w, w.upper(), w.title()]) + rng.choice([" ", "-", "7", "\n"]) for w in rng.choices(words, k=rng.randint(0, 40)))
        rows.append((text, lang, source))
    return rows


@pytest.mark.parametrize("held, cells", [(400_000, 1 << 21), (50, 40)])
def test_divergences_equal_exact_counts(spark, documents, monkeypatch, held, cells):
    monkeypatch.setattr(divergence, "HELD", held)
    monkeypatch.setattr(divergence, "CELLS", cells)
    df = spark.createDataFrame([(*r, "x") for r in documents], "text string, lang string, source string, term string")
    rows = [tuple(r) for r in divergence.source_divergences(df, least=30, top=7).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == brute_force(documents, 30, 7)


def test_no_documents(spark):
    df = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergences(df).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts, totals = [0, 10**12 + 7, 8 * 10**15], 8 * 10**15
    exact = [1 + 10**9 * (n + 5) // (totals + 5 * 3) for n in counts]
    assert divergence.shares(np.array(counts), totals, 3).tolist() == exact
