"""The quality classifier on invented good and bad texts."""

import random

import pytest
from pyspark.sql import functions as F

from crowdspark.llm import quality


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(400)]
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randint(5, 80))
        if i % 3 == 0:
            text = [w + rng.choice(["***", "&&&"]) for w in text]
        rows.append((i, " ".join(text), "x", int(i % 3 != 0)))
    rows += [(1000, "", "x", None), (1001, None, "x", None), (1002, "word " * 100_000, "x", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string, quality int")
    return df.drop("quality"), df.select("doc_id", "quality")


def test_held_out_documents_are_told_apart(tables):
    documents, labels = tables
    model = quality.fit(documents, labels.filter("doc_id % 5 > 0"))
    scored = quality.score(documents, model).join(labels, "doc_id").collect()
    assert len(scored) == 603
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.quality is not None and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in held) >= 0.95 * len(held)
    assert len({r.score for r in scored if r.doc_id in (1000, 1001)}) == 1


def test_without_labels_or_documents(tables):
    documents, labels = tables
    model = quality.fit(documents, labels.limit(0))
    assert {r.score for r in quality.score(documents.limit(5), model).collect()} == {0.5}
    assert quality.score(documents.limit(0), quality.fit(documents.limit(0), labels)).count() == 0


def test_labels_change_nothing_but_what_is_learned(tables):
    documents, labels = tables
    flipped = labels.withColumn("quality", F.when(F.col("doc_id") % 5 == 0, 1 - F.col("quality")).otherwise(F.col("quality")))
    scores = [
        quality.score(documents, quality.fit(documents, some.filter("doc_id % 5 > 0"))).orderBy("doc_id").collect()
        for some in (labels, flipped)
    ]
    assert scores[0] == scores[1]
