"""Benchmark passages planted in invented documents."""

import random
from itertools import combinations

import pytest

from crowdspark.llm import decontaminate

RNG = random.Random(7)


def prose(n):
    return ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 5))) for _ in range(n)]


@pytest.fixture(scope="module")
def found(spark):
    items = {0: prose(40), 1: prose(15), 2: prose(8), 3: prose(3)}
    changed = [w if i % 6 != 3 else "changed" for i, w in enumerate(items[0])]
    docs = {
        1: " ".join(prose(50) + items[0] + prose(9)),
        2: " ".join(prose(5) + changed + prose(5)),
        3: "\n ".join(items[1]).upper(),
        4: " ".join(prose(9) + items[2]),
        5: " ".join(items[0][:9] + prose(60)),
        6: " ".join(prose(20_000) + items[0][10:30]),
        7: " ".join(items[0][20:]),
        8: " ".join(prose(300)),
        9: " ".join(items[3]),
        10: "",
        11: None,
        12: " ".join(["same"] * 500),
    }
    documents = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(
        [(k, " ".join(v)) for k, v in items.items()] + [(0, " ".join(items[0])), (4, None), (5, "")], "item_id int, text string"
    )
    return documents, benchmark


EXPECTED = {(1, 0, 50), (2, 0, 5), (3, 1, 0), (4, 2, 9), (6, 0, 19_990), (7, 0, -20)}


def test_planted_passages_are_found_and_other_texts_left_alone(found):
    assert {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.overlaps(*found).collect()} == EXPECTED


def test_a_large_benchmark_is_shuffled_with_the_same_result(found, monkeypatch):
    monkeypatch.setattr(decontaminate, "BROADCAST_HASHES", 3)
    assert {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.overlaps(*found).collect()} == EXPECTED


def test_empty_tables(found):
    documents, benchmark = found
    assert decontaminate.overlaps(documents.limit(0), benchmark).count() == 0
    assert decontaminate.overlaps(documents, benchmark.limit(0)).count() == 0


def test_short_items_are_found_whichever_words_were_replaced(spark):
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in range(5, 13)}
    docs = [
        (n, " ".join(["before"] * 3 + ["other" if i in gone else w for i, w in enumerate(item)] + ["after"]))
        for n, item in items.items()
        for gone in combinations(range(n), n // 5)
    ]
    documents = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontaminate.overlaps(documents, benchmark).collect()}
    assert found == {(k, n, 3) for k, (n, _) in enumerate(docs)}
