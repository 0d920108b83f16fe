"""Removal of repeated passages, against brute force."""

import random

import pytest

from crowdspark.llm import repeats


def brute_force(texts):
    seen, out = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - repeats.LENGTH + 1):
            window = data[at : at + repeats.LENGTH]
            if window in seen:
                gone[at : at + repeats.LENGTH] = b"\1" * repeats.LENGTH
            seen.add(window)
        spans = len([s for s in bytes(gone).split(b"\0") if s])
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone, strict=True) if not g))
    return out


def made_texts():
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choices("abc éß🙂", k=n))

    shared = [prose(rng.choice([60, 99, 100, 101, 150, 400])) for _ in range(12)]
    texts = ["", None, "x" * 99, "y" * 100, "z" * 101, "z" * 5000, "ab" * 900, shared[3] * 3]
    texts += ["".join(rng.choice([prose(rng.randint(0, 200)), rng.choice(shared)]) for _ in range(6)) for _ in range(120)]
    texts += [texts[20]] * 30 + [texts[21][:500] + prose(3) + texts[21][500:]]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("crowded", [1, 100, 10**9])  # none, some or all windows are dealt one by one
def test_result_equals_brute_force_however_runs_are_dealt(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = made_texts()
    expected = brute_force(texts)
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("1", "8", "60"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = repeats.without_repeats(df).collect()
            assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert repeats.without_repeats(df.limit(0)).count() == 0


def test_words_said_over_and_over_in_one_text_only(spark):
    rng = random.Random(9)

    def prose(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    texts = [prose(rng.randint(0, 150)) + prose(size) * (400 // size + 2) + prose(rng.randint(0, 150)) for size in range(1, 90)]
    line = prose(40)
    texts += [line + prose(30) + line + prose(50) + line, (prose(20) * 9 + prose(5)) * 3, "q" * 101]
    texts = dict(enumerate(texts))
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = repeats.without_repeats(df).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == brute_force(texts)


def test_repeated_rows_are_one_document(spark):
    rng = random.Random(4)
    texts = {i: "".join(rng.choices("abcdefgh ", k=300)) for i in range(5)} | {5: None}
    df = spark.createDataFrame([*texts.items(), (2, texts[2]), (2, texts[2]), (5, None)], "doc_id long, text string")
    found = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(df).collect())
    assert found == [(i, *row) for i, row in brute_force(texts).items()]
