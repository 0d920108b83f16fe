"""Placement, chat formatting and byte-pair encoding, against plain Python or the tokenizers library."""

import hashlib
import os
import random
from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crowdspark.llm import bpe, chat, placement


def test_shards_own_equally_many_slots_and_keep_most_when_one_leaves():
    names = [f"s{i}" for i in range(10)]
    table = placement.fill_table(names, 1009)
    assert set(Counter(table).values()) == {100, 101}
    fewer = placement.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.2 * 1009


@pytest.mark.parametrize("shards, size", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_tables_that_cannot_be_filled_are_refused(shards, size):
    with pytest.raises(ValueError, match="must be"):
        placement.fill_table(shards, size)


def test_every_row_is_placed_by_its_key(spark):
    rows = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "id long, shard string")
    placed = placement.place(rows, "id", ["a", "b", "c"], 101).collect()
    assert len(placed) == 3
    assert len({r.shard for r in placed if r.id == 1}) == 1
    assert placement.place(rows.limit(0), "id", ["a"], 101).count() == 0


def test_conversations_come_back_as_they_were(spark):
    # Made-up turns; some contain the control strings of this and other templates.
    odd = ["", None, "<|end|>", r"<\|text|>", r"<\\|next|>", "<", "|x", "a\n\nb", "</s>[INST] ok [/INST]", "<|start|>user"]
    rng = random.Random(3)
    turns = [
        (conv, turn, rng.choice(["user", "assistant", "<|text|>", None]), rng.choice(odd))
        for conv in (1, 2, 3, None)
        for turn in range(12)
    ]
    turns += [(4, 0, "assistant", None), (5, None, "user", "no turn number"), (5, 1, "user", "x"), (5, 1, "user", "x")]
    shuffled = rng.sample(turns, len(turns))
    df = spark.createDataFrame([(*t, 7) for t in shuffled], "conv_id long, turn int, role string, text string, turns int")
    found = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    assert len(found) == 6
    for conv, row in found.items():
        expected = sorted(
            ((-1 if t is None else t, r or "", x or "") for c, t, r, x in turns if c == conv),
        )
        told = "".join(f"{r}\n{x}\n" for _, r, x in expected)
        learned = "".join(x for _, r, x in expected if r == "assistant")
        assert row.n_turns == len(expected)
        assert row.turns_sha256 == hashlib.sha256(told.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_adjacent_turns_of_one_role_share_a_block(spark):
    df = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c")], "conv_id int, turn int, role string, text string")
    row = chat.format_conversations(df).first()
    assert row.formatted == "<|start|>user<|text|>a<|next|>b<|end|><|start|>assistant<|text|>c<|end|>"
    assert [s.text for s in row.segments if s.loss] == ["c"]


def test_encoding_equals_the_library(spark):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    parts = ["a", "aa", " ", "  ", "\n", "'s", "é", "日本", "!!", "12", "<|endoftext|>", "\xa0", "\t", " the", "🙂", "'ll", "ing"]
    texts = ["", "the " * 5000, "x" * 3000, *("".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(800))]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None])], "doc_id long, text string, ids int")
    found = {r.doc_id: r for r in bpe.encode_documents(df, path).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False) == text
    assert found[len(texts)].ids == []
    digest = bpe.encoding_digests(df, path).filter("doc_id = 1").first()
    ids = ",".join(map(str, found[1].ids))
    assert (digest.n_tokens, digest.ids_sha256) == (len(found[1].ids), hashlib.sha256(ids.encode()).hexdigest())
    assert bpe.encode_documents(df.limit(0), path).count() == 0
    assert os.path.dirname(path) == os.environ["TOKENIZER_DIR"]


def test_decoding_replaces_broken_characters():
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as f:
        pairs = bpe.vocabulary(f.read())
    ids = library.encode("日本 🙂 é").ids
    lists = [ids[:1], ids[1:], [], ids, ids[::-1]]
    assert pairs.decode(pa.array(lists, pa.list_(pa.int32()))).to_pylist() == [
        library.decode(x, skip_special_tokens=False) for x in lists
    ]
