"""Byte-pair encoding and decoding by dynamic programming over prefixes.

The encoding of a prefix of a word is unique, so it is enough to store its last
token.  Tokens that end at a position come from an automaton over the vocabulary.
Exactly one of them can follow the last token of the prefix before it: the one for
which no merge would cross the seam between the two.  Following the stored tokens
back from the end gives the ids that merging pairs by rank would give.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
TWO_SPACES = regex.compile(r"\s\s")
#: Entries that a memo holds before it starts afresh: about 50 MB.
MEMO_SIZE = 250_000


def printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Memo(dict):
    """Remembers what ``make`` returns; starts afresh when it is full."""

    def __init__(self, make):
        super().__init__()
        self.make = make

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= MEMO_SIZE:
            self.clear()
        self[key] = value
        return value


class BytePairs:
    """A byte-level vocabulary with its merges, read from a ``tokenizers`` JSON file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        byte = printable_bytes()
        ids = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items()
               if all(c in byte for c in token)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        text = {i: t for t, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        self.tokens = pa.array([text.get(i) for i in range(max(text) + 1)], pa.binary())  # by id
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["model"]["merges"]):
            left, right = (bytes(byte[c] for c in half) for half in (pair.split(" ") if isinstance(pair, str) else pair))
            self.rank[ids[left], ids[right]] = rank
            self.parts.setdefault(ids[left + right], (ids[left], ids[right]))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            if i not in self.special.values():
                self.automaton.add_word(token.decode("latin-1"), (len(token), i))
        self.automaton.make_automaton()
        self.split_special = self.special and regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
        )
        self.edges = Memo(self._edge)
        self.follows = Memo(self._follows)
        self.pieces = Memo(lambda piece: array("i", self.encode_piece(piece)).tobytes())
        self.plain = Memo(self._encode_run)
        self.spaced = Memo(lambda run: self._encode_run(" " + run))

    def _edge(self, key: tuple[int, int]) -> list[tuple[int, float]]:
        """Tokens at one edge of a token (side 1: right) as it grows, each with the rank of its next merge."""
        token, side = key
        grown = [(token, float("inf"))]
        while token in self.parts:
            rank = self.rank[self.parts[token]]
            token = self.parts[token][side]
            grown.append((token, rank))
        return grown[::-1]

    def _follows(self, pair: tuple[int, int]) -> bool:
        """Whether no merge crosses the seam while both tokens grow. Of equal ranks, the left merge comes first."""
        left, right = self.edges[pair[0], 1], self.edges[pair[1], 0]
        i = j = 0
        while True:
            (a, a_next), (b, b_next) = left[i], right[j]
            across = self.rank.get((a, b))
            if across is not None and across < a_next and across <= b_next:
                return False
            if a_next == b_next == float("inf"):
                return True
            if a_next <= b_next:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> list[int]:
        data = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        last: list[tuple[int, int] | None] = [None] * (len(data) + 1)
        follows = self.follows
        for end, (size, token) in self.automaton.iter(data):
            start = end + 1 - size
            if last[end + 1] is None and (not start or follows[last[start][1], token]):
                last[end + 1] = (start, token)
        found, at = [], len(data)
        while at:
            at, token = last[at]
            found.append(token)
        return found[::-1]

    def _encode_run(self, run: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(run)))

    def encode(self, text: str) -> bytes:
        """Token ids as 32-bit integers."""
        if self.split_special and any(s in text for s in self.special):
            return b"".join(
                array("i", [self.special[part]]).tobytes() if part in self.special else self._encode_plain(part)
                for part in self.split_special.split(text)
            )
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # A single white-space character between others always starts a new piece, so the runs
        # between them can be encoded, and remembered, one by one.
        if TWO_SPACES.search(text):
            return b"".join(map(self.plain.__getitem__, PIECES.findall(text)))
        line_end, encoded = self.plain["\n"], []
        for line in text.split("\n"):
            first, *rest = line.split(" ")
            encoded.append(self.plain[first] + b"".join(map(self.spaced.__getitem__, rest)))
        return line_end.join(encoded)

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """The texts of lists of token ids; bytes that are no UTF-8 become replacement characters."""
        texts = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values)), b"")
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.as_py().decode("utf-8", "replace") for text in texts], pa.string())


@cache
def vocabulary(spec: str) -> BytePairs:
    return BytePairs(spec)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_documents(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Per document: ``doc_id``, its token ``ids``, and the text ``decoded`` from these.

    A null text counts as empty and has no ids.  Other columns are not read.  The
    file is read here and sent to the executors, which need no copy of it.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = vocabulary(spec.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                packed = [pairs.encode(text or "") for text in batch.column(1).to_pylist()]
                ends = array("i", [0])
                for ids in packed:
                    ends.append(ends[-1] + len(ids) // 4)
                ids = pa.array(memoryview(b"".join(packed)).cast("i") if ends[-1] else [], pa.int32())
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([batch.column(0), ids, pairs.decode(ids)], ["doc_id", "ids", "decoded"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, decoded string"
    )


def encoding_digests(documents: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    return encode_documents(documents, vocabulary_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
