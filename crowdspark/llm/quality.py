"""Score the quality of documents with random-indexing word vectors and a small network.

Every token has a fixed sparse index vector.  A word vector sums the index vectors of
the tokens around the word's occurrences, over all documents.  A document is the mean of
its word vectors, with the likeness of neighbouring ones.  A network with two layers maps it to a score, which a temperature,
fitted on documents of its own, turns into a calibrated probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Word vectors are shared by all words of one hash; so their number is bounded.
WORDS = 8192
SIZE = 32
#: Tokens on either side that count as context, beside the word itself.
WINDOW = 2
#: Labelled documents that the network learns from, at most; the smallest hashes of ids are taken.
SAMPLE_SIZE = 20_000

TOKENS = re.compile(r"\w+|[^\w\s]+")
MEMO_SIZE = 300_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
#: Each index vector has two entries, here their places and signs.
PLACES = np.stack([_RANDOM.permutation(WORDS * 2)[:WORDS] % SIZE for _ in range(2)])
SIGNS = _RANDOM.choice([-1.0, 1.0], (2, WORDS))

_memo: dict[str, bytes] = {}


def _numbers(chunk: str) -> bytes:
    if len(_memo) >= MEMO_SIZE:
        _memo.clear()
    numbers = [zlib.crc32(t.encode("utf-8", "surrogatepass")) % WORDS for t in TOKENS.findall(chunk)]
    _memo[chunk] = found = np.array(numbers, np.uint16).tobytes()
    return found


def tokens(text: str | None) -> np.ndarray:
    """Numbers of the words and runs of signs in a text."""
    known = _memo.get
    return np.frombuffer(b"".join([known(c) or _numbers(c) for c in (text or "").split()]), np.uint16)


def add_contexts(total: np.ndarray, found: np.ndarray) -> None:
    """Add to the word vectors (flattened) what a run of tokens teaches."""
    for shift in range(-WINDOW, WINDOW + 1):
        word = found[max(0, -shift) : len(found) - max(0, shift)].astype(np.int64) * SIZE
        near = found[max(0, shift) : len(found) - max(0, -shift)]
        for places, signs in zip(PLACES, SIGNS, strict=True):
            total += np.bincount(word + places[near], signs[near], len(total))


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Word vectors of unit length, from all ``text`` of the documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, waiting, gap = np.zeros(WORDS * SIZE), [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(tokens(text.as_py()))
                gap += len(waiting[-1])
                if gap > 1_000_000:
                    add_contexts(total, np.concatenate(waiting))
                    waiting, gap = [], 0
        if waiting:
            add_contexts(total, np.concatenate(waiting))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at].astype(np.int64))], ["at", "n"])

    summed = documents.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n"))
    table = summed.toArrow()  # one row per entry of the vectors at most
    vectors = np.zeros(WORDS * SIZE)
    vectors[table.column(0).to_numpy()] = table.column(1).to_numpy()
    vectors = vectors.reshape(WORDS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector and, last, how alike neighbouring words are; zeros for a text without words."""
    found = tokens(text)
    total = np.zeros(SIZE + 1)
    for at in range(0, len(found), 65_536):  # a text can be very long
        some = vectors[found[at : at + 65_537]]
        total[:SIZE] += some[:65_536].sum(axis=0)
        total[SIZE] += (some[1:] * some[:-1]).sum()
    return total / max(1, len(found))


@dataclass
class Network:
    """Two layers over standardised inputs; ``temperature`` divides the output before the sigmoid."""

    mean: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    output: np.ndarray
    temperature: float = 1.0

    def layers(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.column_stack([(x - self.mean) / self.scale, np.ones(len(x))])
        h = np.column_stack([np.tanh(x @ self.hidden), np.ones(len(x))])
        return x, h, h @ self.output

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Rounded, as the last digits depend on how many rows are multiplied at once."""
        return np.round(1 / (1 + np.exp(-np.clip(self.layers(x)[2] / self.temperature, -30, 30))), 9)


def train(x: np.ndarray, y: np.ndarray, width: int = 32, epochs: int = 40) -> Network:
    """Fit the network on four fifths of the rows and its temperature on the rest.

    Without rows, every score is 0.5.
    """
    rng = np.random.Generator(np.random.PCG64(1))
    network = Network(np.zeros(SIZE + 1), np.ones(SIZE + 1), rng.normal(0, 0.2, (SIZE + 2, width)), np.zeros(width + 1))
    if not len(x):
        return network
    network.mean, network.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    order = rng.permutation(len(x))
    fitting, held = order[: -(len(x) // 5) or None], order[len(x) - len(x) // 5 :]
    weights = [network.hidden, network.output]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    for _ in range(epochs):
        for at in range(0, len(fitting), 256):
            rows = fitting[at : at + 256]
            inputs, h, out = network.layers(x[rows])
            error = (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, network.output[:-1]) * (1 - h[:, :-1] ** 2)
            step += 1
            for w, m, v, g in zip(weights, first, second, [inputs.T @ back, h.T @ error], strict=True):
                g = g + 1e-5 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        out = network.layers(x[held])[2]
        choices = np.geomspace(0.25, 8, 41)
        losses = [np.logaddexp(0, np.where(y[held] > 0, -out, out) / t).mean() for t in choices]
        network.temperature = float(choices[int(np.argmin(losses))])
    return network


@dataclass
class Classifier:
    vectors: np.ndarray
    network: Network


def fit(documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE) -> Classifier:
    """Learn from rows (``doc_id``, ``quality`` 0 or 1) and the documents' texts.

    Word vectors come from all documents, without labels.  Null labels are ignored.
    """
    vectors = word_vectors(documents)
    sample = labels.filter("quality is not null").select("doc_id", F.col("quality").alias("label"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample_size)
    shared = documents.sparkSession.sparkContext.broadcast(vectors)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pooled(text.as_py(), shared.value).tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(found, pa.binary())], ["doc_id", "label", "x"])

    rows = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(F.col("doc_id").cast("long"), "text", F.col("label").cast("int"))
        .mapInArrow(pool, "doc_id long, label int, x binary")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    x = np.frombuffer(b"".join(rows.column(2).to_pylist())).reshape(-1, SIZE + 1)
    return Classifier(vectors, train(x, rows.column(1).to_numpy().astype(float)))


def score(documents: DataFrame, classifier: Classifier) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, replaced if there); null texts score like empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(classifier)
    kept = documents.drop("score")
    where = kept.columns.index("text")

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            if batch.num_rows:
                x = np.stack([pooled(text.as_py(), model.vectors) for text in batch.column(where)])
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(model.network.scores(x))], [*batch.schema.names, "score"]
                )

    return kept.mapInArrow(rate, kept.withColumn("score", F.lit(0.0)).schema)
