"""Near duplicates by MinHash, with sequential Bayesian verification.

Documents with the same set of shingles are one class from the start.  Of the rest,
those that share a band of their signature are candidates.  Signatures are compared a
batch at a time: a pair is dropped as soon as its true similarity, given the matches so
far, reaches the threshold with less than a chosen probability.  The survivors' full
sets decide.

Within a band's bucket, documents are first compared with one of them, the pivot: the one
that shares most buckets with others, hence the likely original of a group of copies.  A
bucket of n documents so costs n comparisons, and most groups are joined at once.  If a pivot
does not link with all that share a bucket with it, this family is then compared in whole, block by block: tasks get
the sets of two blocks, count common shingles by matrix products, and return only which
documents hang together.  So no link between candidates is lost, and pairs are never listed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import lgamma

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.llm.components import components
from crowdspark.llm.hashing import mixed, word_hashes
from crowdspark.llm.saved import saved
from crowdspark.llm.texts import picked

#: Bands of rows each: a pair of similarity 0.8 shares none with a probability of 0.0004, of 0.85 with 0.00001.
BANDS, ROWS = 20, 5
#: Hashes compared before each decision, and the accepted probability that a dropped pair was similar enough.
BATCH, MISS = 20, 1e-5
#: Documents in each of the two blocks that a task compares.
BLOCK = 2048
_RANDOM = np.random.Generator(np.random.PCG64(85))
FACTORS = _RANDOM.integers(0, 2**31, (BANDS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 2**32, (BANDS * ROWS, 1), dtype=np.uint32)


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words; of the whole text, if it has fewer words."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = max(1, len(words) - size + 1)
    total = np.full(n, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        total = mixed(total + words[i : i + n])
    return np.unique(total)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of the set under each hash function."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(FACTORS), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(short), 8192):
        np.minimum(least, (short[at : at + 8192] * FACTORS + SHIFTS).min(axis=1), out=least)
    return least


@cache
def fewest_matches(threshold: float, batch: int = BATCH, miss: float = MISS) -> list[int]:
    """After each batch, the matches below which the similarity reaches ``threshold`` with probability under ``miss``.

    The similarity is uniform beforehand, so after m matches of n it follows a beta distribution.
    """
    x = (np.arange(20_000) + 0.5) / 20_000
    fewest = []
    for n in range(batch, BANDS * ROWS + 1, batch):
        for m in range(n + 1):
            log = lgamma(n + 2) - lgamma(m + 1) - lgamma(n - m + 1) + m * np.log(x) + (n - m) * np.log1p(-x)
            if np.exp(log)[x >= threshold].mean() * (1 - threshold) >= miss:
                break
        fewest.append(m)
    return fewest


def may_be_similar(a: np.ndarray, b: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of two signature tables survive all batches."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), int)
    for k, fewest in enumerate(fewest_matches(threshold)):
        at = slice(k * BATCH, (k + 1) * BATCH)
        matches[alive] += (a[alive, at] == b[alive, at]).sum(axis=1)
        alive = alive[matches[alive] >= fewest]
    return alive


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the set (``same``) and the signature (``least``)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(s := shingles(text.as_py(), size), len(s), signature(s).tobytes()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([n for _, n, _ in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s, _, _ in sets], pa.binary()),
                    pa.array([x for _, _, x in sets], pa.binary()),
                ],
                ["doc_id", "n_shingles", "same", "least"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, same binary, least binary"
    )


def _survivors(pairs: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose signatures leave a chance."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, BANDS * ROWS) for k in (2, 3)
            )
            yield batch.select([0, 1]).take(pa.array(may_be_similar(a, b, threshold)))

    one = signed.select(F.col("doc_id").alias("a"), F.col("least").alias("least_a"))
    two = signed.select(F.col("doc_id").alias("b"), F.col("least").alias("least_b"))
    return pairs.join(one, "a").join(two, "b").select("a", "b", "least_a", "least_b").mapInArrow(prune, "a long, b long")


def _links(pairs: DataFrame, documents: DataFrame, size: int, hundredths: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            linked = []
            for b, text_a, text_b in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                if b != last:
                    last, left = b, shingles(text_b.as_py(), size)
                right = shingles(text_a.as_py(), size)
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * both >= hundredths * (len(left) + len(right) - both))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    texts = picked(documents, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(confirm, "a long, b long")
    )


def joined(sets: list[np.ndarray], hundredths: int) -> np.ndarray:
    """For each set, the first of those that links between similar sets lead to."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, number, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    column = np.cumsum(times > 1) - 1  # a shingle of one set alone is in no intersection
    owner, number = owner[times[number] > 1], column[number[times[number] > 1]]
    order = np.argsort(number, kind="stable")
    owner, number = owner[order], number[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(number[-1]) + 1 if len(number) else 0, 1024):
        some = slice(*np.searchsorted(number, [at, at + 1024]))
        has = np.zeros((len(sets), 1024), np.float32)
        has[owner[some], number[some] - at] = 1
        common += has @ has.T
    linked = 100.0 * common >= hundredths * (sizes[:, None] + sizes - common.astype(float))
    np.fill_diagonal(linked, True)
    first = np.arange(len(sets))
    while True:
        least = np.array([first[row].min() for row in linked])
        if (least == first).all():
            return first
        first = least


def _family_links(families: DataFrame, documents: DataFrame, size: int, hundredths: int) -> DataFrame:
    """Enough links (``a``, ``b``) to connect what belongs together in each family (``doc_id``, ``family``, ``n``)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(text.as_py(), size).tobytes() for text in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["doc_id", "shingles"])

    def compare(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        first = joined([np.frombuffer(s.as_py(), np.uint64) for s in group.column("shingles")], hundredths)
        moved = first != np.arange(len(ids))
        return pa.table({"a": ids[first[moved]], "b": ids[moved]})

    sets = picked(documents, families.select("doc_id").distinct()).mapInArrow(gather, "doc_id long, shingles binary")
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("doc_id"), blocks)
    return (
        families.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("doc_id", "family", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
        .join(sets, "doc_id")
        .groupBy("family", "i", "j")
        .applyInArrow(compare, "a long, b long")
    )


def near_duplicates(documents: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their sets of ``size``-word shingles
    is at least ``threshold`` (a multiple of 0.01).  ``component_id`` is the smallest id that
    links lead to, and ``kept`` marks that document.  Null and blank texts have no shingles
    and link with nothing.  Ids must be unique; other columns are not read.
    """
    hundredths = round(threshold * 100)
    signed = saved(signatures(documents, size), "signatures")
    classes = signed.filter("n_shingles > 0").groupBy("same").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("least").alias("least")
    )
    classes = saved(classes, "classes")
    keys = [F.xxhash64(F.lit(k), F.substring("least", 4 * ROWS * k + 1, 4 * ROWS)) for k in range(BANDS)]
    buckets = classes.select("doc_id", F.explode(F.array(*keys)).alias("key"))
    shared = buckets.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = saved(buckets.join(shared, "key"), "buckets")

    company = buckets.groupBy("doc_id").agg(F.sum("n").alias("company"))
    pivots = buckets.join(company, "doc_id").groupBy("key").agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot"))
    pairs = buckets.join(pivots, "key").filter("doc_id != pivot").select(F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    pairs = saved(pairs.distinct(), "pairs")
    links = saved(_links(saved(_survivors(pairs, classes, threshold), "survivors"), documents, size, hundredths), "links")

    # Whoever shares a bucket shares its pivot. A pivot that links with all of them has settled
    # the matter, and with a single one, there is no other pair.
    settled = links.groupBy("b").agg(F.count("*").alias("linked"))
    apart = (
        pairs.groupBy("b")
        .agg((F.count("*") + 1).alias("n"))
        .join(settled, "b", "left")
        .filter(F.col("n") > F.greatest(F.coalesce("linked", F.lit(0)) + 1, F.lit(2)))
    )
    apart = apart.select(F.col("b").alias("family"), "n")
    members = pairs.select(F.col("a").alias("doc_id"), F.col("b").alias("family")).join(apart, "family")
    members = members.select("family", "doc_id", "n")
    families = saved(members.union(apart.select("family", F.col("family").alias("doc_id"), "n")), "families")
    links = links.union(saved(_family_links(families, documents, size, hundredths), "links"))

    first = classes.select("same", F.col("doc_id").alias("node")).join(components(links), "node", "left")
    first = first.select("same", F.coalesce("component", "node").alias("first"))
    component = F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "same")
        .join(first, "same", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
    )
