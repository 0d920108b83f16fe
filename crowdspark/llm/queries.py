"""Ready-made jobs over a folder of tables: each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdspark.llm import (
    bpe,
    decontaminate,
    divergence,
    minhash,
    placement,
    quality,
    repeats,
    search,
    secrets,
    vectors,
)
from crowdspark.llm.saved import saved

SHARDS = [f"shard-{n:03d}" for n in range(256)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """A fold number that depends on the key alone."""
    return F.crc32(F.col(key).cast("string")) % folds


def place_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 256, that stores each document."""
    return placement.place(table(spark, folder, "documents"), "doc_id", SHARDS)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's encoding and of its decoded text."""
    return bpe.encoding_digests(table(spark, folder, "documents"), bpe.tokenizer_file("byte_bpe_50k.json"))


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document, with models learned from the strings found there."""
    scanned = saved(secrets.scan(table(spark, folder, "documents")).select("doc_id", "fixed", "long"), "secrets")
    return secrets.secret_digests(scanned, secrets.fit(secrets.samples(scanned)))


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share a passage with which benchmark items."""
    return decontaminate.overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def link_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by shared three-word shingles, at a similarity of 0.85 or more."""
    return minhash.near_duplicates(table(spark, folder, "documents"), size=3, threshold=0.85)


def quality_classifier(documents: DataFrame, labels: DataFrame) -> quality.Classifier:
    """A classifier that never saw the labels of fold 1 of 3."""
    return quality.fit(documents, labels.filter(fold("doc_id", 3) != 1))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; ``held_out`` marks those whose labels were not learned from."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.score(documents, quality_classifier(documents, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that stand earlier in the corpus."""
    return repeats.without_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def link_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of 0.95 or more."""
    return vectors.near_duplicates(table(spark, folder, "embeddings"))


def compare_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How the word use of every source differs from that of others in its language."""
    return divergence.source_divergences(table(spark, folder, "documents"))


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the ten others with the largest inner products."""
    embeddings = table(spark, folder, "embeddings")
    return search.top_k(embeddings.filter("vec_id % 100 = 0"), embeddings)
