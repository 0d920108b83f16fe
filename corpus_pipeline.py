"""Clean a corpus and encode it for training: five stages, each stored before the next begins.

Every stage takes (spark, docs, folder) and returns a table; the folder holds the labels and the
benchmark.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdspark.llm import bpe, decontaminate, minhash, quality, queries, secrets
from crowdspark.llm.saved import saved
from crowdspark.llm.texts import once


def set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with other names for all columns but id and text, so that no stage's own columns replace them."""
    return docs.withColumnsRenamed({c: f"own_{c}" for c in docs.columns if c not in ("doc_id", "text")})


def put_back(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select(*(F.col(c if c in ("doc_id", "text") else f"own_{c}").alias(c) for c in columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score(set_apart(docs), queries.quality_classifier(docs, queries.table(spark, folder, "labels")))
    return put_back(scored.filter("score >= 0.5"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    docs = once(docs)
    dropped = minhash.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    found = decontaminate.overlaps(docs, queries.table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in texts; ``n_chars`` follows."""
    scanned = saved(secrets.scan(set_apart(docs)), "scanned")
    found = secrets.judged(scanned, secrets.fit(secrets.samples(scanned)))
    clean = found.withColumn("text", secrets.redacted(F.col("text"), F.col("spans")))
    changed = F.when(F.size("spans") > 0, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("own_n_chars"))
    return put_back(clean.withColumn("own_n_chars", changed), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, bpe.tokenizer_file("byte_bpe_50k.json")).select("doc_id", "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
