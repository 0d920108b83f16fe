"""Pick documents by id, or drop repeated rows, without shuffling the texts of all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdspark.llm.saved import saved

#: Ids that are broadcast at most (under 200 MB); more are joined by a shuffle.
BROADCAST_IDS = 5_000_000


def picked(documents: DataFrame, ids: DataFrame, others: bool = False) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``ids`` (distinct ``doc_id``), or of all others."""
    if ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.join(ids, "doc_id", "left_anti" if others else "left_semi")


def once(documents: DataFrame) -> DataFrame:
    """``documents`` without rows that repeat both ``doc_id`` and ``text`` of another row.

    Only the texts of ids that come again are compared.
    """
    ids = documents.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1").select("doc_id")
    ids = saved(ids, "again")
    count = ids.limit(BROADCAST_IDS + 1).count()
    if not count:
        return documents
    if count <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    again = documents.join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return documents.join(ids, "doc_id", "left_anti").select(documents.columns).union(again.select(documents.columns))
