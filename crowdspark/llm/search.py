"""Exact search for the vectors with the largest inner products.

Queries are dealt into blocks and vectors into shards.  Every block meets every shard once, in a
tile: one matrix product gives all scores of the tile, and only the best of each query leave it.
The lists of a query are then merged step by step, so no task sees all of them.  A tile costs
thousands of operations for each vector sent to it, so the copies that the shuffle makes of
blocks and shards hardly count.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdspark.llm.saved import saved

BLOCK = 4096
SHARD = 4096
#: Queries of a tile that are scored at once.
ROWS = 256
#: Lists that are merged in one step.
FAN = 64
#: Components are multiplied by this and rounded down, so that scores are exact integers.
SCALE = 1024
#: Scores below this are exact in doubles, and leave room for a position in 64 bits.
EXACT = 2**49
LEAST, MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole-number components, one row a vector; short vectors end in zeros."""
    out = np.zeros((len(vectors), width))
    inside = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    out[inside] = vectors.combine_chunks().flatten().to_numpy()
    return np.floor(out * SCALE)


def _tile(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        vectors = vectors.sort_by("vec_id")
        ids, asking = (t["vec_id"].to_numpy() for t in (vectors, queries))
        found: list[tuple[np.ndarray, ...]] = []
        if len(ids) and len(asking):
            width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (vectors, queries))
            right, left = (_matrix(t["embedding"], width) for t in (vectors, queries))
            if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width >= EXACT:
                whole = np.vectorize(int, otypes=[object])  # integers of any size
                right, left = whole(right) if right.size else right, whole(left) if left.size else left
            for at in range(0, len(asking), ROWS):
                scores = left[at : at + ROWS] @ right.T
                if scores.dtype != object:
                    scores = scores.astype(np.int64)
                # Below a score stands the vector's position, so that equal scores rank by id.
                keys = scores * len(ids) + np.arange(len(ids))[::-1]
                own = asking[at : at + ROWS, None] == ids
                count = np.minimum(k, len(ids) - own.sum(1))
                if scores.dtype == object:
                    order = np.lexsort((-keys, own), axis=1)[:, :k]
                else:
                    keys[own] = LEAST
                    order = np.argpartition(-1 - keys, min(k, len(ids)) - 1, axis=1)[:, :k]
                    order = np.take_along_axis(order, np.argsort(-1 - np.take_along_axis(keys, order, 1), axis=1), 1)
                row, place = np.nonzero(np.arange(order.shape[1]) < count[:, None])
                chosen = order[row, place]
                found.append((asking[at + row], ids[chosen], np.clip(scores[row, chosen], LEAST, MOST).astype(np.int64)))
        columns = [np.concatenate([f[i] for f in found]) if found else np.zeros(0, np.int64) for i in range(3)]
        part = np.full(len(columns[0]), vectors["shard"][0].as_py() if len(ids) else 0, np.int64)
        return pa.table([*columns, part], ["query_id", "vec_id", "score", "part"])

    return best


def _merged(lists: DataFrame, k: int, *part: str) -> DataFrame:
    order = Window.partitionBy("query_id", *part).orderBy(F.desc("score"), "vec_id")
    return lists.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``; other columns are not read.  Scores are exact
    inner products of the components times 1024, rounded down; those beyond a long count as the
    largest or smallest long.  Equal scores rank by ``vec_id``.  A query never finds vectors with its
    own id.  Rows without an id or vector, or with a null or non-finite component, take no part.
    Shorter vectors count as filled up with zeros.  Of query rows that share an id, the
    one with the smallest vector asks; vectors that share an id are all found.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors, queries = (
        t.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).filter(
            F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
        )
        for t in (vectors, queries)
    )
    queries = saved(queries.groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    shards, blocks = (max(1, -(-t.count() // size)) for t, size in ((vectors, SHARD), (queries, BLOCK)))

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        number = (F.monotonically_increasing_id() % parts).cast("int")
        df = df.withColumn(own, number)
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))).groupBy("block", "shard")

    tiles = dealt(queries, "block", blocks, "shard", shards).cogroup(dealt(vectors, "shard", shards, "block", blocks))
    lists = tiles.applyInArrow(_tile(k), "query_id long, vec_id long, score long, part long")
    while shards > FAN:
        shards = -(-shards // FAN)
        lists = _merged(lists.withColumn("part", F.expr(f"part div {FAN}")), k, "part").drop("rank")
    return _merged(lists, k).select("query_id", "rank", "vec_id", "score")
