"""Near duplicates among embeddings, by navigable small-world graphs.

Vectors are dealt into shards of bounded size, and each shard gets a layered graph: every
layer holds a sixteenth of the nodes below it, and each node knows near ones in different
directions.  Every shard's vectors are searched for in every shard (each pair of shards
once).  A search walks from the top layer to the bottom one and keeps a beam of best nodes.
It is repeated with a wider beam while even the worst of the beam is similar enough, or
while a brute-force audit finds links that the beams missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdspark.llm.components import components
from crowdspark.llm.saved import saved

#: Vectors in a shard, about, and how many of them one task searches for in another shard.
SHARD, QUERIES = 16_384, 4096
#: Neighbours that a node chooses, out of how many nearest, and those it has at most with the nearest that chose it.
DEGREE, NEAREST, WIDEST = 12, 32, 64
#: First width of beams, queries walked at once, queries per audit, and the share of links to find.
BEAM, TOGETHER, AUDIT, RECALL = 24, 512, 64, 0.995
#: A beam wider than one in so many nodes costs more than a comparison with every node.
SCAN = 64


def build_layer(unit: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """For each of ``nodes``, its neighbours among them; -1 fills the rows."""
    points, chosen, others = unit[nodes], [[] for _ in nodes], [[] for _ in nodes]
    k = min(NEAREST, len(nodes) - 1)
    for at in range(0, len(nodes) if k > 0 else 0, 256):
        some = np.arange(at, min(at + 256, len(nodes)))
        near = points[some] @ points.T
        near[np.arange(len(some)), some] = -2
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        sims = np.take_along_axis(near, best, axis=1)
        order = np.argsort(-sims, axis=1, kind="stable")
        best, sims = np.take_along_axis(best, order, axis=1), np.take_along_axis(sims, order, axis=1)
        among = np.einsum("nid,njd->nij", points[best], points[best])
        keep = np.zeros(best.shape, bool)
        for c in range(k):  # a node nearer to a chosen neighbour than to this one is reached through it
            rival = np.where(keep, among[:, c], -2).max(axis=1)
            keep[:, c] = (sims[:, c] > rival) & (keep.sum(axis=1) < DEGREE)
        for row, node in enumerate(some):
            chosen[node] = best[row][keep[row]].tolist()
            for other, sim in zip(chosen[node], sims[row][keep[row]].tolist(), strict=True):
                others[other].append((-sim, node))
    rows = [list(dict.fromkeys(own + [node for _, node in sorted(more)]))[:WIDEST] for own, more in zip(chosen, others, strict=True)]
    table = np.full((len(nodes), max([1, *map(len, rows)])), -1, np.int64)
    for row, found in zip(table, rows, strict=True):
        row[: len(found)] = nodes[found]
    return table


class Graph:
    """Layers from the bottom up; node numbers are in random order, so each layer takes the first ones."""

    def __init__(self, unit: np.ndarray):
        self.unit, self.layers, n = unit, [], len(unit)
        while n > 1 and (not self.layers or n > 16):
            self.layers.append(build_layer(unit, np.arange(n)))
            n //= 16
        self.top = max(1, n)

    def walk(self, queries: np.ndarray, layer: np.ndarray, beam: np.ndarray, width: int) -> np.ndarray:
        """Widen each row of ``beam`` (node numbers, -1 for none) to the best ``width`` nodes that a walk meets."""
        rows = np.arange(len(queries))[:, None]
        met = np.zeros((len(queries), len(self.unit) + 1), bool)  # the last column stands for -1
        met[rows, beam] = True
        sims = np.where(beam < 0, -2, np.einsum("qd,qwd->qw", queries, self.unit[beam]))
        fresh = beam >= 0
        while fresh.any():
            pick = np.argsort(np.where(fresh, -sims, 3), axis=1, kind="stable")[:, :4]
            fresh_pick = np.take_along_axis(fresh, pick, axis=1)
            source = np.where(fresh_pick, np.take_along_axis(beam, pick, axis=1), -1)
            np.put_along_axis(fresh, pick, False, axis=1)
            near = np.where(source[:, :, None] >= 0, layer[source], -1).reshape(len(queries), -1)
            near = np.sort(near, axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[met[rows, near]] = -1
            met[rows, near] = True
            found = np.where(near < 0, -2, np.einsum("qd,qwd->qw", queries, self.unit[near]))
            beam, sims = np.hstack([beam, near]), np.hstack([sims, found])
            fresh = np.hstack([fresh, near >= 0])
            best = np.argsort(-sims, axis=1, kind="stable")[:, :width]
            beam, sims, fresh = (np.take_along_axis(x, best, axis=1) for x in (beam, sims, fresh))
            beam = np.where(sims < -1.5, -1, beam)
        return beam

    def search(self, queries: np.ndarray, width: int) -> np.ndarray:
        """The best ``width`` nodes found for each query; -1 fills the rows."""
        beam = np.argmax(queries @ self.unit[: self.top].T, axis=1)[:, None]
        for layer in self.layers[:0:-1]:
            beam = self.walk(queries, layer, beam, 4)
        return self.walk(queries, self.layers[0], beam, width) if self.layers else beam


def find_links(queries: np.ndarray, points: np.ndarray, graph: Graph, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, node) of a cosine of ``threshold`` or more; ``points`` are the nodes in double precision."""
    near, width = threshold - 1e-5, BEAM
    single = queries.astype(np.float32)
    audit = np.linspace(0, len(queries) - 1, min(AUDIT, len(queries))).astype(int)
    truth = (single[audit] @ graph.unit.T >= near).sum(axis=1)
    todo, found = np.arange(len(queries)), []
    while len(todo):
        if SCAN * width >= len(points):
            sims = single[todo] @ graph.unit.T
            row, node = np.nonzero(sims >= near)
            found.append((todo[row], node, sims[row, node]))
            break
        beam = graph.search(single[todo], width)
        sims = np.where(beam < 0, -2, np.einsum("qd,qwd->qw", single[todo], graph.unit[beam]))
        full = (sims >= near).sum(axis=1) > width // 4  # a group may be larger than what the walk met of it
        row, column = np.nonzero((sims >= near) & ~full[:, None])
        found.append((todo[row], beam[row, column], sims[row, column]))
        todo, width = todo[full], 2 * width
        hits = np.bincount(np.concatenate([f[0] for f in found]), minlength=len(queries))[audit]
        checked = ~np.isin(audit, todo)
        if hits[checked].sum() < RECALL * truth[checked].sum():  # beams of this width miss too much: begin anew
            todo, found = np.arange(len(queries)), []
    query, node, sims = map(np.concatenate, zip(*found, strict=True)) if found else np.zeros((3, 0), int)
    keep = sims >= threshold
    close = np.flatnonzero(np.abs(sims - threshold) <= 1e-5)
    for some in np.array_split(close, len(close) // 65_536 + 1):  # single precision can't tell
        keep[some] = np.einsum("nd,nd->n", queries[query[some]], points[node[some]]) >= threshold
    return query[keep], node[keep]


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few pairs that connect what the pairs (``a``, ``b``) of ids connect."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends[: len(a)], ends[len(a) :]
    first = np.arange(len(ids))
    while True:
        before = first.copy()
        least = np.minimum(first[one], first[two])
        np.minimum.at(first, one, least)
        np.minimum.at(first, two, least)
        first = first[first]
        if (first == before).all():
            moved = first != np.arange(len(ids))
            return ids[moved], ids[first[moved]]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_duplicates(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of equal size are linked if their cosine reaches ``threshold``.  ``n_links`` counts the
    others linked directly, ``component_id`` is the smallest id that links lead to, and
    ``kept`` marks that vector.  Null vectors, zero vectors and those with null or
    non-finite components link with nothing.  Equal vectors are searched for once.  Ids
    must be unique; other columns are not read.
    """
    vectors = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    good = vectors.filter(usable(F.col("embedding")))
    classes = good.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    classes = saved(classes.withColumn("size", F.size("embedding")), "classes")
    counts = classes.groupBy("size").agg(F.ceil(F.count("*") / SHARD).alias("shards"))
    dealt = classes.join(F.broadcast(counts), "size").withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.col("shards")))

    def pack(group: pa.Table) -> pa.Table:
        group = group.take(np.random.Generator(np.random.PCG64(3)).permutation(np.argsort(group.column("vec_id"))))
        points = np.array(group.column("embedding").combine_chunks().values).reshape(len(group), -1)
        points = points / np.abs(points).max(axis=1, keepdims=True)
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        graph = Graph(points.astype(np.float32))
        layers = [layer.astype(np.int32).tobytes() for layer in graph.layers]
        ids, times = (group.column(c).to_numpy().tobytes() for c in ("vec_id", "n"))
        row = {c: group.column(c)[:1] for c in ("size", "shard", "shards")}
        return pa.table(row | {"ids": [ids], "times": [times], "points": [points.tobytes()], "layers": [layers]})

    packed = "size int, shard long, shards long, ids binary, times binary, points binary, layers array<binary>"
    shards = saved(dealt.groupBy("size", "shard").applyInArrow(pack, packed), "graphs")

    def compare(group: pa.Table) -> pa.Table:
        row = group.to_pylist()[0]
        ids, times = ([np.frombuffer(row[k + side], np.int64) for side in ("", "_2")] for k in ("ids", "times"))
        points = [np.frombuffer(row["points" + side]).reshape(-1, row["size"]) for side in ("", "_2")]
        graph = Graph.__new__(Graph)
        graph.unit = points[1].astype(np.float32)
        graph.layers, n = [], len(ids[1])
        for layer in row["layers_2"]:
            graph.layers.append(np.frombuffer(layer, np.int32).reshape(n, -1).astype(np.int64))
            n //= 16
        graph.top = max(1, n)
        same = row["shard"] == row["shard_2"]  # every vector asks for itself there
        links, trees = [np.zeros(len(i)) for i in ids], [np.zeros((2, 0), np.int64)]
        for at in range(0, len(ids[0]), TOGETHER):
            one, two = find_links(points[0][at : at + TOGETHER], points[1], graph, threshold)
            one += at
            if same:
                other = ids[0][one] != ids[1][two]
                one, two = one[other], two[other]
            else:
                links[1] += np.bincount(two, times[0][one], len(ids[1]))
            links[0] += np.bincount(one, times[1][two], len(ids[0]))
            trees.append(np.stack(spanning(ids[0][one], ids[1][two])))
        nodes, n = np.concatenate(ids), np.concatenate(links).astype(np.int64)
        nodes, n = nodes[n > 0], n[n > 0]
        far, near = spanning(*np.concatenate(trees, axis=1))
        return pa.table(
            {
                "a": np.concatenate([nodes, far]),
                "b": pa.array([*[None] * len(nodes), *near.tolist()], pa.int64()),
                "n": np.concatenate([n, np.zeros(len(far), np.int64)]),
            }
        )

    second = shards.select(*(F.col(c).alias(f"{c}_2" if c != "size" else c) for c in shards.columns))
    parts = F.sequence(F.lit(0), F.floor((F.length("ids") / 8 - 1) / QUERIES).cast("int"))

    def of_part(column: str, width: Column) -> Column:
        """The bytes of a part's vectors, each of ``width`` bytes."""
        return F.substring(column, (F.col("part") * QUERIES * width + 1).cast("int"), (QUERIES * width).cast("int"))

    sliced = shards.withColumn("part", F.explode(parts)).select(
        "size",
        "shard",
        "shards",
        "part",
        of_part("ids", F.lit(8)).alias("ids"),
        of_part("times", F.lit(8)).alias("times"),
        of_part("points", 8 * F.col("size")).alias("points"),
    )
    pairs = sliced.withColumn("shard_2", F.explode(F.sequence("shard", F.col("shards") - 1))).join(second, ["size", "shard_2"])
    found = pairs.groupBy("size", "shard", "shard_2", "part").applyInArrow(compare, "a long, b long, n long")
    found = saved(found, "found")

    totals = found.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("links"))
    parts = components(found.filter("b is not null").select("a", "b"))
    first = (
        classes.select("embedding", F.col("vec_id").alias("node"), "n")
        .join(totals, "node", "left")
        .join(parts, "node", "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "node").alias("first"))
    )
    alone = vectors.filter(~usable(F.col("embedding"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("first"))
    return (
        good.join(first, "embedding")
        .select("vec_id", "n_links", "first")
        .union(alone)
        .select("vec_id", "n_links", F.col("first").alias("component_id"), (F.col("first") == F.col("vec_id")).alias("kept"))
    )
