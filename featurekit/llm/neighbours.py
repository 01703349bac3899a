"""Approximate nearest neighbours by cosine: a neighbour graph and greedy search in it.

Equal vectors share one node, so that any number of copies costs no more than one.
The graph starts from the best neighbours within small groups: some groups hold
vectors on the same sides of random planes, one grouping is plainly random. Then
neighbours of neighbours are compared: every node is the centre of a bounded
number of near nodes, which are compared with each other, and each keeps its best.
Rounds end when few neighbours change. Comparing uses half-precision unit vectors, and
only pairs that better a node's list leave a task.

A search keeps each query's best nodes so far, opens the best unopened ones and adds
their neighbours, until no query has anything left to open. A query starts at its
own node if the graph has its vector, and at a few fixed nodes. The scores of what it
found come from the original vectors in double precision.

Defined results: vectors that are null, empty, zero, or hold nulls or values that aren't
finite take no part, nor do vectors of another length than most. Repeated rows count as one;
a row without id is never found. With few vectors the lists are complete, and
shorter than asked for if there are too few.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm.storage import store

#: Neighbours a node keeps, near nodes that are compared at a centre, and nodes in a first group.
DEGREE, AROUND, GROUP = 20, 32, 2048
#: Groupings by planes that the graph starts from, and the share of changed neighbours that ends the rounds.
PLANE_GROUPINGS, CHANGED, MAX_ROUNDS = 6, 0.05, 12
#: Nodes that a search keeps for a query, opens in one step, and where it starts besides its own node.
KEPT, OPENED, ENTRIES = 256, 32, 8


class Graph(NamedTuple):
    """nodes: node, vector, members (the smallest ids with that vector), unit; links: node, near."""

    nodes: DataFrame
    links: DataFrame


def _valid(vector: Column) -> Column:
    """Whether a vector has a direction."""
    size = F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    # a null or a value that isn't finite makes the sum null, NaN or infinite
    return F.coalesce((size > 0) & (size < float("inf")), F.lit(False))


def _nodes(vectors: DataFrame, n_members: int) -> DataFrame:
    found = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").alias("vector")) \
        .filter(F.col("vec_id").isNotNull() & _valid(F.col("vector")))
    most = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    found = found.filter(F.size("vector") == (most["n"] if most else 0)).distinct()
    order = Window.partitionBy("vector").orderBy("vec_id")
    found = found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n_members) \
        .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("members"))

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column(0).flatten().to_numpy().astype(float).reshape(len(batch), -1)
                x /= np.abs(x).max(axis=1, keepdims=True)  # keeps the squares of tiny values
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                unit = pa.array([row.tobytes() for row in x.astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.columns, unit], names=["vector", "members", "unit"])

    kind = found.schema["vector"].dataType.simpleString()
    return store(found.mapInArrow(units, f"vector {kind}, members array<long>, unit binary")
                 .withColumn("node", F.element_at("members", 1)), "graph-nodes")


def _matrix(units: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(units.to_pylist()), np.float16).astype(np.float32).reshape(len(units), -1)


PAIRS = "node long, near long, closeness float"


def _pairs(node: np.ndarray, near: np.ndarray, closeness: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"node": pa.array(node, pa.int64()), "near": pa.array(near, pa.int64()),
                                       "closeness": pa.array(closeness, pa.float32())})


def _best(pairs: DataFrame, key: str, n: int) -> DataFrame:
    """The n closest pairs of every key."""
    other = "near" if key == "node" else "node"
    order = Window.partitionBy(key).orderBy(F.desc("closeness"), other)
    return pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= n).drop("place")


def _first_links(nodes: DataFrame, n: int, seed: int) -> DataFrame:
    """Each node's best neighbours within its first groups."""
    bits = max(0, int(np.ceil(np.log2(max(1, n / GROUP)))))

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            planes = np.random.default_rng(seed).standard_normal((PLANE_GROUPINGS, x.shape[1], bits))
            for i, own in enumerate(planes):
                side = (x @ own > 0) @ (1 << np.arange(bits)) if bits else np.zeros(len(x))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(np.full(len(x), i), pa.int32()),
                     pa.array(side.astype(np.int64))], names=["node", "unit", "grouping", "side"])

    dealt = nodes.select("node", "unit").mapInArrow(sides, "node long, unit binary, grouping int, side long") \
        .unionByName(nodes.select("node", "unit", F.lit(PLANE_GROUPINGS).alias("grouping"), F.pmod(
            F.xxhash64("node", F.lit(seed + 1)), F.lit(max(1, -(-n // GROUP)))).alias("side")))
    # a side with many nodes is dealt into several groups
    sizes = dealt.groupBy("grouping", "side").agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    dealt = dealt.join(sizes, ["grouping", "side"]).withColumn(
        "part", F.pmod(F.xxhash64("node", F.lit(seed)), F.col("groups")))

    def compare(group: pa.Table) -> pa.Table:
        ids, x = group["node"].to_numpy(), _matrix(group["unit"].combine_chunks())
        close = x @ x.T
        np.fill_diagonal(close, -2)
        n = min(DEGREE, len(ids) - 1)
        best = np.argpartition(-close, n, axis=1)[:, :n]
        return pa.Table.from_batches([_pairs(np.repeat(ids, best.shape[1]), ids[best].ravel(),
                                             np.take_along_axis(close, best, 1).ravel())])

    found = dealt.groupBy("grouping", "side", "part").applyInArrow(compare, PAIRS)
    return store(_best(found.dropDuplicates(["node", "near"]), "node", DEGREE), "graph-links")


def _both_ways(links: DataFrame, n: int) -> DataFrame:
    """(node, near) with each node's own neighbours and the nodes that have it as one, n at most."""
    back = links.select(F.col("near").alias("node"), F.col("node").alias("near"), "closeness")
    return _best(links.unionByName(_best(back, "node", n)).dropDuplicates(["node", "near"]), "node", n)


def _better_links(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of nodes near a common one that would better the first node's list."""
    worst = links.groupBy("node").agg(F.min("closeness").alias("worst"), F.count("*").alias("n"))
    known = nodes.select("node", "unit").join(worst, "node", "left").select(
        F.col("node").alias("near"), "unit",
        F.when(F.col("n") == DEGREE, F.col("worst")).otherwise(-2).cast("float").alias("worst"))
    around = _both_ways(links, AROUND).select("node", "near").join(known, "near") \
        .groupBy("node").agg(F.collect_list(F.struct("near", "unit", "worst")).alias("around"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                around = batch.column(0)[at:at + 1024]
                counts = around.value_lengths().to_numpy()
                ids, units, worst = around.flatten().flatten()
                place = np.arange(len(ids)) - np.repeat(np.cumsum(counts) - counts, counts)
                row, x = np.repeat(np.arange(len(counts)), counts), _matrix(units)
                wide = np.zeros((len(counts), AROUND, x.shape[1]), np.float32)
                wide[row, place] = x
                own = np.full((len(counts), AROUND), -1, np.int64)
                own[row, place] = ids.to_numpy()
                least = np.full((len(counts), AROUND), 3, np.float32)
                least[row, place] = worst.to_numpy()
                close = wide @ wide.transpose(0, 2, 1)
                close[np.broadcast_to((own < 0)[:, None, :], close.shape)] = -3
                close[:, np.arange(AROUND), np.arange(AROUND)] = -3
                centre, a, b = np.nonzero(close > least[:, :, None])
                yield _pairs(own[centre, a], own[centre, b], close[centre, a, b])

    return around.select("around").mapInArrow(compare, PAIRS)


def build_graph(vectors: DataFrame, n_members: int = 6, seed: int = 42) -> Graph:
    """The neighbour graph of vectors (vec_id, embedding; other columns are ignored).

    A node finds at most n_members rows of equal vectors: one more than the
    neighbours that a query wants.
    """
    nodes = _nodes(vectors, n_members)
    n = nodes.count()
    links = _first_links(nodes, n, seed)
    for _ in range(MAX_ROUNDS):
        more = _better_links(nodes, links).dropDuplicates(["node", "near"]) \
            .join(links.select("node", "near"), ["node", "near"], "left_anti").withColumn("new", F.lit(1))
        found = store(_best(links.withColumn("new", F.lit(0)).unionByName(more), "node", DEGREE), "graph-links")
        changed, links = found.agg(F.sum("new")).first()[0] or 0, found.drop("new")
        if changed <= CHANGED * n * DEGREE:
            break
    return Graph(nodes, store(_both_ways(links, 2 * DEGREE).select("node", "near"), "graph"))


def _cosine(a: str, b: str) -> Column:
    """Cosine of two vector columns in double precision."""
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")),
                                   F.lit(0.0), lambda total, v: total + v)
    return dot(a, b) / (F.sqrt(dot(a, a)) * F.sqrt(dot(b, b)))


def search_graph(graph: Graph, queries: DataFrame, k: int = 5) -> DataFrame:
    """The nearest rows found for every query: query_id, rank (from 1), vec_id, score.

    queries needs query_id and vector; a query's own id is never among its results.
    """
    nodes = graph.nodes
    asked = store(queries.select("query_id", "vector").filter(_valid(F.col("vector"))).distinct(), "queries")
    vectors = nodes.select("node", "vector")
    entries = [r.node for r in nodes.select("node").orderBy(F.xxhash64("node"), "node").limit(ENTRIES).collect()]
    scored = lambda pairs: pairs.join(asked, "query_id").join(vectors.withColumnRenamed("vector", "other"), "node") \
        .filter(F.size("vector") == F.size("other")) \
        .select("query_id", "node", _cosine("vector", "other").alias("score"), F.lit(False).alias("opened"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "node")
    best = lambda found: found.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= KEPT)

    starts = asked.select("query_id", F.explode(F.lit(entries).cast("array<long>")).alias("node")) \
        .union(asked.join(vectors, "vector").select("query_id", "node")).distinct()
    found = store(best(scored(starts)), "graph-search")
    while True:
        turn = Window.partitionBy("query_id").orderBy("place")
        opened = found.filter(~F.col("opened")).withColumn("turn", F.row_number().over(turn)) \
            .filter(F.col("turn") <= OPENED).select("query_id", "node")
        if opened.isEmpty():
            break
        near = opened.join(graph.links, "node").select("query_id", F.col("near").alias("node")).distinct() \
            .join(found.select("query_id", "node"), ["query_id", "node"], "left_anti")
        marked = found.join(opened.withColumn("now", F.lit(True)), ["query_id", "node"], "left").select(
            "query_id", "node", "score", F.coalesce("now", "opened").alias("opened"))
        found = store(best(marked.union(scored(near))), "graph-search")
    rows = found.join(nodes.select("node", "members"), "node") \
        .select("query_id", "score", F.explode("members").alias("vec_id")).filter("vec_id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
