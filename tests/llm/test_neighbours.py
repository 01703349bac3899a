"""Nearest neighbours against all cosines."""

import numpy as np

from featurekit.llm import neighbours, queries

SCHEMA = "vec_id long, embedding array<float>, members string"


def _nearest(rows, query_id, k=5):
    """The k nearest rows by cosines with every row."""
    vectors = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    own = vectors[query_id]
    scores = {i: v @ own / np.sqrt((v @ v) * (own @ own)) for i, v in vectors.items() if i != query_id}
    return sorted(scores, key=lambda i: (-round(scores[i], 9), i))[:k], scores


def _write(spark, rows, folder):
    spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(4).write.parquet(f"{folder}/embeddings.parquet")


def test_most_neighbours_are_found_among_many(spark, scratch):
    x = np.random.default_rng(1).standard_normal((6000, 24)) + np.repeat(np.eye(24)[:6] * 3, 1000, axis=0)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    _write(spark, rows, scratch)
    found = {}
    for r in queries.nearest_vectors(spark, scratch).collect():
        found.setdefault(r.query_id, []).append(r)
    assert sorted(found) == list(range(0, 6000, 50))
    hits = 0
    for query_id, own in found.items():
        best, scores = _nearest(rows, query_id)
        own.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-12 for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * 5 * len(found)


def test_copies_and_rows_without_direction(spark, scratch):
    # 400 copies of one vector, a few others, and rows that take no part
    rows = [(i, [1.0, 2.0, 0.5]) for i in range(400)]
    rows += [(1000 + i, [float(i), 1.0, -1.0]) for i in range(10)] + [(2000, [1e-30, 0.0, 0.0]), (450, [1.0, 2.0, 0.6])]
    odd = [(50_000, None), (50_050, []), (50_100, [0.0] * 3), (50_150, [1.0, None, 1.0]), (50_200, [float("nan")] * 3),
           (50_250, [float("inf"), 1.0, 1.0]), (50_300, [1.0, 1.0]), (None, [1.0, 2.0, 0.5])]
    _write(spark, rows + [rows[0]] + odd, scratch)
    got = {}
    for r in sorted(queries.nearest_vectors(spark, scratch).collect(), key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {i: _nearest(rows, i)[0] for i, _ in rows if i % 50 == 0}


def test_few_vectors_and_queries_from_outside(spark):
    rows = [(1, [1.0, 0.0], "x"), (2, [1.0, 1.0], "x"), (3, [0.0, 1.0], "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    asked = spark.createDataFrame([(9, [1.0, 0.1])], "query_id long, vector array<float>")
    graph = neighbours.build_graph(vectors)
    assert [r.vec_id for r in neighbours.search_graph(graph, asked).orderBy("rank").collect()] == [1, 2, 3]
    empty = neighbours.build_graph(vectors.limit(0))
    assert neighbours.search_graph(empty, asked).count() == 0
    one = neighbours.build_graph(vectors.limit(1))
    assert neighbours.search_graph(one, asked).count() == 1
