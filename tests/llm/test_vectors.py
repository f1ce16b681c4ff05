"""Vector searches against comparing all pairs, with odd rows."""

import numpy as np

from millrace.llm.exact_search import exact_top_k
from millrace.llm.hnsw import nearest_neighbours

ODD = [(900, None), (920, []), (940, [float("nan")] * 8), (960, [1.0, None] * 4), (980, [1.0, 2.0])]


def table(spark, n=600):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(n, 8)).astype(np.float32)
    matrix[100:160] = matrix[5]
    rows = [(i, matrix[i].tolist()) for i in range(n)]
    return matrix.astype(float), spark.createDataFrame(rows + ODD, "vec_id long, embedding array<float>")


def best(scores, query, k):
    order = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:k]
    return [(i, -s) for s, i in order]


def test_exact_search_equals_brute_force(spark):
    matrix, vectors = table(spark)
    whole = np.floor(256 * matrix)
    found = {}
    for r in exact_top_k(vectors, "id % 50 = 0", 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {q: best(whole @ whole[q], q, 5) for q in range(0, 600, 50)}


def test_graph_search_finds_nearly_all(spark):
    matrix, vectors = table(spark)
    rows = nearest_neighbours(vectors, "id % 20 = 0", 20).collect()
    hits = 0
    for q in range(0, 600, 20):
        own = {r.vec_id for r in rows if r.query_id == q}
        assert len(own) == 20 and q not in own
        hits += len(own & {i for i, _ in best(matrix @ matrix[q], q, 20)})
    assert hits >= 0.9 * 600


def test_empty_tables(spark):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert exact_top_k(vectors, "id % 50 = 0").collect() == []
    assert nearest_neighbours(vectors, "id % 20 = 0").collect() == []
