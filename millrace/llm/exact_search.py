"""Exact top-k search over integer vectors by columnar branch and bound.

Vectors are stored in vertical layout, one row per dimension. Scores build up a block of
dimensions at a time; what the remaining dimensions can still add is at most the product of
the remaining lengths of query and candidate, so candidates that can't reach a query's k-th
best known score drop out, and only the survivors are carried on to the next dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.vectors import against_every_block, blocks, hits, nearest, pack, unpack, usable_vectors

DIMENSIONS_A_STEP = 8
INDEX_ROWS = 8192
QUERY_ROWS = 512


def survivors(queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query index, vector index, score) of all candidates that may be among a query's k best.

    Every candidate that ties with the k-th best score survives, so that ties can be broken by id.
    """
    order = np.argsort(-np.square(vectors).sum(0), kind="stable")
    q, x = queries[:, order], np.ascontiguousarray(vectors[:, order].T)
    q_rest = np.sqrt(np.cumsum(np.square(q)[:, ::-1], 1)[:, ::-1])
    x_rest = np.sqrt(np.cumsum(np.square(x)[::-1], 0)[::-1])
    d, step, k = len(x), DIMENSIONS_A_STEP, min(k, x.shape[1])
    start = min(d, 2 * step)
    part = q[:, :start] @ x[:start]
    # The exact scores of the most promising candidates bound the k-th best from below.
    guess = np.argpartition(-part, k - 1, 1)[:, :k]
    floor = np.einsum("qd,qkd->qk", q, x.T[guess]).min(1)
    slack = 1e-6
    bound = part if start == d else part + q_rest[:, start, None] * x_rest[start] * (1 + slack) + slack
    asked, found = np.nonzero(bound >= floor[:, None])
    score = part[asked, found]
    for at in range(start, d, step):
        to = min(at + step, d)
        for j in range(at, to):
            score += q[asked, j] * x[j, found]
        if to < d:
            keep = score + q_rest[asked, to] * x_rest[to, found] * (1 + slack) + slack >= floor[asked]
            asked, found, score = asked[keep], found[keep], score[keep]
    keep = score >= floor[asked]
    return asked[keep], found[keep], score[keep]


def exact_top_k(
    vectors: DataFrame, is_query: Column | str, k: int = 5, scale: float = 256.0, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Each query's k highest integer inner products with all other vectors.

    Components are turned into ``floor(scale * x)``. ``is_query`` is a condition on ``id``.
    Returns query_id, rank (from 1), vec_id and score (long), ties to the smaller vec_id; all
    candidates if there are fewer than k. Rows that repeat an id count as separate candidates,
    except beside a query of that id. Vectors that are null, empty, of another length than the rest or hold null or
    non-finite components take no part, and an empty table gives an empty result. Scores are
    exact below 2**53 and saturate at the limits of a long.
    """
    usable, rows, _ = usable_vectors(vectors, id_column, vector_column)
    whole = usable.select("id", F.transform("vector", lambda x: F.floor(x * F.lit(scale)).cast("double")).alias("vector"))
    n = blocks(rows, INDEX_ROWS)
    asked = pack(whole.where(is_query), blocks(rows // 20, QUERY_ROWS))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, queries = unpack(batch["query_ids"][row], batch["query_matrix"][row])
                ids, matrix = unpack(batch["ids"][row], batch["matrix"][row])
                # One more than k, because the query's own row may be among them.
                q, x, score = survivors(queries, matrix, k + 1)
                whole_score = np.clip(score, -(2.0**63), 2.0**63 - 1024).astype(np.int64)
                yield from hits(query_ids[q], ids[x], whole_score, k, pa.int64())

    pairs = against_every_block(asked, pack(whole, n), n)
    return nearest(pairs.mapInArrow(search, "query_id long, vec_id long, score long"), k)
