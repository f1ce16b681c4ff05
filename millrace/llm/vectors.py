"""Vector tables as packed blocks: one row holds the ids and the matrix of many vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_SCHEMA = "block int, ids binary, matrix binary"


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, int, int]:
    """Rows (id, vector) that can be searched, their number and their dimension.

    Null vectors and vectors holding null or non-finite components are left out. The dimension
    is the most frequent length (the larger of two equally frequent ones); vectors of another
    length can't be compared with the rest and are left out too.
    """
    kept = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")
    ).where(
        "id is not null and size(vector) > 0 and "
        "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))"
    )
    lengths = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).limit(1).collect()
    if not lengths:
        return kept, 0, 0
    return kept.where(F.size("vector") == lengths[0]["n"]), lengths[0]["count"], lengths[0]["n"]


def blocks(rows: int, size: int) -> int:
    """How many blocks of about ``size`` rows hold all rows."""
    return max(1, math.ceil(rows / size))


def block_of(n: int) -> Column:
    """The block of a row among n blocks, the same on every run."""
    return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")


def pack(vectors: DataFrame, n: int) -> DataFrame:
    """Vectors (id, vector) as n rows of ``BLOCK_SCHEMA``, ids in ascending order."""

    def block(key: tuple, rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        matrix = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        order = np.argsort(ids, kind="stable")
        return pa.table(
            {
                "block": pa.array([key[0].as_py()], pa.int32()),
                "ids": pa.array([ids[order].tobytes()], pa.binary()),
                "matrix": pa.array([np.ascontiguousarray(matrix[order], np.float64).tobytes()], pa.binary()),
            }
        )

    return vectors.withColumn("block", block_of(n)).groupBy("block").applyInArrow(block, BLOCK_SCHEMA)


def unpack(ids: pa.Scalar, matrix: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
    """Ids and matrix of a packed block."""
    own = np.frombuffer(ids.as_py(), np.int64)
    return own, np.frombuffer(matrix.as_py(), np.float64).reshape(len(own), -1)


def against_every_block(queries: DataFrame, index: DataFrame, n: int) -> DataFrame:
    """Each packed block of queries beside each of the n blocks of an index.

    Both sides are dealt by index block, so a block of the index is sent once and every pair
    of blocks is one row; no pair of single vectors is ever a row.
    """
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block"),
        F.col("ids").alias("query_ids"),
        F.col("matrix").alias("query_matrix"),
    )
    return asked.repartition(n, "block").join(index.repartition(n, "block").hint("merge"), "block")


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The k best (query_id, vec_id, score) of each query over all blocks, ranked from 1."""
    from pyspark.sql import Window

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def hits(query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int, kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Batches of each query's k best of one block, ties to smaller ids.

    ``query_ids``, ``ids`` and ``scores`` are parallel; a query's own row is left out.
    """
    other = query_ids != ids
    query_ids, ids, scores = query_ids[other], ids[other], scores[other]
    order = np.lexsort((ids, -scores, query_ids))
    query_ids, ids, scores = query_ids[order], ids[order], scores[order]
    rank = np.arange(len(ids)) - np.searchsorted(query_ids, query_ids, "left")
    keep = rank < k
    yield pa.record_batch(
        {
            "query_id": pa.array(query_ids[keep], pa.int64()),
            "vec_id": pa.array(ids[keep], pa.int64()),
            "score": pa.array(scores[keep], kind),
        }
    )
