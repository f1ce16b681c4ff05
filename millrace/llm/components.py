"""Connected components of a graph given as pairs, by alternating star operations."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import if_small, stored

LINKS_A_TASK = 500_000


def _smallest_of_neighbours(edges: DataFrame) -> DataFrame:
    """Each (u, v) with the smallest id among u and all its neighbours."""
    smallest = stored(edges.groupBy(F.col("u").alias("at")).agg(F.min("v").alias("low")), "smallest")
    return edges.join(if_small(smallest), F.col("u") == F.col("at")).withColumn("low", F.least("low", "u"))


def forest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as pairs of an id and the smallest id that these links reach from it."""
    parent: dict[int, int] = {}

    def top(i: int) -> int:
        while (up := parent.setdefault(i, i)) != i:
            parent[i] = parent[up]
            i = parent[i]
        return i

    for batch in batches:
        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted((top(u), top(v)))
            parent[high] = low
    pairs = [(i, top(i)) for i in parent if top(i) != i]
    yield pa.record_batch({"u": pa.array([u for u, _ in pairs], pa.int64()), "v": pa.array([v for _, v in pairs], pa.int64())})


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: columns id and component.

    ``links`` has two columns of integers. In each turn, tasks of at most ``LINKS_A_TASK`` links replace
    theirs by stars. If one task held them all, that is the result; otherwise larger neighbours,
    then smaller ones, hang themselves on the smallest id around, until nothing changes. No step gathers all neighbours of an id.
    Ids that are the smallest of their component are left out.
    """
    edges, before = stored(links.toDF("u", "v").where("u <> v").distinct(), "links"), None
    while True:
        tasks = math.ceil(edges.count() / LINKS_A_TASK)
        edges = stored(edges.coalesce(max(1, tasks)).mapInArrow(forest, "u long, v long"), "links")
        if tasks > 1:
            both = edges.union(edges.select("v", "u"))
            large = _smallest_of_neighbours(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
            joined = _smallest_of_neighbours(stored(large, "links"))
            small = joined.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).where("u <> v").distinct()
            edges = stored(small, "links")
        if tasks <= 1:
            return edges.toDF("id", "component")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.toDF("id", "component")
        before = now
