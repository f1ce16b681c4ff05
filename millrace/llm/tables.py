"""Intermediate results in the cluster's shared folder, and joins with small tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import scratch_path

#: A table of at most this many narrow rows is broadcast: some ten megabytes.
SMALL_ROWS = 200_000


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and written to a folder under ``spark.checkpoint.dir``.

    This cuts the lineage: an executor lost later costs no work done before.
    """
    path = scratch_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


@contextmanager
def small_batches(spark: SparkSession, size: int = 8 << 20) -> Iterator[None]:
    """Jobs started inside hand Python about ``size`` bytes at once, however long the texts are."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def if_small(rows: DataFrame) -> DataFrame:
    """A stored table, to be broadcast in joins if its count shows that it is small."""
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows
