"""Parquet tables that streaming batches add to, and the commits that say which of their folders count.

Every attempt at a batch writes folders of its own, ``run=<tag>``, and nothing is overwritten. A batch's
rows show once its commit names them, so a batch that failed half-way leaves no trace in any result.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return fs.exists(p)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    p, fs = hadoop_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run of the job made."""
    p, fs = hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


@dataclass
class Commit:
    """The runs that count, and for each keyed table the run that holds each bucket's current rows."""

    runs: list[str] = field(default_factory=list)
    buckets: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def last(cls, spark: SparkSession, folder: str) -> Commit:
        done = [int(name) for name in names_in(spark, folder) if name.isdigit()]
        if not done:
            return cls()
        p, fs = hadoop_path(spark, f"{folder}/{max(done)}")
        stream = fs.open(p)
        try:
            return cls(**json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def save(self, spark: SparkSession, folder: str, batch_id: int) -> None:
        """Write the commit of a batch; it appears whole or not at all."""
        draft, fs = hadoop_path(spark, f"{folder}/draft-{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(bytearray(json.dumps({"runs": self.runs, "buckets": self.buckets}).encode()))
        stream.close()
        if not fs.rename(draft, hadoop_path(spark, f"{folder}/{batch_id}")[0]):
            raise RuntimeError(f"batch {batch_id} can't be committed in {folder}")


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame that plans are simplified for."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass
class Table:
    """Rows in ``run=<tag>`` folders below ``path``; those with ``keys`` also lie in hash buckets of them."""

    path: str
    schema: StructType
    keys: list[str] = field(default_factory=list)
    buckets: int = 16
    sort_by: list[str] = field(default_factory=list)

    def bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def write(self, df: DataFrame, run: str) -> list[str]:
        """Write the rows of a run; returns the buckets that have any."""
        path = f"{self.path}/run={run}"
        rows = df.select(*self.schema.names)
        if not self.keys:
            (rows.orderBy(*self.sort_by) if self.sort_by else rows).write.parquet(path)
            return []
        # Small buckets are written by one task each, large ones by several.
        rows = rows.withColumn("bucket", self.bucket_of()).hint("rebalance", "bucket")
        rows = rows.sortWithinPartitions("bucket", *self.sort_by)
        rows.write.partitionBy("bucket").parquet(path)
        return [name.removeprefix("bucket=") for name in names_in(df.sparkSession, path) if name.startswith("bucket=")]

    def read(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        """Rows of the given folders (``run=<tag>`` or ``run=<tag>/bucket=<number>``), with ``run``."""
        places = [StructField("run", StringType()), *([StructField("bucket", IntegerType())] if self.keys else [])]
        schema = StructType([*self.schema.fields, *places])
        if not folders:
            return no_rows(spark, schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*(f"{self.path}/{f}" for f in folders))

    def runs(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        return self.read(spark, [f"run={run}" for run in runs])

    def current(self, spark: SparkSession, versions: dict[str, str]) -> DataFrame:
        """The rows of each bucket's current run."""
        return self.read(spark, [f"run={run}/bucket={b}" for b, run in versions.items()]).select(*self.schema.names)
