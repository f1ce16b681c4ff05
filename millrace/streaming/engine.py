"""Exactly-once micro-batches over landed line files.

The stream reads Parquet files of landed lines (``file_name, offset, line, loaded_at``)
in arrival order; lines of one delivery of a file arrive in one batch. Each batch:

1. adds its lines to the stored ones, as they are, and notes the files whose delivery is newer than
   the one known: their new lines are ``added`` and those of the delivery before ``removed`` (a repeated
   delivery changes nothing);
2. brings every result up to date from these lines. Rows that come from one file's lines alone are added to
   those of earlier batches, and readers leave out the rows of replaced deliveries. Results by key get
   new versions of the buckets that hold changed keys;
3. commits: one small file names everything that now counts.

A restart runs an unfinished batch again in folders of its own, so output is neither lost nor
repeated. Landed lines are written once and never rewritten, so a batch costs what it brings, besides the
results that it changes. Streaming progress itself is kept in the query's checkpoint location.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from millrace.streaming.store import Commit, Table, no_rows, path_exists, remove_own

LINE_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("offset", LongType()),
        StructField("line", StringType()),
        StructField("loaded_at", TimestampType()),
    ]
)
# A new delivery of a file, and the run and time of the one that it replaces.
DELIVERY_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("old_run", StringType()),
        StructField("old_at", TimestampType()),
    ]
)


@dataclass
class Delta:
    """What one batch changes: lines added and removed, and all (file_name, run) replaced so far.

    ``runs`` are the committed runs and this one, ``replaced_runs`` those that lose a delivery to this batch.
    """

    run: str
    runs: list[str]
    replaced_runs: list[str]
    added: DataFrame
    removed: DataFrame
    withdrawn: DataFrame


@dataclass
class FileRows:
    """Rows computed from the lines of one file each: ``compute(lines)``, naming the file in ``file_column``."""

    table: Table
    compute: Callable[[DataFrame], DataFrame]
    file_column: str = "file_name"

    def update(self, spark: SparkSession, delta: Delta, versions: dict[str, str]) -> dict[str, str]:
        self.table.write(self.compute(delta.added), delta.run)
        return {}

    def rows(self, spark: SparkSession, commit: Commit, withdrawn: DataFrame) -> DataFrame:
        replaced = withdrawn.withColumnRenamed("file_name", self.file_column)
        rows = self.table.runs(spark, commit.runs).join(replaced, [self.file_column, "run"], "left_anti")
        return rows.select(*self.table.schema.names)


class KeyedRows:
    """A result with one current version of each bucket."""

    table: Table

    def rows(self, spark: SparkSession, commit: Commit, withdrawn: DataFrame) -> DataFrame:
        return self.table.current(spark, commit.buckets.get(os.path.basename(self.table.path), {}))

    def replace(self, rows: DataFrame, run: str, touched: list[str]) -> dict[str, str | None]:
        """Write the new rows of the touched buckets; those left without rows get no run."""
        filled = self.table.write(rows, run)
        return {b: run if b in filled else None for b in touched}


@dataclass
class Sums(KeyedRows):
    """Counts and sums by key: the new lines' contributions are added, those of replaced ones subtracted.

    ``contrib(lines)`` returns key columns plus ``values``; rows whose first value falls
    to zero disappear.
    """

    table: Table
    values: list[str]
    contrib: Callable[[DataFrame], DataFrame]

    def update(self, spark: SparkSession, delta: Delta, versions: dict[str, str]) -> dict[str, str | None]:
        keys, values = self.table.keys, self.values
        change = self.contrib(delta.added)
        if delta.replaced_runs:
            minus = self.contrib(delta.removed).select(*keys, *[(-F.col(v)).alias(v) for v in values])
            change = change.unionByName(minus)
        changes = Table(f"{self.table.path}_changes", self.table.schema, keys, self.table.buckets)
        touched = changes.write(change, delta.run)
        old = self.table.current(spark, {b: run for b, run in versions.items() if b in touched})
        merged = old.unionByName(changes.runs(spark, [delta.run]).select(*self.table.schema.names))
        merged = merged.groupBy(*keys).agg(*[F.sum(v).cast("bigint").alias(v) for v in values])
        fresh = self.replace(merged.where(F.col(values[0]) != 0), delta.run, touched)
        remove_own(spark, f"{changes.path}/run={delta.run}")
        return fresh


@dataclass
class Recomputed(KeyedRows):
    """A result recomputed for the keys on added or removed lines.

    ``parse(lines)`` gives rows carrying the keys and ``file_name``; they are kept in ``parsed``, in the same
    buckets as the result. ``compute(rows)`` gives the result rows of the keys present in ``rows``.
    """

    table: Table
    parsed: Table
    parse: Callable[[DataFrame], DataFrame]
    compute: Callable[[DataFrame], DataFrame]

    def update(self, spark: SparkSession, delta: Delta, versions: dict[str, str]) -> dict[str, str | None]:
        keys = self.table.keys
        touched = self.parsed.write(self.parse(delta.added), delta.run)
        affected = self.parsed.runs(spark, [delta.run]).select(*keys)
        if delta.replaced_runs:
            gone = self.parse(delta.removed).select(*keys).distinct()
            touched = sorted({*touched, *(str(r[0]) for r in gone.select(self.parsed.bucket_of()).distinct().collect())})
            affected = affected.union(gone)
        affected = affected.distinct()
        rows = self.parsed.runs(spark, delta.runs).where(F.col("bucket").isin([int(b) for b in touched]))
        rows = rows.join(delta.withdrawn, ["file_name", "run"], "left_anti").join(affected, keys, "left_semi")
        old = self.table.current(spark, {b: run for b, run in versions.items() if b in touched})
        fresh = self.compute(rows.select(*self.parsed.schema.names))
        return self.replace(old.join(affected, keys, "left_anti").unionByName(fresh), delta.run, touched)


@dataclass
class LineStreamJob:
    """A streaming job: landed lines plus results, under ``work_dir``."""

    work_dir: str
    outputs: dict[str, FileRows | Sums | Recomputed] = field(default_factory=dict)
    # Runs of this object; only their folders are removed when newer versions replace them.
    own_runs: set[str] = field(default_factory=set)

    @property
    def lines(self) -> Table:
        return Table(os.path.join(self.work_dir, "lines"), LINE_SCHEMA)

    @property
    def deliveries(self) -> Table:
        return Table(os.path.join(self.work_dir, "deliveries"), DELIVERY_SCHEMA)

    @property
    def commits(self) -> str:
        return os.path.join(self.work_dir, "commits")

    def withdrawn(self, spark: SparkSession, runs: list[str]) -> DataFrame:
        """(file_name, run) of every delivery that a later one replaced."""
        replaced = self.deliveries.runs(spark, runs).where(F.col("old_run").isNotNull())
        return replaced.select("file_name", F.col("old_run").alias("run"))

    def rows(self, spark: SparkSession, name: str) -> DataFrame:
        """The current rows of a result."""
        commit = Commit.last(spark, self.commits)
        return self.outputs[name].rows(spark, commit, self.withdrawn(spark, commit.runs))

    # ------------------------------------------------------------------ batch logic

    def delta(self, spark: SparkSession, batch: DataFrame, run: str, before: list[str]) -> Delta:
        """Store a batch's lines and new deliveries, and tell what they change."""
        self.lines.write(batch, run)
        arrived = self.lines.runs(spark, [run])
        known = self.deliveries.runs(spark, before).groupBy("file_name").agg(F.max(F.struct("loaded_at", "run")).alias("old"))
        latest = arrived.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
        newer = latest.join(known, "file_name", "left").where("old is null or loaded_at > old.loaded_at")
        self.deliveries.write(newer.select("*", F.col("old.run").alias("old_run"), F.col("old.loaded_at").alias("old_at")), run)
        deliveries = self.deliveries.runs(spark, [run])
        replaced = deliveries.where(F.col("old_run").isNotNull())
        replaced_runs = [r[0] for r in replaced.select("old_run").distinct().collect()]
        key = ["file_name", "loaded_at"]
        added = arrived.join(deliveries.select(*key), key, "left_semi")
        removed = no_rows(spark, LINE_SCHEMA)
        if replaced_runs:
            old = replaced.select("file_name", F.col("old_at").alias("loaded_at"), F.col("old_run").alias("run"))
            removed = self.lines.runs(spark, replaced_runs).join(old, [*key, "run"], "left_semi")
        # Lines equal in every column are copies of one.
        added, removed = (lines.select(*LINE_SCHEMA.names).distinct() for lines in (added, removed))
        runs = [*before, run]
        return Delta(run, runs, replaced_runs, added, removed, self.withdrawn(spark, runs))

    def process(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch exactly once (the ``foreachBatch`` function)."""
        if path_exists(spark, os.path.join(self.commits, str(batch_id))):
            return
        before = Commit.last(spark, self.commits)
        run = f"{batch_id}-{uuid.uuid4().hex[:12]}"
        self.own_runs.add(run)
        delta = self.delta(spark, batch, run, before.runs)
        buckets = {}
        for name, output in self.outputs.items():
            versions = before.buckets.get(name, {})
            fresh = {**versions, **output.update(spark, delta, versions)}
            buckets[name] = {b: r for b, r in fresh.items() if r is not None}
        Commit(delta.runs, buckets).save(spark, self.commits, batch_id)
        for name, versions in before.buckets.items():
            for bucket, old in versions.items():
                if old in self.own_runs and buckets.get(name, {}).get(bucket) != old:
                    remove_own(spark, f"{self.outputs[name].table.path}/run={old}/bucket={bucket}")

    # ------------------------------------------------------------------ running

    def run(
        self,
        spark: SparkSession,
        landing_dir: str,
        max_files_per_trigger: int = 1,
        available_now: bool = True,
        processing_time: str | None = None,
    ):
        """Start the stream from ``landing_dir``; returns the ``StreamingQuery``.

        With ``available_now`` the query processes every file present and stops.
        """
        stream = (
            spark.readStream.schema(LINE_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir)
        )
        writer = stream.writeStream.foreachBatch(
            lambda df, bid: self.process(spark, df, bid)
        ).option("checkpointLocation", os.path.join(self.work_dir, "progress"))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()
