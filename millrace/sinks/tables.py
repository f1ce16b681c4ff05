"""Table sinks: shard landing with per-shard replacement, catalog loads and keyed upserts."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import checkpoint_dir, staged

KEY_BUCKETS = 16


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def land_shards(lines: DataFrame, dest: str, key: str = "file_name") -> None:
    """Land line deliveries into ``dest``, one partition folder per source file.

    Per source file only its latest delivery in ``lines`` is kept; its folder is replaced
    with dynamic partition overwrite, so other shards stay untouched and landing the same
    delivery again rewrites identical rows.
    """
    latest = lines.groupBy(key).agg(F.max("loaded_at").alias("loaded_at"))
    current = lines.join(latest, [key, "loaded_at"], "left_semi").select(
        F.col(key).alias("source_file"), "offset", "line"
    ).distinct()
    (
        current.repartition("source_file")
        .sortWithinPartitions("source_file", "offset")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(dest)
    )


def read_landed(spark: SparkSession, dest: str) -> DataFrame:
    """The landed dataset: ``source_file, offset, line``.

    The schema is given because file names such as ``007`` would be read back as numbers.
    """
    return spark.read.schema("source_file string, offset long, line string").parquet(dest).select("source_file", "offset", "line")


def land_lines(lines: DataFrame, files: DataFrame, table: str, loaded_at: datetime) -> None:
    """Add the lines (file_name, offset, line) of one load to a landing table that the line jobs read.

    ``files`` names all files of the load (file_name), also those without lines. Each load has a folder of its own. It is
    written first; then earlier loads that hold lines of the same files are rewritten without them. In
    between the latest ``loaded_at`` decides, as everywhere, so a run that stops halfway can simply be repeated.
    """
    spark, load = lines.sparkSession, f"load-{uuid.uuid4().hex}"
    rows = lines.select("file_name", "offset", "line", F.lit(loaded_at).alias("loaded_at"))
    rows.write.parquet(f"{table}/load={load}")
    landed = spark.read.parquet(table)
    stale = landed.where(F.col("load") != load).join(files, "file_name", "left_semi").select("load").distinct()
    for row in stale.collect():
        folder = f"{table}/load={row['load']}"
        kept = staged(spark.read.parquet(folder).join(files, "file_name", "left_anti"), "landed-lines")
        kept.select(*rows.columns).write.mode("overwrite").parquet(folder)


def declare_stocks_table(spark: SparkSession, name: str = "stocks", location: str | None = None) -> None:
    """Declare the nine-column comma-delimited stocks table if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} (
              xchange STRING, symbol STRING, pricedate STRING,
              open FLOAT, high FLOAT, low FLOAT, close FLOAT, volume INT, adjclose FLOAT)
            USING csv OPTIONS (sep ','){loc}"""
    )


def load_stocks_table(spark: SparkSession, rows: DataFrame, name: str = "stocks") -> None:
    """Replace the contents of the stocks table with ``rows``."""
    declare_stocks_table(spark, name)
    rows.select(
        "xchange", "symbol", "pricedate", "open", "high", "low", "close", "volume", "adjclose"
    ).write.insertInto(name, overwrite=True)


def upsert_keyed(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    keys: list[str],
    buckets: int = KEY_BUCKETS,
) -> None:
    """Merge ``updates`` into the keyed Parquet table at ``path``.

    Rows have a column ``delivery`` that tells where they came from, and for each key the row with the greatest one
    stays, so that an old delivery changes nothing, whenever it is applied.

    The table is partitioned into ``buckets`` hash buckets of the key, and each bucket
    file is sorted by key. Only buckets that receive updates are read, merged and rewritten through dynamic
    partition overwrite; the merged buckets are first checkpointed in the shared
    checkpoint folder, because a job cannot overwrite the files it is reading.
    """
    merged = updates.withColumn("bucket", F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int"))
    if exists(spark, path):
        touched = merged.select("bucket").distinct()
        old = spark.read.parquet(path).join(F.broadcast(touched), "bucket", "left_semi")
        latest = F.max_by(F.struct(*merged.columns), "delivery")
        merged = old.unionByName(merged).groupBy(*keys).agg(latest.alias("row")).select("row.*")
    checkpoint_dir(spark)
    staged_rows = merged.checkpoint(eager=True)
    (
        staged_rows.repartition(buckets, "bucket")
        .sortWithinPartitions(*keys)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("bucket")
        .parquet(path)
    )


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    """A keyed table written by ``upsert_keyed``, without the columns that keep it."""
    return spark.read.parquet(path).drop("bucket", "delivery")


def write_table_parquet(df: DataFrame, path: str) -> None:
    """Write ``df`` as a Parquet table at ``path``, replacing the previous load."""
    df.write.mode("overwrite").parquet(path)
