"""The small-file corpus: selecting one folder's files, and packing files into Avro containers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sinks.runs import last_run, next_run
from millrace.sources.avro import PackedFiles
from millrace.sources.storage import TASK_BYTES


def folder_files(corpus: DataFrame, folder: str, path_col: str = "path") -> DataFrame:
    """Files directly inside ``folder`` (a prefix ending in '/'), not in its subfolders.

    Empty files and names starting with '_' or '.' are kept. Returns
    ``filename string, contents binary``.
    """
    if not folder.endswith("/"):
        raise ValueError("folder must end with '/'")
    name = F.substring(F.col(path_col), len(folder) + 1, 1 << 30)
    return corpus.where(
        F.col(path_col).startswith(folder) & ~name.contains("/") & (name != "")
    ).select(name.alias("filename"), "contents")


def all_files(corpus: DataFrame) -> DataFrame:
    """Every file of the corpus under its whole path: ``filename string, contents binary``."""
    return corpus.select(F.col("path").alias("filename"), "contents")


def write_containers(files: DataFrame, out: str, containers: int | None = None) -> None:
    """Pack the records (filename, contents) into Avro containers below ``out``, replacing those of earlier runs.

    ``containers`` is their number, by default one for each partition of ``files``. Null contents become empty.
    """
    spark = files.sparkSession
    spark.dataSource.register(PackedFiles)
    dealt = files if containers is None else files.repartition(containers)
    dealt.select("filename", "contents").write.format("packed_files").mode("append").save(next_run(spark, out))


def read_containers(spark: SparkSession, out: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """The records that the last finished ``write_containers`` packed: ``filename, contents``."""
    spark.dataSource.register(PackedFiles)
    return spark.read.format("packed_files").option("task_bytes", task_bytes).load(last_run(spark, out))
