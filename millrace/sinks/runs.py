"""Output folders in which each run writes a numbered folder of its own.

Some formats have no writer that replaces earlier files. A rerun then takes the next number, and readers take the last
finished run, so they never see half an output. Earlier runs stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _runs(spark: SparkSession, out: str) -> list[tuple[int, bool]]:
    """The number of each run in a folder, and whether it finished."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(out)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not store.exists(root):
        return []
    names = [status.getPath().getName() for status in store.listStatus(root)]
    return sorted((int(name[4:]), store.exists(hadoop.Path(f"{out}/{name}/_SUCCESS"))) for name in names if name.startswith("run-"))


def next_run(spark: SparkSession, out: str) -> str:
    """The folder for a new run."""
    return f"{out}/run-{max((number for number, _ in _runs(spark, out)), default=0) + 1:06d}"


def last_run(spark: SparkSession, out: str) -> str:
    """The folder of the last finished run."""
    finished = [number for number, done in _runs(spark, out) if done]
    if not finished:
        raise FileNotFoundError(f"no finished run in {out}")
    return f"{out}/run-{finished[-1]:06d}"
