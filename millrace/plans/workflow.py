"""The dividend-day closes as a two-action run that resumes where it stopped.

Action 1 builds the 2-hash filter of dividend keys and saves it; action 2 probes the bars
with it and checks keys exactly. Each action marks success with a ``_DONE`` file in the
run folder. Action 2 starts only after action 1's mark exists; a failed action raises,
and calling the run again skips actions already marked done.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from millrace.plans import jobs


def _marker(spark: SparkSession, run_dir: str, action: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(os.path.join(run_dir, f"{action}._DONE"))
    return p, p.getFileSystem(conf)


def _done(spark, run_dir, action) -> bool:
    p, fs = _marker(spark, run_dir, action)
    return fs.exists(p)


def _mark(spark, run_dir, action) -> None:
    p, fs = _marker(spark, run_dir, action)
    fs.create(p, True).close()


def run_dividend_closes(
    spark: SparkSession,
    tables_dir: str,
    run_dir: str,
    out: str,
    symbol: str | None = None,
    bits: int = 10_000,
    hashes: int = 2,
) -> list[str]:
    """Run the two actions in order; return the actions executed in this call."""
    ran = []
    filter_path = os.path.join(run_dir, "filter")
    if not _done(spark, run_dir, "build_filter"):
        jobs.build_filter_job(spark, tables_dir, filter_path, symbol, bits, hashes)
        _mark(spark, run_dir, "build_filter")
        ran.append("build_filter")
    if not _done(spark, run_dir, "probe_prices"):
        jobs.probe_filter_job(spark, tables_dir, filter_path, out, symbol)
        _mark(spark, run_dir, "probe_prices")
        ran.append("probe_prices")
    return ran
