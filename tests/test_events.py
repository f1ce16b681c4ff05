"""Log events: traces that cross segments, and lines that belong to no event."""

import os

import pytest
from pyspark.sql import functions as F

from millrace.operators import events
from millrace.plans import inputs, jobs, queries
from tests.compare import assert_same_rows, rows_of_spark

EVENT = "2026-01-0{} 10:00:00.000 host-1 ERROR app[12]: failed {}"


def numbered(text):
    """Offset and line of each line of a file."""
    rows, at = [], 0
    for line in text.split("\n"):
        rows.append(("f", at, line))
        at += len(line) + 1
    return rows


@pytest.mark.parametrize("segment_bytes", [1, 50, 200, 1 << 20])
def test_traces_cross_segments(spark, segment_bytes):
    # A made-up log: strays first, a long trace, a break inside a trace, and almost-events that are details.
    trace = [f"\tat step {i}" for i in range(30)]
    near = ["2026-02-30 10:00:00.000 h ERROR a[1]: x", "2026-01-01 25:00:00.000 h ERROR a[1]: x", "2026-01-01 10:00:00.000 h ERROR a[1]:"]
    text = "\n".join(["stray", EVENT.format(1, 1), *trace, "--", "lost", EVENT.format(2, " two "), *near, "", "lost too", EVENT.format(3, "")])
    lines = spark.createDataFrame(numbered(text), "file_name string, offset long, line string").repartition(3)
    opened = events.with_open_event(events.classify_log_lines(lines), segment_bytes)
    found = events.log_events(opened).orderBy("offset").collect()
    assert [row.detail for row in found] == [trace, near, []]
    assert [row.message for row in found] == ["failed 1", "failed  two ", "failed "]
    assert sorted(row.line for row in events.stray_lines(opened).collect()) == ["lost", "lost too", "stray"]


def test_load_job_keeps_every_line(spark, small_tables, scratch):
    out, strays = os.path.join(scratch, "events"), os.path.join(scratch, "strays")
    jobs.log_events_load_job(spark, small_tables, out, strays)
    loaded = spark.read.parquet(out)
    assert_same_rows(rows_of_spark(loaded), rows_of_spark(queries.log_events_load(spark, small_tables)))
    breaks = inputs.lines(spark, small_tables, "log_lines", F.col("line").isin("", "--")).count()
    details = loaded.agg(F.sum(F.size("detail"))).first()[0]
    assert loaded.count() + details + breaks + spark.read.parquet(strays).count() == inputs.lines(spark, small_tables, "log_lines").count()
