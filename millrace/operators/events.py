"""Log lines as typed events, each with the lines of its stack trace.

A trace line belongs to the event that is open where it stands, which can be far back in the file. Files are cut into segments by
byte offset, and a scan of each segment finds the last event line or break before every line. Where a segment starts
inside a trace, the event comes from a small table of what each segment leaves open. So no task holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.validation import is_iso_date

SEGMENT_BYTES = 32 << 20
TIME_PATTERN = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
SOURCE_PATTERN = r"^([^\[ ]+)\[([0-9]+)\]:$"
EVENT_COLUMNS = ["file_name", "offset", "logged_at", "host", "level", "component", "pid", "message"]


def classify_log_lines(lines: DataFrame) -> DataFrame:
    """Log lines (file_name, offset, line) with the parts of an event and their ``kind``.

    ``kind`` is ``event`` for a line ``DATE TIME HOST LEVEL COMPONENT[PID]: MESSAGE``, ``break`` for an empty line or
    ``--``, and else ``detail``. Times are read as UTC.
    """
    part = [F.get("_parts", i) for i in range(6)]
    typed = lines.select("file_name", "offset", "line", F.split("line", " ", 6).alias("_parts")).select(
        "file_name",
        "offset",
        "line",
        F.when(is_iso_date(part[0]) & part[1].rlike(TIME_PATTERN), F.concat(part[0], F.lit("T"), part[1], F.lit("Z")).try_cast("timestamp")).alias("logged_at"),
        part[2].alias("host"),
        part[3].alias("level"),
        F.regexp_extract(part[4], SOURCE_PATTERN, 1).alias("component"),
        F.regexp_extract(part[4], SOURCE_PATTERN, 2).try_cast("bigint").alias("pid"),
        part[5].alias("message"),
    )
    event = F.col("logged_at").isNotNull() & (F.col("host") != "") & (F.col("level") != "") & F.col("pid").isNotNull() & F.col("message").isNotNull()
    kind = F.when(event, "event").when(F.col("line").isin("", "--"), "break").otherwise("detail")
    return typed.withColumn("kind", kind)


def with_open_event(lines: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Classified lines with ``event``, the offset of the event that a line belongs to, null for none."""
    own = F.when(F.col("kind") != "detail", F.struct("offset", (F.col("kind") == "event").alias("open")))
    segment = Window.partitionBy("file_name", "segment").orderBy("offset")
    scanned = lines.withColumn("segment", F.expr(f"offset div {segment_bytes}")).withColumn("last", F.last(own, ignorenulls=True).over(segment))
    before = Window.partitionBy("file_name").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    left_open = scanned.groupBy("file_name", "segment").agg(F.max("last").alias("left"))
    carried = left_open.select("file_name", "segment", F.last("left", ignorenulls=True).over(before).alias("carried"))
    found = F.coalesce("last", "carried")
    joined = scanned.join(carried, ["file_name", "segment"], "left")
    return joined.withColumn("event", F.when(found["open"], found["offset"])).drop("segment", "last", "carried")


def log_events(lines: DataFrame) -> DataFrame:
    """One row per event of ``with_open_event``, with its trace lines in order as ``detail``."""
    details = (
        lines.where("kind = 'detail' and event is not null")
        .groupBy("file_name", F.col("event").alias("offset"))
        .agg(F.sort_array(F.collect_list(F.struct("offset", "line")))["line"].alias("detail"))
    )
    events = lines.where("kind = 'event'").select(*EVENT_COLUMNS)
    detail = F.coalesce("detail", F.array().cast("array<string>"))
    return events.join(details, ["file_name", "offset"], "left").withColumn("detail", detail)


def stray_lines(lines: DataFrame) -> DataFrame:
    """Lines of ``with_open_event`` that belong to no event: ``file_name, offset, line``."""
    return lines.where("kind = 'detail' and event is null").select("file_name", "offset", "line")


def error_patterns(events: DataFrame, level: str = "ERROR") -> DataFrame:
    """Events of one level by component and message pattern, words with digits replaced by ``#``.

    Returns ``component, pattern, events, hosts, first_seen, last_seen, file_name, offset``, the last two of
    the earliest event.
    """
    # A run with a digit: letters up to its first digit, then all letters and digits.
    pattern = F.regexp_replace("message", "[A-Za-z]*+[0-9][A-Za-z0-9]*+", "#")
    grouped = (
        events.where(F.col("level") == level)
        .groupBy("component", pattern.alias("pattern"), "host")
        .agg(F.count("*").alias("events"), F.min(F.struct("logged_at", "file_name", "offset")).alias("first"), F.max("logged_at").alias("last_seen"))
        .groupBy("component", "pattern")
        .agg(F.sum("events").alias("events"), F.count("*").alias("hosts"), F.min("first").alias("first"), F.max("last_seen").alias("last_seen"))
    )
    return grouped.select("component", "pattern", "events", "hosts", F.col("first.logged_at").alias("first_seen"), "last_seen", "first.file_name", "first.offset")
