"""Line tables read as files: only the latest delivery of each file, each line once.

A landed file can arrive again under the same name with a later ``loaded_at``; the later
delivery replaces the earlier one entirely, so lines the later delivery no longer holds
are gone. Rows equal in (file_name, loaded_at, offset) are copies of one line.

Plan: one small aggregate finds each file's latest ``loaded_at`` (partial aggregation,
so only one row per file and task is shuffled); a left-semi join keeps the rows of that
delivery, broadcasting the per-file table only after a row count proves it small and
falling back to a shuffled join otherwise; copies then collapse in one hash aggregation keyed
by the whole row, which spreads even a hot file across all reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest per-file delivery table shipped whole to every task (about 100 bytes a row).
MAX_BROADCAST_FILES = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged.

    The count runs one job over ``df`` (stopping early past the bound), so the broadcast
    side's size is known before any task receives it.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def latest_deliveries(lines: DataFrame) -> DataFrame:
    """One row per file_name with the ``loaded_at`` of its latest delivery."""
    return lines.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))


def current_lines(
    lines: DataFrame,
    where: Column | None = None,
    max_broadcast_files: int = MAX_BROADCAST_FILES,
) -> DataFrame:
    """Rows of each file's latest delivery, one per (file_name, offset).

    ``where`` filters lines before copies collapse; copies are identical, so filtering
    first gives the same rows while shuffling fewer of them.
    """
    latest = bounded_broadcast(latest_deliveries(lines), max_broadcast_files)
    rows = lines if where is None else lines.where(where)
    kept = rows.join(latest, ["file_name", "loaded_at"], "left_semi")
    # Copies are identical in every column, so a hash distinct collapses them; unlike
    # dropDuplicates it needs no sort-based aggregate for the string column.
    return kept.select("file_name", "offset", "line", "loaded_at").distinct()
