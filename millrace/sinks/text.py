"""Text outputs: unquoted, headerless delimited lines, optionally compressed or routed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def delimited_line(cols: list[str | Column], sep: str = "\t") -> Column:
    """Fields joined by ``sep``; nulls become empty fields so later fields never shift."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def write_lines(
    lines: DataFrame, path: str, compression: str | None = None, partition_by: list[str] | None = None
) -> None:
    """Write a one-column DataFrame of text lines, replacing the folder."""
    w = lines.write.mode("overwrite")
    if compression:
        w = w.option("compression", compression)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_delimited(
    df: DataFrame,
    path: str,
    cols: list[str | Column] | None = None,
    sep: str = "\t",
    compression: str | None = None,
) -> None:
    """Write ``cols`` (default all) as ``sep``-joined lines, replacing the folder."""
    cols = cols or df.columns
    write_lines(df.select(delimited_line(cols, sep).alias("value")), path, compression)


def write_routed(
    df: DataFrame, path: str, route: str, cols: list[str | Column], sep: str = "\t"
) -> None:
    """Send each row to the output named by its ``route`` column in one pass.

    Outputs are ``route=<name>`` folders; routes without rows get no folder or file.
    """
    lines = df.select(F.col(route), delimited_line(cols, sep).alias("value"))
    write_lines(lines, path, partition_by=[route])
