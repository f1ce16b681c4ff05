"""The three ways the landed text formats are split into fields.

* ``split_all``: every separator splits and every piece is kept (``a,,b,,`` gives five).
* ``split_plain``: every separator splits; trailing empty pieces are dropped, as Java's
  ``String.split`` does (``a,,b,,`` gives ``a``, empty, ``b``).
* ``split_escaped``: as ``split_plain``, but a backslash escapes the next character, which
  stays in the piece (``a\\,b,c`` gives ``a\\,b`` and ``c``).

All of them are built from Spark SQL expressions so they stay inside whole-stage code
generation or the JVM's higher-order functions; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters up to U+0020 (controls, tab and space), the set Java's String.trim removes.
_CONTROL_OR_SPACE = "[\\u0000-\\u0020]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def drop_trailing_empty(arr: Column) -> Column:
    """Remove the run of empty strings at the end of an array of strings."""
    from_end = F.array_position(F.transform(F.reverse(arr), lambda x: x != F.lit("")), True)
    keep = F.when(from_end == 0, F.lit(0)).otherwise(F.size(arr) - from_end + 1)
    return F.slice(arr, 1, keep)


def split_all(c: Column | str, sep: str) -> Column:
    """Split at every occurrence of the literal ``sep``, keeping every piece."""
    return F.split(_col(c), re.escape(sep), -1)


def escaped_pieces(c: Column | str, sep: str, escape: str = "\\") -> Column:
    """Pieces between separators not escaped by ``escape``, trailing empty pieces kept.

    The escape character and the character after it stay in the piece.
    """
    if len(sep) != 1 or len(escape) != 1:
        raise ValueError("separator and escape must be single characters")
    s, e = re.escape(sep), re.escape(escape)
    pattern = f"(?s){s}((?:[^{e}{s}]++|{e}.?)*+)"
    return F.regexp_extract_all(F.concat(F.lit(sep), _col(c)), F.lit(pattern), 1)


DIALECTS = ("all", "plain", "escaped")


def with_split(df: DataFrame, out: str, c: Column | str, sep: str, dialect: str = "all") -> DataFrame:
    """Add column ``out``: ``c`` split at ``sep`` in one of three dialects.

    ``all`` keeps every piece; ``plain`` drops trailing empty pieces (Java's
    ``String.split``); ``escaped`` also lets a backslash escape the next character. The
    raw pieces are computed in their own projection, so the split runs once per row
    however many fields are read from it.
    """
    if dialect not in DIALECTS:
        raise ValueError(f"dialect must be one of {DIALECTS}")
    raw = escaped_pieces(c, sep) if dialect == "escaped" else split_all(c, sep)
    staged = df.select("*", raw.alias(out))
    if dialect == "all":
        return staged
    return staged.withColumn(out, drop_trailing_empty(F.col(out)))


def split_first(c: Column | str, sep: str) -> tuple[Column, Column]:
    """Split at the first ``sep``: (text before it or the whole value, text after it or '')."""
    parts = F.split(_col(c), re.escape(sep), 2)
    return parts.getItem(0), F.coalesce(F.get(parts, 1), F.lit(""))


def trim_control(c: Column | str) -> Column:
    """Remove characters up to U+0020 at both ends (Spark's ``trim`` keeps tabs)."""
    return F.regexp_replace(
        _col(c), f"^{_CONTROL_OR_SPACE}+|{_CONTROL_OR_SPACE}+$", ""
    )


def field(arr: Column, i: int) -> Column:
    """Field ``i`` (0-based) of a split array, null when the array is shorter."""
    return F.get(arr, i)
