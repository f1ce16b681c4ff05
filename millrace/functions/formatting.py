"""Text formats of numbers in written output."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_text(x: Column, digits: int = 8) -> Column:
    """A double written with at most ``digits`` fraction digits, rounded half-even.

    Trailing zeros and a bare point are dropped, there is no digit before the point when
    the integer part is 0 (``0.5`` gives ``.5``, ``0`` gives ``0``), and no grouping.
    Rounding works on the exact decimal value of the double.
    """
    plain = F.call_function("format_number", x, F.lit("###." + "#" * digits))
    unsigned = F.regexp_replace(plain, "^(-?)0\\.", "$1.")
    return F.when(unsigned == "-0", "0").otherwise(unsigned)
