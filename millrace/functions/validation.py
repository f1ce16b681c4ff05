"""Validation of text fields, written as regular expressions plus ANSI-safe ``try_`` casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
# Optional sign, then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Four-digit year, two-digit month and day.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_decimal(c: Column) -> Column:
    """True when the text is a plain decimal number such as ``12``, ``-0.5`` or ``.25``."""
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def as_double(c: Column) -> Column:
    """The decimal text as a double, null when it is not a decimal number."""
    return F.when(is_decimal(c), c.try_cast("double"))


def is_long(c: Column) -> Column:
    """True when the text is an integer that fits in 64 bits."""
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def as_long(c: Column) -> Column:
    """The integer text as a bigint, null when it is not a 64-bit integer."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def as_int(c: Column) -> Column:
    """The integer text as a 32-bit int, null when it is not one or is out of range."""
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def as_float(c: Column) -> Column:
    """The decimal text as a 32-bit float, null when it is not a decimal number."""
    return F.when(is_decimal(c), c.try_cast("float"))


def is_iso_date(c: Column) -> Column:
    """True when the text is a real calendar date written ``yyyy-MM-dd``."""
    return F.coalesce(
        c.rlike(ISO_DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )
