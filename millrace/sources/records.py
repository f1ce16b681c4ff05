"""Typed records parsed from the landed line tables.

Every parser keeps ``file_name``, ``offset`` and ``loaded_at`` next to its typed columns
and adds a ``status`` column naming why a line is used or rejected, so the valid rows, the
quarantine and the load counters all come from one scan and one expression per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.splitting import escaped_pieces, field, split_first, trim_control, with_split
from millrace.functions.validation import as_double, as_long, is_iso_date

LINE_KEYS = ["file_name", "offset", "loaded_at"]

# First field of a header line in price and dividend files.
HEADER_TOKEN = "exchange"

PRICE_COLUMNS = [
    "exchange", "symbol", "date", "open", "high", "low", "close", "volume", "adj_close",
]


def _status(*cases: tuple[Column, str], default: str) -> Column:
    expr = None
    for cond, name in cases:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def classify_price_lines(lines: DataFrame) -> DataFrame:
    """Price lines with their nine typed fields and a ``status``.

    ``status`` is ``blank``, ``header``, ``short`` (fewer than nine comma fields),
    ``bad_date`` (field 2 not a real yyyy-MM-dd date), ``bad_number`` (a price that is not
    a decimal number or a volume that is not a 64-bit integer) or ``bar``. Fields are
    split at every comma and keep their positions; fields past the ninth are ignored.
    """
    f = F.col("_f")
    typed = with_split(lines, "_f", "line", ",", "all").select(
        *LINE_KEYS,
        "line",
        F.size(f).alias("_n"),
        field(f, 0).alias("exchange"),
        field(f, 1).alias("symbol"),
        field(f, 2).alias("date"),
        as_double(field(f, 3)).alias("open"),
        as_double(field(f, 4)).alias("high"),
        as_double(field(f, 5)).alias("low"),
        as_double(field(f, 6)).alias("close"),
        as_long(field(f, 7)).alias("volume"),
        as_double(field(f, 8)).alias("adj_close"),
    )
    numbers_ok = F.lit(True)
    for c in ("open", "high", "low", "close", "volume", "adj_close"):
        numbers_ok = numbers_ok & F.col(c).isNotNull()
    status = _status(
        (F.col("line") == "", "blank"),
        (F.col("exchange") == HEADER_TOKEN, "header"),
        (F.col("_n") < 9, "short"),
        (~is_iso_date(F.col("date")), "bad_date"),
        (~numbers_ok, "bad_number"),
        default="bar",
    )
    return typed.select(*LINE_KEYS, "line", status.alias("status"), *PRICE_COLUMNS)


def price_bars(lines: DataFrame, keep_line_keys: bool = True) -> DataFrame:
    """Valid daily bars; repeated (symbol, date) rows from corrections all stay."""
    bars = classify_price_lines(lines).where(F.col("status") == "bar")
    cols = PRICE_COLUMNS + (LINE_KEYS if keep_line_keys else [])
    return bars.select(*cols)


def classify_dividend_lines(lines: DataFrame) -> DataFrame:
    """Dividend lines split at unescaped commas, typed, with a ``status``.

    ``status`` is ``header`` (first field ``exchange``), ``short`` (fewer than four
    fields, empty ones counted), ``bad_dividend`` (field 3 not a decimal number) or
    ``dividend``.
    """
    f = F.col("_f")
    typed = lines.select("*", escaped_pieces("line", ",").alias("_f")).select(
        *LINE_KEYS,
        "line",
        F.size(f).alias("_n"),
        field(f, 0).alias("exchange"),
        field(f, 1).alias("symbol"),
        field(f, 2).alias("date"),
        as_double(field(f, 3)).alias("dividend"),
    )
    status = _status(
        (F.col("exchange") == HEADER_TOKEN, "header"),
        (F.col("_n") < 4, "short"),
        (F.col("dividend").isNull(), "bad_dividend"),
        default="dividend",
    )
    return typed.select(
        *LINE_KEYS, "line", status.alias("status"), "exchange", "symbol", "date", "dividend"
    )


def dividends(lines: DataFrame) -> DataFrame:
    """Kept dividend rows: exchange, symbol, date, dividend, loaded_at, offset, file_name."""
    return (
        classify_dividend_lines(lines)
        .where(F.col("status") == "dividend")
        .select("exchange", "symbol", "date", "dividend", "loaded_at", "offset", "file_name")
    )


def classify_county_lines(lines: DataFrame) -> DataFrame:
    """County lines with trimmed state and income and a ``status``.

    Lines are split at every comma (quotes are not understood). ``status`` is ``short``
    (fewer than ten fields), ``bad_income`` (field 9 not a 64-bit integer after trimming)
    or ``counted``.
    """
    f = F.col("_f")
    trimmed = with_split(lines, "_f", "line", ",", "all").select(
        *LINE_KEYS,
        "line",
        F.size(f).alias("_n"),
        trim_control(field(f, 1)).alias("state"),
        trim_control(field(f, 9)).alias("_income"),
    )
    typed = trimmed.select("*", as_long(F.col("_income")).alias("income"))
    status = _status(
        (F.col("_n") < 10, "short"),
        (F.col("income").isNull(), "bad_income"),
        default="counted",
    )
    return typed.select(*LINE_KEYS, "line", status.alias("status"), "state", "income")


def classify_population_lines(lines: DataFrame) -> DataFrame:
    """Population lines as (place, population) with a ``status``.

    The place is the text before the first tab; the population is field 4 of the tab
    split. ``status`` is ``short`` (fewer than five tab fields), ``bad_population`` (field
    4 not a 64-bit integer) or ``counted``.
    """
    place, _ = split_first("line", "\t")
    f = F.col("_f")
    typed = with_split(lines, "_f", "line", "\t", "all").select(
        *LINE_KEYS,
        "line",
        F.size(f).alias("_n"),
        place.alias("place"),
        as_long(field(f, 4)).alias("population"),
    )
    status = _status(
        (F.col("_n") < 5, "short"),
        (F.col("population").isNull(), "bad_population"),
        default="counted",
    )
    return typed.select(*LINE_KEYS, "line", status.alias("status"), "place", "population")


def key_values(lines: DataFrame, sep: str = "\t") -> DataFrame:
    """Each line split at its first ``sep`` into key and value (value '' without one)."""
    key, value = split_first("line", sep)
    return lines.select("file_name", "offset", key.alias("key"), value.alias("value"))


def tag_pairs(lines: DataFrame) -> DataFrame:
    """One (term, item_id) row per tag occurrence on a tagged item line.

    Lines are split at commas with trailing empty pieces dropped; field 0 is the item id
    and every later field a term, kept untrimmed, empty or repeated.
    """
    f = F.col("_f")
    return with_split(lines, "_f", "line", ",", "plain").select(
        field(f, 0).alias("item_id"),
        F.explode_outer(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0)))).alias("term"),
    ).where(F.col("term").isNotNull()).select("term", "item_id")


def with_log_tokens(lines: DataFrame, out: str = "tokens") -> DataFrame:
    """Add the tokens of each log line: split at every single space, trailing empties dropped."""
    return with_split(lines, out, "line", " ", "plain")
