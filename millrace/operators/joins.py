"""Joins of daily bars with dividends on (symbol, date)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.bloom import bits_for, bloom_probe, build_bloom
from millrace.operators.series import filter_symbol

KEYS = ["symbol", "date"]


def latest_dividends(divs: DataFrame) -> DataFrame:
    """One dividend per (symbol, date): the latest loaded_at, then the greatest offset."""
    order = F.struct("loaded_at", "offset", "file_name")
    return divs.groupBy(*KEYS).agg(F.max_by("dividend", order).alias("dividend"))


def join_dividends(bars: DataFrame, divs: DataFrame, symbol: str | None = None) -> DataFrame:
    """Bars joined to the last delivered dividend of the same (symbol, date).

    Returns ``symbol, date, dividend, close``.
    """
    d = latest_dividends(filter_symbol(divs, symbol))
    return (
        filter_symbol(bars, symbol)
        .select("symbol", "date", "close")
        .join(d, KEYS, "inner")
        .select("symbol", "date", "dividend", "close")
    )


def dividend_keys(divs: DataFrame, symbol: str | None = None) -> DataFrame:
    """Distinct (symbol, date) keys of the dividends of one symbol, or all."""
    return filter_symbol(divs, symbol).select(*KEYS).distinct()


def filter_bits(keys: DataFrame, symbol: str | None, bits: int, bits_per_key: int = 10) -> int:
    """Filter size: ``bits`` for one symbol; for all symbols at least ~10 bits per key."""
    if symbol is not None:
        return bits
    return max(bits, bits_for(keys.count(), bits_per_key))


def bloom_candidates(
    spark: SparkSession,
    bars: DataFrame,
    divs: DataFrame,
    symbol: str | None = None,
    bits: int = 10_000,
    hashes: int = 20,
) -> DataFrame:
    """Bars whose (symbol, date) may be a dividend key, through a Bloom filter.

    Every true match survives; false positives stay near ``(1 - e^(-k n / m))^k``.
    Returns ``symbol, date, close``.
    """
    keys = dividend_keys(divs, symbol)
    m = filter_bits(keys, symbol, bits)
    probe_side = filter_symbol(bars, symbol).select("symbol", "date", "close")
    bloom = build_bloom(spark, keys, KEYS, m, hashes)
    return bloom_probe(probe_side, bloom, KEYS, m, hashes)


def exact_recheck(candidates: DataFrame, divs: DataFrame, symbol: str | None = None) -> DataFrame:
    """Keep candidates whose (symbol, date) really is a dividend key (semi-join)."""
    return candidates.join(dividend_keys(divs, symbol), KEYS, "left_semi")


def dividend_day_closes(
    spark: SparkSession,
    bars: DataFrame,
    divs: DataFrame,
    symbol: str | None = None,
    bits: int = 10_000,
    hashes: int = 20,
) -> DataFrame:
    """Closing prices on dividend dates: Bloom pre-filter, then an exact check.

    Repeated bars each give a row; repeated dividends do not multiply rows.
    Returns ``symbol, date, close``.
    """
    return exact_recheck(bloom_candidates(spark, bars, divs, symbol, bits, hashes), divs, symbol)
