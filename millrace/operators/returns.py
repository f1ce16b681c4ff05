"""Returns of shares from closing prices and dividends together.

A dividend meets the first bar, or the first year end, on or after its date. Bars and dividends of a symbol are merged by date and one
window looks ahead, which takes the place of a join on date ranges. Both inputs have one row per (symbol, date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def meet_next(dividends: DataFrame, marks: DataFrame) -> DataFrame:
    """Marks (symbol, date, mark) and dividends (symbol, date, dividend) in one table, each with ``next``.

    ``next`` is the mark on or after the date, a mark's own included; it is null after the last mark.
    """
    paid = dividends.select("symbol", "date", "dividend", F.lit(None).cast(marks.schema["mark"].dataType).alias("mark"))
    merged = marks.select("symbol", "date", F.lit(None).cast("double").alias("dividend"), "mark").unionByName(paid)
    ahead = Window.partitionBy("symbol").orderBy("date", F.col("mark").isNotNull()).rowsBetween(0, Window.unboundedFollowing)
    return merged.withColumn("next", F.first("mark", ignorenulls=True).over(ahead))


def annual_total_return(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Growth of each share per calendar year, price change and dividends together.

    A year runs from the last bar before it (or the share's first) to its own last bar, so that no dividend counts twice.
    Returns ``symbol, year, start_date, end_date, start_close, end_close, dividends, growth``; growth is null if the year starts at 0.
    """
    year = F.substring("date", 1, 4).cast("int")
    ends = bars.groupBy("symbol", year.alias("year")).agg(
        F.max(F.struct("date", "close")).alias("end"), F.min(F.struct("date", "close")).alias("first")
    )
    start = F.coalesce(F.lag("end").over(Window.partitionBy("symbol").orderBy("year")), "first")
    years = ends.select("symbol", F.col("end.date").alias("date"), F.struct("year", start.alias("start"), "end").alias("mark"))
    counted = F.when(F.col("date") > F.col("next.start.date"), F.col("dividend"))
    totals = (
        meet_next(dividends, years)
        .where(F.col("next").isNotNull())
        .groupBy("symbol", "next")
        .agg(F.coalesce(F.sum(counted), F.lit(0.0)).alias("dividends"))
    )
    growth = F.try_divide(F.col("next.end.close") + F.col("dividends"), F.col("next.start.close"))
    return totals.select(
        "symbol",
        "next.year",
        F.col("next.start.date").alias("start_date"),
        F.col("next.end.date").alias("end_date"),
        F.col("next.start.close").alias("start_close"),
        F.col("next.end.close").alias("end_close"),
        "dividends",
        growth.alias("growth"),
    )


def bought(dividend: Column, close: Column) -> Column:
    """What a dividend multiplies a holding by; at a close of 0 or less it buys nothing."""
    return F.when(close > 0, 1 + dividend / close).otherwise(F.lit(1.0))


def dividend_reinvestment(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """How one share grows when each dividend buys more at the next close: ``symbol, date, close, shares, value``."""
    first = F.min("date").over(Window.partitionBy("symbol"))
    marks = bars.select("symbol", "date", F.struct("date", "close", first.alias("first")).alias("mark"))
    late = F.col("date") > F.col("next.first")
    factor = F.when(F.col("dividend").isNotNull() & late, bought(F.col("dividend"), F.col("next.close"))).otherwise(F.lit(1.0))
    met = meet_next(dividends, marks).where(F.col("next").isNotNull())
    days = met.groupBy("symbol", F.col("next.date").alias("date"), F.col("next.close").alias("close")).agg(F.product(factor).alias("factor"))
    shares = F.product("factor").over(Window.partitionBy("symbol").orderBy("date"))
    return days.withColumn("shares", shares).select("symbol", "date", "close", "shares", (F.col("shares") * F.col("close")).alias("value"))
