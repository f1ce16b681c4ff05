"""Per-symbol time-series operators over daily bars and dividends.

Each symbol's rows are handled by a window or group partitioned by symbol. A symbol's
history is bounded by its trading days, so a partition never holds more than one
symbol's days; the many symbols keep the work parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window


def closing_prices(bars: DataFrame) -> DataFrame:
    """Project bars to ``symbol, date, close``, keeping repeats."""
    return bars.select("symbol", "date", "close")


def filter_symbol(df: DataFrame, symbol: str | None, col: str = "symbol") -> DataFrame:
    """Rows of one symbol (exact, case-sensitive); ``None`` keeps all."""
    return df if symbol is None else df.where(F.col(col) == F.lit(symbol))


def moving_average(
    df: DataFrame,
    size: int = 50,
    key: str = "symbol",
    order: tuple[str, ...] = ("date", "close"),
    value: str = "close",
) -> DataFrame:
    """Mean of each run of ``size`` consecutive rows per key, labelled by first and last date.

    Rows are ordered by ``order`` (date, then close to break ties). A key with ``n`` rows
    gives ``max(0, n - size + 1)`` rows.
    Returns ``symbol, start_date, end_date, average``.
    """
    if size < 1:
        raise ValueError("size must be at least 1")
    ordered = Window.partitionBy(key).orderBy(*order)
    last_rows = ordered.rowsBetween(1 - size, Window.currentRow)
    windowed = df.select(
        F.col(key).alias("symbol"),
        F.lag(order[0], size - 1).over(ordered).alias("start_date"),
        F.col(order[0]).alias("end_date"),
        F.avg(value).over(last_rows).alias("average"),
        F.row_number().over(ordered).alias("_rn"),
    )
    return windowed.where(F.col("_rn") >= size).drop("_rn")


def dividend_changes(df: DataFrame, epsilon: float = 1e-6) -> DataFrame:
    """Changes against the last emitted dividend, per symbol, starting from 0.0.

    Rows are ordered by date, then loaded_at, then offset. A row is emitted when
    ``|dividend - baseline| > epsilon`` and then becomes the baseline, so small steps
    accumulate until they pass the threshold. Each task walks its sorted rows and holds only the symbol's
    baseline. Returns ``symbol, date, change, direction``.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, base = None, 0.0
        for batch in batches:
            places, changes = [], []
            for place, (symbol, dividend) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                if symbol != current:
                    current, base = symbol, 0.0
                if abs(dividend - base) > epsilon:
                    places.append(place)
                    changes.append(dividend - base)
                    base = dividend
            emitted = batch.take(pa.array(places, pa.int64()))
            yield pa.record_batch({"symbol": emitted.column(0), "date": emitted.column(1), "change": pa.array(changes, pa.float64())})

    ordered = df.repartition("symbol").sortWithinPartitions("symbol", "date", "loaded_at", "offset", "file_name")
    changes = ordered.select("symbol", "date", "dividend").mapInArrow(walk, "symbol string, date string, change double")
    return changes.withColumn("direction", _direction(F.col("change")))


def dividend_changes_lag(df: DataFrame, epsilon: float = 1e-6) -> DataFrame:
    """Changes against the previous dividend of the symbol (0.0 before the first).

    Same ordering and threshold as ``dividend_changes``; a plain ``lag`` window, so no
    symbol's rows are ever gathered into one value.
    """
    w = Window.partitionBy("symbol").orderBy("date", "loaded_at", "offset", "file_name")
    change = F.col("dividend") - F.lag("dividend", 1, 0.0).over(w)
    return (
        df.select("symbol", "date", change.alias("change"))
        .where(F.abs("change") > F.lit(epsilon))
        .select("symbol", "date", "change", _direction(F.col("change")))
    )


def _direction(change):
    return F.when(change > 0, F.lit("pos")).otherwise(F.lit("neg")).alias("direction")


def max_close(df: DataFrame, key: str = "symbol") -> DataFrame:
    """Highest close per symbol and the earliest date (as text) holding it.

    One partial aggregation of ``min(struct(-close, date))``. Returns
    ``symbol, max_close, date``.
    """
    best = F.min(F.struct((-F.col("close")).alias("neg"), F.col("date").alias("date")))
    return df.groupBy(key).agg(best.alias("b")).select(
        F.col(key).alias("symbol"),
        (-F.col("b.neg")).alias("max_close"),
        F.col("b.date").alias("date"),
    )


def ordered_series(
    df: DataFrame, key: str = "symbol", order: str = "date", cols: tuple[str, ...] = ("close",)
) -> DataFrame:
    """Each key's rows as one nested series sorted by ``order`` then ``cols``.

    Returns ``key, series array<struct<order, cols...>>``.
    """
    item = F.struct(F.col(order).alias(order), *[F.col(c).alias(c) for c in cols])
    return df.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias("series"))


def apply_ordered(
    df: DataFrame,
    key: str,
    order: list[str],
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
) -> DataFrame:
    """Call ``fn`` on each key's rows, sorted by ``order``, as one pandas DataFrame.

    The grouped map runs in Python over Arrow batches; use it only for per-group logic
    that Spark expressions cannot state.
    """

    def sorted_call(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(order, kind="mergesort").reset_index(drop=True))

    return df.groupBy(key).applyInPandas(sorted_call, schema=schema)


def rolling_max(size: int, value: str = "close", out: str = "highest_close"):
    """A per-group function: the max of each row's value and the ``size - 1`` rows before.

    Rows with fewer than ``size - 1`` predecessors give no output.
    """

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        highest = pdf[value].rolling(size, min_periods=size).max()
        res = pd.DataFrame({"symbol": pdf["symbol"], "date": pdf["date"], out: highest})
        return res[highest.notna()]

    return fn


def highest_close_window(df: DataFrame, size: int = 4) -> DataFrame:
    """Per bar, the highest close over it and the ``size - 1`` bars before it.

    Each symbol's bars, ordered by date then close, go to one call of the parameterised
    per-group function ``rolling_max(size)``. ``n`` bars give ``max(0, n - size + 1)`` rows.
    """
    return apply_ordered(
        df.select("symbol", "date", "close"),
        "symbol",
        ["date", "close"],
        rolling_max(size),
        "symbol string, date string, highest_close double",
    )


def highest_close_window_sql(df: DataFrame, size: int = 4) -> DataFrame:
    """``highest_close_window`` as a plain row-frame window, without Python."""
    w = Window.partitionBy("symbol").orderBy("date", "close")
    frame = w.rowsBetween(-(size - 1), Window.currentRow)
    return (
        df.select(
            "symbol",
            "date",
            F.max("close").over(frame).alias("highest_close"),
            F.row_number().over(w).alias("_rn"),
        )
        .where(F.col("_rn") >= size)
        .drop("_rn")
    )


def highest_close_blocks(df: DataFrame, size: int = 4) -> DataFrame:
    """Highest close over consecutive, non-overlapping blocks of ``size`` bars per symbol.

    Bars are numbered in (date, close) order and cut into blocks 0, 1, ...; only full
    blocks are reported, like the sliding form's full windows. The grouping by
    (symbol, block) reuses the window's partitioning by symbol, so it adds no shuffle.
    Returns ``symbol, block, start_date, end_date, highest_close``.
    """
    w = Window.partitionBy("symbol").orderBy("date", "close")
    numbered = df.select(
        "symbol", "date", "close",
        F.floor((F.row_number().over(w) - 1) / size).cast("int").alias("block"),
    )
    return (
        numbered.groupBy("symbol", "block")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.max("close").alias("highest_close"),
            F.count(F.lit(1)).alias("_bars"),
        )
        .where(F.col("_bars") == size)
        .drop("_bars")
    )
