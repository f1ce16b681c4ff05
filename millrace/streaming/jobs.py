"""The streaming jobs: each keeps a result current as line files land.

Every factory returns a ``LineStreamJob`` whose result tables live under ``work_dir``;
``*_result`` functions read the current result with its published columns.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import series, text
from millrace.plans.queries import keyed_bars
from millrace.sources.records import classify_county_lines, classify_price_lines, dividends, price_bars
from millrace.streaming.engine import LINE_SCHEMA, FileRows, LineStreamJob, Recomputed, Sums
from millrace.streaming.store import Table


def _schema(spark: SparkSession, fn: Callable[[DataFrame], DataFrame]):
    return fn(spark.createDataFrame([], LINE_SCHEMA)).schema


def _table(spark, work_dir, name, fn, keys=(), sort_by=()) -> Table:
    return Table(os.path.join(work_dir, name), _schema(spark, fn), list(keys), sort_by=list(sort_by))


def _additive_job(spark, work_dir, name, keys, values, contrib) -> LineStreamJob:
    return LineStreamJob(work_dir, {name: Sums(_table(spark, work_dir, name, contrib, keys), values, contrib)})


def _recompute_job(spark, work_dir, name, keys, parse, compute, sort_by=(), extra=None) -> LineStreamJob:
    """Recompute the result rows of every key whose lines were added or withdrawn."""
    parsed = _table(spark, work_dir, f"{name}_rows", parse, keys)
    table = _table(spark, work_dir, name, lambda lines: compute(parse(lines)), keys, sort_by)
    return LineStreamJob(work_dir, {name: Recomputed(table, parsed, parse, compute), **(extra or {})})


def _file_rows(spark, work_dir, name, compute, sort_by=(), file_column="file_name") -> FileRows:
    return FileRows(_table(spark, work_dir, name, compute, sort_by=sort_by), compute, file_column)


# ---------------------------------------------------------------- counts and sums


def log_word_count_job(spark: SparkSession, work_dir: str) -> LineStreamJob:
    """Word counts of log lines, upserted per word."""
    return _additive_job(spark, work_dir, "counts", ["word"], ["count"], lambda lines: text.word_count(lines, "line"))


def log_word_count_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "counts").select("word", "count")


def log_match_counts_job(spark: SparkSession, work_dir: str, needle: str = "error") -> LineStreamJob:
    """Needle hits per (day, host), a late file updating its own day."""
    return _additive_job(
        spark, work_dir, "hits", ["day", "host"], ["hits"], lambda lines: text.matches_by_day_host(lines, needle)
    )


def log_match_counts_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "hits").select("day", "host", "hits")


def tag_counts_job(spark: SparkSession, work_dir: str) -> LineStreamJob:
    """Tag occurrence counts, upserted per tag."""
    return _additive_job(spark, work_dir, "counts", ["tag"], ["count"], text.tag_counts)


def tag_counts_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "counts").select("tag", "count")


def _income_parts(lines: DataFrame) -> DataFrame:
    counted = classify_county_lines(lines).where(F.col("status") == "counted")
    return counted.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("income").cast("bigint").alias("total")
    )


def state_income_job(spark: SparkSession, work_dir: str) -> LineStreamJob:
    """Per-state income sums and counts; a replaced shard's lines are subtracted."""
    return _additive_job(spark, work_dir, "sums", ["state"], ["n", "total"], _income_parts)


def state_income_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    sums = job.rows(spark, "sums")
    return sums.select("state", (F.col("total").cast("double") / F.col("n")).alias("average"))


# ---------------------------------------------------------------- per-file outputs


def _search_rows(needle):
    def fn(lines: DataFrame) -> DataFrame:
        return text.log_matches(lines, needle).select("file_name", "offset", "sort_key", "line")

    return fn


def log_search_job(spark: SparkSession, work_dir: str, needle: str = "error") -> LineStreamJob:
    """Matching lines of the landed files, each batch's sorted by sort key."""
    order = ["sort_key", "file_name", "offset"]
    return LineStreamJob(work_dir, {"matches": _file_rows(spark, work_dir, "matches", _search_rows(needle), order)})


def log_search_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    m = job.rows(spark, "matches")
    return m.orderBy("sort_key", "file_name", "offset").select("sort_key", "line")


def _rejects(lines: DataFrame) -> DataFrame:
    return classify_price_lines(lines).where(~F.col("status").isin("bar", "blank", "header")).select(
        "file_name", "offset", "line", F.col("status").alias("reason")
    )


def _valid_bars(lines: DataFrame) -> DataFrame:
    return price_bars(lines)


def price_validation_job(spark: SparkSession, work_dir: str) -> LineStreamJob:
    """Valid bars and quarantined lines per landed file; a replaced delivery is withdrawn."""
    return LineStreamJob(
        work_dir,
        {
            "quarantine": _file_rows(spark, work_dir, "quarantine", _rejects),
            "bars": _file_rows(spark, work_dir, "bars", _valid_bars),
        },
    )


def price_validation_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "quarantine").select("file_name", "offset", "line", "reason")


def _landed(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("file_name").alias("source_file"), "offset", "line")


def county_ingest_job(spark: SparkSession, work_dir: str) -> LineStreamJob:
    """The landed county dataset; a shard delivered again replaces the earlier one in one commit."""
    return LineStreamJob(work_dir, {"landed": _file_rows(spark, work_dir, "landed", _landed, file_column="source_file")})


def county_ingest_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "landed").select("source_file", "offset", "line")


# ---------------------------------------------------------------- recomputed keys


def _bar_rows(lines: DataFrame) -> DataFrame:
    """Valid bars with their line keys, the parsed state of the price streams."""
    return price_bars(lines)


def max_close_job(spark: SparkSession, work_dir: str) -> LineStreamJob:
    """Highest close and first date per symbol, recomputed for symbols that changed."""
    return _recompute_job(
        spark, work_dir, "max_close", ["symbol"], _bar_rows,
        lambda bars: series.max_close(series.closing_prices(bars)),
    )


def max_close_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "max_close").select("symbol", "max_close", "date")


def moving_average_job(spark: SparkSession, work_dir: str, size: int = 50) -> LineStreamJob:
    """Moving averages; a symbol touched by late or corrected bars has its windows replaced."""
    return _recompute_job(
        spark, work_dir, "averages", ["symbol"], _bar_rows,
        lambda bars: series.moving_average(series.closing_prices(bars), size),
        sort_by=["symbol", "start_date"],
    )


def moving_average_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "averages").select("symbol", "start_date", "end_date", "average")


def price_upsert_job(spark: SparkSession, work_dir: str) -> LineStreamJob:
    """Keyed price table merged per batch, plus the batch's quarantined lines."""
    return _recompute_job(
        spark, work_dir, "keyed", ["symbol", "date"], _bar_rows, keyed_bars,
        extra={"quarantine": _file_rows(spark, work_dir, "quarantine", _rejects)},
    )


def price_upsert_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "keyed").select("symbol", "date", "p")


def dividend_growth_job(spark: SparkSession, work_dir: str, epsilon: float = 1e-6) -> LineStreamJob:
    """Dividend changes; a symbol with late or corrected rows is recomputed and replaced."""
    return _recompute_job(
        spark, work_dir, "changes", ["symbol"], dividends,
        lambda rows: series.dividend_changes(rows, epsilon),
        sort_by=["symbol", "date"],
    )


def dividend_growth_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "changes").select("symbol", "date", "change", "direction")


def _tag_rows(lines: DataFrame) -> DataFrame:
    """(term, item_id) occurrences with the line they came from."""
    f = F.col("_f")
    from millrace.functions.splitting import with_split

    return (
        with_split(lines, "_f", "line", ",", "plain")
        .select(
            "file_name", "offset", F.get(f, 0).alias("item_id"),
            F.explode_outer(F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0)))).alias("term"),
        )
        .where(F.col("term").isNotNull())
    )


def _postings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("term").agg(F.array_join(F.sort_array(F.collect_list("item_id")), ",").alias("postings"))


def inverted_index_job(spark: SparkSession, work_dir: str) -> LineStreamJob:
    """Tag postings, recomputed for the terms on added or withdrawn lines."""
    return _recompute_job(spark, work_dir, "postings", ["term"], _tag_rows, _postings)


def inverted_index_result(spark: SparkSession, job: LineStreamJob) -> DataFrame:
    return job.rows(spark, "postings").select("term", "postings")
