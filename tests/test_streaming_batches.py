"""Streaming batches: results equal the batch operators, and what earlier batches stored is never rewritten.

The log and price lines are made up for the tests.
"""

import datetime as dt
import os

from millrace.operators import series, text
from millrace.plans.queries import keyed_bars
from millrace.sources.landed import current_lines
from millrace.sources.records import classify_price_lines, price_bars
from millrace.streaming import jobs as sj
from millrace.streaming.engine import LINE_SCHEMA
from tests.compare import assert_same_rows, rows_of_spark


def delivery(name, hour, *lines):
    return [(name, i, line, dt.datetime(2024, 1, 1, hour)) for i, line in enumerate(lines)]


def log(day, host, message):
    return f"2024-01-0{day} 00:00 {host} {message}"


def bar(symbol, day, close):
    return f"X,{symbol},2024-01-0{day},1,2,1,{close},10,{close}"


# The second batch repeats file b, replaces file a and brings file c.
LOG_BATCHES = [
    delivery("a", 1, log(1, "h1", "error one"), log(1, "h1", "gone error error")) + delivery("b", 1, log(2, "h2", "fine")) * 2,
    delivery("b", 1, log(2, "h2", "fine")) + delivery("a", 2, log(1, "h1", "error two")) + delivery("c", 2, log(2, "h2", "an error")),
]
PRICE_BATCHES = [
    delivery("a", 1, bar("S", 1, 5), bar("S", 2, 9), "short,line") + delivery("b", 1, bar("T", 1, 3), bar("T", 2, 4)) * 2,
    delivery("b", 1, bar("T", 1, 3), bar("T", 2, 4)) + delivery("a", 2, bar("S", 1, 6)) + delivery("c", 2, bar("S", 3, 2), "X,U,no date,1,2,1,1,1,1"),
]


def stored_files(folder):
    found = [os.path.join(at, f) for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")]
    return {f: os.stat(f).st_mtime_ns for f in found}


def check(spark, scratch, make_job, result, batches, expected):
    job = make_job(spark, os.path.join(scratch, "job"))
    arrived = []
    for number, rows in enumerate(batches):
        kept = stored_files(job.lines.path)
        job.process(spark, spark.createDataFrame(rows, LINE_SCHEMA), number)
        assert number == 0 or kept
        assert kept.items() <= stored_files(job.lines.path).items()
        arrived += rows
        lines = current_lines(spark.createDataFrame(arrived, LINE_SCHEMA))
        assert_same_rows(rows_of_spark(result(spark, job)), rows_of_spark(expected(lines)))


def test_word_counts(spark, scratch):
    check(spark, scratch, sj.log_word_count_job, sj.log_word_count_result, LOG_BATCHES, text.word_count)


def test_search(spark, scratch):
    check(spark, scratch, sj.log_search_job, sj.log_search_result, LOG_BATCHES, text.search_logs)


def test_match_counts(spark, scratch):
    check(spark, scratch, sj.log_match_counts_job, sj.log_match_counts_result, LOG_BATCHES, text.matches_by_day_host)


def test_price_upsert(spark, scratch):
    check(spark, scratch, sj.price_upsert_job, sj.price_upsert_result, PRICE_BATCHES, lambda lines: keyed_bars(price_bars(lines)))


def test_moving_average(spark, scratch):
    def job(spark, work_dir):
        return sj.moving_average_job(spark, work_dir, 2)

    def expected(lines):
        return series.moving_average(series.closing_prices(price_bars(lines)), 2)

    check(spark, scratch, job, sj.moving_average_result, PRICE_BATCHES, expected)


def test_max_close(spark, scratch):
    def expected(lines):
        return series.max_close(series.closing_prices(price_bars(lines)))

    check(spark, scratch, sj.max_close_job, sj.max_close_result, PRICE_BATCHES, expected)


def test_price_validation(spark, scratch):
    def expected(lines):
        bad = classify_price_lines(lines).where("status not in ('bar', 'blank', 'header')")
        return bad.select("file_name", "offset", "line", "status")

    check(spark, scratch, sj.price_validation_job, sj.price_validation_result, PRICE_BATCHES, expected)
