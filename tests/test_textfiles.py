"""Lines of text files: offsets, line ends, large files read by several tasks, and reruns of the load."""

import os
import re
from datetime import datetime

import pytest

from millrace.operators import text
from millrace.plans import inputs, jobs, queries
from millrace.sources.textfiles import folder_lines, lines_of
from tests.compare import assert_same_rows, rows_of_spark


def plain_lines(data: bytes) -> list[tuple[int, bytes]]:
    """Offset and bytes of each line, one line at a time."""
    lines, at = [], 0
    while at < len(data):
        end = re.compile(rb"\r\n|\r|\n").search(data, at)
        lines.append((at, data[at : end.start() if end else len(data)]))
        at = end.end() if end else len(data)
    return lines


ODD = [b"", b"a", b"\n", b"\r", b"\r\n", b"a\r\rb\n\nc", b"\r\n\r\n", b"x\n\r", b"\xef\xbb\xbfbom\tq \nz\r\n", b"\xff\xc3\n\xe2\x82 end\r"]


@pytest.mark.parametrize("data", ODD)
def test_line_places(data):
    found = lines_of("f", data, 100)
    assert [(a - 100, b) for a, b in zip(found["offset"].to_pylist(), found["line"].to_pylist(), strict=True)] == plain_lines(data)


def expected(files):
    return [(name, at, line.decode("utf-8", "replace")) for name, data in files.items() for at, line in plain_lines(data)]


def write(folder, files):
    for name, data in files.items():
        os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
        with open(os.path.join(folder, name), "wb") as file:
            file.write(data)


@pytest.mark.parametrize("task_bytes", [1, 7, 64, 1 << 20])
def test_folders_are_read_alike_in_any_number_of_tasks(spark, scratch, task_bytes):
    files = {f"sub {i}/_{i}+é.txt": data for i, data in enumerate(ODD)}
    files[".hidden"] = b"".join(b"line %d\r\n" % i if i % 3 else b"\n" for i in range(40))
    write(scratch, files)
    lines = folder_lines(spark, scratch, task_bytes)
    assert task_bytes > 7 or lines.rdd.getNumPartitions() > 20
    assert_same_rows(rows_of_spark(lines), expected(files))


def test_corpus_lines(spark, small_tables, odd_tables):
    for tables in (small_tables, odd_tables):
        corpus = spark.read.parquet(os.path.join(tables, "corpus_files.parquet"))
        files = {row.path: bytes(row.contents) for row in corpus.collect()}
        lines = queries.text_folder_load(spark, tables)
        assert_same_rows(rows_of_spark(lines), expected(files))
        assert_same_rows(rows_of_spark(text.word_count(lines)), rows_of_spark(queries.word_count(spark, tables)))


def test_loaded_folders_feed_the_line_jobs_and_reruns_replace(spark, scratch):
    folder, tables = os.path.join(scratch, "in"), os.path.join(scratch, "tables")
    table = os.path.join(tables, "log_lines.parquet")
    write(folder, {"a.log": b"one two\none", "b.log": b"three\n", "c.log": b"stays"})
    jobs.text_folder_load_job(spark, folder, table, datetime(2026, 1, 1))
    assert_same_rows(rows_of_spark(queries.log_word_count(spark, tables)), [("one", 2), ("two", 1), ("three", 1), ("stays", 1)])

    again = os.path.join(scratch, "again")
    write(again, {"a.log": b"four", "b.log": b"", "d.log": b"new"})
    for _ in range(2):
        jobs.text_folder_load_job(spark, again, table)
        stored = spark.read.parquet(table).select("file_name", "line")
        assert_same_rows(rows_of_spark(stored), [("a.log", "four"), ("c.log", "stays"), ("d.log", "new")])
        assert_same_rows(rows_of_spark(inputs.lines(spark, tables, "log_lines").select("line")), [("four",), ("stays",), ("new",)])
