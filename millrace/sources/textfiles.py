"""Text files as lines with their file name and byte offset.

A line ends at LF, CR LF or CR. An end that closes the file starts no further line, so an empty file has none. Bytes that
aren't UTF-8 become U+FFFD; nothing else changes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader

from millrace.functions.terms import decode_utf8
from millrace.sources.storage import TASK_BYTES, Ranges, list_files, open_file, task_ranges

SCHEMA = "file_name string, offset long, line binary"
BLOCK_BYTES = 8 << 20
LF, CR = 10, 13


def line_places(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where each line of some bytes starts and ends, its line end left out."""
    codes = np.frombuffer(data, np.uint8)
    returns, feeds = codes == CR, codes == LF
    before_feed = np.append(feeds[1:], False)
    ends = np.flatnonzero(feeds | (returns & ~before_feed))
    starts = np.append(0, ends + 1)
    if starts[-1] == len(codes):
        starts = starts[:-1]
    else:
        ends = np.append(ends, len(codes))
    closing = np.minimum(ends, len(codes) - 1)
    pairs = feeds[closing] & (ends < len(codes)) & (closing > 0) & returns[closing - 1]
    return starts, ends - pairs


def lines_of(name: str, data: bytes, offset: int = 0) -> pa.RecordBatch:
    """The lines of bytes that start at ``offset`` of a file, as a batch of ``SCHEMA``."""
    starts, ends = line_places(data) if data else (np.zeros(0, np.int64),) * 2
    lines = [data[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
    return pa.record_batch(
        {"file_name": pa.array([name] * len(lines), pa.string()), "offset": pa.array(starts + offset, pa.int64()), "line": pa.array(lines, pa.binary())}
    )


class TextLines(DataSource):
    """The data source ``text_lines``: every line of the text files below a folder.

    Options: ``path``, the folder, and ``task_bytes``. A file larger than that is read by several tasks; each
    takes the lines after the first LF at or before its range, up to the one that crosses its end.
    """

    @classmethod
    def name(cls) -> str:
        return "text_lines"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> DataSourceReader:
        return TextLinesReader(self.options["path"], int(self.options.get("task_bytes", TASK_BYTES)))


class TextLinesReader(DataSourceReader):
    def __init__(self, folder: str, task_bytes: int):
        self.folder, self.task_bytes = folder, task_bytes

    def partitions(self) -> list[Ranges]:
        return task_ranges(list_files(self.folder), self.task_bytes) or [Ranges([])]

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        for name, at, end in partition.ranges:
            with open_file(self.folder, name) as file:
                if at:
                    # A line that starts before the range belongs to the task before.
                    file.seek(at - 1)
                    at += len(file.readline()) - 1
                while at < end:
                    data = file.read(min(BLOCK_BYTES, end - at))
                    if not data.endswith(b"\n"):
                        data += file.readline()
                    yield lines_of(name, data, at)
                    at += len(data)


def folder_lines(spark: SparkSession, folder: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Lines (file_name, offset, line) of all text files below a folder; names are paths below it."""
    spark.dataSource.register(TextLines)
    lines = spark.read.format("text_lines").option("task_bytes", task_bytes).load(folder)
    return lines.withColumn("line", decode_utf8(F.col("line")))


def table_lines(files: DataFrame) -> DataFrame:
    """Lines (file_name, offset, line) of files that a table holds whole (path, contents)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, data in zip(batch.column(0), batch.column(1), strict=True):
                yield lines_of(name.as_py(), data.as_py() or b"")

    return files.select("path", "contents").mapInArrow(cut, SCHEMA).withColumn("line", decode_utf8(F.col("line")))
