"""Files as byte ranges, for data sources that read formats of their own.

Spark's readers pass over files whose names start with '_' or '.', and tell no offsets, so these sources list and open
files themselves: by a plain path, or by a URI of any store that pyarrow knows (file, hdfs, s3, gs, abfs).
"""

from __future__ import annotations

import io
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql.datasource import InputPartition

#: Bytes that one task reads: a part of a large file, or many small files.
TASK_BYTES = 128 << 20


class FileRange(NamedTuple):
    """Bytes ``start`` to ``end`` of a file; ``name`` is its path below the folder that was listed."""

    name: str
    start: int
    end: int


class Ranges(InputPartition):
    """What one task reads."""

    def __init__(self, ranges: list[FileRange]):
        super().__init__(None)
        self.ranges = ranges


def list_files(folder: str) -> list[tuple[str, int]]:
    """Name and size of every file below a folder, hidden ones included, by name."""
    store, root = fs.FileSystem.from_uri(folder)
    found = store.get_file_info(fs.FileSelector(root, recursive=True))
    return sorted((file.path[len(root.rstrip("/")) + 1 :], file.size) for file in found if file.type == fs.FileType.File)


def task_ranges(files: list[tuple[str, int]], task_bytes: int = TASK_BYTES) -> list[Ranges]:
    """All bytes of the files, dealt to tasks of about ``task_bytes``."""
    tasks: list[Ranges] = []
    room = 0
    for name, size in files:
        start = 0
        while start < size:
            if room <= 0:
                tasks.append(Ranges([]))
                room = task_bytes
            end = min(size, start + room)
            tasks[-1].ranges.append(FileRange(name, start, end))
            # Opening a file takes about as long as reading 4 MB.
            room -= end - start + (4 << 20)
            start = end
    return tasks


def open_file(folder: str, name: str) -> io.BufferedReader:
    """A file of a listed folder, open for reading at any place."""
    store, root = fs.FileSystem.from_uri(folder)
    return io.BufferedReader(store.open_input_file(f"{root.rstrip('/')}/{name}"), 1 << 20)


def create_file(folder: str, name: str) -> pa.NativeFile:
    """A new file in a folder, which is made if it doesn't exist."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    return store.open_output_stream(f"{root.rstrip('/')}/{name}")
