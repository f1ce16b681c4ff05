"""Small files packed into Avro object containers, as a Spark data source.

A record holds a file's name and its bytes. Records are written in deflate-compressed blocks with a sync marker after each, so a
large container is read by several tasks: each takes the blocks whose preceding marker starts in its range.
"""

from __future__ import annotations

import io
import json
import os
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, WriterCommitMessage

from millrace.sources.storage import TASK_BYTES, Ranges, create_file, list_files, open_file, task_ranges

SCHEMA = "filename string, contents binary"
RECORD = {"type": "record", "name": "PackedFile", "fields": [{"name": "filename", "type": "string"}, {"name": "contents", "type": "bytes"}]}
MAGIC = b"Obj\x01"
SYNC_BYTES = 16
BLOCK_BYTES = 1 << 20


def long_bytes(value: int) -> bytes:
    """An Avro long: zigzag code, seven bits a byte, the lowest first."""
    code, out = (value << 1) ^ (value >> 63), bytearray()
    while code > 127:
        out.append(code & 127 | 128)
        code >>= 7
    return bytes([*out, code])


def read_long(data: io.BufferedIOBase) -> int:
    code = shift = 0
    while True:
        [byte] = data.read(1)
        code |= (byte & 127) << shift
        shift += 7
        if byte < 128:
            return (code >> 1) ^ -(code & 1)


def sized(data: bytes) -> bytes:
    return long_bytes(len(data)) + data


def read_sized(data: io.BufferedIOBase) -> bytes:
    return data.read(read_long(data))


def header(sync: bytes) -> bytes:
    metadata = {"avro.schema": json.dumps(RECORD), "avro.codec": "deflate"}
    return MAGIC + long_bytes(len(metadata)) + b"".join(sized(k.encode()) + sized(v.encode()) for k, v in metadata.items()) + b"\0" + sync


def read_sync(file: io.BufferedReader) -> bytes:
    """The sync marker of a container, from its header."""
    if file.read(len(MAGIC)) != MAGIC:
        raise ValueError("not an Avro object container")
    metadata = {}
    while entries := read_long(file):
        if entries < 0:
            entries = -entries
            read_long(file)
        for _ in range(entries):
            key = read_sized(file)
            metadata[key] = read_sized(file)
    if metadata.get(b"avro.codec") != b"deflate" or json.loads(metadata[b"avro.schema"])["name"] != RECORD["name"]:
        raise ValueError("not a container of packed files")
    return file.read(SYNC_BYTES)


def block(records: list[bytes], sync: bytes) -> bytes:
    packer = zlib.compressobj(wbits=-15)
    return long_bytes(len(records)) + sized(packer.compress(b"".join(records)) + packer.flush()) + sync


def find_marker(file: io.BufferedReader, start: int, sync: bytes) -> int | None:
    """The place of the first sync marker at or after ``start``."""
    file.seek(start)
    held = b""
    while more := file.read(BLOCK_BYTES):
        held += more
        if (found := held.find(sync)) >= 0:
            return start + found
        start += max(0, len(held) - SYNC_BYTES + 1)
        held = held[-SYNC_BYTES + 1 :]
    return None


def read_blocks(file: io.BufferedReader, start: int, end: int) -> Iterator[pa.RecordBatch]:
    """The records of the blocks whose preceding marker starts from ``start`` to before ``end``."""
    sync = read_sync(file)
    at = find_marker(file, start, sync)
    while at is not None and at < end:
        file.seek(at + SYNC_BYTES)
        if not file.peek(1):
            return
        count = read_long(file)
        data = io.BytesIO(zlib.decompress(read_sized(file), wbits=-15))
        at = file.tell()
        if file.read(SYNC_BYTES) != sync:
            raise ValueError("damaged container: no sync marker after a block")
        records = [(read_sized(data).decode(), read_sized(data)) for _ in range(count)]
        yield pa.record_batch({"filename": pa.array([r[0] for r in records], pa.string()), "contents": pa.array([r[1] for r in records], pa.binary())})


@dataclass
class Written(WriterCommitMessage):
    name: str


class PackedFiles(DataSource):
    """The data source ``packed_files``: containers in the folder ``path``, written once, read in tasks of ``task_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "packed_files"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: object) -> DataSourceReader:
        return ContainerReader(self.options["path"], int(self.options.get("task_bytes", TASK_BYTES)))

    def writer(self, schema: object, overwrite: bool) -> DataSourceArrowWriter:
        return ContainerWriter(self.options["path"])


class ContainerReader(DataSourceReader):
    def __init__(self, folder: str, task_bytes: int):
        self.folder, self.task_bytes = folder, task_bytes

    def partitions(self) -> list[Ranges]:
        with open_file(self.folder, "_SUCCESS") as file:
            written = set(file.read().decode().split("\n"))
        return task_ranges([(name, size) for name, size in list_files(self.folder) if name in written], self.task_bytes) or [Ranges([])]

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        for name, start, end in partition.ranges:
            with open_file(self.folder, name) as file:
                yield from read_blocks(file, start, end)


class ContainerWriter(DataSourceArrowWriter):
    """Each task writes one container. ``_SUCCESS`` names those of finished tasks; files of failed attempts don't count."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        name, sync = f"part-{uuid.uuid4().hex}.avro", os.urandom(SYNC_BYTES)
        with create_file(self.folder, name) as file:
            file.write(header(sync))
            records, size = [], 0
            for batch in iterator:
                for filename, contents in zip(batch.column(0), batch.column(1), strict=True):
                    records.append(sized(filename.as_py().encode()) + sized(contents.as_py() or b""))
                    size += len(records[-1])
                    if size >= BLOCK_BYTES:
                        file.write(block(records, sync))
                        records, size = [], 0
            if records:
                file.write(block(records, sync))
        return Written(name)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        with create_file(self.folder, "_SUCCESS") as file:
            file.write("\n".join(message.name for message in messages if message).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        """Nothing to undo: without ``_SUCCESS`` nobody reads the folder."""
