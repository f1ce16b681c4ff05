"""Packed files: round trips in any number of tasks, another Avro reader, reruns and failed attempts."""

import os

import pytest

from millrace.plans import jobs, queries
from millrace.sinks.runs import last_run
from millrace.sources import avro, corpus
from tests.compare import assert_same_rows, rows_of_spark

FILES = [("a/_x", b""), ("b é", None), (".c", bytes(range(256)) * 40), ("d", b"Obj\x01")] + [(f"n/{i}", os.urandom(i * 7)) for i in range(60)]
PACKED = [(name, data or b"") for name, data in FILES]


@pytest.fixture()
def packed(spark, scratch, monkeypatch):
    """The files in one container of small blocks."""
    monkeypatch.setattr(avro, "BLOCK_BYTES", 2000)
    corpus.write_containers(spark.createDataFrame(FILES, avro.SCHEMA), scratch, 1)
    return scratch


@pytest.mark.parametrize("task_bytes", [100, 999, 1 << 20])
def test_large_containers_are_read_by_several_tasks(spark, packed, task_bytes):
    read = corpus.read_containers(spark, packed, task_bytes)
    assert task_bytes > 1000 or read.rdd.getNumPartitions() > 10
    assert_same_rows(rows_of_spark(read), PACKED)


def test_other_avro_readers_open_the_containers(spark, packed):
    folder = last_run(spark, packed)
    [name] = [name for name in os.listdir(folder) if name.endswith(".avro")]
    jvm = spark.sparkContext._jvm
    reader = jvm.org.apache.avro.file.DataFileReader(jvm.java.io.File(os.path.join(folder, name)), jvm.org.apache.avro.generic.GenericDatumReader())
    assert reader.getMetaString("avro.codec") == "deflate"
    found = []
    while reader.hasNext():
        record = reader.next()
        found.append((record.get("filename").toString(), bytes(record.get("contents").array())))
    assert sorted(found) == sorted(PACKED)


def test_archives_hold_every_file_and_reruns_replace_them(spark, small_tables, odd_tables, scratch):
    for tables, containers in ((small_tables, 3), (odd_tables, None)):
        jobs.corpus_archive_job(spark, tables, scratch, containers)
        stored = spark.read.parquet(os.path.join(tables, "corpus_files.parquet")).select("path", "contents")
        assert_same_rows(rows_of_spark(corpus.read_containers(spark, scratch)), rows_of_spark(stored))
        assert_same_rows(rows_of_spark(queries.corpus_archive(spark, tables)), rows_of_spark(stored))


def test_files_of_failed_attempts_and_runs_are_not_read(spark, packed):
    folder = last_run(spark, packed)
    for path in (folder, os.path.join(packed, "run-000009")):
        os.makedirs(path, exist_ok=True)
        with open(os.path.join(path, "part-half.avro"), "wb") as file:
            file.write(b"Obj\x01 cut short")
    assert corpus.read_containers(spark, packed).count() == len(FILES)


@pytest.mark.parametrize("value", [0, -1, 1, 63, -64, 64, 300, -(2**62), 2**62])
def test_longs(value):
    import io

    assert avro.read_long(io.BytesIO(avro.long_bytes(value))) == value
