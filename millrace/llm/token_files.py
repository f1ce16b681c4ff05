"""Token ids of a corpus in compact binary files.

The files hold one row per document, in ascending order of doc_id over all files: its ids as a
bit stream of one canonical Huffman code for the whole corpus, and checkpoints from which any
part can be decoded. The code follows from the counts of all ids and is stored beside them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.huffman import EVERY, Codes, code_lengths
from millrace.llm.segment_ids import SegmentIds
from millrace.llm.tables import stored
from millrace.llm.words import column_bytes, cut_at_marks, find_words, range_codes, spans, text_blocks

_cache: dict[int, SegmentIds] = {}


def word_ids(tokenizer: str) -> SegmentIds:
    """Ids of words by a tokenizer given as JSON, kept for later tasks of the same worker.

    The tokenizer must drop white space, never join words across it, and split letters from
    punctuation.
    """
    if hash(tokenizer) not in _cache:
        model = Tokenizer.from_str(tokenizer)
        _cache[hash(tokenizer)] = SegmentIds(
            lambda words: [e.ids for e in model.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]
        )
    return _cache[hash(tokenizer)]


def text_ids(tokenizer: str, texts: pa.Array, end_id: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts as ids: first text, all ids with ``end_id`` after each text, ids per text."""
    encode = word_ids(tokenizer)
    for at, data, offsets in text_blocks(texts):
        start, end = cut_at_marks(data, *find_words(data, offsets)[1:3])
        ids, sizes = encode(data, start, end, range_codes(data, start, end, fold=False))
        total = np.concatenate([[0], np.cumsum(sizes)])[np.searchsorted(start, offsets)]
        yield at, np.insert(ids, total[1:], end_id), np.diff(total) + 1


def tokenized(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and ids of all documents, stored: little-endian integers of 4 bytes, or 2 if they fit."""
    width = id_width(tokenizer, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, ids, sizes in text_ids(tokenizer, batch.column(1), end_id):
                yield pa.record_batch({"doc_id": batch.column(0).slice(at, len(sizes)), "ids": byte_rows(ids.astype(width).view(np.uint8), sizes * width.itemsize)})

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return stored(rows.mapInArrow(encode, "doc_id long, ids binary"), "token-ids")


def id_width(tokenizer: str, end_id: int) -> np.dtype:
    size = max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1)
    return np.dtype("<u2" if size <= 1 << 16 else "<u4")


def byte_rows(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Consecutive bytes as a binary column with ``sizes[i]`` bytes in row i."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def count_ids(ids: DataFrame, width: np.dtype) -> np.ndarray:
    """How often each id occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(column_bytes(batch.column(0))[0].view(width), minlength=len(counts))
            more[: len(counts)] += counts
            counts = more
        used = np.flatnonzero(counts)
        yield pa.record_batch({"id": pa.array(used, pa.int32()), "n": pa.array(counts[used])})

    # At most one row per entry of the vocabulary.
    rows = ids.select("ids").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows.id.max()) + 1 if len(rows) else 1, np.int64)
    counts[rows.id] = rows.n
    return counts


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all documents (doc_id, text) to ``path``.

    Null texts count as empty and hold the end id alone. Rows that repeat a doc_id are written one
    after another. ``tokenizer`` is a tokenizer of the tokenizers library as JSON.
    """
    width = id_width(tokenizer, end_id)
    ids = tokenized(documents, tokenizer, end_id)
    lengths = code_lengths(count_ids(ids, width))
    used = np.flatnonzero(lengths)
    table = pa.table({"id": pa.array(used, pa.int32()), "bits": pa.array(lengths[used], pa.int32())})
    documents.sparkSession.createDataFrame(table).coalesce(1).write.parquet(f"{path}/codes")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(lengths)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                data, offsets = column_bytes(batch.column(1))
                sizes = np.diff(offsets) // width.itemsize
                bits, ends, at_bit = codes.encode(data.view(width), sizes)
                marks = -(-sizes // EVERY)
                checkpoints = at_bit[spans(np.zeros_like(marks), marks) * EVERY + np.repeat(np.cumsum(sizes) - sizes, marks)]
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(marks)]), pa.int32()), pa.array(checkpoints, pa.int64()))
                columns = [batch.column(0), pa.array(sizes, pa.int64()), lists, byte_rows(bits, np.diff(ends))]
                yield pa.record_batch(columns, ["doc_id", "n_tokens", "checkpoints", "bits"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            ends = start + np.cumsum(batch["n_tokens"].to_numpy())
            columns = [pa.array(np.full(len(ends), part), pa.int32()), pa.array(ends - batch["n_tokens"].to_numpy(), pa.int64())]
            yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "part", "start"])
            start = int(ends[-1]) if len(ends) else start

    schema = "doc_id long, n_tokens long, checkpoints array<long>, bits binary"
    ordered = ids.mapInArrow(encode, schema).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(place, f"{schema}, part int, start long").write.parquet(f"{path}/documents")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start, n_tokens and ids.

    ``start`` is the number of ids in all documents before; ``ids`` holds little-endian unsigned
    32-bit integers.
    """
    table = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(table.id.max()) + 1 if len(table) else 1, np.uint8)
    lengths[table.id] = table.bits

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = Codes(lengths)
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                sizes, (data, offsets) = batch["n_tokens"].to_numpy(), column_bytes(batch["bits"])
                marks = -(-sizes // EVERY)
                stretch = np.minimum(np.repeat(sizes, marks) - spans(np.zeros_like(marks), marks) * EVERY, EVERY)
                starts = batch["checkpoints"].flatten().to_numpy() + np.repeat(8 * offsets[:-1], marks)
                ids = codes.decode(data, starts, stretch).astype("<u4").view(np.uint8)
                columns = [*batch.select(["doc_id", "start", "n_tokens"]).columns, byte_rows(ids, 4 * sizes)]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.parquet(f"{path}/documents")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = files.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    return placed.select("doc_id", "start", "n_tokens", "checkpoints", "bits").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")
