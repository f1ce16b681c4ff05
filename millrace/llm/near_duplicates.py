"""Near-duplicate documents by one-permutation MinHash.

Each document's set of word shingles is hashed once; the smallest hash in each of ``BINS`` equal
ranges of values is its signature, and empty ranges borrow from a filled one that a second hash
picks. Documents that agree in a band of the signature share a bucket. Comparing buckets with few centres
connects most copies; of the pairs left, all are compared that short sketches of the sets can't rule out.
A link counts only if the full sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.components import connected_components
from millrace.llm.tables import if_small, small_batches, stored
from millrace.llm.words import column_bytes, mix, shingles, word_blocks

BINS = 128
BANDS = 32
#: The first turn of comparisons takes so many bands: enough to connect close copies, which later turns leave out.
FIRST_BANDS = 4
#: Centres go on while at least one in so many compared pairs is a link.
WORTHWHILE = 10
SKETCH_BITS = 2048
#: Members of a bucket whose sketches are compared with those of another such block at once.
BLOCK = 256


def distinct_shingles(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts as sets: first text, all codes in ascending order within each text, and
    where each text's codes start."""
    for at, words in word_blocks(texts):
        codes, first = shingles(words, size)
        text = np.repeat(np.arange(words.texts), np.diff(first))
        order = np.lexsort((codes, text))
        codes, text = codes[order], text[order]
        new = np.ones(len(codes), bool)
        new[1:] = (codes[1:] != codes[:-1]) | (text[1:] != text[:-1])
        yield at, codes[new], np.searchsorted(text[new], np.arange(words.texts + 1))


def signatures(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` values per text; rows of texts without shingles are all 0."""
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    place = text * BINS + (codes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    smallest = np.flatnonzero(np.diff(place, prepend=-1))
    values = np.zeros(len(count) * BINS, np.uint64)
    filled = np.zeros(len(count) * BINS, bool)
    values[place[smallest]], filled[place[smallest]] = codes[smallest], True
    values, filled = values.reshape(-1, BINS), filled.reshape(-1, BINS)
    row, column = np.nonzero(~filled & (count > 0)[:, None])
    attempt = 0
    while len(row):
        attempt += 1
        other = (mix(column.astype(np.uint64) * np.uint64(0x10001) + np.uint64(attempt << 32)) % np.uint64(BINS)).astype(np.int64)
        found = filled[row, other]
        values[row[found], column[found]] = values[row[found], other[found]]
        row, column = row[~found], column[~found]
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key per band and text; equal keys mean equal values in the whole band."""
    rows = values.reshape(len(values), BANDS, -1)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(rows.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return keys


def document_sets(documents: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit code of the whole set (low, high) and the band keys, stored."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes, first in distinct_shingles(batch.column(1), size):
                total = np.concatenate([[0], np.cumsum(codes)]).astype(np.uint64)
                mixed = np.concatenate([[0], np.cumsum(mix(codes + np.uint64(1)))]).astype(np.uint64)
                keys = band_keys(signatures(codes, first)).view(np.int64)
                columns = {
                    "doc_id": batch.column(0).slice(at, len(keys)),
                    "n_shingles": pa.array(np.diff(first), pa.int64()),
                    "low": pa.array(np.diff(total[first]).view(np.int64)),
                    "high": pa.array(np.diff(mixed[first]).view(np.int64)),
                    "keys": pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()), pa.array(keys.ravel())),
                }
                yield pa.record_batch(columns)

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    with small_batches(documents.sparkSession):
        return stored(rows.mapInArrow(describe, "doc_id long, n_shingles long, low long, high long, keys array<long>"), "document-sets")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` similar, stored."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [
                [codes[i:j] for _, codes, first in distinct_shingles(batch[side], size) for i, j in zip(first[:-1], first[1:], strict=True)]
                for side in ("text_a", "text_b")
            ]
            shared = np.array([len(np.intersect1d(x, y, True)) for x, y in zip(*both, strict=True)], np.int64)
            total = np.array([len(x) + len(y) for x, y in zip(*both, strict=True)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * (total - shared)))

    first = pairs.join(texts.toDF("a", "text_a"), "a")
    both = first.join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    with small_batches(pairs.sparkSession):
        return stored(both.mapInArrow(confirm, "a long, b long"), "links")


def candidate_pairs(buckets: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs worth comparing: in each bucket every member with a random centre, and each member
    with the one before it in the order of its next bands, which brings the most similar together.

    Members that are known to be connected and sets of too different size are left out. A bucket of n members
    gives less than 2 n pairs.
    """
    member = F.struct(F.xxhash64("id", "key", F.lit(turn)).alias("chance"), "id", "n", "component")
    # Buckets whose members are all connected have nothing left to find.
    open_buckets = buckets.groupBy("key").agg(F.min(member).alias("centre"), F.min("component").alias("low"), F.max("component").alias("high"))
    open_buckets = open_buckets.where("low < high").drop("low", "high")
    star = buckets.join(open_buckets, "key").select(
        F.struct("id", "n", "component").alias("x"), F.struct("centre.id", "centre.n", "centre.component").alias("y")
    )

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            whole = pa.Table.from_batches([last, batch] if last else [batch]).combine_chunks()
            key = whole["key"].to_numpy()
            same = np.flatnonzero(key[1:] == key[:-1])
            members = whole.select(["id", "n", "component"]).to_struct_array().combine_chunks()
            yield pa.record_batch({"x": members.take(pa.array(same)), "y": members.take(pa.array(same + 1))})
            last = batch.slice(batch.num_rows - 1) if batch.num_rows else last

    place = [F.element_at("next", (i + 5 * turn) % (BANDS - 1) + 1).alias(f"next{i}") for i in range(5)]
    ordered = buckets.select("key", "id", "n", "component", *place)
    order = ["key", *(f"next{i}" for i in range(5)), "id"]
    row = "struct<id: long, n: long, component: long>"
    chain = ordered.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(neighbours, f"x {row}, y {row}")
    differ = f"x.component <> y.component and 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
    return star.union(chain).where(differ).select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct()


def sketches(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each text ``SKETCH_BITS`` bits: whether an odd number of its shingles falls on each.

    Shared shingles cancel out between two sketches, so at least as many shingles differ as bits do.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = text * SKETCH_BITS + (mix(codes) % np.uint64(SKETCH_BITS)).astype(np.int64)
    odd = np.bincount(place, minlength=(len(first) - 1) * SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).reshape(-1, SKETCH_BITS // 8)


def possible_pairs(x: tuple[np.ndarray, ...], y: tuple[np.ndarray, ...], percent: int) -> Iterator[np.ndarray]:
    """The pairs of ids from two blocks (id, n, component, sketch) that aren't connected and can be ``percent`` similar."""
    step = max(1, 4096 // len(y[0]))
    for at in range(0, len(x[0]), step):
        ids, n, component, bits = (column[at : at + step, None] for column in x)
        differ = np.bitwise_count(bits ^ y[3]).sum(2, np.int64)
        i, j = np.nonzero((component != y[2]) & ((100 + percent) * differ <= (100 - percent) * (n + y[1])))
        yield np.stack([ids[i, 0], y[0][j]])


def remaining_pairs(buckets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs that share a bucket, aren't connected and aren't ruled out by their sketches.

    Members travel in blocks, and only pairs of blocks with more than one component meet.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, codes, first in distinct_shingles(batch.column(1), size):
                bits = pa.array([row.tobytes() for row in sketches(codes, first)], pa.binary())
                yield pa.record_batch({"id": batch.column(0).slice(at, len(bits)), "bits": bits})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, component = batch["key"].to_numpy(), batch["component"].to_numpy()
            starts = np.flatnonzero(np.diff(key, prepend=key[:1] - 1)) if len(key) else np.zeros(0, np.int64)
            cuts = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(starts, [*starts[1:], len(key)], strict=True)] or [starts])
            ends = np.append(cuts[1:], len(key)).astype(np.int64)
            offsets = np.append(cuts, len(key))
            lists = {name: pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), batch[name]) for name in ("id", "n", "component")}
            data = column_bytes(batch["bits"])[0].tobytes()
            width = SKETCH_BITS // 8
            bits = pa.array([data[a * width : b * width] for a, b in zip(cuts, ends, strict=True)], pa.binary())
            yield pa.record_batch(
                {
                    "key": pa.array(key[cuts]),
                    "block": pa.array(batch["id"].to_numpy()[cuts]),
                    "low": pa.array(component[cuts]),
                    "high": pa.array(component[ends - 1]),
                    "ids": lists["id"],
                    "sizes": lists["n"],
                    "components": lists["component"],
                    "bits": bits,
                }
            )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.zeros((2, 0), np.int64)]
            for i in range(batch.num_rows):
                x, y = (
                    (
                        *(batch[f"{name}{side}"][i].values.to_numpy() for name in ("ids", "sizes", "components")),
                        np.frombuffer(batch[f"bits{side}"][i].as_py(), np.uint64).reshape(-1, SKETCH_BITS // 64),
                    )
                    for side in "xy"
                )
                found += possible_pairs(x, y, percent)
            pairs = np.unique(np.sort(np.hstack(found), 0), axis=1)
            yield pa.record_batch({"a": pa.array(pairs[0]), "b": pa.array(pairs[1])})

    open_buckets = buckets.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    members = stored(buckets.join(open_buckets.select("key"), "key").select("key", "component", "id", "n"), "open-buckets")
    ids = stored(members.select("id").distinct(), "open-ids")
    bits = stored(texts.join(if_small(ids), "id").select("id", "text").mapInArrow(sketch, "id long, bits binary"), "sketches")
    order = ["key", "component", "id"]
    kind = "key long, block long, low long, high long, ids array<long>, sizes array<long>, components array<long>, bits binary"
    with small_batches(buckets.sparkSession):
        ordered = members.join(bits, "id").select(*order, "n", "bits").repartitionByRange(*order).sortWithinPartitions(*order)
        blocks = stored(ordered.mapInArrow(gather, kind), "blocks")
        ends = blocks.select("key", "block", "low", "high")
        meet = ends.toDF("key", "x", "low", "high").join(ends.toDF("key", "y", "other_low", "other_high"), "key")
        meet = stored(meet.where("x <= y and (low < high or other_low < other_high or low <> other_low)").select("key", "x", "y"), "block-pairs")
        sides = [blocks.select("key", F.col("block").alias(s), *(F.col(c).alias(c + s) for c in ("ids", "sizes", "components", "bits"))) for s in "xy"]
        both = meet.join(sides[0], ["key", "x"]).join(sides[1], ["key", "y"]).drop("key", "x", "y")
        return stored(both.mapInArrow(compare, "a long, b long").distinct(), "remaining-pairs")


def near_duplicate_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents connected by near-duplicate texts.

    Two documents are linked if their sets of distinct ``size``-word shingles have an intersection of
    at least ``percent`` hundredths of their union. Returns doc_id, n_shingles, component_id
    (the smallest doc_id reachable) and kept (doc_id = component_id). A text of fewer words is
    one shingle; documents without words or text are linked with nothing. Rows that repeat a doc_id count
    as copies of it.

    Equal sets are one class, whatever their number, and only one document per class is
    compared. A first turn over few bands connects close copies; turns over all bands follow until they find few
    new links. Then every pair that shares a bucket is connected, ruled out by its sketches, or compared. No pair
    is compared twice.
    """
    sets = document_sets(documents, size)
    classes = stored(
        sets.where("n_shingles > 0").groupBy("n_shingles", "low", "high").agg(F.min("doc_id").alias("id"), F.any_value("keys").alias("keys")),
        "set-classes",
    )
    exploded = classes.select("id", F.posexplode("keys").alias("band", "key"))
    shared = exploded.groupBy("key").count().where("count > 1").select("key")
    members = stored(exploded.join(shared, "key"), "shared-keys")
    ids = stored(members.select("id").distinct(), "bucket-ids")
    # The keys of the other bands, from the next one on, give the order inside a bucket.
    others = F.concat(F.slice("keys", F.col("band") + 2, F.lit(BANDS)), F.slice("keys", F.lit(1), F.col("band")))
    described = classes.join(if_small(ids), "id").select("id", F.col("n_shingles").alias("n"), "keys")
    buckets = stored(members.join(described, "id").select("band", "key", "id", "n", others.alias("next")), "buckets")
    rows = documents.select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = stored(rows.join(if_small(ids), "id").dropDuplicates(["id"]), "bucket-texts")
    links = components = tried = None
    few = False
    for turn in count():
        labelled = buckets.where(F.col("band") < (BANDS if turn else FIRST_BANDS)).withColumn("component", F.col("id"))
        if components is not None:
            labelled = labelled.drop("component").join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
        labelled = stored(labelled, "labelled")
        pairs = remaining_pairs(labelled, texts, size, percent) if few else candidate_pairs(labelled, turn, percent)
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
        tried = pairs if tried is None else tried.union(pairs)
        found = confirmed(pairs, texts, size, percent)
        new = found.count()
        if new:
            links = found if links is None else links.union(found)
            components = connected_components(links)
        if few:
            break
        few = turn > 0 and new * WORTHWHILE <= pairs.count()
    own = classes.select("n_shingles", "low", "high", F.col("id").alias("component_id"))
    if components is not None:
        own = own.join(components.toDF("component_id", "smallest"), "component_id", "left").withColumn(
            "component_id", F.coalesce("smallest", "component_id")
        )
    grouped = sets.join(stored(own.select("n_shingles", "low", "high", "component_id"), "class-components"), ["n_shingles", "low", "high"], "left")
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def without_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents without all but the first of each near-duplicate group, columns unchanged."""
    dropped = near_duplicate_groups(documents, size, percent).where("not kept").select("doc_id")
    return documents.join(stored(dropped, "near-duplicates"), "doc_id", "left_anti").select(*(f"`{c}`" for c in documents.columns))
