"""Bloom filters over key columns, built and probed with Spark expressions.

A filter is cut into parts of at most ``PART_BITS`` bits, and a hash of the key chooses the part. So a filter
of any size is a table of small rows ``filter_id, part, bits, hashes, words array<bigint>`` (``bits`` and ``hashes`` are those of
the whole filter; bit ``p`` of a part is bit ``p % 64`` of word ``p / 64``), and probing is an ordinary join on the number of the part:
Spark broadcasts a small filter and shuffles rows to the parts of a large one. Building merges per-task partial filters by
bitwise or.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PART_BITS = 1 << 20


def parts_of(bits: int) -> tuple[int, int]:
    """The number of parts of a filter, and the bits of each."""
    parts = math.ceil(bits / PART_BITS)
    return parts, math.ceil(bits / parts)


def part_of(keys: list[Column], parts: int) -> Column:
    """The part that holds a key, by a hash that none of its positions uses."""
    return F.pmod(F.xxhash64(*keys, F.lit(-1)), F.lit(parts).cast("bigint"))


def positions(keys: list[Column], bits: int, hashes: int) -> Column:
    """The ``hashes`` bit positions of a key: ``pmod(xxhash64(keys..., i), bits)``."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(hashes - 1)),
        lambda i: F.pmod(F.xxhash64(*keys, i), F.lit(bits).cast("bigint")),
    )


def bits_for(keys: int, bits_per_key: int = 10, minimum: int = 10_000) -> int:
    """Filter size for ``keys`` distinct keys at about ``bits_per_key`` bits each."""
    return max(minimum, int(keys) * bits_per_key)


def false_positive_rate(keys: int, bits: int, hashes: int) -> float:
    """Expected false-positive share ``(1 - e^(-k n / m))^k``."""
    return (1.0 - math.exp(-hashes * keys / bits)) ** hashes


def build_bloom(
    spark: SparkSession,
    keys_df: DataFrame,
    keys: list[str],
    bits: int = 10_000,
    hashes: int = 20,
    filter_id: str = "bloom",
) -> DataFrame:
    """Build a filter of ``bits`` bits and ``hashes`` hash functions over ``keys``."""
    if bits < 1 or hashes < 1:
        raise ValueError("bits and hashes must be positive")
    parts, part_bits = parts_of(bits)
    key = [F.col(k) for k in keys]
    placed = keys_df.select(part_of(key, parts).alias("part"), F.explode(positions(key, part_bits, hashes)).alias("p"))
    masks = placed.select("part", F.expr("p div 64").alias("word"), F.expr("shiftleft(1L, cast(p % 64 as int))").alias("mask"))
    n_words = math.ceil(part_bits / 64)
    empty = spark.range(parts * n_words).select(
        F.expr(f"id div {n_words}").alias("part"), F.expr(f"id % {n_words}").alias("word"), F.lit(0).cast("bigint").alias("mask")
    )
    words = masks.unionByName(empty).groupBy("part", "word").agg(F.bit_or("mask").alias("mask"))
    return words.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("word", "mask")))["mask"].alias("words")).select(
        F.lit(filter_id).alias("filter_id"),
        "part",
        F.lit(bits).cast("bigint").alias("bits"),
        F.lit(hashes).cast("int").alias("hashes"),
        "words",
    )


def might_contain(words: Column, keys: list[Column], bits: int, hashes: int) -> Column:
    """True when every position of the key is set in ``words`` (no false negatives)."""
    return F.forall(
        positions(keys, bits, hashes),
        lambda p: F.getbit(
            F.element_at(words, (p / 64).cast("int") + 1), (p % 64).cast("int")
        ) == 1,
    )


def bloom_probe(
    df: DataFrame,
    bloom: DataFrame,
    keys: list[str],
    bits: int,
    hashes: int,
    filter_id: str = "bloom",
) -> DataFrame:
    """Rows of ``df`` whose key may be in filter ``filter_id`` of ``bloom``: an approximate semi-join.

    ``bits`` and ``hashes`` are those the filter was built with.
    """
    parts, part_bits = parts_of(bits)
    key = [F.col(k) for k in keys]
    own = bloom.where(F.col("filter_id") == filter_id).select(F.col("part").alias("_part"), F.col("words").alias("_words"))
    found = (part_of(key, parts) == F.col("_part")) & might_contain(F.col("_words"), key, part_bits, hashes)
    return df.join(own, found).drop("_part", "_words")
