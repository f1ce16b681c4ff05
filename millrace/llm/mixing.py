"""Mixing sources to target weights with exact word budgets.

Every document gets a hash-random key, and each source is sorted by it in equal ranges. Sums per range become prefix sums, which show the range in which a
source's budget ends; sorting that one range finds the document. What remains is one small row
per source, the cut, and each document compares its own key with it. A budget above a source's size takes the whole
source again and again and cuts the last pass.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.tables import if_small, stored

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The word target of each source, from its total size (source, source_size).

    Sources in code point order (null last) weigh ``weights`` in turn and share ``share`` times
    all words. A target stops at ``most`` times its source's size, and the excess is shared
    again by weight. Taken from the source that fills first to the one that fills last, what a
    unit of weight would get rises while sources fill and falls afterwards, so its maximum is
    what the open ones get.
    """
    # One row per source, so these windows over everything are small.
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, rest = by_filling.rowsBetween(Window.unboundedPreceding, -1), by_filling.rowsBetween(0, Window.unboundedFollowing)
    place = (F.row_number().over(by_name) - 1) % len(weights) + 1
    full = F.lit(float(most)) * F.col("source_size")
    left = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), place))
        .withColumn("level", left / F.sum("weight").over(rest))
        .withColumn("level", F.max("level").over(Window.partitionBy()))
        .select("source", "source_size", F.least(full, F.col("level") * F.col("weight")).alias("target"))
    )


def random_key(seed: int) -> Column:
    """A document's hash-random key, from 0 to below 2**62."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 2)


def sized_documents(documents: DataFrame, seed: int) -> DataFrame:
    """doc_id, source, size in words (0 without a text) and key of each document, stored."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(documents.select("doc_id", "source", size.alias("size"), random_key(seed).alias("key")), "document-sizes")


def source_cuts(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Where each source's budget ends: source, source_size, target, passes, cut_key, cut_id, cut_words.

    All documents are taken ``passes`` times, those before (cut_key, cut_id) once more, and
    of the document at the cut its first ``cut_words`` words.
    """
    # As many ranges as documents in a range: both grow with the root of the table.
    width = math.ceil(2**62 / max(1, math.isqrt(sized.count())))
    ranged = sized.withColumn("range", F.floor(F.col("key") / F.lit(width)))
    sums = stored(ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "range-sums")
    targets = source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = stored(
        targets.withColumn("passes", passes.cast("long")).withColumn(
            "budget", F.floor("target").cast("long") - F.col("passes") * F.col("source_size")
        ),
        "source-targets",
    )
    up_to = Window.partitionBy("source").orderBy("range")
    ends = (
        sums.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
        .withColumnRenamed("source", "own")
        .join(if_small(targets.select("source", "budget")), F.col("own").eqNullSafe(F.col("source")))
        .where("budget >= before and budget < before + words")
        .select("own", F.col("range").alias("last"), F.col("budget") - F.col("before"))
        .toDF("own", "last", "left")
    )
    in_range = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    cuts = (
        ranged.join(if_small(stored(ends, "last-ranges")), F.col("source").eqNullSafe(F.col("own")) & (F.col("range") == F.col("last")))
        .withColumn("before", F.sum("size").over(in_range) - F.col("size"))
        .where("left >= before and left < before + size")
        .select(F.col("source").alias("own"), F.col("key").alias("cut_key"), F.col("doc_id").alias("cut_id"), F.expr("left - before").alias("cut_words"))
    )
    return stored(targets.join(cuts, F.col("source").eqNullSafe(F.col("own")), "left").drop("own", "budget"), "source-cuts")


def with_taken(keyed: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add source_size, target and taken to documents with doc_id, source, size and key."""
    last = F.when(F.struct("key", "doc_id") < F.struct("cut_key", "cut_id"), F.col("size")).when(
        (F.col("key") == F.col("cut_key")) & (F.col("doc_id") == F.col("cut_id")), F.col("cut_words")
    )
    return (
        keyed.join(if_small(cuts.withColumnRenamed("source", "own")), F.col("source").eqNullSafe(F.col("own")))
        .withColumn("taken", F.col("passes") * F.col("size") + F.coalesce(last, F.lit(0)))
        .drop("own", "passes", "cut_key", "cut_id", "cut_words")
    )


def mixture_plan(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """How many words of each document a mixture takes.

    Needs doc_id, text and source. Returns doc_id, size (words of the text), source_size and target of the document's
    source, and taken (words, repeats counted). A source's taken words add up to its target, rounded down: only the document where the
    budget ends is taken in part. Documents without words, with null or empty texts, take
    nothing; null is a source of its own; rows that repeat a document at the cut are each cut
    alike; an empty table gives an empty plan. The same input gives the same plan.
    """
    sized = sized_documents(documents, seed)
    plan = with_taken(sized, source_cuts(sized, weights, share, most))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(
    documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """The mixture itself: the documents' rows, repeated as often as the plan takes them.

    Columns stay as they are. The last copy of the document where a source's budget ends holds
    the words up to the cut. Rows with nothing taken are left out.
    """
    cuts = source_cuts(sized_documents(documents, seed), weights, share, most)
    own = [F.col(f"row.`{c}`").alias(c) for c in documents.columns]
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    keyed = documents.select(F.struct("*").alias("row"), "doc_id", "source", size.alias("size"), random_key(seed).alias("key"))
    copies = with_taken(keyed, cuts).where("taken > 0").withColumn(
        "words", F.explode(F.expr("transform(sequence(1, ceil(taken / size)), n -> least(size, taken - (n - 1) * size))"))
    )
    start = F.array_join(F.slice(F.regexp_extract_all("row.text", F.lit(rf"[\x20\x09-\x0D]*{WORD}"), 0), 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(start)
    return copies.withColumn("row", F.col("row").withField("text", text)).select(*own)
