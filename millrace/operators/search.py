"""Block postings, and top-k retrieval that reads only the blocks that can matter.

Documents are dealt to ranges of names in ascending order. A term's postings in one range form a block, which is never larger than the
range, however common the term is. A block knows its first and last document and its best score. As all terms
share the ranges, the best scores of the query's terms add up to a bound for every document of a range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGE_ROWS = 1024
#: Scores are compared after rounding to this many decimals.
DECIMALS = 8


def in_ranges(rows: DataFrame, keys: Sequence[str], size: int = RANGE_ROWS) -> DataFrame:
    """Add ``range``: runs of at most ``size`` rows in the order of ``keys``, numbered upwards."""
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return ordered.withColumn("range", F.expr(f"monotonically_increasing_id() div {size}"))


def posting_blocks(postings: DataFrame, score: Column | None = None) -> DataFrame:
    """The postings (term, range, doc) as blocks: ``term, range, first_doc, last_doc, docs, best, scores``.

    ``docs`` ascends; ``scores`` runs beside it. Without a score, both of its columns are null.
    """
    scored = postings.select("term", "range", F.struct("doc", (F.lit(None).cast("double") if score is None else score).alias("score")).alias("posting"))
    blocks = scored.groupBy("term", "range").agg(F.sort_array(F.collect_list("posting")).alias("postings"), F.max("posting.score").alias("best"))
    docs, scores = F.col("postings.doc"), F.col("postings.score")
    return blocks.select(
        "term", "range", docs[0].alias("first_doc"), F.element_at(docs, -1).alias("last_doc"), docs.alias("docs"), "best", F.when(F.col("best").isNotNull(), scores).alias("scores")
    )


def whole_lists(blocks: DataFrame) -> DataFrame:
    """Each term's documents in one list, its blocks one after another: ``term, docs``."""
    ordered = F.sort_array(F.collect_list(F.struct("range", "docs")))
    return blocks.groupBy("term").agg(F.flatten(ordered["docs"]).alias("docs"))


def document_scores(blocks: DataFrame) -> DataFrame:
    """Sum of scores and number of terms of each document in some terms' blocks: ``doc, score, matched_terms``."""
    postings = blocks.select(F.explode(F.arrays_zip("docs", "scores")).alias("posting"))
    return postings.groupBy(F.col("posting.docs").alias("doc")).agg(
        F.round(F.sum("posting.scores"), DECIMALS).alias("score"), F.count("*").alias("matched_terms")
    )


def best_documents(scores: DataFrame, k: int) -> DataFrame:
    return scores.orderBy(F.desc("score"), "doc").limit(k)


def reachable_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """The blocks of a query's terms that can hold one of its ``k`` best documents.

    The documents of the k most promising ranges are scored first. The k-th best of them is a
    score that the result reaches, so ranges whose bound is lower hold none of its documents.
    """
    bounds = blocks.groupBy("range").agg(F.sum("best").alias("bound"))
    promising = F.broadcast(bounds.orderBy(F.desc("bound"), "range").limit(k))
    reached = best_documents(document_scores(blocks.join(promising, "range", "left_semi")), k)
    found, least = reached.agg(F.count("*"), F.min("score")).first()
    if found < k:
        return blocks
    # Rounding can lift a score by half a unit, and a sum in another order by much less.
    return blocks.join(bounds.where(F.col("bound") >= least - 10**-DECIMALS), "range", "left_semi")


def search(blocks: DataFrame, terms: Sequence[str], k: int) -> DataFrame:
    """The ``k`` documents with the highest sum of scores over the terms they hold: ``rank, doc, score, matched_terms``.

    Equal scores rank by document. Repeated terms count once; without terms or matches there are no rows. ``blocks`` should be a
    written table, best sorted by term, since it is read several times.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    own = blocks.where(F.col("term").isin(sorted(set(terms))))
    best = best_documents(document_scores(reachable_blocks(own, k)), k)
    rank = F.row_number().over(Window.orderBy(F.desc("score"), "doc"))
    return best.select(rank.alias("rank"), "doc", "score", "matched_terms")
