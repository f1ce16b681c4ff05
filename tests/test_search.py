"""Search over block postings against sorting all scores."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from millrace.operators import search, text
from millrace.plans import jobs, queries


@pytest.fixture(scope="module")
def scores(spark, odd_tables):
    """TF-IDF scores of the corpus by term."""
    found = defaultdict(dict)
    for row in queries.tf_idf(spark, odd_tables).collect():
        found[row.term][row.doc] = row.tf_idf
    return found


@pytest.fixture(scope="module")
def index(spark, odd_tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("search") / "index")
    jobs.search_index_job(spark, odd_tables, path)
    return path


def ranked(scores, terms, k):
    """The best documents by sorting the sums of all scores."""
    total, matched = defaultdict(float), defaultdict(int)
    for term in terms:
        for doc, score in scores.get(term, {}).items():
            total[doc] += score
            matched[doc] += 1
    best = sorted((-round(score, 8), doc) for doc, score in total.items())[:k]
    return [(i + 1, doc, pytest.approx(-score, abs=1e-12), matched[doc]) for i, (score, doc) in enumerate(best)]


def test_search_equals_sorting_all_scores(spark, scores, index, odd_tables):
    by_frequency = sorted(scores, key=lambda term: (len(scores[term]), term))
    common, rare = by_frequency[-3:], by_frequency[:2]
    for terms in (common, rare, [common[0], rare[0]], by_frequency[len(by_frequency) // 2 :][:4], ["absentterm"]):
        for k in (1, 10, 100_000):
            found = jobs.corpus_search_job(spark, index, " ".join(terms), k).collect()
            assert [tuple(row) for row in found] == ranked(scores, terms, k)
    assert [tuple(row) for row in queries.corpus_search(spark, odd_tables).collect()] == ranked(scores, ["not", "all", "more"], 10)


def test_case_order_and_repeats_do_not_matter(spark, index):
    first = jobs.corpus_search_job(spark, index, "Not all more").collect()
    assert first and first == jobs.corpus_search_job(spark, index, "MORE the all, not not ALL").collect()
    assert jobs.corpus_search_job(spark, index, "The of 42 _x").collect() == []


def test_blocks_are_bounded_and_unreachable_ones_skipped(spark):
    # Made-up documents: all hold the term, and only those of one range hold little else.
    words = F.when(F.col("id").between(3000, 3010), 1).otherwise(F.lit(50) + F.col("id") % 7).cast("int")
    docs = spark.range(6000).select(
        F.format_string("d%05d", "id").alias("doc"), F.concat(F.lit("common "), F.repeat(F.lit("filler "), words)).alias("text")
    )
    docs = docs.union(spark.createDataFrame([("e", "nothing")], "doc string, text string"))
    blocks = text.scored_blocks(docs, 6001).where("term = 'common'").cache()
    sizes = blocks.agg(F.max(F.size("docs")), F.sum(F.size("docs")), F.count("*")).first()
    assert sizes[0] <= search.RANGE_ROWS and sizes[1] == 6000
    ordered = [(row.first_doc, row.last_doc) for row in blocks.orderBy("range").collect()]
    assert all(first <= last for first, last in ordered) and all(a[1] < b[0] for a, b in zip(ordered, ordered[1:]))
    assert search.reachable_blocks(blocks, 10).count() <= 2 < sizes[2]
    assert [row.doc for row in search.search(blocks, ["common"], 5).collect()] == [f"d{i:05d}" for i in range(3000, 3005)]
