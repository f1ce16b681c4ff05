"""Text operators: word and grep counts, log search, inverted indexes and TF-IDF.

Every count is a ``groupBy`` whose partial aggregation runs before the shuffle, so a hot
token or tag costs one row per task on the wire, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.functions.splitting import with_split
from millrace.functions.terms import STOPWORDS, explode_once, kept_terms, space_tokens, text_lines
from millrace.operators.search import in_ranges, posting_blocks, whole_lists
from millrace.session import staged
from millrace.sources.landed import bounded_broadcast
from millrace.sources.records import tag_pairs, with_log_tokens

#: Terms whose document frequencies are sent whole to every task: some tens of megabytes.
MAX_BROADCAST_TERMS = 200_000


def word_count(texts: DataFrame, text_col: str = "line") -> DataFrame:
    """Count tokens between spaces and line ends, keeping case and punctuation.

    Returns ``word string, count bigint``.
    """
    return (
        texts.select(explode_once(space_tokens(F.col(text_col))).alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def split_into_lines(texts: DataFrame, text_col: str, line_col: str = "line") -> DataFrame:
    """One row per line of each text (CR LF, CR or LF end a line)."""
    return texts.select(explode_once(text_lines(F.col(text_col))).alias(line_col)).where(
        F.col(line_col).isNotNull()
    )


def grep_count(lines: DataFrame, needle: str, line_col: str = "line") -> DataFrame:
    """Count distinct tokens holding the literal, case-sensitive ``needle``.

    Tokens are pieces of one line between spaces where a backslash escapes the next
    character. Lines without the needle are dropped before tokenising.
    Returns ``word string, count bigint``.
    """
    hit = lines.where(F.col(line_col).contains(needle))
    return (
        with_split(hit, "_tokens", line_col, " ", "escaped")
        .select(explode_once(F.filter("_tokens", lambda t: t.contains(needle))).alias("word"))
        .where(F.col("word").isNotNull())
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def _sort_key(tokens) -> F.Column:
    return F.concat(F.get(tokens, 0), F.lit(" "), F.coalesce(F.get(tokens, 2), F.lit("")))


def log_matches(lines: DataFrame, needle: str) -> DataFrame:
    """One row per log token holding ``needle``: the line, its sort key, day and host.

    A line with two matching tokens gives two rows. The sort key is token 0, a space and
    token 2 (empty when missing) of the single-space split.
    """
    keys = [c for c in ("file_name", "offset") if c in lines.columns]
    tokens = with_log_tokens(lines.where(F.col("line").contains(needle)), "_tokens")
    t = F.col("_tokens")
    return tokens.select(
        _sort_key(t).alias("sort_key"),
        "line",
        F.coalesce(F.get(t, 0), F.lit("")).alias("day"),
        F.coalesce(F.get(t, 2), F.lit("")).alias("host"),
        *keys,
        explode_once(F.filter(t, lambda x: x.contains(needle))).alias("_token"),
    ).where(F.col("_token").isNotNull()).drop("_token")


def search_logs(lines: DataFrame, needle: str = "error") -> DataFrame:
    """Lines holding ``needle``, once per matching token, sorted by ``sort_key``.

    The global sort also orders by (file_name, offset) when present, so the range
    partitioner can split one very common day and host over several tasks.
    Returns ``sort_key string, line string``.
    """
    m = log_matches(lines, needle)
    ties = [c for c in ("file_name", "offset") if c in m.columns]
    return m.orderBy("sort_key", *ties).select("sort_key", "line")


def matches_by_day_host(lines: DataFrame, needle: str = "error") -> DataFrame:
    """Hits of ``needle`` per (day, host); summing ``hits`` gives the search's row count."""
    tokens = with_log_tokens(lines.where(F.col("line").contains(needle)), "t")
    per_line = tokens.select(
        F.coalesce(F.get("t", 0), F.lit("")).alias("day"),
        F.coalesce(F.get("t", 2), F.lit("")).alias("host"),
        F.size(F.filter("t", lambda x: x.contains(needle))).alias("n"),
    ).where(F.col("n") > 0)
    return per_line.groupBy("day", "host").agg(F.sum("n").cast("bigint").alias("hits"))


def lines_per_token_pair(
    lines: DataFrame, first: int, second: int, names: tuple[str, str], count_name: str = "lines"
) -> DataFrame:
    """Count log lines per (token ``first``, token ``second``) of the single-space split.

    Lines with too few tokens to hold both are left out.
    """
    need = max(first, second) + 1
    return (
        with_log_tokens(lines.select("line"), "t")
        .where(F.size("t") >= need)
        .select(F.get("t", first).alias(names[0]), F.get("t", second).alias(names[1]))
        .groupBy(*names)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def inverted_index_pairs(tag_lines: DataFrame) -> DataFrame:
    """One (term, item_id) row per tag occurrence; the scalable form of the index."""
    return tag_pairs(tag_lines)


def inverted_index(tag_lines: DataFrame) -> DataFrame:
    """Per term, the comma-joined item ids carrying it, sorted by code point, repeats kept.

    Each list is put together from sorted blocks of bounded size; ``inverted_index_pairs`` has no row per term.
    """
    pairs = tag_pairs(tag_lines).withColumnRenamed("item_id", "doc")
    lists = whole_lists(posting_blocks(in_ranges(pairs, ["doc", "term"])))
    return lists.select("term", F.array_join("docs", ",").alias("postings"))


def tag_counts(tag_lines: DataFrame) -> DataFrame:
    """Occurrences of each tag across all lines. Returns ``tag string, count bigint``."""
    return (
        tag_pairs(tag_lines)
        .groupBy(F.col("term").alias("tag"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


# --- TF-IDF chain -------------------------------------------------------------------------


def document_terms(
    docs: DataFrame, doc_col: str = "doc", text_col: str = "text", stopwords=STOPWORDS
) -> DataFrame:
    """Per document its kept terms (``terms``) and their number (``doc_total``)."""
    terms = kept_terms(F.col(text_col), stopwords)
    return docs.select(F.col(doc_col).alias("doc"), terms.alias("terms")).select(
        "doc", "terms", F.size("terms").cast("bigint").alias("doc_total")
    )


def term_frequencies(docs: DataFrame, doc_col: str = "doc", **kw) -> DataFrame:
    """Stages one and two: (term, doc) occurrence counts with the document's term total: ``term, doc, n, doc_total``.

    Each document's terms are sorted and counted where the document is read, so no task holds the terms of
    many documents. Only if documents share a name, their rows are added up by a shuffle.
    """
    terms = document_terms(docs, doc_col, **kw).select("doc", "doc_total", F.sort_array("terms").alias("terms"))
    ends = F.filter(
        F.transform("terms", lambda t, i: F.struct(t.alias("term"), (i + 1).alias("end"))),
        lambda x: ~x["term"].eqNullSafe(F.get("terms", x["end"])),
    )
    counts = F.transform(
        "ends", lambda x, i: F.struct(x["term"].alias("term"), (x["end"] - F.coalesce(F.get("ends", i - 1)["end"], F.lit(0))).cast("bigint").alias("n"))
    )
    rows = terms.select("doc", "doc_total", ends.alias("ends")).select("doc", "doc_total", explode_once(counts).alias("c"))
    rows = rows.where(F.col("c").isNotNull()).select("c.term", "doc", "c.n", "doc_total")
    if docs.groupBy(F.col(doc_col)).count().where("count > 1").isEmpty():
        return rows
    return rows.groupBy("term", "doc", "doc_total").agg(F.sum("n").alias("n")).select("term", "doc", "n", "doc_total")


def term_counts(docs: DataFrame, **kw) -> DataFrame:
    """Stage one: occurrences of each kept term in each document: ``term, doc, n``."""
    return (
        document_terms(docs, **kw)
        .select("doc", explode_once("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("term", "doc")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def document_frequencies(counts: DataFrame, total_docs: int) -> DataFrame:
    """Documents holding each term, from (term, doc) rows: ``term, df, total_docs``."""
    return counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.lit(total_docs).cast("bigint").alias("total_docs")
    )


def score_tf_idf(freqs: DataFrame, total_docs: int) -> DataFrame:
    """Stage three: ``(n / doc_total) * log10(N / df)`` for every (term, doc).

    The term frequencies are stored, so that texts are read once, and then the document frequencies. While these are
    few, every task gets them whole and no score is shuffled; otherwise the scores are shuffled once, by term.
    """
    freqs = staged(freqs, "term-frequencies")
    df = staged(document_frequencies(freqs, total_docs), "document-frequencies")
    return freqs.join(bounded_broadcast(df, MAX_BROADCAST_TERMS), "term").select(
        "term",
        "doc",
        (
            (F.col("n") / F.col("doc_total"))
            * F.log10(F.lit(float(total_docs)) / F.col("df"))
        ).alias("tf_idf"),
    )


def tf_idf(docs: DataFrame, total_docs: int | None = None, **kw) -> DataFrame:
    """Score every (term, doc) by TF-IDF; ``N`` defaults to the number of documents."""
    n = docs.count() if total_docs is None else total_docs
    return score_tf_idf(term_frequencies(docs, **kw), n)


def top_terms(scores: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best terms per document by score, ties by term: ``doc, rank, term, tf_idf``.

    The rank window is partitioned by document; Spark limits each window group before
    sorting it, and one document's terms are bounded by its size.
    """
    w = Window.partitionBy("doc").orderBy(F.col("tf_idf").desc(), F.col("term").asc())
    return (
        scores.select("doc", "term", "tf_idf", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("doc", F.col("rank").cast("int").alias("rank"), "term", "tf_idf")
    )


def scored_blocks(docs: DataFrame, total_docs: int, **kw) -> DataFrame:
    """The search index of the documents: each term's TF-IDF scores in blocks (see ``search.posting_blocks``)."""
    placed = in_ranges(docs, ["doc"]).withColumn("doc", F.struct("range", "doc"))
    scores = score_tf_idf(term_frequencies(placed, **kw), total_docs)
    return posting_blocks(scores.select("term", "doc.range", "doc.doc", "tf_idf"), F.col("tf_idf"))


def corpus_inverted_index(docs: DataFrame, **kw) -> DataFrame:
    """Per term the sorted distinct documents holding it and their number.

    Returns ``term string, docs array<string>, df bigint``.
    """
    placed = in_ranges(docs, ["doc"]).withColumn("doc", F.struct("range", "doc"))
    terms = document_terms(placed, **kw).select("doc", explode_once(F.array_distinct("terms")).alias("term"))
    blocks = posting_blocks(terms.where(F.col("term").isNotNull()).select("term", "doc.range", "doc.doc"))
    return whole_lists(blocks).select("term", "docs", F.size("docs").cast("bigint").alias("df"))
