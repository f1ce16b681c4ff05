"""Named queries: each takes a session and a folder of landed tables, returns a DataFrame.

The queries compose the readers in ``plans.inputs`` with the operators; the file-writing
steps of the same work live in ``plans.jobs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.functions.formatting import score_text
from millrace.functions.terms import kept_terms
from millrace.functions.validation import is_iso_date
from millrace.operators import bloom, events, joins, returns, search, series, text
from millrace.plans import inputs
from millrace.session import scratch_path, staged
from millrace.sources import corpus as corpus_src
from millrace.sources import textfiles
from millrace.sources.records import key_values
from millrace.sources.tables import read_table

# ---------------------------------------------------------------- corpus text


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token in the corpus: ``word, count``."""
    return text.word_count(inputs.corpus_documents(spark, tables_dir), "text")


def text_folder_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line of the corpus files with its file and byte offset: ``file_name, offset, line``."""
    return textfiles.table_lines(read_table(spark, tables_dir, "corpus_files"))


def grep_count(spark: SparkSession, tables_dir: str, needle: str = "ten") -> DataFrame:
    """Occurrences of every corpus token holding ``needle`` (backslash escapes a space)."""
    docs = inputs.corpus_documents(spark, tables_dir).where(F.col("text").contains(needle))
    return text.grep_count(text.split_into_lines(docs, "text"), needle)


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each kept term in each corpus document: ``term, doc, n``."""
    return text.term_counts(inputs.corpus_documents(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts with each document's total of kept terms: ``term, doc, n, doc_total``."""
    return text.term_frequencies(inputs.corpus_documents(spark, tables_dir))


def document_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents holding each term and the corpus size: ``term, df, total_docs``."""
    docs = inputs.corpus_documents(spark, tables_dir)
    return text.document_frequencies(text.term_counts(docs), docs.count())


def tf_idf(spark: SparkSession, tables_dir: str, total_docs: int | None = None) -> DataFrame:
    """TF-IDF of every (term, doc) of the corpus: ``term, doc, tf_idf``."""
    return text.tf_idf(inputs.corpus_documents(spark, tables_dir), total_docs)


def tfidf_top_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best TF-IDF terms per document: ``doc, rank, term, tf_idf``."""
    return text.top_terms(tf_idf(spark, tables_dir), k)


def corpus_inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept term -> sorted documents holding it: ``term, docs, df``."""
    return text.corpus_inverted_index(inputs.corpus_documents(spark, tables_dir))


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """The distinct terms of a search phrase, by the rules for documents."""
    return spark.range(1).select(F.array_distinct(kept_terms(F.lit(query)))).first()[0]


def corpus_search(spark: SparkSession, tables_dir: str, query: str = "Not all more", k: int = 10) -> DataFrame:
    """The ``k`` corpus documents that match ``query`` best by TF-IDF: ``rank, doc, score, matched_terms``.

    Only the query's terms are indexed here; ``jobs.search_index_job`` writes the index of all terms once for many searches.
    """
    docs, terms = inputs.corpus_documents(spark, tables_dir), query_terms(spark, query)
    blocks = text.scored_blocks(docs, docs.count()).where(F.col("term").isin(terms))
    return search.search(staged(blocks, "search-blocks"), terms, k)


def corpus_pack(spark: SparkSession, tables_dir: str, folder: str = "corpus/000/") -> DataFrame:
    """The files directly in ``folder``: ``filename, contents``."""
    return corpus_src.folder_files(read_table(spark, tables_dir, "corpus_files"), folder)


def corpus_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All corpus files as read back from the Avro containers they were packed into: ``filename, contents``."""
    archive = scratch_path(spark, "corpus-archive")
    corpus_src.write_containers(corpus_src.all_files(read_table(spark, tables_dir, "corpus_files")), archive)
    return corpus_src.read_containers(spark, archive)


def packed_corpus_tf_idf(
    spark: SparkSession,
    tables_dir: str,
    folder: str = "corpus/000/",
    total_docs: int | None = None,
) -> DataFrame:
    """Pack ``folder`` into a container, read it back and score its terms by TF-IDF.

    The container is written under the session's checkpoint folder. Returns
    ``term, doc, tf_idf, score_text``.
    """
    container = scratch_path(spark, "corpus-container")
    corpus_src.write_containers(corpus_pack(spark, tables_dir, folder), container, 1)
    packed = corpus_src.read_containers(spark, container)
    docs = packed.select(
        F.col("filename").alias("doc"),
        F.make_valid_utf8(F.col("contents").cast("string")).alias("text"),
    )
    scores = text.tf_idf(docs, total_docs)
    return scores.select("term", "doc", "tf_idf", score_text(F.col("tf_idf")).alias("score_text"))


# ---------------------------------------------------------------- logs


def _log_lines(spark, tables_dir, needle=None):
    where = None if needle is None else F.col("line").contains(needle)
    return inputs.lines(spark, tables_dir, "log_lines", where)


def log_search(spark: SparkSession, tables_dir: str, needle: str = "error") -> DataFrame:
    """Log lines holding ``needle``, once per matching token, sorted by day and host."""
    return text.search_logs(_log_lines(spark, tables_dir, needle), needle)


def log_matches_by_day_host(spark: SparkSession, tables_dir: str, needle: str = "error") -> DataFrame:
    """Needle hits per (day, host): ``day, host, hits``."""
    return text.matches_by_day_host(_log_lines(spark, tables_dir, needle), needle)


def log_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated log token: ``word, count``."""
    return text.word_count(_log_lines(spark, tables_dir), "line")


def log_token_grep(spark: SparkSession, tables_dir: str, needle: str = "error") -> DataFrame:
    """Occurrences of every log token holding ``needle``: ``word, count``."""
    return text.grep_count(_log_lines(spark, tables_dir, needle), needle)


def log_lines_per_host_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per (day, host): ``day, host, lines``."""
    return text.lines_per_token_pair(_log_lines(spark, tables_dir), 0, 2, ("day", "host"))


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines per (day, level token): ``day, level, lines``."""
    return text.lines_per_token_pair(_log_lines(spark, tables_dir), 0, 3, ("day", "level"))


def opened_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current log lines, each with the event it belongs to; written once, since events and strays both read it."""
    return staged(events.with_open_event(events.classify_log_lines(_log_lines(spark, tables_dir))), "log-lines")


def log_events_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed log events with their stack traces as ``detail``."""
    return events.log_events(opened_log_lines(spark, tables_dir))


def log_error_patterns(spark: SparkSession, tables_dir: str, level: str = "ERROR") -> DataFrame:
    """Events of one level by component and message pattern, with count, hosts, and first and last time."""
    return events.error_patterns(events.classify_log_lines(_log_lines(spark, tables_dir)).where("kind = 'event'"), level)


# ---------------------------------------------------------------- tags


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag -> comma-joined sorted item ids: ``term, postings``."""
    return text.inverted_index(inputs.lines(spark, tables_dir, "tag_lines"))


def inverted_index_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (term, item_id) row per tag occurrence."""
    return text.inverted_index_pairs(inputs.lines(spark, tables_dir, "tag_lines"))


def tag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each tag: ``tag, count``."""
    return text.tag_counts(inputs.lines(spark, tables_dir, "tag_lines"))


# ---------------------------------------------------------------- counties


def _counted_counties(spark, tables_dir):
    return inputs.county_lines(spark, tables_dir).where(F.col("status") == "counted")


def counters_frame(spark: SparkSession, observed) -> DataFrame:
    read, produced = observed
    r, p = read.get, produced.get
    row = (r["input_rows"], r["counted_rows"], r["input_rows"] - r["counted_rows"], p["output_groups"])
    return spark.createDataFrame(
        [row], "input_rows bigint, counted_rows bigint, skipped_rows bigint, output_groups bigint"
    )


def _rejects(classified: DataFrame, good: tuple[str, ...]) -> DataFrame:
    return classified.where(~F.col("status").isin(*good)).select(
        "file_name", "offset", "line", F.col("status").alias("reason")
    )


def county_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """County lines the mean-income job skips, with reason ``short`` or ``bad_income``."""
    return _rejects(inputs.county_lines(spark, tables_dir), ("counted",))


def county_shard_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed county dataset: the latest delivery of every shard, each line once."""
    return inputs.lines(spark, tables_dir, "county_lines").select(
        F.col("file_name").alias("source_file"), "offset", "line"
    )


# ---------------------------------------------------------------- populations


def population_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population lines split at the first tab: ``file_name, offset, key, value``."""
    return key_values(inputs.lines(spark, tables_dir, "population_lines"))


def population_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population lines without a 64-bit population, reason ``short`` or ``bad_population``."""
    return _rejects(inputs.population_lines(spark, tables_dir), ("counted",))


# ---------------------------------------------------------------- prices


def price_bars_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid typed daily bars of the current price files (nine columns)."""
    return inputs.bars(spark, tables_dir).drop("file_name", "offset", "loaded_at")


def price_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price lines that are not blank, headers or bars, with the failing check."""
    return _rejects(inputs.price_lines(spark, tables_dir), ("bar", "blank", "header"))


def closing_prices_prepare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closing prices of every valid bar: ``symbol, date, close``."""
    return series.closing_prices(inputs.bars(spark, tables_dir))


def moving_average(spark: SparkSession, tables_dir: str, size: int = 50) -> DataFrame:
    """Mean close of every run of ``size`` consecutive bars per symbol."""
    return series.moving_average(closing_prices_prepare(spark, tables_dir), size)


def highest_close_window(spark: SparkSession, tables_dir: str, size: int = 4) -> DataFrame:
    """Per bar, the highest close over it and the three bars before it."""
    return series.highest_close_window(closing_prices_prepare(spark, tables_dir), size)


def highest_close_blocks(spark: SparkSession, tables_dir: str, size: int = 4) -> DataFrame:
    """Highest close per symbol over consecutive, non-overlapping four-bar blocks."""
    return series.highest_close_blocks(closing_prices_prepare(spark, tables_dir), size)


def max_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest close per symbol and the first date it occurred."""
    return series.max_close(closing_prices_prepare(spark, tables_dir))


def close_series_by_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each symbol's (date, close) pairs as one sorted nested series."""
    return series.ordered_series(closing_prices_prepare(spark, tables_dir), "symbol", "date", ("close",))


def delivered_bars(bars: DataFrame) -> DataFrame:
    """One current bar per (symbol, date) and where it came from: the latest loaded_at, then offset, then file_name.

    Returns ``symbol, date, p struct<high, low, close, vol>, delivery struct<loaded_at, offset, file_name>``.
    """
    p = F.struct(
        F.col("high").alias("high"),
        F.col("low").alias("low"),
        F.col("close").alias("close"),
        F.col("volume").cast("double").alias("vol"),
    )
    order = F.struct("loaded_at", "offset", "file_name")
    return bars.groupBy("symbol", "date").agg(F.max_by(p, order).alias("p"), F.max(order).alias("delivery"))


def keyed_bars(bars: DataFrame) -> DataFrame:
    """``delivered_bars`` without where they came from: ``symbol, date, p``."""
    return delivered_bars(bars).drop("delivery")


def keyed_price_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed price table: one current bar per (symbol, date), prices in family ``p``."""
    return keyed_bars(inputs.bars(spark, tables_dir))


def max_close_keyed(keyed: DataFrame) -> DataFrame:
    """Highest current close per symbol of a keyed price table, and its first date."""
    return series.max_close(keyed.select("symbol", "date", F.col("p.close").alias("close")))


def keyed_max_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest close per symbol after corrections replaced earlier bars."""
    return max_close_keyed(keyed_price_import(spark, tables_dir))


def stocks_table_rows(price_lines) -> DataFrame:
    """Rows of the nine-column stocks table from classified price lines.

    Every line that is neither blank nor a header becomes a row; prices are 32-bit floats
    and volume a 32-bit int, null where the field is not a number.
    """
    from millrace.functions.splitting import field, split_all
    from millrace.functions.validation import as_float, as_int

    f = split_all("line", ",")
    rows = price_lines.where(~F.col("status").isin("blank", "header"))
    return rows.select(
        field(f, 0).alias("xchange"),
        field(f, 1).alias("symbol"),
        field(f, 2).alias("pricedate"),
        as_float(field(f, 3)).alias("open"),
        as_float(field(f, 4)).alias("high"),
        as_float(field(f, 5)).alias("low"),
        as_float(field(f, 6)).alias("close"),
        as_int(field(f, 7)).alias("volume"),
        as_float(field(f, 8)).alias("adjclose"),
    )


def stocks_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows a load of the current price files puts in the ``stocks`` table."""
    return stocks_table_rows(inputs.price_lines(spark, tables_dir))


# ---------------------------------------------------------------- dividends


def dividend_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed dividend rows with the load time and offset of their line."""
    return inputs.dividend_rows(spark, tables_dir).drop("file_name")


def dividend_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dividend lines that are not headers or valid dividends, reason ``short`` or ``bad_dividend``."""
    return _rejects(inputs.dividend_lines(spark, tables_dir), ("dividend", "header"))


def dividend_growth(spark: SparkSession, tables_dir: str, epsilon: float = 1e-6) -> DataFrame:
    """Dividend changes against the last emitted value: ``symbol, date, change, direction``."""
    return series.dividend_changes(inputs.dividend_rows(spark, tables_dir), epsilon)


def dividend_changes_lag(spark: SparkSession, tables_dir: str, epsilon: float = 1e-6) -> DataFrame:
    """Dividend changes against the previous dividend: ``symbol, date, change, direction``."""
    return series.dividend_changes_lag(inputs.dividend_rows(spark, tables_dir), epsilon)


def dividend_changes_with_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emitted dividend changes with the same-day close (null without a bar)."""
    changes = dividend_growth(spark, tables_dir)
    closes = inputs.bars(spark, tables_dir).select("symbol", "date", "close")
    return changes.join(closes, ["symbol", "date"], "left").select(
        "symbol", "date", "change", "direction", "close"
    )


def dividend_close_join(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    """Bars joined to the last delivered dividend on (symbol, date)."""
    return joins.join_dividends(
        inputs.bars(spark, tables_dir), inputs.dividend_rows(spark, tables_dir), symbol
    )


def bloom_probe_prices(
    spark: SparkSession,
    tables_dir: str,
    symbol: str | None = None,
    bits: int = 10_000,
    hashes: int = 20,
) -> DataFrame:
    """Bars that pass a Bloom filter of dividend keys: every true match, few others."""
    return joins.bloom_candidates(
        spark, inputs.bars(spark, tables_dir), inputs.dividend_rows(spark, tables_dir), symbol, bits, hashes
    )


def dividend_bloom_build(
    spark: SparkSession, tables_dir: str, bits: int = 10_000, hashes: int = 20
) -> DataFrame:
    """The Bloom filter of dividend (symbol, date) keys with its parameters and fill."""
    keys = joins.dividend_keys(inputs.dividend_rows(spark, tables_dir))
    f = bloom.build_bloom(spark, keys, joins.KEYS, bits, hashes)
    set_bits = F.aggregate(F.transform("words", lambda w: F.bit_count(w)), F.lit(0), lambda a, b: a + b)
    return f.select("*", set_bits.cast("bigint").alias("set_bits"))


def bloom_dividend_closes(
    spark: SparkSession, tables_dir: str, symbol: str | None = None, hashes: int = 20
) -> DataFrame:
    """Closes on dividend dates: Bloom pre-filter, then an exact key check."""
    return joins.dividend_day_closes(
        spark,
        inputs.bars(spark, tables_dir),
        inputs.dividend_rows(spark, tables_dir),
        symbol,
        10_000,
        hashes,
    )


def dividend_closes_workflow(spark: SparkSession, tables_dir: str, symbol: str | None = None) -> DataFrame:
    """The rows of the two-action workflow: a 2-hash filter, then probe and exact check."""
    return bloom_dividend_closes(spark, tables_dir, symbol, hashes=2)


def _bars_and_dividends(spark, tables_dir):
    keyed = keyed_price_import(spark, tables_dir).select("symbol", "date", F.col("p.close").alias("close"))
    paid = inputs.dividend_rows(spark, tables_dir).where(is_iso_date(F.col("date")))
    return keyed, joins.latest_dividends(paid)


def annual_total_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each share returned per calendar year, price change and dividends together."""
    return returns.annual_total_return(*_bars_and_dividends(spark, tables_dir))


def dividend_reinvestment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How one share of each symbol grows when every dividend buys more of it."""
    return returns.dividend_reinvestment(*_bars_and_dividends(spark, tables_dir))
