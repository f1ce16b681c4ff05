"""File-to-file jobs: each reads a folder of landed tables and writes its outputs.

Every job replaces its own output folder and raises on failure; none reports success
after an error.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from millrace.functions.formatting import score_text
from millrace.functions.terms import decode_utf8
from millrace.operators import bloom, events, joins, layout, search, series, text
from millrace.plans import inputs, queries
from millrace.session import staged
from millrace.sinks import tables as table_sinks
from millrace.sinks.text import delimited_line, write_delimited, write_lines, write_routed
from millrace.sources import corpus as corpus_src
from millrace.sources import keyvalue, textfiles
from millrace.sources.storage import list_files
from millrace.sources.tables import read_table

# ---------------------------------------------------------------- text


def word_count_job(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Corpus word counts as ``word<TAB>count`` lines."""
    write_delimited(queries.word_count(spark, tables_dir), out)


def grep_count_job(spark: SparkSession, tables_dir: str, out: str, needle: str = "ten") -> None:
    """Counts of corpus tokens holding ``needle`` as ``word<TAB>count`` lines."""
    write_delimited(queries.grep_count(spark, tables_dir, needle), out)


def log_search_job(spark: SparkSession, tables_dir: str, out: str, needle: str = "error") -> None:
    """Matching log lines in sort-key order across files, Snappy-compressed.

    The range-partitioned sort keeps part files in key order; each holds only lines.
    """
    lines = queries.log_search(spark, tables_dir, needle).select(F.col("line").alias("value"))
    write_lines(lines, out, compression="snappy")


def log_events_load_job(spark: SparkSession, tables_dir: str, out: str, strays_out: str) -> None:
    """Log events to a Parquet table at ``out``, and lines that belong to no event to ``strays_out``."""
    lines = queries.opened_log_lines(spark, tables_dir)
    table_sinks.write_table_parquet(events.log_events(lines), out)
    table_sinks.write_table_parquet(events.stray_lines(lines), strays_out)


def inverted_index_job(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Tag index as ``term<TAB>postings`` lines."""
    write_delimited(queries.inverted_index(spark, tables_dir), out)


def search_index_job(spark: SparkSession, tables_dir: str, out: str) -> None:
    """The search index of the corpus, sorted by term so that a search reads few row groups."""
    docs = inputs.corpus_documents(spark, tables_dir)
    blocks = text.scored_blocks(docs, docs.count())
    layout.total_order(blocks, ["term", "range"], None).write.mode("overwrite").parquet(out)


def corpus_search_job(spark: SparkSession, index: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` documents of a written index that match ``query`` best: ``rank, doc, score, matched_terms``."""
    return search.search(spark.read.parquet(index), queries.query_terms(spark, query), k)


# ---------------------------------------------------------------- counties


def state_income_job(spark: SparkSession, tables_dir: str, out: str, rejects_out: str | None = None) -> dict:
    """Mean income per state as ``state<TAB>average`` lines; returns the job counters.

    The counters are observed on the same pass that computes the averages. Skipped lines
    go to ``rejects_out`` (default: ``<out>_rejects``) with their reason.
    """
    averages, observed = queries.observed_state_income(spark, tables_dir)
    write_delimited(averages, out)
    counters = queries.counters_frame(spark, observed).first().asDict()
    write_delimited(queries.county_line_rejects(spark, tables_dir), rejects_out or out.rstrip("/") + "_rejects")
    return counters


def state_income_partitioned_job(spark: SparkSession, tables_dir: str, out: str, partitions: int = 5) -> None:
    """Five output files; file k holds exactly the states whose initial maps to k."""
    avg = queries.state_income_partitioned(spark, tables_dir, partitions)
    placed = avg.repartitionById(partitions, F.col("partition")).sortWithinPartitions("state")
    write_lines(placed.select(delimited_line(["state", "average"]).alias("value")), out)


# ---------------------------------------------------------------- populations and prices


def population_total_order_job(spark: SparkSession, tables_dir: str, out: str, partitions: int = 5) -> None:
    """Place totals in ``partitions`` range-partitioned files that concatenate sorted."""
    totals = queries.population_total_order(spark, tables_dir, partitions)
    write_lines(totals.select(delimited_line(["place", "total"]).alias("value")), out)


def population_range_load_job(spark: SparkSession, tables_dir: str, out: str, loaded_at: datetime | None = None) -> None:
    """Write the place totals of one load, or of all, into place-name ranges that every load shares.

    The first run saves the ranges' split points in ``<out>/split_points``; later ones read them. A load's rows
    go to ``<out>/loads/load=<time>``, sorted by place in one folder per range, and replace only that load.
    """
    totals = staged(queries.load_totals(spark, tables_dir), "load-totals")
    saved = os.path.join(out, "split_points")
    if not table_sinks.exists(spark, saved):
        points = queries.first_load_points(totals)
        spark.createDataFrame(list(enumerate(points, 1)), "boundary int, key string").coalesce(1).write.parquet(saved)
    points = [row["key"] for row in spark.read.parquet(saved).orderBy("boundary").collect()]
    ranged = totals.withColumn("range_id", layout.range_of(F.col("place"), points))
    loads = [loaded_at] if loaded_at else [row[0] for row in totals.select("loaded_at").distinct().collect()]
    for load in loads:
        own = layout.total_order(ranged.where(F.col("loaded_at") == F.lit(load)), ["range_id", "place"], None)
        own.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("range_id").parquet(
            os.path.join(out, "loads", f"load={load:%Y%m%dT%H%M%S.%f}")
        )


def price_bars_load_job(spark: SparkSession, tables_dir: str, out: str, rejects_out: str) -> None:
    """Typed bars to a Parquet table at ``out`` and rejected lines to ``rejects_out``."""
    classified = inputs.price_lines(spark, tables_dir)
    table_sinks.write_table_parquet(
        classified.where(F.col("status") == "bar").select(*queries.price_bars_load(spark, tables_dir).columns),
        out,
    )
    table_sinks.write_table_parquet(queries._rejects(classified, ("bar", "blank", "header")), rejects_out)


def closing_prices_prepare_job(
    spark: SparkSession, tables_dir: str, out: str, partitions: int = 26
) -> int:
    """Closing prices as Snappy SequenceFiles keyed by (symbol, date); returns records read.

    Rows of one symbol initial share one output file. The parsed lines are persisted
    (memory, spilling to disk) so the records-read counter and the write share one scan
    of the landed files.
    """
    from pyspark import StorageLevel

    classified = inputs.price_lines(spark, tables_dir).select("status", "symbol", "date", "close")
    placed = layout.partition_by_initial(
        classified, F.coalesce(F.col("symbol"), F.lit("")), partitions, 65
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records = placed.count()
        bars = placed.where(F.col("status") == "bar")
        keyvalue.write_sequence_file(bars, out, ["symbol", "date"], "close", keyvalue.SNAPPY)
    finally:
        placed.unpersist()
    return records


def read_closing_prices(spark: SparkSession, path: str) -> DataFrame:
    """Closing prices written by ``closing_prices_prepare_job``."""
    return keyvalue.read_sequence_file(spark, path, ["symbol", "date"], "close")


def moving_average_job(spark: SparkSession, closes_path: str, out: str, size: int = 50) -> None:
    """Moving averages from prepared closing prices as ``symbol<TAB>start<TAB>end<TAB>avg``."""
    avg = series.moving_average(read_closing_prices(spark, closes_path), size)
    write_delimited(avg, out)


def price_secondary_sort_job(spark: SparkSession, tables_dir: str, out: str, partitions: int = 8) -> None:
    """One file per partition; each symbol in exactly one file, ascending by date, close."""
    laid = queries.price_secondary_sort(spark, tables_dir, partitions)
    write_lines(laid.select(delimited_line(["symbol", "date", "close"]).alias("value")), out)


def closing_prices_total_order_job(spark: SparkSession, tables_dir: str, out: str, partitions: int = 5) -> None:
    """Closing prices in range-partitioned, sorted files that concatenate sorted."""
    laid = queries.closing_prices_total_order(spark, tables_dir, partitions)
    write_lines(laid.select(delimited_line(["symbol", "date", "close"]).alias("value")), out)


# ---------------------------------------------------------------- dividends


def dividend_growth_job(spark: SparkSession, tables_dir: str, out: str, partitions: int = 3) -> None:
    """Changes routed to ``direction=pos`` and ``direction=neg`` in one pass.

    Rows are grouped by the symbol-initial partition; no route gets an empty file.
    """
    changes = queries.dividend_growth(spark, tables_dir)
    placed = layout.partition_by_initial(changes, F.trim(F.col("symbol")), partitions, 65)
    write_routed(placed, out, "direction", ["symbol", "date", "change"])


def dividend_close_join_job(spark: SparkSession, tables_dir: str, out: str, symbol: str | None) -> None:
    """Joined rows as ``symbol,date,dividend,close`` lines."""
    write_delimited(queries.dividend_close_join(spark, tables_dir, symbol), out, sep=",")


def build_filter_job(
    spark: SparkSession, tables_dir: str, out: str, symbol: str | None, bits: int = 10_000, hashes: int = 20
) -> int:
    """Build the dividend-key filter and save it with its parameters; returns its bits."""
    keys = joins.dividend_keys(inputs.dividend_rows(spark, tables_dir), symbol)
    m = joins.filter_bits(keys, symbol, bits)
    bloom.build_bloom(spark, keys, joins.KEYS, m, hashes).write.mode("overwrite").parquet(out)
    return m


def probe_filter_job(spark: SparkSession, tables_dir: str, filter_path: str, out: str, symbol: str | None) -> None:
    """Probe bars with a saved filter, check keys exactly, write ``symbol,date<TAB>close``."""
    saved = spark.read.parquet(filter_path)
    params = saved.select("bits", "hashes").first()
    bars = series.filter_symbol(inputs.bars(spark, tables_dir), symbol).select("symbol", "date", "close")
    divs = inputs.dividend_rows(spark, tables_dir)
    candidates = bloom.bloom_probe(bars, saved, joins.KEYS, int(params["bits"]), int(params["hashes"]))
    exact = joins.exact_recheck(candidates, divs, symbol)
    line = F.concat_ws("\t", F.concat_ws(",", "symbol", "date"), F.col("close").cast("string"))
    write_lines(exact.select(line.alias("value")), out)


def bloom_dividend_closes_job(
    spark: SparkSession, tables_dir: str, work_dir: str, out: str, symbol: str | None, hashes: int = 20
) -> None:
    """Build the filter, then probe only after the build succeeded (errors propagate)."""
    filter_path = os.path.join(work_dir, "filter")
    build_filter_job(spark, tables_dir, filter_path, symbol, 10_000, hashes)
    probe_filter_job(spark, tables_dir, filter_path, out, symbol)


# ---------------------------------------------------------------- loading


def text_folder_load_job(spark: SparkSession, folder: str, table: str, loaded_at: datetime | None = None) -> None:
    """Load the text files below ``folder`` into the landing table at ``table``, as of ``loaded_at`` (default: now).

    The line jobs read the table when it lies in their folder under one of their names, such as
    ``log_lines.parquet``. Loading a file again replaces its earlier lines.
    """
    names = spark.createDataFrame([(name,) for name, _ in list_files(folder)], "file_name string")
    table_sinks.land_lines(textfiles.folder_lines(spark, folder), names, table, loaded_at or datetime.now(timezone.utc))


def county_shard_ingest_job(spark: SparkSession, tables_dir: str, dest: str) -> None:
    """Land the county shards; a redelivered shard replaces only its own folder."""
    table_sinks.land_shards(read_table(spark, tables_dir, "county_lines"), dest)


def stocks_table_load_job(spark: SparkSession, tables_dir: str, name: str = "stocks") -> None:
    """Declare the stocks table and replace its contents with the current price files."""
    table_sinks.load_stocks_table(spark, queries.stocks_table_load(spark, tables_dir), name)


def keyed_price_import_job(spark: SparkSession, tables_dir: str, table_path: str) -> None:
    """Upsert the current bars into the keyed price table at ``table_path``."""
    table_sinks.upsert_keyed(spark, queries.delivered_bars(inputs.bars(spark, tables_dir)), table_path, ["symbol", "date"])


def keyed_max_close_job(spark: SparkSession, table_path: str) -> DataFrame:
    """Highest close per symbol read from the keyed price table."""
    return queries.max_close_keyed(table_sinks.read_keyed(spark, table_path))


def corpus_pack_job(spark: SparkSession, tables_dir: str, folder: str, out: str) -> None:
    """Pack the files directly in ``folder`` into one deflate-compressed Avro container."""
    corpus_src.write_containers(queries.corpus_pack(spark, tables_dir, folder), out, 1)


def corpus_archive_job(spark: SparkSession, tables_dir: str, out: str, containers: int | None = None) -> None:
    """Pack all corpus files into Avro containers below ``out``, replacing the earlier archive."""
    corpus_src.write_containers(corpus_src.all_files(read_table(spark, tables_dir, "corpus_files")), out, containers)


def packed_corpus_tf_idf_job(
    spark: SparkSession, tables_dir: str, folder: str, work_dir: str, total_docs: int | None = None
) -> None:
    """Pack ``folder``, read the container back and score its files (see ``score_documents``)."""
    container = os.path.join(work_dir, "container")
    corpus_pack_job(spark, tables_dir, folder, container)
    packed = corpus_src.read_containers(spark, container)
    score_documents(packed.select(F.col("filename").alias("doc"), decode_utf8(F.col("contents")).alias("text")), work_dir, total_docs)


def tf_idf_job(spark: SparkSession, tables_dir: str, work_dir: str, total_docs: int | None = None) -> None:
    """Score the whole corpus (see ``score_documents``)."""
    score_documents(inputs.corpus_documents(spark, tables_dir), work_dir, total_docs)


def _term_and_doc() -> list[Column]:
    """A term holds no ``|``, so the first one ends it."""
    parts = F.split("k", "\\|", 2)
    return [parts.getItem(0).alias("term"), parts.getItem(1).alias("doc")]


def score_documents(docs: DataFrame, work_dir: str, total_docs: int | None = None) -> None:
    """Score documents (doc, text) by TF-IDF in three stages, each reading what the one before wrote.

    The stages write deflate-compressed SequenceFiles keyed ``term|doc`` below ``work_dir``, replacing those of earlier runs:
    ``stage1_counts`` with term counts, ``stage2_totals`` with ``count,total of the document``, ``stage3_scores`` with the score as text.
    """
    spark = docs.sparkSession
    n = docs.count() if total_docs is None else total_docs
    key = F.concat_ws("|", "term", "doc").alias("k")

    def stage(name: str, rows: DataFrame, value: Column) -> DataFrame:
        path = os.path.join(work_dir, name)
        keyvalue.write_sequence_file(rows.select(key, value.alias("v")), path, ["k"], "v", keyvalue.DEFLATE)
        return keyvalue.read_sequence_file(spark, path, ["k"], "v", "string")

    written = stage("stage1_counts", text.term_counts(docs), F.col("n").cast("string"))
    counts = written.select(*_term_and_doc(), F.col("v").cast("bigint").alias("n"))
    totals = counts.withColumn("doc_total", F.sum("n").over(Window.partitionBy("doc")))
    written = stage("stage2_totals", totals, F.concat_ws(",", "n", "doc_total"))
    values = F.split("v", ",")
    freqs = written.select(*_term_and_doc(), values[0].cast("bigint").alias("n"), values[1].cast("bigint").alias("doc_total"))
    stage("stage3_scores", text.score_tf_idf(freqs, n), score_text(F.col("tf_idf")))
