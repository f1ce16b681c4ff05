"""Typed inputs shared by the queries, each read from a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.terms import decode_utf8
from millrace.sources.landed import current_lines
from millrace.sources.records import (
    classify_county_lines,
    classify_dividend_lines,
    classify_population_lines,
    classify_price_lines,
    dividends,
    price_bars,
)
from millrace.sources.tables import read_table


def lines(spark: SparkSession, tables_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """Current lines of line table ``name``: latest delivery per file, each offset once."""
    return current_lines(read_table(spark, tables_dir, name), where)


def price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_price_lines(lines(spark, tables_dir, "price_lines"))


def bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid daily bars of the current price files, with their line keys."""
    return price_bars(lines(spark, tables_dir, "price_lines"))


def dividend_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_dividend_lines(lines(spark, tables_dir, "dividend_lines"))


def dividend_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept dividend rows of the current dividend files."""
    return dividends(lines(spark, tables_dir, "dividend_lines"))


def county_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_county_lines(lines(spark, tables_dir, "county_lines"))


def population_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify_population_lines(lines(spark, tables_dir, "population_lines"))


def corpus_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus files as documents: ``doc`` (the path) and ``text`` (decoded UTF-8)."""
    corpus = read_table(spark, tables_dir, "corpus_files")
    return corpus.select(F.col("path").alias("doc"), decode_utf8(F.col("contents")).alias("text"))
