"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the session, the documents that the stage before kept, and the folder of the tables. All but
the last return documents with the columns they got.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import mixing, near_duplicates, repeated_passages, toxicity
from millrace.llm.queries import bpe_digests, table
from millrace.llm.tables import small_batches, stored
from millrace.session import scratch_path


def with_length(documents: DataFrame) -> DataFrame:
    """The documents with n_chars brought up to date, if they have it."""
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else documents


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, doesn't find toxic."""
    model = toxicity.fit(docs, table(spark, sf_dir, "labels"), "true")
    with small_batches(spark):
        return stored(toxicity.keep_below(docs, model, 0.5), "not-toxic")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: 5-word shingles, 80 percent alike."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that earlier ones hold."""
    return with_length(repeated_passages.without_repeated_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated and dropped until each source has its share of words."""
    return with_length(mixing.mixed_documents(docs))


def encode_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number and digests of the byte-level ids of every document."""
    return bpe_digests(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
