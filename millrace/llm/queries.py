"""The operators with their production settings over the tables of a folder.

Each function takes a session and the folder that holds the tables as ``NAME.parquet``, and
returns a DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import (
    byte_bpe,
    exact_search,
    hnsw,
    html_text,
    language_model,
    line_cleaning,
    merkle,
    mixing,
    near_duplicates,
    repeated_passages,
    token_files,
    toxicity,
    whitening,
)
from millrace.llm.tables import small_batches, stored
from millrace.llm.vectors import usable_vectors
from millrace.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    return html_text.extract_main_text(table(spark, folder, "pages"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document."""
    return mixing.mixture_plan(table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th vector, found in graphs."""
    return hnsw.nearest_neighbours(table(spark, folder, "embeddings"), "id % 20 = 0", 20)


def vector_top_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest integer scores of every 50th vector against all others."""
    return exact_search.exact_top_k(table(spark, folder, "embeddings"), "id % 50 = 0", 5)


def token_file_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's ids, read back from token files."""
    path = scratch_path(spark, "token-files")
    token_files.write_tokens(table(spark, folder, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-level ids, and the digest of what they decode to."""
    return bpe_digests(table(spark, folder, "documents"))


def bpe_digests(documents: DataFrame) -> DataFrame:
    """Number and digests of each document's byte-level ids.

    The ids are stored before they are decoded: in one pass, each task would hold two Python workers, and both stay.
    """
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    with small_batches(documents.sparkSession):
        encoded = stored(byte_bpe.encode_texts(documents, ranks), "token-ids")
    return byte_bpe.decode_ids(encoded, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by 4-word shingles, 80 percent similar or more."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"), size=4, percent=80)


def remainder(n: int) -> str:
    """A document's fold among n, as SQL."""
    return f"crc32(cast(cast(doc_id as string) as binary)) % {n}"


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    documents = table(spark, folder, "documents")
    model = toxicity.fit(documents, table(spark, folder, "labels"), f"{remainder(5)} <> 0")
    predicted = F.when(F.col("score") >= 0.5, 1).otherwise(0)
    return toxicity.score_texts(documents, model).select(
        "doc_id", F.expr(f"{remainder(5)} = 0").alias("held_out"), "score", predicted.alias("predicted")
    )


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of the documents is held out from training."""
    scores = language_model.score_texts(table(spark, folder, "documents"), f"{remainder(7)} <> 2")
    return scores.withColumn("held_out", F.expr(f"{remainder(7)} = 2"))


def passages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages.repeated_passages(table(spark, folder, "documents"))


def document_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures of every document, and whether it stays after cleaning its lines."""
    return line_cleaning.line_quality(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_clean_words"
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Merkle proofs of all documents, checked against texts of which a fifth lost their capitals."""
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = F.when(F.expr(f"{remainder(5)} = 0"), lowered).otherwise(F.col("text"))
    proofs = merkle.manifest(table(spark, folder, "documents"), found)
    return proofs.withColumn("way", F.sha2(merkle.proof_text(F.col("way")), 256)).withColumnRenamed("way", "proof_sha256")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 32 whitened components of every vector, one row each.

    Vectors that are null, empty, or hold null or non-finite entries are left out. A deviation that a
    long can't hold is null.
    """
    usable, rows, dimension = usable_vectors(table(spark, folder, "embeddings"), "vec_id", "embedding")
    vectors = stored(usable.select("id", whitening.quantised(F.col("vector"), 64, 1_000_000).alias("vector")), "quantised")
    model = whitening.fit(vectors, rows, dimension, 32)
    shares = F.array(*(F.lit(float(v / model.total)) for v in model.variances)).cast("array<double>")
    error = whitening.identity_error(vectors, model)
    whole = whitening.whiten(vectors, model).select("id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return whole.select(
        F.col("id").alias("vec_id"),
        (F.col("at") + 1).alias("component"),
        F.lit(rows).cast("long").alias("n"),
        F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened",
        F.get(shares, "at").alias("explained"),
        F.lit(error).alias("identity_error"),
    )
