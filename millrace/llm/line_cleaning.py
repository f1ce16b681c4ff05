"""Cleaning documents line by line, and rejecting those that lose too much text.

Each line is judged by its punctuation, as navigation and as boilerplate. Lines that fail go, and a document
stays if enough of its words do. Everything is a Spark SQL expression over a document's own arrays: no
shuffle, no Python, and every array step is linear in the text but for the sort of repeated word runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Marks in a row, as in "now!!" or "free***", which running text hardly has.
PILED_MARKS = r"[!?#*$%&<>|~=_^]{2,}"
#: Separators between the links of a menu or the steps of a path.
SEPARATORS = r"[|»›•·]|[>/\\-](?=\x20)"
SENTENCE_MARKS = r"[.!?…:;,。！？、，]"
#: Phrases of page furniture, consent notices and licences.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|copyright (©|\(c\))|terms (of|and) (use|service|conditions)|privacy policy|cookie (policy|settings)|"
    r"(we|site|website) uses? cookies|accept (all )?cookies|licensed under|permission is hereby granted|spdx-license-identifier|"
    r"(enable|requires?) javascript|lorem ipsum|click here|read more|skip to (main )?content|back to top|sign up for|"
    r"subscribe to|follow us on|share (this|on)|log ?in to|powered by)\b"
)
#: A phrase counts in lines up to this many words; a longer line is a paragraph that mentions it.
BOILERPLATE_WORDS = 40
#: A line of this many words without any sentence mark is a list of words.
UNMARKED_WORDS = 40


def counted(line: Column) -> Column:
    """A line with its number of words."""
    return F.struct(line.alias("text"), F.regexp_count(line, F.lit(WORD)).alias("words"))


def passes(line: Column) -> Column:
    """True for a counted line of running text.

    It fails if more than a fifth of its words come with piled-up marks or separators, if it is a
    long run of words without a sentence mark, or if it is short and holds a boilerplate phrase.
    """
    text, words = line["text"], line["words"]
    return (
        (5 * F.regexp_count(text, F.lit(PILED_MARKS)) <= words)
        & (5 * F.regexp_count(text, F.lit(SEPARATORS)) <= words)
        & ((words < UNMARKED_WORDS) | text.rlike(SENTENCE_MARKS))
        & ((words > BOILERPLATE_WORDS) | ~text.rlike(BOILERPLATE))
    )


def joint_code(a: Column, b: Column) -> Column:
    return F.xxhash64(a, b)


def neighbours(column: str, step: int, join: Callable[[Column, Column], Column]) -> Column:
    """Each item of an array column joined with the one ``step`` places on."""
    n = F.greatest(F.size(column) - step, F.lit(0))
    return F.zip_with(F.slice(column, 1, n), F.slice(column, step + 1, n), join)


def with_repeated_words(texts: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words of an array column ``words`` inside runs of five that it holds twice or more.

    A run's code joins those of pairs of words, then of pairs of pairs, then of the fifth word; equal runs are
    those with equal 64-bit codes within one text. Only texts in which a run repeats sort theirs, which brings
    equal ones together. Each step is a column of its own, so that Spark computes it once.
    """
    runs = (
        texts.withColumn("code", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn("run", neighbours("code", 1, joint_code))
        .withColumn("run", neighbours("run", 2, joint_code))
        .withColumn("code", F.slice("code", 5, F.greatest(F.size("code") - 4, F.lit(0))))
        .withColumn("run", F.zip_with(F.slice("run", 1, F.size("code")), "code", joint_code))
    )
    placed = F.sort_array(F.transform("run", lambda code, at: F.struct(code.alias("code"), at.alias("at"))))
    repeats = F.size(F.array_distinct("run")) < F.size("run")
    twins = neighbours("run", 1, lambda a, b: F.when(a["code"] == b["code"], F.array(a["at"], b["at"])))
    steps = neighbours("run", 1, lambda a, b: F.least(b - a, F.lit(5)))
    return (
        runs.withColumn("run", F.when(repeats, placed))
        .withColumn("run", F.sort_array(F.array_distinct(F.flatten(F.array_compact(twins)))))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(steps, F.lit(5).cast("long"), lambda total, step: total + step), F.lit(0)))
        .drop("code", "run")
    )


def line_quality(documents: DataFrame, least_kept: float = 0.5) -> DataFrame:
    """Each document's measures, its cleaned text and whether it stays.

    Needs doc_id and text. Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed (fewer than 10 words, or over a fifth of them in repeated runs), cleaned (the
    lines that pass, each once, in order), n_clean_words, and kept: the base holds, and at least
    ``least_kept`` of the words are in lines that pass. Repeats of a line leave the cleaned text but
    don't count as lost.

    Null and empty texts have no words, fail and clean to an empty text. Repeated rows give equal rows; an empty table
    gives an empty result; other columns are left out, whatever their names.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    split = documents.select(
        "doc_id",
        F.coalesce(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.array().cast("array<string>")).alias("words"),
        F.coalesce(F.regexp_count("text", F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long").alias("n_symbols"),
        F.filter(F.transform(lines, counted), lambda line: line["words"] > 0).alias("lines"),
    )
    measured = with_repeated_words(split).select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines.text"))).cast("long").alias("n_dup_lines"),
        "n_repeat_words",
        F.filter("lines", passes).alias("lines"),
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    clean = F.aggregate("lines.words", F.lit(0).cast("long"), lambda total, words: total + words)
    return (
        measured.withColumn("base_failed", failed)
        .withColumn("n_clean_words", clean)
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_clean_words") >= least_kept * F.col("n_words")))
        .withColumn("cleaned", F.array_join(F.array_distinct("lines.text"), "\n"))
        .drop("lines")
    )
