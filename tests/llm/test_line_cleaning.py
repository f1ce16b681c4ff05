"""Line cleaning: measures against plain Python, and what lines and documents stay."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from millrace.llm.line_cleaning import line_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "The river rose in the night, and by the morning it had reached the lower fields of the village."


def judged(spark, *texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return line_quality(documents).orderBy("doc_id").collect()


def measures(text):
    words, lines = WORD.findall(text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often, repeated = Counter(runs), set()
    for i, run in enumerate(runs):
        if often[run] > 1:
            repeated |= set(range(i, i + 5))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


# Made-up texts: empty, blank, odd spaces, repeats that overlap, and one long text.
ODD = [None, "", " \n\t\n", "a", "a b c d e", "a b c d e a b c d e", "x " * 30, "é ß 𝒳 y\x0bz\r\n#$ |", "one\ntwo\none\n one\n\none"]
ODD += ["p q r s t u p q r s t v\nq r s t u", " ".join(str(i * i % 977) for i in range(20_000))]


def test_measures_equal_plain_python(spark):
    for text, row in zip(ODD, judged(spark, *ODD), strict=True):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == measures(text)
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.kept and row.base_failed)


@pytest.mark.parametrize(
    "line",
    [
        "Home | News | Sports | Weather | Contact",
        "Start > Products > Garden > Tools > Spades and forks",
        "BUY NOW!! BEST PRICE!! ONLY TODAY!! CLICK!!",
        "free*** offer$$$ for&&& all%%% members###",
        "Licensed under the Apache License, Version 2.0.",
        "We use cookies to make this site better for you.",
        " ".join(f"tag{i}" for i in range(60)),
    ],
)
def test_failing_lines_go(spark, line):
    mostly_prose, mostly_junk = judged(spark, f"{PROSE}\n{line}\n{PROSE} {PROSE[:40]}\n{PROSE * 4}", f"{line} {line[::-1]}\n{line}\nIt ended so.")
    assert line not in mostly_prose.cleaned.split("\n") and PROSE in mostly_prose.cleaned
    assert not mostly_junk.kept


def test_prose_stays(spark):
    texts = [PROSE, f"{PROSE}\nShe asked whether cookies and their terms matter, \"really?\" -- and he said: no, not at all!", PROSE[:-1]]
    for text, row in zip(texts, judged(spark, *texts), strict=True):
        assert row.kept and row.cleaned == text


def test_empty_table_repeated_rows_and_other_columns(spark):
    documents = spark.createDataFrame([(1, PROSE)] * 2, "doc_id long, text string")
    documents = documents.withColumn("lines", F.lit(1)).withColumn("run", F.lit("x")).withColumn("words", F.lit(None))
    first, second = line_quality(documents).collect()
    assert first == second and first.kept
    assert line_quality(documents.where("doc_id > 1")).collect() == []
