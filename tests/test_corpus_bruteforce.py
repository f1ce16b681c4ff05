"""Corpus queries against plain-Python versions computed from the same files."""

import math
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from millrace.functions.terms import STOPWORDS
from millrace.plans import queries
from tests.compare import assert_same_rows, norm, rows_of_spark

WORD = re.compile(r"[A-Za-z0-9_]+")
KEPT = re.compile(r"[a-z][a-z0-9]*")


def corpus(tables):
    t = pq.read_table(os.path.join(tables, "corpus_files.parquet"), columns=["path", "contents"])
    return [(p, c.decode("utf-8", errors="replace")) for p, c in zip(t.column("path").to_pylist(), t.column("contents").to_pylist())]


def terms_of(text):
    out = []
    for w in WORD.findall(text):
        w = w.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
        if KEPT.fullmatch(w) and w not in STOPWORDS:
            out.append(w)
    return out


def escaped_tokens(line):
    pieces, cur, i = [], "", 0
    while i < len(line):
        ch = line[i]
        if ch == "\\":
            cur += line[i:i + 2]
            i += 2
            continue
        if ch == " ":
            pieces.append(cur)
            cur = ""
        else:
            cur += ch
        i += 1
    pieces.append(cur)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_word_count(spark, tables):
    c = Counter()
    for _, text in corpus(tables):
        c.update(t for t in re.split(r"[ \r\n]", text) if t)
    assert_same_rows(rows_of_spark(queries.word_count(spark, tables)), [(k, v) for k, v in c.items()])


def test_grep_count(spark, tables):
    c = Counter()
    for _, text in corpus(tables):
        for line in re.split(r"\r\n|\r|\n", text):
            c.update(t for t in escaped_tokens(line) if "ten" in t)
    assert_same_rows(rows_of_spark(queries.grep_count(spark, tables, "ten")), list(c.items()))


def test_tf_idf_chain(spark, tables):
    docs = corpus(tables)
    counts = {p: Counter(terms_of(text)) for p, text in docs}
    df = Counter()
    for c in counts.values():
        df.update(c.keys())
    n_docs = len(docs)
    expected_counts = [(t, p, n) for p, c in counts.items() for t, n in c.items()]
    assert_same_rows(rows_of_spark(queries.term_counts(spark, tables)), expected_counts)
    totals = {p: sum(c.values()) for p, c in counts.items()}
    assert_same_rows(
        rows_of_spark(queries.term_frequencies(spark, tables)),
        [(t, p, n, totals[p]) for t, p, n in expected_counts],
    )
    assert_same_rows(rows_of_spark(queries.document_frequencies(spark, tables)), [(t, d, n_docs) for t, d in df.items()])
    scores = {(t, p): (n / totals[p]) * math.log10(n_docs / df[t]) for t, p, n in expected_counts}
    assert_same_rows(rows_of_spark(queries.tf_idf(spark, tables)), [(t, p, norm(s)) for (t, p), s in scores.items()])
    top = []
    for p in counts:
        ranked = sorted(((t, s) for (t, q), s in scores.items() if q == p), key=lambda x: (-x[1], x[0]))[:10]
        top += [(p, i + 1, t, norm(s)) for i, (t, s) in enumerate(ranked)]
    assert_same_rows(rows_of_spark(queries.tfidf_top_terms(spark, tables)), top)
    index = {}
    for p, c in counts.items():
        for t in c:
            index.setdefault(t, []).append(p)
    assert_same_rows(
        rows_of_spark(queries.corpus_inverted_index(spark, tables)),
        [(t, tuple(sorted(ps)), len(ps)) for t, ps in index.items()],
    )


def test_corpus_pack_and_packed_scores(spark, tables):
    t = pq.read_table(os.path.join(tables, "corpus_files.parquet"), columns=["path", "contents"])
    folder = "corpus/000/"
    files = [
        (p[len(folder):], c)
        for p, c in zip(t.column("path").to_pylist(), t.column("contents").to_pylist())
        if p.startswith(folder) and "/" not in p[len(folder):] and p != folder
    ]
    assert_same_rows(rows_of_spark(queries.corpus_pack(spark, tables, folder)), [(n, bytes(c)) for n, c in files])
    counts = {n: Counter(terms_of(c.decode("utf-8", errors="replace"))) for n, c in files}
    df = Counter()
    for c in counts.values():
        df.update(c.keys())
    got = {(r["term"], r["doc"]): (r["tf_idf"], r["score_text"]) for r in queries.packed_corpus_tf_idf(spark, tables, folder).collect()}
    expected = {}
    for n, c in counts.items():
        total = sum(c.values())
        for term, k in c.items():
            expected[(term, n)] = (k / total) * math.log10(len(files) / df[term])
    assert set(got) == set(expected)
    for key, score in expected.items():
        assert math.isclose(got[key][0], score, rel_tol=1e-12, abs_tol=1e-15)
        from decimal import ROUND_HALF_EVEN, Decimal

        text = format(Decimal(score).quantize(Decimal("1e-8"), rounding=ROUND_HALF_EVEN), "f").rstrip("0").rstrip(".")
        text = text[1:] if text.startswith("0.") else text
        assert got[key][1] == (text or "0")
