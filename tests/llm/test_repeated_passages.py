"""Repeated passages against planted ones."""

import random

import numpy as np

from millrace.llm.repeated_passages import chains, repeated_passages, without_repeated_passages


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def test_planted_passages_are_found_and_cut_once(spark):
    rng = random.Random(3)
    shared, edited = words(rng, 60), words(rng, 120)
    changed = list(edited)
    changed[40] = "other"
    del changed[80]
    texts = [None, "", "a b", " ".join(words(rng, 300))]
    texts += [" ".join([*words(rng, n), *shared, *words(rng, 30)]) for n in (0, 5, 90)]
    texts += [" ".join([*words(rng, 7), *edited]), " ".join([*changed, *words(rng, 20)])]
    texts += [" ".join(words(rng, 20) + shared[:30])]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, place string")
    found = {r.doc_id: (r.other_id, r.start, r.end) for r in repeated_passages(documents).collect()}
    assert set(found) == {5, 6, 8}
    assert found[5] == (4, 5, 65) and found[6] == (4, 90, 150)
    assert found[8][0] == 7 and found[8][1] == 0 and abs(found[8][2] - 119) <= 1
    cut = {r.doc_id: r.text for r in without_repeated_passages(documents).collect()}
    assert [cut[i] for i in (0, 1, 2, 3, 4, 7, 9)] == [texts[i] for i in (0, 1, 2, 3, 4, 7, 9)]
    assert cut[6].split() == texts[6].split()[:90] + texts[6].split()[150:]


def test_very_common_passages_and_other_columns(spark):
    rng = random.Random(6)
    shared = words(rng, 60)
    rows = [(i, " ".join([*words(rng, 30), *shared, *words(rng, 30)]), i, "y") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, id long, cut string")
    found = repeated_passages(documents).collect()
    assert {(r.doc_id, r.start, r.end) for r in found} == {(i, 30, 90) for i in range(1, 200)} and all(r.other_id < r.doc_id for r in found)
    cut = without_repeated_passages(documents)
    assert cut.columns == documents.columns
    lengths = {r.doc_id: (len(r.text.split()), r.id, r.cut) for r in cut.collect()}
    assert lengths == {i: (60 if i else 120, i, "y") for i in range(200)}


def test_lines_repeated_many_times(spark):
    rng = random.Random(7)
    line = words(rng, 12)
    texts = [" ".join([*words(rng, 40), *line * n, *words(rng, 40)]) for n in (300, 200)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    covered = np.zeros(40 + 12 * 200 + 40, bool)
    for r in repeated_passages(documents).collect():
        covered[r.start : r.end] = True
    assert covered[40:-40].all() and not covered[:40].any() and not covered[-40:].any()


def test_own_words_between_two_passages_stay(spark):
    rng = random.Random(8)
    one, two = words(rng, 100), words(rng, 100)
    texts = [" ".join([*one, *words(rng, n), *two]) for n in (80, 80, 200, 0)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.start, r.end, r.other_start) for r in repeated_passages(documents).collect())
    assert found == [(1, 0, 100, 0), (1, 180, 280, 180), (2, 0, 100, 0), (2, 300, 400, 180), (3, 0, 100, 0), (3, 100, 200, 180)]


def test_passages_with_a_tenth_of_their_words_replaced(spark):
    rng = random.Random(21)
    texts = []
    for _ in range(100):
        passage = words(rng, 60)
        texts.append(" ".join([*words(rng, 40), *passage, *words(rng, 40)]))
        for at in rng.sample(range(2, 58), 6):
            passage[at] = "other"
        texts.append(" ".join([*words(rng, 70), *passage, *words(rng, 40)]))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.other_id for r in repeated_passages(documents).collect()}
    assert all(i == other + 1 for i, other in found.items())
    assert len(found) >= 97


def test_passage_whose_halves_first_stand_elsewhere(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(60):
        one, two = words(rng, 30), words(rng, 30)
        texts += [" ".join([*words(rng, 20), *part, *words(rng, 20)]) for part in (one, two, one + two, one + two)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.other_id, r.start, r.end) for r in repeated_passages(documents).collect()}
    assert found == {(i + 3, i + 2, 20, 80) for i in range(0, len(texts), 4)}


def test_chains_follow_both_orders():
    x, y = np.array([0, 10, 20, 30, 400, 410]), np.array([500, 10, 20, 30, 50, 60])
    assert sorted(c for c in chains(x, y) if c[0] != c[1]) == [(1, 3), (4, 5)]


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
