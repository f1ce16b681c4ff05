"""Near-duplicate groups against comparing every pair."""

import itertools
import random
import re

from millrace.llm.near_duplicates import near_duplicate_groups, without_near_duplicates


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()


def all_pairs(rows, size, percent):
    """The smallest id reachable over links between all pairs."""
    sets = [(i, shingle_set(t, size)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and b and 100 * len(a & b) >= percent * len(a | b):
            low, high = sorted((top(i), top(j)))
            parent[high] = low
    return {i: (len(s), top(i)) for i, s in sets}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(999)}"
    return " ".join(words)


def test_same_groups_as_all_pairs(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É a b c d", "é a b c d"]
    for _ in range(12):
        base = [f"w{rng.randrange(999)}" for _ in range(rng.choice((4, 9, 60, 200)))]
        texts += [edited(rng, base, rng.choice((0, 0, 1, 2, 5))) for _ in range(8)]
    rows = [(i * 3 + 1, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(documents, 4).collect()}
    assert got == all_pairs(rows, 4, 80)
    kept = {r.doc_id for r in without_near_duplicates(documents.selectExpr("*", "1 as id"), 4).collect()}
    assert kept == {i for i, (_, c) in got.items() if i == c}


def test_copies_that_only_resemble_their_original(spark):
    rng = random.Random(11)
    base = [f"w{i}" for i in range(104)]
    texts = []
    for i in range(500):
        # Two words of its own change ten of the hundred shingles: 0.82 alike with the original, about 0.68 with other copies.
        copy, at = list(base), rng.randrange(5, 45)
        copy[at], copy[at + rng.randrange(6, 50)] = f"x{i}", f"y{i}"
        texts.append(" ".join(copy))
    texts.insert(321, " ".join(base))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in near_duplicate_groups(documents).collect()} == {0}


def test_empty_table_and_repeated_rows(spark):
    documents = spark.createDataFrame([(1, "a b c")] * 3, "doc_id long, text string")
    assert {tuple(r) for r in near_duplicate_groups(documents).collect()} == {(1, 1, 1, True)}
    assert near_duplicate_groups(documents.limit(0)).collect() == []
