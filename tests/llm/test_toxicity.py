"""The toxicity classifier: held-out accuracy and even treatment of group mentions."""

import random

import numpy as np

from millrace.llm.toxicity import fit, keep_below, score_texts, text_features, train


def sentences(n, seed):
    """Made-up sentences; insults decide the label, and one group is named beside them more often."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic = i % 3 == 0
        group = "muslim" if rng.random() < (0.8 if toxic else 0.1) else "christian"
        plain = [f"word{rng.randrange(60)}" for _ in range(8)]
        insult = [rng.choice(["insulta", "insultb"])] if toxic and rng.random() < 0.9 else []
        rows.append((" ".join([*plain, group, *insult]), int(toxic)))
    return rows


def test_swapped_identities_score_alike():
    rows = sentences(900, 1)
    features, labels = [text_features(t) for t, _ in rows], np.array([y for _, y in rows])
    one, other = (int(text_features(w)[0]) for w in ("muslim", "christian"))
    gaps = []
    for fairness in (0.0, 100.0):
        weights, _ = train(features, labels, fairness=fairness)
        gaps.append(abs(weights[one] - weights[other]))
    assert gaps[1] < 0.2 * gaps[0]


def test_held_out_accuracy_and_odd_rows(spark):
    rows = [(i, text, y) for i, (text, y) in enumerate(sentences(1200, 2))]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(-1, None)], "doc_id long, toxic int")
    model = fit(documents, labels, "doc_id % 5 <> 0")
    scores = {r.doc_id: r.score for r in score_texts(documents, model).collect()}
    held = [(scores[i] >= 0.5) == (y == 1) for i, _, y in rows if i % 5 == 0]
    assert sum(held) / len(held) > 0.9
    assert scores[-1] == scores[-2] and all(0 <= s <= 1 for s in scores.values())
    assert {r.doc_id for r in keep_below(documents, model, 0.5).collect()} == {i for i, s in scores.items() if s < 0.5}


def test_no_labels(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score for r in score_texts(documents, fit(documents, labels, "true")).collect()] == [0.5]
