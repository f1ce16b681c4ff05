"""Main text of pages, source mixing and language-model scores on small made-up rows."""

import math
import random
import re
import time
from collections import Counter

import pytest

from millrace.llm.html_text import extract_main_text, main_text
from millrace.llm import language_model
from millrace.llm.language_model import score_texts, word_counts
from millrace.llm.mixing import mixed_documents, mixture_plan


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("", ""),
        ("only text", "only text"),
        ("<p>a &amp; b\n c<p>d<b>e</b>f", "a & b c def"),
        ("<nav>x</nav><article><h1>T</h1><script>'</p>'</script><p>One, two.</p><div class=ad>buy</div><br>Three</article><footer>y</footer>", "T One, two. Three"),
        ("<div id=comments><p>I, too, think</p></div><div><p>Real, text.</p><p>More</p></div>", "Real, text. More"),
    ],
)
def test_main_text(html, text):
    assert main_text(html) == text


LONG = "A paragraph of the article, which goes on for a while, names its reasons, and then comes to an end."


@pytest.mark.parametrize(
    "html",
    [
        "<div class=content-sidebar-wrap><article><p>{0}</article></div>",
        "<div class=main-with-sidebar><div><p>{0}<p>{0}</div></div><div><p>{0}</div>",
        "<article class=comments-open><p>{0}</article>",
        "<article><p>{0}<p>{0}<section id=related-work><p>{0}</section></article>",
    ],
)
def test_names_alone_drop_no_article(html):
    assert main_text(html.format(LONG)) == " ".join([LONG] * html.count("{0}"))


def test_all_equal_sections_are_kept():
    section = f"<section><div><p>{LONG}</p></div></section>"
    html = f"<body><div><a href=x>Elsewhere</a></div><div class=content>{section * 3}</div></body>"
    assert main_text(html) == " ".join([LONG] * 3)


@pytest.mark.parametrize(
    "html",
    [
        "<form><nav>Menu</nav><div><p>{0}<p>{0}</div></form>",
        "<form><article><p>{0}</article></form>",
        "<article><p>{0}</article><form><p>{1}</form>",
        "<article><p>{0}<section class=comments><p>{1}</section></article>",
        "<article><p>{0}<div id=user-comments><article><p>{1}</article></div></article>",
        "<div><p>{0}<p>{0}</div><div class='comments-area'><p>{1}<p>{1}<p>{1}</div>",
        "<article><p>{0}<p>{0}<div class=notice><p>{1}</div></article>",
        "<div><div class=cookie-notice><p>{1}</div><p>{0}<p>{0}</div>",
        "<main><article><p>{0}</article><div class=ad>{1}</div><article><p>{0}</article></main>",
        "<main><article><p>{0}<p>{0}</article><article><p>A teaser</article></main>",
        "<article><p>{0}<h2 id=search></h2><section id=discussion><p>{0}</section></article>",
        "<article><p class='x' title='<p>'>{0}<!-- <p>{1} --></p><style>{1}</style></article>",
    ],
)
def test_other_parts_go_and_the_article_stays(html):
    # The second text is made up for the test, as a long reader comment or notice.
    other = "I do not agree, since, as I said before, this has been tried, and failed, and will fail again. " * 4
    assert main_text(html.format(LONG * 3, other)) == " ".join([LONG * 3] * html.count("{0}"))


@pytest.mark.parametrize("piece", ["<p class='x\" a=\"y>word", '<a b="x" ', '<p class="x>word ', "<", "<!-- ", "<title>&x", "<b><i></u>", "<a =", "<script>"])
def test_broken_markup_takes_linear_time(piece):
    started = time.process_time()
    main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 20


def test_text_around_odd_signs_stays():
    assert main_text("<p>1 < 2 <é> &lt;b&gt; &eacute; <3</p></>x<!doctype y>z") == "1 < 2 <é> <b> é <3 xz"


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, html string")).collect() == []


def test_pages_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "<p>é</p>", "v")], "page_id long, html string, text string")
    assert [tuple(r) for r in extract_main_text(pages).orderBy("page_id").collect()] == [(1, "", 0), (2, "é", 1)]


def test_mixture_meets_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 7)), "abc"[i % 5 % 3] if i % 11 else None) for i in range(300)] + [(999, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    source = {i: s for i, _, s in rows}
    plan, taken, target = mixture_plan(documents).collect(), Counter(), {}
    for r in plan:
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r.size and r.target <= 2 * r.source_size
    assert {s: math.floor(t + 1e-9) for s, t in target.items()} == dict(taken)
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in plan))
    mixed = Counter()
    for r in mixed_documents(documents).collect():
        mixed[r.doc_id] += len(r.text.split())
    assert mixed == Counter({r.doc_id: r.taken for r in plan if r.taken})


def test_base_scores_equal_counting(spark):
    texts = {1: "A b a c", 2: None, 3: "a new word", 4: "b a", 5: ""}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokens = {i: [*re.findall(r"\S+", (t or "").lower()), None] for i, t in texts.items()}
    counts = Counter(w for i in (1, 2, 4, 5) for w in tokens[i])
    total, distinct = sum(counts.values()), len(counts)
    for r in score_texts(documents, "doc_id <> 3").collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own))
        assert r.score < 0


def two_languages():
    """Made-up texts of two vocabularies that never mix: a few frequent words and many rare ones."""
    rng = random.Random(5)
    for i in range(400):
        tongue = "ab"[i % 2]
        words = [f"{tongue}{rng.randrange(30) if rng.random() < 0.5 else rng.randrange(3000)}" for _ in range(150)]
        yield i, " ".join(words)


def test_model_beats_counts_on_new_texts(spark, monkeypatch):
    """Held-out texts score well, and the same whether rare words travel to every task or are joined."""
    documents = spark.createDataFrame(list(two_languages()), "doc_id long, text string")
    rows = score_texts(documents, "doc_id % 7 <> 2").collect()
    held = [r for r in rows if r.doc_id % 7 == 2]
    assert sum(r.score - r.base_score for r in held) > 0.15 * sum(r.n_tokens for r in held)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 1000)
    joined = {r.doc_id: r.asDict() for r in score_texts(documents, "doc_id % 7 <> 2").collect()}
    for r in rows:
        assert joined[r.doc_id] == pytest.approx(r.asDict())


def test_probabilities_add_up_to_one(spark):
    documents = spark.createDataFrame(list(two_languages())[:60], "doc_id long, text string")
    words, _, model = language_model.learn(documents, word_counts(documents))
    words = words.toArrow()
    n, unit = words["n"].to_numpy(), words["unit"].to_numpy()
    total = (10 ** model.unit[:, unit] * (n + 1)).sum(1) + 10**model.unseen
    # Units without words keep a small share.
    assert (total <= 1 + 1e-9).all()
    assert total[0] > 0.9


def test_no_texts_to_score(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), "true").collect() == []
