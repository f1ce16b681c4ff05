"""Small hand-built inputs that pin down splitting, ordering and tie rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from millrace.operators import joins, series, text
from millrace.sources import landed, records

T0 = dt.datetime(2026, 1, 1)


def line_table(spark, lines, file_name="f.csv", loaded_at=T0):
    rows = [(file_name, i, ln, loaded_at) for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, offset bigint, line string, loaded_at timestamp")


def as_dict(df, k, v):
    return {r[k]: r[v] for r in df.collect()}


def test_word_count_spaces_and_line_ends(spark):
    df = spark.createDataFrame([("a b  a\nA a,",), ("a\tb",)], "text string")
    got = as_dict(text.word_count(df, "text"), "word", "count")
    assert got == {"a": 2, "b": 1, "A": 1, "a,": 1, "a\tb": 1}


def test_grep_count_escapes_and_literal_needle(spark):
    df = spark.createDataFrame([("cat concat Cat cat big\\ cat",), ("a.c abc",)], "line string")
    assert as_dict(text.grep_count(df, "cat"), "word", "count") == {"cat": 2, "concat": 1, "big\\ cat": 1}
    assert as_dict(text.grep_count(df, "."), "word", "count") == {"a.c": 1}


def test_log_search_repeats_and_orders(spark):
    lines = line_table(spark, ["d2 x err err2", "d1 y err", "d3 z ok", "err", ""])
    got = [tuple(r) for r in text.search_logs(lines, "err").collect()]
    assert got[0] == ("d1 err", "d1 y err")
    assert got[1:3] == [("d2 err", "d2 x err err2")] * 2
    assert ("err ", "err") in got and len(got) == 4


def test_county_lines_trim_and_status(spark):
    lines = line_table(spark, [
        "1, \tCO ,a,b,c,d,e,f,g, 10 ,x",
        "2,CO,a,b,c,d,e,f,g,(X),x",
        "3,CO,a,b,c",
        '4,"Name, Quoted",CO,a,b,c,d,e,f,g,20',
    ])
    rows = {r["offset"]: (r["status"], r["state"], r["income"]) for r in records.classify_county_lines(lines).collect()}
    assert rows[0] == ("counted", "CO", 10)
    assert rows[1][0] == "bad_income"
    assert rows[2][0] == "short"
    assert rows[3] == ("bad_income", '"Name', None)


def test_inverted_index_keeps_duplicates_and_empty_terms(spark):
    lines = line_table(spark, ["u1,x,y,x", "u2,x,,z,", "u3"])
    got = as_dict(text.inverted_index(lines), "term", "postings")
    assert got == {"x": "u1,u1,u2", "y": "u1", "z": "u2", "": "u2"}
    assert as_dict(text.tag_counts(lines), "tag", "count") == {"x": 3, "y": 1, "z": 1, "": 1}


def test_kept_terms(spark):
    df = spark.createDataFrame([("d", "I saw The café a_b 9x x9 don't")], "doc string, text string")
    terms = text.document_terms(df).first()["terms"]
    assert terms == ["i", "saw", "caf", "x9", "don", "t"]


def test_terms_are_counted_where_a_document_is_read(spark):
    docs = spark.createDataFrame([("f1", "pear apple pear"), ("f2", "fig"), ("f3", "the"), (None, None)], "doc string, text string")
    counts = text.term_frequencies(docs)
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in counts.collect()} == {("apple", "f1", 1, 3), ("pear", "f1", 2, 3), ("fig", "f2", 1, 1)}


def test_documents_of_one_name_are_counted_together(spark):
    docs = spark.createDataFrame([("f1", "pear apple"), ("f1", "fig pear"), (None, "fig"), (None, "fig")], "doc string, text string")
    counts = sorted(tuple(r) for r in text.term_frequencies(docs).where("doc is not null").collect())
    assert counts == [("apple", "f1", 1, 2), ("fig", "f1", 1, 2), ("pear", "f1", 2, 2)]
    assert [tuple(r) for r in text.term_frequencies(docs).where("doc is null").collect()] == [("fig", None, 2, 1)]


def test_scores_are_not_shuffled_while_terms_are_few(spark):
    docs = spark.createDataFrame([("f1", "apple pear"), ("f2", "pear fig")], "doc string, text string")
    plan = text.tf_idf(docs)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan


def test_tf_idf_worked_example(spark):
    docs = spark.createDataFrame(
        [("f1", "apple apple pear"), ("f2", "pear fig"), ("f3", "the")], "doc string, text string"
    )
    got = {(r["term"], r["doc"]): round(r["tf_idf"], 8) for r in text.tf_idf(docs).collect()}
    assert got == {
        ("apple", "f1"): 0.31808084,
        ("pear", "f1"): 0.05869709,
        ("pear", "f2"): 0.08804563,
        ("fig", "f2"): 0.23856063,
    }


def test_moving_average_full_windows(spark):
    rows = [("S", f"2020-01-{i:02d}" if i < 32 else f"2020-02-{i - 31:02d}", float(i)) for i in range(1, 52)]
    df = spark.createDataFrame(rows, "symbol string, date string, close double")
    got = sorted(tuple(r) for r in series.moving_average(df, 50).collect())
    assert got == [("S", "2020-01-01", "2020-02-19", 25.5), ("S", "2020-01-02", "2020-02-20", 26.5)]
    assert series.moving_average(df.limit(49), 50).count() == 0


def divs_frame(spark, values):
    rows = [("S", f"2020-01-0{i + 1}", T0, i, "f", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, date string, loaded_at timestamp, offset bigint, file_name string, dividend double")


def test_dividend_changes_fold_and_lag(spark):
    df = divs_frame(spark, [0.10, 0.10, 0.15, 0.12])
    got = [(r["date"], round(r["change"], 9), r["direction"]) for r in series.dividend_changes(df).collect()]
    assert got == [("2020-01-01", 0.1, "pos"), ("2020-01-03", 0.05, "pos"), ("2020-01-04", -0.03, "neg")]
    drift = divs_frame(spark, [1.0, 1.0000006, 1.0000012])
    fold = [r["date"] for r in series.dividend_changes(drift).collect()]
    lag = [r["date"] for r in series.dividend_changes_lag(drift).collect()]
    assert fold == ["2020-01-01", "2020-01-03"] and lag == ["2020-01-01"]


def test_highest_close_window_and_blocks(spark):
    closes = [9, 2, 3, 4, 5, 1]
    df = spark.createDataFrame([("S", f"d{i + 1}", float(c)) for i, c in enumerate(closes)], "symbol string, date string, close double")
    got = [(r["date"], r["highest_close"]) for r in series.highest_close_window(df, 4).orderBy("date").collect()]
    assert got == [("d4", 9.0), ("d5", 5.0), ("d6", 5.0)]
    sql = [(r["date"], r["highest_close"]) for r in series.highest_close_window_sql(df, 4).orderBy("date").collect()]
    assert sql == got
    blocks = [(r["block"], r["highest_close"]) for r in series.highest_close_blocks(df, 4).collect()]
    assert blocks == [(0, 9.0)]


def test_max_close_ties_take_earliest_date(spark):
    df = spark.createDataFrame([("S", "d1", 1.0), ("S", "d3", 5.0), ("S", "d2", 5.0)], "symbol string, date string, close double")
    assert [tuple(r) for r in series.max_close(df).collect()] == [("S", 5.0, "d2")]


def test_join_keeps_last_dividend_and_all_bars(spark):
    bars = spark.createDataFrame([("S", "d1", 10.0), ("S", "d1", 11.0), ("S", "d2", 12.0)], "symbol string, date string, close double")
    divs = spark.createDataFrame(
        [("S", "d1", 0.2, T0, 1, "f"), ("S", "d1", 0.1, T0, 2, "f")],
        "symbol string, date string, dividend double, loaded_at timestamp, offset bigint, file_name string",
    )
    got = sorted(tuple(r) for r in joins.join_dividends(bars, divs).collect())
    assert got == [("S", "d1", 0.1, 10.0), ("S", "d1", 0.1, 11.0)]


def test_one_bit_filter_passes_all_and_exact_check_removes(spark):
    bars = spark.createDataFrame([("S", "d1", 10.0), ("S", "d1", 11.0), ("S", "d2", 12.0)], "symbol string, date string, close double")
    divs = spark.createDataFrame(
        [("S", "d1", 0.2, T0, 1, "f")],
        "symbol string, date string, dividend double, loaded_at timestamp, offset bigint, file_name string",
    )
    cand = joins.bloom_candidates(spark, bars, divs, "S", bits=1, hashes=1)
    assert cand.count() == 3
    exact = joins.exact_recheck(cand, divs, "S")
    assert sorted(r["close"] for r in exact.collect()) == [10.0, 11.0]


def test_price_lines_headers_blanks_and_errors(spark):
    lines = line_table(spark, [
        "exchange,symbol,date,open,high,low,close,volume,adj_close",
        "X,S,2020-01-02,1,2,0.5,1.5,3000000000,1.5",
        "",
        "exchange,symbol,date,open,high,low,close,volume,adj_close",
        "X,S,2020-01-03,1,2,0.5,abc,10,1.5",
        "X,S,01/04/2020,1,2,0.5,1,10,1.5",
        "X,S,2020-02-30,1,2,0.5,1,10,1.5",
        "X,S,2020-01-05,1,2",
        "X,S,2020-01-06,1,2,0.5,1,10,1.5,extra",
        "X,S,2020-01-07,1,2,0.5,1,NA,1.5",
    ])
    status = [r["status"] for r in records.classify_price_lines(lines).orderBy("offset").collect()]
    assert status == ["header", "bar", "blank", "header", "bad_number", "bad_date", "bad_date", "short", "bar", "bad_number"]
    bars = records.price_bars(lines).orderBy("offset").collect()
    assert bars[0]["volume"] == 3000000000


def test_dividend_lines_escaped_split(spark):
    lines = line_table(spark, ["exchange,symbol,date,dividend", "X, S,2020-01-02,0.15", "X,S,2020-01-03,", "X,S,2020-01-04,n/a", "X,S\\,T,2020-01-05,0.2"])
    rows = {r["offset"]: (r["status"], r["symbol"]) for r in records.classify_dividend_lines(lines).collect()}
    assert rows[0][0] == "header"
    assert rows[1] == ("dividend", " S")
    assert rows[2][0] == "bad_dividend"
    assert rows[3][0] == "bad_dividend"
    assert rows[4] == ("dividend", "S\\,T")


def test_current_lines_keep_latest_delivery_once(spark):
    early = [("a.csv", 0, "old0", T0), ("a.csv", 1, "old1", T0), ("b.csv", 0, "b0", T0)]
    late = T0 + dt.timedelta(days=2)
    later = [("a.csv", 0, "new0", late), ("a.csv", 0, "new0", late)]
    df = spark.createDataFrame(early + later, "file_name string, offset bigint, line string, loaded_at timestamp")
    got = sorted((r["file_name"], r["offset"], r["line"]) for r in landed.current_lines(df).collect())
    assert got == [("a.csv", 0, "new0"), ("b.csv", 0, "b0")]


@pytest.mark.parametrize("value,expected", [(0.5, ".5"), (0.0, "0"), (1.25, "1.25"), (0.123456789, ".12345679"), (3.0, "3"), (2.000000005, "2"), (1 / 2560, ".00039063"), (-0.0, "0"), (None, None)])
def test_score_text(spark, value, expected):
    from millrace.functions.formatting import score_text

    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(score_text(F.col("x"))).first()[0] == expected


def test_moving_average_of_very_large_small_and_periodic_closes(spark):
    closes = {"L": [1e19, 1e19, 1e19], "S": [1e-11, 1e-11, 1e-11], "P": [1.0, 1.0, 2.0]}
    rows = [(s, f"2020-01-0{i + 1}", c) for s, values in closes.items() for i, c in enumerate(values)]
    bars = spark.createDataFrame(rows, "symbol string, date string, close double")
    got = {r["symbol"]: r["average"] for r in series.moving_average(bars, 3).collect()}
    assert got == {s: pytest.approx(sum(v) / 3, rel=1e-15) for s, v in closes.items()}
