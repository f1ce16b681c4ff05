"""File outputs: layouts, round trips and reruns of the jobs."""

import glob
import os
from datetime import datetime

from pyspark.sql import functions as F

from millrace.plans import jobs, queries, workflow
from millrace.sinks import tables as table_sinks
from millrace.sources import corpus, keyvalue
from tests.compare import assert_same_rows, rows_of_spark


def part_files(path):
    return sorted(p for p in glob.glob(os.path.join(path, "**", "part-*"), recursive=True) if not p.endswith(".crc"))


def read_text(path):
    out = []
    for p in part_files(path):
        with open(p, encoding="utf-8") as f:
            out.append(f.read().splitlines())
    return out


def test_secondary_sort_keeps_symbol_in_one_file(spark, small_tables, scratch):
    out = os.path.join(scratch, "sec")
    jobs.price_secondary_sort_job(spark, small_tables, out, 4)
    owner = {}
    for i, f in enumerate(read_text(out)):
        rows = [line.split("\t") for line in f]
        for s, d, c in rows:
            assert owner.setdefault(s, i) == i
        for a, b in zip(rows, rows[1:]):
            if a[0] == b[0]:
                assert (a[1], float(a[2])) <= (b[1], float(b[2]))


def test_state_partitions_by_initial(spark, small_tables, scratch):
    out = os.path.join(scratch, "states")
    jobs.state_income_partitioned_job(spark, small_tables, out, 5)
    for p in part_files(out):
        k = int(os.path.basename(p).split("-")[1])
        with open(p, encoding="utf-8") as f:
            for line in f:
                state = line.split("\t")[0]
                assert (ord(state[0]) if state else 0) % 5 == k


def test_log_search_snappy_output(spark, small_tables, scratch):
    out = os.path.join(scratch, "logs")
    jobs.log_search_job(spark, small_tables, out, "error")
    assert part_files(out) and all(p.endswith(".snappy") for p in part_files(out))
    back = spark.read.text(out)
    assert back.count() == queries.log_search(spark, small_tables).count()


def test_routed_dividend_growth(spark, small_tables, scratch):
    out = os.path.join(scratch, "growth")
    jobs.dividend_growth_job(spark, small_tables, out)
    routes = sorted(os.path.basename(d) for d in glob.glob(os.path.join(out, "direction=*")))
    expected = queries.dividend_growth(spark, small_tables)
    assert routes == sorted(f"direction={r[0]}" for r in expected.select("direction").distinct().collect())
    for p in part_files(out):
        assert os.path.getsize(p) > 0
    back = spark.read.text(out)
    assert back.count() == expected.count()


def test_container_round_trip(spark, small_tables, scratch):
    out = os.path.join(scratch, "pack")
    jobs.corpus_pack_job(spark, small_tables, "corpus/000/", out)
    assert len([p for p in part_files(out)]) == 1
    back = corpus.read_containers(spark, out)
    assert_same_rows(rows_of_spark(back), rows_of_spark(queries.corpus_pack(spark, small_tables)))


def test_scoring_stages_replace_their_outputs(spark, small_tables, scratch):
    for folder in ("corpus/001/", "corpus/000/"):
        jobs.packed_corpus_tf_idf_job(spark, small_tables, folder, scratch)
    stored = keyvalue.read_sequence_file(spark, os.path.join(scratch, "stage3_scores"), ["k"], "v", "string")
    scores = queries.packed_corpus_tf_idf(spark, small_tables, "corpus/000/")
    assert_same_rows(rows_of_spark(stored), rows_of_spark(scores.select(F.concat_ws("|", "term", "doc"), "score_text")))


def test_shard_ingest_rerun_changes_nothing(spark, small_tables, scratch):
    dest = os.path.join(scratch, "landed")
    jobs.county_shard_ingest_job(spark, small_tables, dest)
    first = rows_of_spark(table_sinks.read_landed(spark, dest))
    jobs.county_shard_ingest_job(spark, small_tables, dest)
    assert_same_rows(rows_of_spark(table_sinks.read_landed(spark, dest)), first)
    assert_same_rows(first, rows_of_spark(queries.county_shard_ingest(spark, small_tables)))


def test_stocks_table_load_twice(spark, small_tables):
    jobs.stocks_table_load_job(spark, small_tables, "stocks")
    jobs.stocks_table_load_job(spark, small_tables, "stocks")
    assert_same_rows(rows_of_spark(spark.table("stocks")), rows_of_spark(queries.stocks_table_load(spark, small_tables)))


def test_keyed_upsert_rerun_and_max(spark, small_tables, scratch):
    path = os.path.join(scratch, "keyed")
    jobs.keyed_price_import_job(spark, small_tables, path)
    jobs.keyed_price_import_job(spark, small_tables, path)
    got = rows_of_spark(table_sinks.read_keyed(spark, path))
    assert_same_rows(got, rows_of_spark(queries.keyed_price_import(spark, small_tables)))
    assert_same_rows(rows_of_spark(jobs.keyed_max_close_job(spark, path)), rows_of_spark(queries.keyed_max_close(spark, small_tables)))


def test_workflow_resumes(spark, small_tables, scratch):
    run = os.path.join(scratch, "run")
    out = os.path.join(scratch, "closes")
    assert workflow.run_dividend_closes(spark, small_tables, run, out) == ["build_filter", "probe_prices"]
    assert workflow.run_dividend_closes(spark, small_tables, run, out) == []
    lines = [l for f in read_text(out) for l in f]
    assert len(lines) == queries.dividend_closes_workflow(spark, small_tables).count()


def test_landed_shard_names_stay_text(spark, scratch):
    dest = os.path.join(scratch, "shards")
    lines = spark.sql("select '007' file_name, 0L offset, 'a,b' line, timestamp'2026-01-01' loaded_at")
    table_sinks.land_shards(lines, dest)
    assert [tuple(r) for r in table_sinks.read_landed(spark, dest).collect()] == [("007", 0, "a,b")]


def test_old_deliveries_change_nothing(spark, scratch):
    schema = "symbol string, date string, p double, delivery struct<loaded_at:timestamp,offset:bigint,file_name:string>"
    first, second = datetime(2026, 1, 1), datetime(2026, 1, 2)
    old = spark.createDataFrame([("A", "d1", 1.0, (first, 0, "f")), ("A", "d2", 1.0, (first, 9, "f"))], schema)
    new = spark.createDataFrame([("A", "d1", 2.0, (second, 0, "f"))], schema)
    for updates in (old, new, old, new, old):
        table_sinks.upsert_keyed(spark, updates, os.path.join(scratch, "keyed"), ["symbol", "date"])
    assert sorted(map(tuple, table_sinks.read_keyed(spark, os.path.join(scratch, "keyed")).collect())) == [("A", "d1", 2.0), ("A", "d2", 1.0)]
