"""Bloom filter properties: no false negatives, bounded false positives, union merge."""

from pyspark.sql import functions as F

from millrace.operators import bloom, joins
from millrace.plans import inputs, queries


def test_probe_has_no_false_negatives_and_few_positives(spark, small_tables):
    bars = inputs.bars(spark, small_tables).select("symbol", "date", "close")
    keys = joins.dividend_keys(inputs.dividend_rows(spark, small_tables))
    n = keys.count()
    cand = queries.bloom_probe_prices(spark, small_tables)
    true = bars.join(keys, ["symbol", "date"], "left_semi")
    assert true.join(cand, ["symbol", "date"], "left_anti").count() == 0
    non = bars.join(keys, ["symbol", "date"], "left_anti").count()
    passed = cand.join(keys, ["symbol", "date"], "left_anti").count()
    bound = 2 * bloom.false_positive_rate(n, joins.filter_bits(keys, None, 10_000), 20) + 0.01
    assert passed / max(1, non) <= bound
    assert cand.join(bars, ["symbol", "date", "close"], "left_anti").count() == 0


def test_filters_merge_like_a_union(spark):
    a = spark.createDataFrame([(f"S{i}", f"d{i}") for i in range(0, 40)], "symbol string, date string")
    b = spark.createDataFrame([(f"S{i}", f"d{i}") for i in range(30, 90)], "symbol string, date string")
    fa = bloom.build_bloom(spark, a, ["symbol", "date"], 2048, 3).first()["words"]
    fb = bloom.build_bloom(spark, b, ["symbol", "date"], 2048, 3).first()["words"]
    fu = bloom.build_bloom(spark, a.unionByName(b), ["symbol", "date"], 2048, 3).first()["words"]
    assert [x | y for x, y in zip(fa, fb)] == fu


def test_saturated_filter_still_gives_exact_closes(spark, small_tables):
    bars = inputs.bars(spark, small_tables)
    divs = inputs.dividend_rows(spark, small_tables)
    exact = joins.dividend_day_closes(spark, bars, divs, None, bits=64, hashes=1)
    direct = bars.select("symbol", "date", "close").join(
        joins.dividend_keys(divs), ["symbol", "date"], "left_semi"
    )
    assert sorted(map(tuple, exact.collect())) == sorted(map(tuple, direct.collect()))
    assert exact.where(F.col("close").isNull()).count() == 0


def test_filters_of_any_size_take_the_same_way(spark, monkeypatch):
    keys = spark.range(3000).select(F.concat(F.lit("S"), "id").alias("symbol"), F.lit("2026-01-01").alias("date"))
    rows = keys.union(spark.range(3000, 9000).select(F.concat(F.lit("S"), "id"), F.lit("2026-01-01")))
    for part_bits in (1 << 20, 1000, 64):
        monkeypatch.setattr(bloom, "PART_BITS", part_bits)
        built = bloom.build_bloom(spark, keys, joins.KEYS, 30_000, 7).cache()
        assert built.count() == bloom.parts_of(30_000)[0] >= 30_000 / part_bits
        found = bloom.bloom_probe(rows, built, joins.KEYS, 30_000, 7)
        assert "NestedLoop" not in found._jdf.queryExecution().toString() and "Cartesian" not in found._jdf.queryExecution().toString()
        assert found.join(keys, joins.KEYS, "left_semi").count() == 3000
        # Parts of 64 bits fill unevenly, which costs more false positives.
        assert found.count() - 3000 < (6000 * 0.05 if part_bits > 64 else 6000 * 0.3)
