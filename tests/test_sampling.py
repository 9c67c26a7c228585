"""Sampling properties: exact sizes, complete and disjoint parts, independence from partitioning."""

from __future__ import annotations

import math
import os
import re

from pyspark.sql import functions as F

from clickshield.operators import sampling as smp
from clickshield.operators.counts import copy_counts
from clickshield.plans import sampling as q
from clickshield.session import checkpoint_root
from clickshield.sources.tables import labelled_clicks
from tests.conftest import assert_matches_sql, spark_rows


def _multiset(df):
    return spark_rows(df)


def test_split_sizes_and_partition_independence(spark, small):
    clicks = labelled_clicks(spark, small)
    n = clicks.count()
    a = smp.train_test_split(clicks, 27)
    b = smp.train_test_split(clicks.repartition(7).orderBy(F.rand(3)), 27)
    assert a.where("part = 'test'").count() == math.ceil(n / 4)
    assert a.count() == n
    assert _multiset(a.drop("part")) == _multiset(clicks)
    assert _multiset(a) == _multiset(b)
    c = smp.train_test_split(clicks, 1)
    assert _multiset(a) != _multiset(c)


def test_ten_rows_split_three_seven(spark):
    df = spark.range(10).withColumnRenamed("id", "x")
    out = smp.train_test_split(df, 27)
    assert out.where("part = 'test'").count() == 3
    assert out.where("part = 'train'").count() == 7


def test_identical_rows_each_land_once(spark):
    df = spark.createDataFrame([(1, 2)] * 9 + [(3, 4)] * 3, "a long, b long")
    out = smp.train_test_split(df, 5)
    assert out.count() == 12
    assert out.where("part = 'test'").count() == 3


def test_downsample_balances_training_part(spark, small):
    clicks = labelled_clicks(spark, small)
    out = smp.downsample(clicks, 1).persist()
    n = clicks.count()
    test = out.where("part = 'test'")
    train = out.where("part = 'train'")
    assert test.count() == math.ceil(n / 4)
    p = train.where("is_attributed = 1").count()
    assert p > 0 and train.where("is_attributed = 0").count() == p
    split = smp.train_test_split(clicks, 1)
    assert _multiset(test) == _multiset(split.where("part = 'test'"))
    # Every balanced training row comes from the training part, no more often than it occurs there.
    train_part = split.where("part = 'train'").drop("part")
    assert train.drop("part").exceptAll(train_part).count() == 0


def test_downsample_fails_without_positives(spark):
    df = spark.createDataFrame([(i, 0) for i in range(20)], "x long, is_attributed long")
    try:
        smp.downsample(df, 1)
    except ValueError as err:
        assert "no positive" in str(err)
    else:
        raise AssertionError("expected a failure")


def test_upsample_replaces_positives(spark, small):
    clicks = labelled_clicks(spark, small)
    out = smp.upsample(clicks, 27)
    train = out.where("part = 'train'")
    neg = train.where("is_attributed = 0").count()
    assert train.where("is_attributed = 1").count() == neg
    positives = smp.train_test_split(clicks, 27).where("part = 'train' AND is_attributed = 1").drop("part")
    assert train.where("is_attributed = 1").drop("part").join(positives.distinct(), positives.columns, "left_anti").count() == 0


def test_exact_samplers(spark, small):
    neg = q.sample_negatives_exact(spark, small)
    clicks = labelled_clicks(spark, small)
    p = clicks.where("is_attributed = 1").count()
    assert neg.count() == p
    assert neg.exceptAll(clicks.where("is_attributed = 0")).count() == 0
    pos = q.sample_positives_with_replacement(spark, small)
    assert pos.count() == clicks.where("is_attributed = 0").count()
    assert pos.join(clicks.where("is_attributed = 1").distinct(), clicks.columns, "left_anti").count() == 0
    again = smp.sample_with_replacement(clicks.where("is_attributed = 1").repartition(5), 50, 27, "positives")
    first = smp.sample_with_replacement(clicks.where("is_attributed = 1"), 50, 27, "positives")
    assert _multiset(again) == _multiset(first)


def test_fraction_sample_bounds(spark, medium):
    clicks = labelled_clicks(spark, medium)
    n = clicks.count()
    out = q.sample_clicks_fraction(spark, medium)
    k = out.count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n)
    assert out.exceptAll(clicks).count() == 0
    assert _multiset(out) == _multiset(smp.sample_fraction(clicks.repartition(3), 0.01, 27))


def test_approx_split_bounds(spark, small):
    out = q.approx_split(spark, small)
    n = out.count()
    k = out.where("part = 'test'").count()
    assert abs(k - 0.25 * n) <= 4 * math.sqrt(0.1875 * n)


def test_row_keys_and_class_counts_match_sql(spark, small):
    assert_matches_sql(q.labelled_row_keys(spark, small), q.LABELLED_ROW_KEYS_SQL, small)
    assert_matches_sql(q.class_counts(spark, small), q.CLASS_COUNTS_SQL, small)


def test_choice_equals_rank_threshold_for_any_bucket_size(spark, small):
    clicks = labelled_clicks(spark, small)
    n = clicks.count()
    ranked, _ = smp.seeded_rank(clicks, 5, "check", rows=n)
    want = _multiset(ranked.where(F.col("_rank") <= 1234).drop("_rank"))
    # One split takes the ranked path; many splits take the boundary-bucket path.
    for source in (clicks.coalesce(1), clicks.repartition(16)):
        for per_bucket in (97, 1000, 100_000):
            chosen = smp.seeded_choice(source, 1234, 5, "check", rows=n, rows_per_bucket=per_bucket)
            assert _multiset(chosen.where("_chosen").drop("_chosen")) == want
            assert chosen.count() == n


def test_copies_of_a_row_split_between_the_parts(spark):
    # Made-up rows: 200 pairs of copies.
    rows = spark.range(200).union(spark.range(200))
    split = smp.train_test_split(rows, seed=3)
    apart = split.groupBy("id").agg(F.count_distinct("part").alias("n")).where("n = 2").count()
    assert 45 < apart < 105  # 2 * 0.25 * 0.75 of them are expected to
    assert split.where("part = 'test'").count() == 100


def test_rows_of_large_tables_are_dealt_out_before_copies_are_counted(spark):
    df = spark.createDataFrame([(1, None)] * 3 + [(2, 5)], "a long, b long")
    counted = copy_counts(df, ["a", "b"], "copies", rows=3_000_000)
    steps = re.findall("HashAggregate|Exchange", counted._jdf.queryExecution().executedPlan().toString())
    assert steps == ["HashAggregate", "HashAggregate", "Exchange"]  # from the last step to the first
    assert spark_rows(counted) == [(1, None, 3), (2, 5, 1)]


def test_downsample_stores_each_distinct_row_once(spark):
    # Made-up rows: 300 negatives with three copies each, and 40 positives with two.
    rows = spark.range(900).selectExpr("id % 300 as x", "0L as is_attributed").union(
        spark.range(80).selectExpr("id % 40 as x", "1L as is_attributed"))
    runs = os.path.join(checkpoint_root(spark), "runs")
    before = set(os.listdir(runs)) if os.path.exists(runs) else set()
    out = smp.downsample(rows, 3).persist()
    n = out.count()
    stored = [spark.read.parquet(os.path.join(runs, name)) for name in set(os.listdir(runs)) - before]
    assert [(s.columns, s.count()) for s in stored] == [(["x", "is_attributed", "_copies"], 340)]
    # The same rows as by ranks: the first quarter is the test part, and of the other negatives the first ones stay.
    ranked, _ = smp.seeded_rank(rows, 3, "split")
    train = ranked.where("_rank > 245").drop("_rank")
    positives = train.where("is_attributed = 1")
    negatives, _ = smp.seeded_rank(train.where("is_attributed = 0"), 3, "downsample")
    want = positives.union(negatives.where(F.col("_rank") <= positives.count()).drop("_rank"))
    assert _multiset(out.where("part = 'train'").drop("part")) == _multiset(want)
    assert _multiset(out.where("part = 'test'").drop("part")) == _multiset(ranked.where("_rank <= 245").drop("_rank"))
    assert n == 245 + 2 * positives.count()
