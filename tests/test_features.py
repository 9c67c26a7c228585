"""Feature queries against their SQL statements, plus hand-worked calendar and count cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickshield.operators.counts import group_size
from clickshield.operators.features import features_exploratory, features_final
from clickshield.plans import features as q
from clickshield.sources.tables import UNLABELLED_SCHEMA
from tests.conftest import assert_matches_sql

CASES = [
    ("features_final_train", q.FEATURES_FINAL_TRAIN_SQL),
    ("features_final_score", q.FEATURES_FINAL_SCORE_SQL),
    ("features_final_wrapped", q.FEATURES_FINAL_WRAPPED_SQL),
    ("features_exploratory", q.FEATURES_EXPLORATORY_SQL),
    ("features_raw", q.FEATURES_RAW_SQL),
    ("key_click_counts", q.KEY_CLICK_COUNTS_SQL),
    ("pair_click_counts", q.PAIR_CLICK_COUNTS_SQL),
    ("channel_counts_exploratory", q.CHANNEL_COUNTS_EXPLORATORY_SQL),
    ("click_group_sizes", q.CLICK_GROUP_SIZES_SQL),
    ("calendar_parts", q.CALENDAR_PARTS_SQL),
    ("clock_parts", q.CLOCK_PARTS_SQL),
    ("training_table", q.TRAINING_TABLE_SQL),
    ("feature_vectors", q.FEATURE_VECTORS_SQL),
    ("ip16_collisions", q.IP16_COLLISIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_sql(spark, small, name, sql):
    assert_matches_sql(getattr(q, name)(spark, small), sql, small)


def _hand_clicks(spark):
    # Made-up clicks covering an hour boundary, Monday and Sunday, day 366 and an address above 16 bits.
    rows = [
        (0, 10, 1, 1, 13, 100, dt.datetime(2017, 11, 6, 0, 0, 0)),
        (1, 10, 1, 1, 13, 101, dt.datetime(2017, 11, 6, 0, 59, 59)),
        (2, 10, 1, 1, 19, 100, dt.datetime(2017, 11, 6, 1, 0, 0)),
        (3, 10, 2, 0, 13, 100, dt.datetime(2017, 11, 12, 23, 59, 59)),
        (4, 65546, 1, 1, 13, 100, dt.datetime(2016, 12, 31, 12, 30, 45)),
        (5, 20, 2, 1, 19, 102, dt.datetime(2017, 1, 1, 0, 0, 0)),
    ]
    return spark.createDataFrame(rows, UNLABELLED_SCHEMA)


def test_final_features_hand_worked(spark):
    out = features_final(_hand_clicks(spark), keep_before=["click_id"]).orderBy("click_id")
    got = [tuple(r)[5:] for r in out.collect()]
    assert got == [
        (0, 0, 310, 4, 4, 4, 5, 4, 3, 3),
        (0, 0, 310, 4, 4, 4, 5, 4, 3, 3),
        (1, 0, 310, 4, 4, 2, 5, 4, 3, 1),
        (23, 6, 316, 4, 2, 4, 1, 1, 1, 1),
        (12, 5, 366, 1, 4, 4, 5, 4, 1, 3),
        (0, 6, 1, 1, 2, 2, 5, 1, 1, 1),
    ]


def test_exploratory_features_hand_worked(spark):
    clicks = _hand_clicks(spark)
    out = features_exploratory(clicks.withColumn("k", F.col("click_id")), keep_after=["k"]).orderBy("k")
    got = [tuple(r)[4:12] for r in out.collect()]
    assert got == [
        (6, 0, 0, 0, 4, 2, 3, 2),
        (6, 0, 59, 59, 4, 2, 3, 2),
        (6, 1, 0, 0, 4, 1, 3, 1),
        (12, 23, 59, 59, 4, 1, 1, 1),
        (31, 12, 30, 45, 1, 1, 1, 1),
        (1, 0, 0, 0, 1, 1, 1, 1),
    ]


def test_null_keys_keep_rows_with_null_counts(spark):
    rows = [(0, 1, 1, 1, None, 5, dt.datetime(2026, 2, 9)), (1, 1, 1, 1, None, 5, dt.datetime(2026, 2, 9)),
            (2, 1, 1, 1, 3, None, dt.datetime(2026, 2, 9))]
    clicks = spark.createDataFrame(rows, UNLABELLED_SCHEMA)
    out = features_final(clicks, keep_before=["click_id"]).orderBy("click_id").collect()
    assert [r.os_clicks for r in out] == [None, None, 1]
    assert [r.app_os_comb_clicks for r in out] == [None, None, 1]
    assert [r.app_clicks for r in out] == [3, 3, 3]
    for method in ["join", "window"]:
        sized = group_size(clicks, {"n": ["os"]}, method=method).orderBy("click_id").collect()
        assert [r.n for r in sized] == [None, None, 1]


def test_counts_do_not_wrap_unless_asked(spark):
    clicks = spark.range(65536).select(
        F.col("id").alias("click_id"), F.lit(7).cast("long").alias("ip"), F.lit(1).cast("long").alias("app"),
        F.lit(1).cast("long").alias("device"), F.lit(1).cast("long").alias("os"),
        F.lit(1).cast("long").alias("channel"), F.lit("2026-02-09 00:00:00").cast("timestamp_ntz").alias("click_time"),
    )
    true_counts = features_final(clicks).select("ip_clicks").distinct().collect()
    wrapped = features_final(clicks, wrap_counts=True).select("ip_clicks").distinct().collect()
    assert [r[0] for r in true_counts] == [65536]
    assert [r[0] for r in wrapped] == [0]
