"""Reports and metrics against their SQL statements, plus hand-worked metric cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickshield.operators import metrics
from clickshield.operators.ranking import global_rank
from clickshield.plans import reports as q
from clickshield.sources.tables import labelled_clicks
from tests.conftest import assert_matches_sql, duck_rows

CASES = [
    ("ips_to_block", q.IPS_TO_BLOCK_SQL),
    ("hard_label_auc", q.HARD_LABEL_AUC_SQL),
    ("confusion_metrics", q.CONFUSION_METRICS_SQL),
    ("score_auc", q.SCORE_AUC_SQL),
    ("top_click_ips", q.TOP_CLICK_IPS_SQL),
    ("click_quality_report", q.CLICK_QUALITY_REPORT_SQL),
    ("duplicate_click_report", q.DUPLICATE_CLICK_REPORT_SQL),
    ("attribution_delay_profile", q.ATTRIBUTION_DELAY_PROFILE_SQL),
    ("feature_drift_report", q.FEATURE_DRIFT_REPORT_SQL),
    ("block_rule_backtest", q.BLOCK_RULE_BACKTEST_SQL),
    ("block_list_history", q.BLOCK_LIST_HISTORY_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, small, name, sql):
    assert_matches_sql(getattr(q, name)(spark, small), sql, small)


def test_hand_worked_metrics(spark):
    # Made-up labels and predictions with a known confusion matrix.
    pairs = spark.createDataFrame(
        list(zip([1, 1, 1, 0, 0, 0, 0, 0], [1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1.0])),
        "is_attributed long, prediction double",
    )
    auc = metrics.hard_label_auc(pairs).first()
    assert (auc.tp, auc.fn, auc.tn, auc.fp) == (2, 1, 4, 1)
    assert round(auc.auc, 6) == 0.733333
    assert metrics.confusion_metrics(pairs).first().accuracy == 0.75
    one_class = pairs.where("is_attributed = 0")
    assert metrics.hard_label_auc(one_class).first().auc is None


def test_ranking_auc_against_brute_force(spark):
    rows = [(i % 3 == 0 and 1 or 0, float((i * 7) % 11)) for i in range(200)]
    df = spark.createDataFrame(rows, "is_attributed long, s double")
    got = metrics.ranking_auc(df, "s", buckets=8).first()
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    assert got.positives == len(pos) and got.negatives == len(neg)
    assert abs(got.auc - wins / (len(pos) * len(neg))) < 1e-12


def test_global_rank_matches_a_sort(spark):
    df = spark.range(5000).select(((F.col("id") * 7919) % 5000).alias("v")).repartition(6)
    ranked = global_rank(df, [F.col("v").desc()]).collect()
    assert sorted((r["rank"], r["v"]) for r in ranked) == [(i + 1, 4999 - i) for i in range(5000)]


def test_heavy_hitters_bounds(spark, medium):
    clicks = labelled_clicks(spark, medium)
    n = clicks.count()
    got = {r.ip: r.est_clicks for r in q.approx_top_ips(spark, medium).collect()}
    truth = {r.ip: r["count"] for r in clicks.groupBy("ip").count().collect()}
    for ip, c in truth.items():
        if c > 0.01 * n:
            assert ip in got
        if c <= 0.005 * n:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - truth[ip]) <= 0.001 * n


def test_profile_tables(spark, small):
    prof = q.profile_tables(spark, small)
    rows = {(r.table, r.position): r for r in prof.collect()}
    want = duck_rows("SELECT count(*) AS n, count(*) - count(os) AS os_nulls FROM train_clicks", small)
    assert rows[("train_clicks", 4)].column == "os"
    assert rows[("train_clicks", 4)].rows == int(want.n[0])
    assert rows[("train_clicks", 4)].nulls == int(want.os_nulls[0])
    assert rows[("train_clicks", 6)].type == "timestamp_ntz"
    assert rows[("uploads", 3)].type == "string"
