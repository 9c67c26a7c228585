"""The day-by-day backtest: sizes, and no influence of later clicks on a day's model."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickshield.config import FINAL_FEATURES, TRAINING_REQUIRED
from clickshield.operators import sampling
from clickshield.operators.counts import add_tuple_counts, tuple_counts
from clickshield.operators.features import FINAL_COUNT_TABLES, features_final, features_from_counts
from clickshield.operators.sampling import counted_rows, sample_counted, sample_exact
from clickshield.plans.backtest import backtest_days
from clickshield.sources.tables import labelled_clicks


def test_later_clicks_leave_a_day_as_it_is(spark, small):
    clicks = labelled_clicks(spark, small)
    rows = backtest_days(clicks).sort("test_day").collect()
    days = clicks.dropna(subset=TRAINING_REQUIRED).groupBy(F.to_date("click_time").alias("day")).agg(
        F.count("*").alias("n"), F.sum("is_attributed").alias("p")).sort("day").collect()
    assert [(r.test_day, r.train_rows, r.test_rows, r.test_downloads) for r in rows] == [
        (d.day, 2 * sum(e.p for e in days[:i]), d.n, d.p) for i, d in enumerate(days) if i]
    last = F.to_date("click_time") >= rows[-1].test_day
    changed = clicks.where(~last).unionByName(clicks.where(last).withColumn("is_attributed", 1 - F.col("is_attributed")))
    again = backtest_days(changed).sort("test_day").collect()
    assert again[:-1] == rows[:-1] and again[-1].train_rows == rows[-1].train_rows
    assert backtest_days(clicks.where("is_attributed = 0")).where("train_rows > 0 or auc is not null").isEmpty()


def test_added_counts_equal_counts_of_all_rows(spark, small):
    clicks = labelled_clicks(spark, small)
    parts = clicks.where("ip % 3 = 0"), clicks.where("ip % 3 <> 0")
    tables = [add_tuple_counts(*(tuple_counts(part, keys) for part in parts), keys) for keys, _ in FINAL_COUNT_TABLES]
    found, expected = features_from_counts(clicks, tables), features_final(clicks).select(FINAL_FEATURES)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_rows_are_counted_once_for_all_days(spark, small, monkeypatch):
    clicks = labelled_clicks(spark, small).dropna(subset=TRAINING_REQUIRED).select(TRAINING_REQUIRED)
    clicks = clicks.unionByName(clicks.limit(500))
    stored = counted_rows(clicks, clicks.count())
    drawn, expected = sample_counted(stored, clicks.columns, 700, clicks.count(), 3, "test"), sample_exact(clicks, 700, 3, "test")
    assert drawn.count() == 700 and drawn.exceptAll(expected).isEmpty()
    counts = []
    monkeypatch.setattr(sampling, "counted_rows", lambda *args: counts.append(args) or counted_rows(*args))
    assert backtest_days(labelled_clicks(spark, small)).where("train_rows > 0").count() > 1
    assert not counts  # no day's sample counts all earlier rows again
