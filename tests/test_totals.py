"""Running totals that are replaced bucket by bucket."""

import os

import pytest

from clickshield.streaming import totals
from clickshield.streaming.totals import RunningTotals

KEYS = {"name": "string", "value": "long"}


def state(table):
    return {(row["name"], row["value"]): (row["clicks"], row["sold"]) for row in table.current().collect()}


def changes(spark, *rows):
    return spark.createDataFrame(rows, "name string, value long, clicks long, sold long")


def test_every_batch_is_added_once_and_touches_its_own_buckets(spark, tmp_path):
    table = RunningTotals(spark, str(tmp_path), KEYS, ["clicks", "sold"], buckets=16)
    assert state(table) == {}
    table.add(changes(spark, ("a", 1, 2, 0), ("a", 1, 1, 1), ("b", None, 5, 0), (None, 3, 1, 1)), 0)
    expected = {("a", 1): (3, 1), ("b", None): (5, 0), (None, 3): (1, 1)}
    assert state(table) == expected
    files = {str(path) for path in tmp_path.glob("rows/*/*/*.parquet")}
    again = RunningTotals(spark, str(tmp_path), KEYS, ["clicks", "sold"], buckets=4)  # the table keeps its 16 buckets
    again.add(changes(spark, ("a", 1, -3, -1)), 1)
    assert state(again) == {key: value for key, value in expected.items() if key != ("a", 1)}
    assert len({str(path) for path in tmp_path.glob("rows/*/*/*.parquet")} - files) == 1
    again.add(changes(spark, ("a", 1, -3, -1)), 1)  # repeated after a stop
    again.add(changes(spark), 2)
    again.add(changes(spark, ("a", 1, 4, 0)), 3)
    assert state(again) == expected | {("a", 1): (4, 0)}


def test_a_stop_before_publishing_leaves_the_last_totals(spark, tmp_path, monkeypatch):
    table = RunningTotals(spark, str(tmp_path), KEYS, ["clicks", "sold"], buckets=2)
    for batch in range(3):
        with monkeypatch.context() as patch:
            patch.setattr(totals, "write_batch", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
            with pytest.raises(RuntimeError):
                table.add(changes(spark, ("a", 1, 1, 0), ("b", 2, 1, 0)), batch)
        assert state(table) == ({("a", 1): (batch, 0), ("b", 2): (batch, 0)} if batch else {})
        table.add(changes(spark, ("a", 1, 1, 0), ("b", 2, 1, 0)), batch)
        assert state(table) == {("a", 1): (batch + 1, 0), ("b", 2): (batch + 1, 0)}
    assert len(os.listdir(tmp_path / "published")) >= 3
