"""Features over time: against plain versions with one busy key, and however a feed is cut or ordered."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clickshield.operators.features import click_gaps
from clickshield.operators.timeline import running_totals, trailing_counts
from clickshield.plans import features as q
from clickshield.sources.tables import UNLABELLED_SCHEMA
from tests.conftest import assert_matches_sql

START = dt.datetime(2026, 2, 14)
HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def busy():
    # Made-up clicks: one user has most of them; times tie, and some fields are null.
    draw = random.Random(2)
    return [(i, draw.choice([1, 1, 1, 1, 2, None]), draw.randrange(3), 1, draw.choice([1, 1, 1, None]), 5,
             None if i == 7 else START + dt.timedelta(microseconds=draw.randrange(300) * 700_000_000)) for i in range(900)]


def test_neighbours_of_a_busy_user(spark, busy):
    found = {r.click_id: tuple(r)[1:] for r in click_gaps(spark.createDataFrame(busy, UNLABELLED_SCHEMA)).collect()}
    for click, ip, _, device, os, _, time in busy:
        if None in (ip, os, time):
            assert found[click] == (None, None, None)
            continue
        own = [b[6] for b in busy if (b[1], b[3], b[4]) == (ip, device, os) and b[6]]
        before, after = [t for t in own if t < time], [t for t in own if t > time]
        assert found[click] == ((time - max(before)).total_seconds() if before else None,
                                (min(after) - time).total_seconds() if after else None, own.count(time))


def test_totals_and_trailing_counts_of_a_busy_key(spark, busy):
    clicks = spark.createDataFrame(busy, UNLABELLED_SCHEMA)
    totals = running_totals(clicks.selectExpr("ip", "click_time", "1 as n").dropna(), ["ip"], "click_time", "n").collect()
    assert len(totals) == len({(b[1], b[6]) for b in busy if b[1] and b[6]})
    assert all(r.n == sum(b[1] == r.ip and b[6] is not None and b[6] <= r.click_time for b in busy) for r in totals)
    groups = {"one": ["ip"], "two": ["app", "os"]}
    for r in trailing_counts(clicks, clicks, "click_id", groups, "click_time", 7).collect():
        click = busy[r.click_id]
        for name, keys in (("one", [1]), ("two", [2, 4])):
            own = [click[k] for k in keys]
            expected = None if None in own or click[6] is None else sum(
                [b[k] for k in keys] == own and b[6] is not None and click[6] - 7 * HOUR < b[6] <= click[6] for b in busy)
            assert r[name] == expected


def test_gap_features_match_sql(spark, small):
    assert_matches_sql(q.click_gap_features(spark, small), q.CLICK_GAP_FEATURES_SQL, small)
