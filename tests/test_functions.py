"""Column functions against plain Python over many random values."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clickshield.functions.calendar import calendar_parts, clock_parts, event_time, parse_click_time, wall_clock
from clickshield.functions.numeric import round_half_even, wrap_unsigned


def _random_times(n: int, seed: int = 11) -> list[dt.datetime]:
    rng = random.Random(seed)
    start = dt.datetime(1999, 1, 1)
    return [start + dt.timedelta(seconds=rng.randrange(0, 40 * 366 * 86400)) for _ in range(n)]


def test_calendar_and_clock_parts_match_python(spark):
    times = _random_times(3000) + [dt.datetime(2016, 12, 31, 23, 59, 59), dt.datetime(2017, 11, 6, 0, 0, 0)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i long, t timestamp_ntz")
    parts = {**calendar_parts("t"), **clock_parts("t")}
    out = df.select("i", *[e.alias(n) for n, e in parts.items()], wall_clock(event_time("t")).alias("back")).collect()
    for r in out:
        t = times[r.i]
        assert (r.hour, r.dow, r.doy) == (t.hour, t.weekday(), t.timetuple().tm_yday)
        assert (r.day, r.minute, r.second) == (t.day, t.minute, t.second)
        assert r.back == t


def test_wrapping_and_rounding_match_python(spark):
    rng = random.Random(5)
    values = [rng.randrange(0, 1 << 40) for _ in range(2000)] + [65535, 65536, 80000]
    df = spark.createDataFrame([(v,) for v in values], "v long")
    got = [r[0] for r in df.select(wrap_unsigned("v", 16)).collect()]
    assert got == [v % 65536 for v in values]
    halves = spark.createDataFrame([(x,) for x in (0.5, 1.5, 2.5, -0.5, 0.49)], "x double")
    assert [r[0] for r in halves.select(round_half_even("x")).collect()] == [0.0, 2.0, 2.0, -0.0, 0.0]


def test_click_time_text_parsing(spark):
    texts = ["2017-11-06 4:32:21", "2017-11-06 14:32:21 UTC", " 2017-11-06 14:32:21 ", "2017-02-30 10:00:00", "nonsense"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_click_time(F.col("s"))).collect()]
    assert got[:3] == [dt.datetime(2017, 11, 6, 4, 32, 21), dt.datetime(2017, 11, 6, 14, 32, 21), dt.datetime(2017, 11, 6, 14, 32, 21)]
    assert got[3:] == [None, None]
