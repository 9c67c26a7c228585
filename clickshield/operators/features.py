"""The three feature sets: final (production), exploratory (notebook) and raw ids.

Every count is taken over the whole input DataFrame handed in, includes the
row itself and every repeat of it, and has no time bound.  Scoring therefore
counts over its own batch only, and training counts over all labelled rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickshield.config import EXPLORATORY_FEATURES, FINAL_COUNTS, FINAL_FEATURES, RAW_IDS
from clickshield.functions.calendar import calendar_parts, clock_parts
from clickshield.functions.numeric import wrap_unsigned
from clickshield.operators.counts import attach_count_tables, attach_table, roll_up
from clickshield.operators.timeline import neighbours

# Final-feature counts grouped by the finest key tuple they roll up from.
FINAL_COUNT_TABLES = [
    (["ip", "app"], {"ip_clicks": ["ip"], "ip_app_comb_clicks": ["ip", "app"]}),
    (["app", "device"], {
        "app_clicks": ["app"],
        "device_clicks": ["device"],
        "app_device_comb_clicks": ["app", "device"],
    }),
    (["app", "os"], {"os_clicks": ["os"], "app_os_comb_clicks": ["app", "os"]}),
]

_EXPLORATORY_COUNT_TABLES = [
    (["ip", "app", "os"], {
        "ip_clickcount": ["ip"],
        "ip_app_count": ["ip", "app"],
        "ip_app_os_count": ["ip", "app", "os"],
    }),
    (["ip", "day", "hour"], {"ip_tcount": ["ip", "day", "hour"]}),
]


def select_features(df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` columns in front of ``features`` and nothing else, in that order."""
    return df.select(*keep, *features)


def features_final(
    clicks: DataFrame,
    keep_before: Sequence[str] = (),
    keep_after: Sequence[str] = (),
    wrap_counts: bool = False,
    source: DataFrame | None = None,
) -> DataFrame:
    """The 14 final features of each click, in model order.

    ``keep_before`` / ``keep_after`` carry extra input columns around the
    features (the label for training; ``click_id, ip`` and ``click_time`` for
    scoring).  With ``wrap_counts`` the seven counts are narrowed to unsigned
    16 bits, wrapping on overflow, for consumers that store counts in 16 bits.
    Counts are taken over ``source`` when given, else over ``clicks``.
    """
    parts = calendar_parts("click_time")
    df = clicks
    for name, expr in parts.items():
        df = df.withColumn(name, expr)
    df = attach_count_tables(df, FINAL_COUNT_TABLES, source=source)
    if wrap_counts:
        for c in FINAL_COUNTS:
            df = df.withColumn(c, wrap_unsigned(c, 16))
    return df.select(*keep_before, *FINAL_FEATURES, *keep_after)


def features_from_counts(clicks: DataFrame, tables: Sequence[DataFrame], keep_after: Sequence[str] = ()) -> DataFrame:
    """The 14 final features with counts from ``tables``: for each of ``FINAL_COUNT_TABLES``, its tuples' counts."""
    df = clicks.withColumns(calendar_parts("click_time"))
    for table, (keys, counts) in zip(tables, FINAL_COUNT_TABLES):
        df = attach_table(df, roll_up(table, keys, counts), keys)
    return df.select(*FINAL_FEATURES, *keep_after)


def features_exploratory(clicks: DataFrame, keep_after: Sequence[str] = ()) -> DataFrame:
    """The 12 exploratory features: raw ids, clock parts and four counts of non-null channel."""
    df = clicks
    for name, expr in clock_parts("click_time").items():
        df = df.withColumn(name, expr)
    df = attach_count_tables(df, _EXPLORATORY_COUNT_TABLES, value="channel")
    return df.select(*EXPLORATORY_FEATURES, *keep_after)


def features_raw(clicks: DataFrame, keep_after: Sequence[str] = ()) -> DataFrame:
    """Baseline features: the four raw ids only."""
    return clicks.select(*RAW_IDS, *keep_after)


USER = ["ip", "device", "os"]


def click_gaps(clicks: DataFrame) -> DataFrame:
    """Per click, the seconds since and until its user's neighbouring clicks, and how many share its instant.

    A user is one address, device and OS.  Clicks that lack one of these, or a
    time, belong to no user and get nulls.  Scripts that click show in short, even gaps.
    """
    keys = [*USER, "click_time"]
    instants = drop_null_rows(clicks, keys).groupBy(*keys).agg(F.count("*").alias("same_instant_clicks"))
    found = clicks.select("click_id", *keys).join(neighbours(instants, USER, "click_time"), keys, "left")

    def seconds(start: str, end: str) -> Column:
        return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1_000_000.0)

    return found.select("click_id", seconds("previous", "click_time").alias("seconds_since_previous"),
                        seconds("click_time", "next").alias("seconds_to_next"), "same_instant_clicks")


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where none of ``columns`` is null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
