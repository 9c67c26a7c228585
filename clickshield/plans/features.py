"""Named feature queries over the stored click tables."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshield.config import FINAL_FEATURES, LABEL
from clickshield.functions.calendar import calendar_parts as _calendar
from clickshield.functions.calendar import clock_parts as _clock
from clickshield.operators import features as feat
from clickshield.operators.counts import count_by_key, count_by_pair, count_non_null, group_size
from clickshield.sources.tables import labelled_clicks, training_table as _training_table, unlabelled_clicks


def _count(key: str) -> str:
    return f"CASE WHEN {key} IS NULL THEN NULL ELSE count(*) OVER (PARTITION BY {key}) END"


def _pair(a: str, b: str) -> str:
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
            f"ELSE count(*) OVER (PARTITION BY {a}, {b}) END")


_FINAL_SELECT = f"""
       CAST(hour(click_time) AS BIGINT) AS hour,
       CAST(isodow(click_time) - 1 AS BIGINT) AS dow,
       CAST(dayofyear(click_time) AS BIGINT) AS doy,
       CAST({_count('ip')} AS BIGINT) AS ip_clicks,
       CAST({_count('app')} AS BIGINT) AS app_clicks,
       CAST({_count('os')} AS BIGINT) AS os_clicks,
       CAST({_count('device')} AS BIGINT) AS device_clicks,
       CAST({_pair('app', 'device')} AS BIGINT) AS app_device_comb_clicks,
       CAST({_pair('ip', 'app')} AS BIGINT) AS ip_app_comb_clicks,
       CAST({_pair('app', 'os')} AS BIGINT) AS app_os_comb_clicks"""


def features_final_train(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 final features of every labelled click, counted over the whole table, with its label."""
    return feat.features_final(labelled_clicks(spark, folder), keep_after=[LABEL])


FEATURES_FINAL_TRAIN_SQL = f"""
SELECT app, device, os, channel,{_FINAL_SELECT},
       is_attributed
FROM train_clicks
"""


def features_final_score(spark: SparkSession, folder: str) -> DataFrame:
    """The 14 final features of a scoring batch counted over that batch alone."""
    return feat.features_final(
        unlabelled_clicks(spark, folder), keep_before=["click_id", "ip"], keep_after=["click_time"]
    )


FEATURES_FINAL_SCORE_SQL = f"""
SELECT click_id, ip, app, device, os, channel,{_FINAL_SELECT},
       click_time
FROM test_clicks
"""


def features_final_wrapped(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring features with the seven counts narrowed to unsigned 16 bits (wrapping), for 16-bit consumers."""
    return feat.features_final(
        unlabelled_clicks(spark, folder),
        keep_before=["click_id", "ip"],
        keep_after=["click_time"],
        wrap_counts=True,
    )


FEATURES_FINAL_WRAPPED_SQL = f"""
SELECT click_id, ip, app, device, os, channel, hour, dow, doy,
       CAST(ip_clicks % 65536 AS BIGINT) AS ip_clicks,
       CAST(app_clicks % 65536 AS BIGINT) AS app_clicks,
       CAST(os_clicks % 65536 AS BIGINT) AS os_clicks,
       CAST(device_clicks % 65536 AS BIGINT) AS device_clicks,
       CAST(app_device_comb_clicks % 65536 AS BIGINT) AS app_device_comb_clicks,
       CAST(ip_app_comb_clicks % 65536 AS BIGINT) AS ip_app_comb_clicks,
       CAST(app_os_comb_clicks % 65536 AS BIGINT) AS app_os_comb_clicks,
       click_time
FROM ({FEATURES_FINAL_SCORE_SQL}) f
"""


def features_exploratory(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 exploratory features of every labelled click, with its label."""
    return feat.features_exploratory(labelled_clicks(spark, folder), keep_after=[LABEL])


def _channels(keys: str) -> str:
    nulls = " OR ".join(f"{k} IS NULL" for k in keys.split(", "))
    return f"CASE WHEN {nulls} THEN NULL ELSE count(channel) OVER (PARTITION BY {keys}) END"


FEATURES_EXPLORATORY_SQL = f"""
SELECT app, device, os, channel, day, hour, minute, second,
       CAST({_channels('ip')} AS BIGINT) AS ip_clickcount,
       CAST({_channels('ip, day, hour')} AS BIGINT) AS ip_tcount,
       CAST({_channels('ip, app')} AS BIGINT) AS ip_app_count,
       CAST({_channels('ip, app, os')} AS BIGINT) AS ip_app_os_count,
       is_attributed
FROM (SELECT *,
             CAST(day(click_time) AS BIGINT) AS day,
             CAST(hour(click_time) AS BIGINT) AS hour,
             CAST(minute(click_time) AS BIGINT) AS minute,
             CAST(floor(second(click_time)) AS BIGINT) AS second
      FROM train_clicks) t
"""


def features_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The four raw ids of every labelled click, with its label."""
    return feat.features_raw(labelled_clicks(spark, folder), keep_after=[LABEL])


FEATURES_RAW_SQL = "SELECT app, device, os, channel, is_attributed FROM train_clicks"


def key_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tables for ip, app, os and device, stacked as (key_name, key_value, clicks)."""
    clicks = labelled_clicks(spark, folder)
    parts = [
        count_by_key(clicks, k, "clicks").select(
            F.lit(k).alias("key_name"), F.col(k).alias("key_value"), "clicks"
        )
        for k in ["ip", "app", "os", "device"]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


KEY_CLICK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{k}' AS key_name, {k} AS key_value, CAST(count(*) AS BIGINT) AS clicks "
    f"FROM train_clicks WHERE {k} IS NOT NULL GROUP BY {k}"
    for k in ["ip", "app", "os", "device"]
)

_PAIRS = [("app_device", "app", "device"), ("ip_app", "ip", "app"), ("app_os", "app", "os")]


def pair_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tables for the pairs app-device, ip-app and app-os."""
    clicks = labelled_clicks(spark, folder)
    out = None
    for name, a, b in _PAIRS:
        part = count_by_pair(clicks, a, b, "clicks").select(
            F.lit(name).alias("pair"), F.col(a).alias("first"), F.col(b).alias("second"), "clicks"
        )
        out = part if out is None else out.unionByName(part)
    return out


PAIR_CLICK_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS pair, {a} AS first, {b} AS second, CAST(count(*) AS BIGINT) AS clicks "
    f"FROM train_clicks WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"
    for n, a, b in _PAIRS
)

_EXPLORATORY_GROUPS = [
    ("ip", ["ip"]),
    ("ip_day_hour", ["ip", "day", "hour"]),
    ("ip_app", ["ip", "app"]),
    ("ip_app_os", ["ip", "app", "os"]),
]
_ALL_GROUP_COLUMNS = ["ip", "day", "hour", "app", "os"]


def channel_counts_exploratory(spark: SparkSession, folder: str) -> DataFrame:
    """The non-null channel count tables behind the exploratory features."""
    clicks = labelled_clicks(spark, folder)
    parts = _clock("click_time")
    clicks = clicks.select("ip", "app", "os", "channel", parts["day"].alias("day"), parts["hour"].alias("hour"))
    out = None
    for name, keys in _EXPLORATORY_GROUPS:
        part = count_non_null(clicks, keys, "channel", "channels").select(
            F.lit(name).alias("grouping"),
            *[(F.col(c) if c in keys else F.lit(None).cast("long")).alias(c) for c in _ALL_GROUP_COLUMNS],
            "channels",
        )
        out = part if out is None else out.unionByName(part)
    return out


def _channel_group_sql(name: str, keys: list[str]) -> str:
    cols = ", ".join(c if c in keys else f"CAST(NULL AS BIGINT) AS {c}" for c in _ALL_GROUP_COLUMNS)
    where = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    return (f"SELECT '{name}' AS grouping, {cols}, CAST(count(channel) AS BIGINT) AS channels "
            f"FROM t WHERE {where} GROUP BY {', '.join(keys)}")


CHANNEL_COUNTS_EXPLORATORY_SQL = (
    "WITH t AS (SELECT ip, app, os, channel, CAST(day(click_time) AS BIGINT) AS day, "
    "CAST(hour(click_time) AS BIGINT) AS hour FROM train_clicks) "
    + " UNION ALL ".join(_channel_group_sql(n, k) for n, k in _EXPLORATORY_GROUPS)
)


def click_group_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each scoring click's address, address-app and address-app-os groups."""
    clicks = unlabelled_clicks(spark, folder)
    sized = group_size(
        clicks, {"ip_rows": ["ip"], "ip_app_rows": ["ip", "app"], "ip_app_os_rows": ["ip", "app", "os"]}
    )
    return sized.select("click_id", "ip_rows", "ip_app_rows", "ip_app_os_rows")


CLICK_GROUP_SIZES_SQL = f"""
SELECT click_id,
       CAST({_count('ip')} AS BIGINT) AS ip_rows,
       CAST({_pair('ip', 'app')} AS BIGINT) AS ip_app_rows,
       CAST(CASE WHEN ip IS NULL OR app IS NULL OR os IS NULL THEN NULL
            ELSE count(*) OVER (PARTITION BY ip, app, os) END AS BIGINT) AS ip_app_os_rows
FROM test_clicks
"""


def calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, day of week (Monday = 0) and day of year of each scoring click."""
    clicks = unlabelled_clicks(spark, folder)
    parts = _calendar("click_time")
    return clicks.select("click_id", *[parts[c].alias(c) for c in ["hour", "dow", "doy"]])


CALENDAR_PARTS_SQL = """
SELECT click_id, CAST(hour(click_time) AS BIGINT) AS hour,
       CAST(isodow(click_time) - 1 AS BIGINT) AS dow,
       CAST(dayofyear(click_time) AS BIGINT) AS doy
FROM test_clicks
"""


def clock_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Day of month, hour, minute and second of each scoring click."""
    clicks = unlabelled_clicks(spark, folder)
    parts = _clock("click_time")
    return clicks.select("click_id", *[parts[c].alias(c) for c in ["day", "hour", "minute", "second"]])


CLOCK_PARTS_SQL = """
SELECT click_id, CAST(day(click_time) AS BIGINT) AS day, CAST(hour(click_time) AS BIGINT) AS hour,
       CAST(minute(click_time) AS BIGINT) AS minute, CAST(floor(second(click_time)) AS BIGINT) AS second
FROM test_clicks
"""


def training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rows fit to train on: 14 features as longs and the label as a double."""
    features = feat.features_final(labelled_clicks(spark, folder), keep_after=[LABEL])
    return _training_table(feat.drop_null_rows(features, [*FINAL_FEATURES, LABEL]))


TRAINING_TABLE_SQL = (
    f"SELECT {', '.join(FINAL_FEATURES)}, CAST(is_attributed AS DOUBLE) AS is_attributed "
    f"FROM ({FEATURES_FINAL_TRAIN_SQL}) f WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in [*FINAL_FEATURES, LABEL])
)


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each scoring click's 14 final features packed into one vector, exposed as an array."""
    features = features_final_score(spark, folder)
    assembler = VectorAssembler(inputCols=FINAL_FEATURES, outputCol="_vec", handleInvalid="skip")
    return assembler.transform(features).select("click_id", vector_to_array("_vec").alias("features"))


FEATURE_VECTORS_SQL = (
    "SELECT click_id, [" + ", ".join(f"CAST({c} AS DOUBLE)" for c in FINAL_FEATURES) + "] AS features "
    f"FROM ({FEATURES_FINAL_SCORE_SQL}) f WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in FINAL_FEATURES)
)


def ip16_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring addresses that would merge if narrowed to 16 bits."""
    per_ip = (
        unlabelled_clicks(spark, folder)
        .where(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    return (
        per_ip.groupBy(F.pmod("ip", F.lit(65536)).alias("ip16"))
        .agg(F.count(F.lit(1)).cast("long").alias("addresses"), F.sum("clicks").cast("long").alias("clicks"))
        .where(F.col("addresses") >= 2)
    )


IP16_COLLISIONS_SQL = """
SELECT ip % 65536 AS ip16, CAST(count(DISTINCT ip) AS BIGINT) AS addresses, CAST(count(*) AS BIGINT) AS clicks
FROM test_clicks WHERE ip IS NOT NULL
GROUP BY ip % 65536 HAVING count(DISTINCT ip) >= 2
"""


def click_gap_features(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds between each scoring click and its user's neighbouring clicks, which expose automated clicking."""
    return feat.click_gaps(unlabelled_clicks(spark, folder))


CLICK_GAP_FEATURES_SQL = """
WITH i AS (
  SELECT ip, device, os, click_time, count(*) AS n, lag(click_time) OVER w AS before, lead(click_time) OVER w AS after
  FROM test_clicks WHERE ip IS NOT NULL AND device IS NOT NULL AND os IS NOT NULL AND click_time IS NOT NULL
  GROUP BY ip, device, os, click_time WINDOW w AS (PARTITION BY ip, device, os ORDER BY click_time))
SELECT t.click_id, CAST(epoch_us(t.click_time) - epoch_us(i.before) AS DOUBLE) / 1000000 AS seconds_since_previous,
       CAST(epoch_us(i.after) - epoch_us(t.click_time) AS DOUBLE) / 1000000 AS seconds_to_next, i.n AS same_instant_clicks
FROM test_clicks t LEFT JOIN i USING (ip, device, os, click_time)
"""
