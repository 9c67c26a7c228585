"""Named reports: block lists, model scores, data-quality checks and table profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshield.config import FINAL_FEATURES, LABEL, LABELLED_COLUMNS
from clickshield.operators import blocking, distributions, metrics, quality
from clickshield.plans import features
from clickshield.sources.tables import labelled_clicks, read_table, unlabelled_clicks

PROFILED_TABLES = ["train_clicks", "test_clicks", "click_feed", "uploads", "upload_lines"]


def stand_in_prediction() -> F.Column:
    """A fixed rule standing in for a model where a query checks the plumbing around predictions."""
    return F.when(F.col("app") < 20, F.lit(1.0)).otherwise(F.lit(0.0))


def ips_to_block(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every scoring address by clicks predicted not to download and flag those to block."""
    scored = unlabelled_clicks(spark, folder).withColumn("prediction", stand_in_prediction())
    return blocking.ips_to_block(scored)


IPS_TO_BLOCK_SQL = """
WITH s AS (
  SELECT ip, CAST(count(*) AS BIGINT) AS clicks,
         CAST(sum(CASE WHEN app < 20 THEN 1 ELSE 0 END) AS BIGINT) AS predicted_downloads
  FROM test_clicks GROUP BY ip)
SELECT CAST(row_number() OVER (ORDER BY clicks - predicted_downloads DESC, ip ASC NULLS LAST) AS BIGINT) AS rank,
       ip, clicks, predicted_downloads,
       CAST(clicks - predicted_downloads AS DOUBLE) / clicks AS suspicious_share,
       clicks >= 10 AND CAST(clicks - predicted_downloads AS DOUBLE) / clicks >= 0.9 AS block
FROM s
"""


def _labelled_with_stand_in(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_clicks(spark, folder).where(F.col(LABEL).isNotNull()).withColumn(
        "prediction", stand_in_prediction()
    )


def hard_label_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Hard-label AUC (balanced accuracy) of the stand-in prediction on labelled clicks."""
    return metrics.hard_label_auc(_labelled_with_stand_in(spark, folder))


_CONFUSION = """
WITH c AS (
  SELECT CAST(sum(CASE WHEN is_attributed = 1 AND app < 20 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(sum(CASE WHEN is_attributed = 0 AND app < 20 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(sum(CASE WHEN is_attributed = 0 AND NOT app < 20 THEN 1 ELSE 0 END) AS BIGINT) AS tn,
         CAST(sum(CASE WHEN is_attributed = 1 AND NOT app < 20 THEN 1 ELSE 0 END) AS BIGINT) AS fn
  FROM train_clicks WHERE is_attributed IS NOT NULL)
"""

HARD_LABEL_AUC_SQL = _CONFUSION + """
SELECT tp, fn, tn, fp,
       CASE WHEN tp + fn = 0 OR tn + fp = 0 THEN NULL
            ELSE (tp / (tp + fn) + tn / (tn + fp)) / 2 END AS auc
FROM c
"""


def confusion_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix, accuracy, precision, recall and F1 of the stand-in prediction."""
    return metrics.confusion_metrics(_labelled_with_stand_in(spark, folder))


CONFUSION_METRICS_SQL = _CONFUSION + """
SELECT tp, fp, tn, fn,
       CASE WHEN tp + fp + tn + fn = 0 THEN NULL ELSE (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN NULL ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""


def score_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking AUC of the stand-in score ``-app`` on labelled clicks, ties counted one half."""
    clicks = labelled_clicks(spark, folder).withColumn("score", -F.col("app"))
    return metrics.ranking_auc(clicks, "score")


SCORE_AUC_SQL = """
WITH l AS (SELECT -app AS s, is_attributed AS y FROM train_clicks WHERE is_attributed IS NOT NULL AND app IS NOT NULL),
     p AS (SELECT s, count(*) AS n FROM l WHERE y = 1 GROUP BY s),
     q AS (SELECT s, count(*) AS n FROM l WHERE y <> 1 GROUP BY s),
     w AS (SELECT sum(p.n * q.n * CASE WHEN p.s > q.s THEN 1.0 WHEN p.s = q.s THEN 0.5 ELSE 0 END) AS wins
           FROM p CROSS JOIN q)
SELECT CAST((SELECT count(*) FROM l WHERE y = 1) AS BIGINT) AS positives,
       CAST((SELECT count(*) FROM l WHERE y <> 1) AS BIGINT) AS negatives,
       CASE WHEN (SELECT count(*) FROM l WHERE y = 1) = 0 OR (SELECT count(*) FROM l WHERE y <> 1) = 0 THEN NULL
            ELSE CAST(wins AS DOUBLE) / ((SELECT count(*) FROM l WHERE y = 1) * (SELECT count(*) FROM l WHERE y <> 1))
       END AS auc
FROM w
"""


def top_click_ips(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 addresses with most labelled clicks, with their downloads."""
    return quality.top_keys(labelled_clicks(spark, folder), "ip", 100, label=LABEL)


TOP_CLICK_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY clicks DESC, ip ASC NULLS LAST) AS BIGINT) AS rank, ip, clicks, downloads
FROM (SELECT ip, CAST(count(*) AS BIGINT) AS clicks,
             CAST(sum(CASE WHEN is_attributed = 1 THEN 1 ELSE 0 END) AS BIGINT) AS downloads
      FROM train_clicks GROUP BY ip)
ORDER BY clicks DESC, ip ASC NULLS LAST LIMIT 100
"""


def approx_top_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses above 1% of labelled clicks with an estimated count, from one sketch pass."""
    return quality.heavy_hitters(labelled_clicks(spark, folder), "ip", 0.01)


def click_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each data-quality rule of the labelled clicks."""
    return quality.rule_breaks(labelled_clicks(spark, folder), quality.labelled_rules(), LABELLED_COLUMNS)


CLICK_QUALITY_REPORT_SQL = """
WITH r AS (
  SELECT
    sum(CASE WHEN ip IS NULL THEN 1 ELSE 0 END) AS null_ip,
    sum(CASE WHEN app IS NULL THEN 1 ELSE 0 END) AS null_app,
    sum(CASE WHEN device IS NULL THEN 1 ELSE 0 END) AS null_device,
    sum(CASE WHEN os IS NULL THEN 1 ELSE 0 END) AS null_os,
    sum(CASE WHEN channel IS NULL THEN 1 ELSE 0 END) AS null_channel,
    sum(CASE WHEN click_time IS NULL THEN 1 ELSE 0 END) AS null_click_time,
    sum(CASE WHEN is_attributed IS NULL THEN 1 ELSE 0 END) AS null_is_attributed,
    sum(CASE WHEN is_attributed IS NOT NULL AND is_attributed NOT IN (0, 1) THEN 1 ELSE 0 END) AS bad_label,
    sum(CASE WHEN attributed_time IS NOT NULL AND is_attributed = 0 THEN 1 ELSE 0 END) AS attributed_without_download,
    sum(CASE WHEN is_attributed = 1 AND attributed_time IS NULL THEN 1 ELSE 0 END) AS download_without_time,
    sum(CASE WHEN attributed_time < click_time THEN 1 ELSE 0 END) AS attributed_before_click,
    sum(CASE WHEN ip < 0 OR ip >= 4294967296 THEN 1 ELSE 0 END) AS ip_out_of_range,
    sum(CASE WHEN app < 0 OR app > 65535 OR device < 0 OR device > 65535 OR os < 0 OR os > 65535
              OR channel < 0 OR channel > 65535 THEN 1 ELSE 0 END) AS id_over_16_bits,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM train_clicks)) AS repeated_rows
  FROM train_clicks)
SELECT rule, CAST(COALESCE(rows, 0) AS BIGINT) AS rows FROM r
UNPIVOT (rows FOR rule IN (null_ip, null_app, null_device, null_os, null_channel, null_click_time,
  null_is_attributed, bad_label, attributed_without_download, download_without_time, attributed_before_click,
  ip_out_of_range, id_over_16_bits, repeated_rows))
"""


def duplicate_click_report(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled clicks that occur more than once, with their number of copies."""
    return quality.duplicate_rows(labelled_clicks(spark, folder))


DUPLICATE_CLICK_REPORT_SQL = f"""
SELECT {', '.join(LABELLED_COLUMNS)}, CAST(count(*) AS BIGINT) AS copies
FROM train_clicks GROUP BY ALL HAVING count(*) >= 2
"""


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Row count, column order, types and null counts of the five click tables."""
    out = None
    for name in PROFILED_TABLES:
        part = quality.profile(read_table(spark, folder, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def attribution_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How long after the click each app's downloads come, to check that attribution windows are consistent."""
    micros = F.timestamp_diff("MICROSECOND", F.col("click_time"), F.col("attributed_time"))
    downloads = labelled_clicks(spark, folder).where(F.col(LABEL) == 1).select("app", micros.alias("delay"))
    seconds = 1_000_000.0
    profile = downloads.groupBy("app").agg(
        F.count("*").alias("downloads"), F.count_if(F.col("delay").isNull()).alias("without_time"),
        F.count_if(F.col("delay") < 0).alias("before_click"), F.min("delay").alias("min"), F.max("delay").alias("max"))
    found = profile.join(distributions.quantiles(downloads, "app", "delay", {"median": 50, "p90": 90, "p99": 99}), "app", "left")
    return found.select("app", "downloads", "without_time", "before_click",
                        *[(F.col(c) / seconds).alias(f"{c}_delay") for c in ("min", "median", "p90", "p99", "max")])


ATTRIBUTION_DELAY_PROFILE_SQL = """
WITH d AS (SELECT app, CAST(epoch_us(attributed_time) - epoch_us(click_time) AS DOUBLE) / 1000000 AS delay
           FROM train_clicks WHERE is_attributed = 1)
SELECT app, count(*) AS downloads, count(*) - count(delay) AS without_time, count(*) FILTER (delay < 0) AS before_click,
       min(delay) AS min_delay, quantile_disc(delay, 0.5) AS median_delay, quantile_disc(delay, 0.9) AS p90_delay,
       quantile_disc(delay, 0.99) AS p99_delay, max(delay) AS max_delay
FROM d GROUP BY app
"""


def feature_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature of the scoring batch has moved from the training data."""
    found = distributions.compare_distributions(
        features.features_final_train(spark, folder), features.features_final_score(spark, folder), FINAL_FEATURES)
    return found.toDF("position", "feature", "train_rows", "score_rows", "train_median", "score_median", "distance")


FEATURE_DRIFT_REPORT_SQL = f"""
WITH t AS (UNPIVOT ({features.FEATURES_FINAL_TRAIN_SQL}) ON {", ".join(FINAL_FEATURES)} INTO NAME feature VALUE v),
     s AS (UNPIVOT ({features.FEATURES_FINAL_SCORE_SQL}) ON {", ".join(FINAL_FEATURES)} INTO NAME feature VALUE v),
     n AS (SELECT feature, v, sum(a) AS a, sum(b) AS b
           FROM (SELECT feature, v, 1 AS a, 0 AS b FROM t UNION ALL SELECT feature, v, 0, 1 FROM s) GROUP BY feature, v),
     c AS (SELECT feature, sum(a) OVER w / sum(a) OVER (PARTITION BY feature) AS a,
                  sum(b) OVER w / sum(b) OVER (PARTITION BY feature) AS b FROM n WINDOW w AS (PARTITION BY feature ORDER BY v))
SELECT CAST(list_position({FINAL_FEATURES}, feature) - 1 AS BIGINT) AS position, feature,
       (SELECT count(*) FROM t WHERE t.feature = c.feature) AS train_rows, (SELECT count(*) FROM s WHERE s.feature = c.feature) AS score_rows,
       (SELECT quantile_disc(v, 0.5) FROM t WHERE t.feature = c.feature) AS train_median,
       (SELECT quantile_disc(v, 0.5) FROM s WHERE s.feature = c.feature) AS score_median, max(abs(a - b)) AS distance
FROM c GROUP BY feature
"""


def block_rule_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What nine blocking rules, fed with one day's clicks, would have stopped and cost on the next."""
    clicks = labelled_clicks(spark, folder).select("ip", LABEL, F.to_date("click_time").alias("day"))
    return blocking.backtest_rules(clicks, "day", LABEL, [10, 100, 1000], [0.9, 0.99, 1.0])


BLOCK_RULE_BACKTEST_SQL = """
WITH i AS (SELECT CAST(click_time AS DATE) AS day, ip, count(*) AS clicks, count(*) FILTER (is_attributed = 1) AS downloads
           FROM train_clicks GROUP BY ALL),
     d AS (SELECT day, lag(day) OVER (ORDER BY day) AS before, sum(clicks) AS day_clicks, sum(downloads) AS day_downloads FROM i GROUP BY day),
     r AS (SELECT c AS min_clicks, s AS min_share FROM unnest([10, 100, 1000]) a(c), unnest([0.9, 0.99, 1.0]) b(s))
SELECT d.day, CAST(min_clicks AS BIGINT) AS min_clicks, CAST(min_share AS DOUBLE) AS min_share, count(l.ip) AS blocked_ips,
       CAST(coalesce(sum(n.clicks), 0) AS BIGINT) AS blocked_clicks, CAST(coalesce(sum(n.downloads), 0) AS BIGINT) AS lost_downloads,
       CAST(day_clicks AS BIGINT) AS day_clicks, CAST(day_downloads AS BIGINT) AS day_downloads
FROM d CROSS JOIN r
LEFT JOIN i l ON l.day = d.before AND l.clicks >= min_clicks AND (l.clicks - l.downloads) / l.clicks >= CAST(min_share AS DOUBLE)
LEFT JOIN i n ON n.day = d.day AND n.ip = l.ip
WHERE before IS NOT NULL GROUP BY ALL
"""


def block_list_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which addresses entered or left the block list with each hour of scoring clicks."""
    hour = F.date_trunc("hour", "click_time").cast("timestamp_ntz")
    scored = unlabelled_clicks(spark, folder).withColumns({"prediction": stand_in_prediction(), "batch_start": hour})
    return blocking.block_list_changes(scored, "batch_start")


BLOCK_LIST_HISTORY_SQL = """
WITH s AS (SELECT date_trunc('hour', click_time) AS h, ip, count(*) AS clicks, count(*) FILTER (app >= 20 OR app IS NULL) / count(*) AS share
           FROM test_clicks GROUP BY ALL),
     h AS (SELECT h, lag(h) OVER (ORDER BY h) AS before FROM (SELECT DISTINCT h FROM s)),
     b AS (SELECT h.h, ip, clicks, share, false AS old FROM s JOIN h ON s.h = h.h UNION ALL SELECT h.h, ip, clicks, share, true FROM s JOIN h ON s.h = h.before),
     m AS (SELECT h, ip, coalesce(max(clicks) FILTER (NOT old), 0) AS clicks, max(share) FILTER (NOT old) AS suspicious_share,
                  max(share) FILTER (old) AS previous_share, coalesce(bool_or(clicks >= 10 AND share >= 0.9) FILTER (NOT old), false) AS now,
                  coalesce(bool_or(clicks >= 10 AND share >= 0.9) FILTER (old), false) AS was
           FROM b GROUP BY h, ip)
SELECT h AS batch_start, ip, CASE WHEN now THEN 'entered' ELSE 'left' END AS change, clicks, suspicious_share, previous_share
FROM m WHERE now <> was
"""
