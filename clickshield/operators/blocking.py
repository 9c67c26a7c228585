"""Which addresses to block: ranking addresses by clicks predicted not to download.

A prediction of 1 means "this click leads to a download"; suspicion attaches
to clicks predicted 0.  The rule is ours: flag an address when it has at
least ``min_clicks`` clicks and at least ``min_share`` of them are predicted
not to download.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickshield.config import PREDICTION
from clickshield.operators.ranking import global_rank

MIN_CLICKS = 10
MIN_SHARE = 0.9


def address_summary(
    scored: DataFrame, min_clicks: int = MIN_CLICKS, min_share: float = MIN_SHARE, prediction: str = PREDICTION,
    by: Sequence[str] = (),
) -> DataFrame:
    """Per address (and value of the columns ``by``): clicks, predicted downloads, suspicious share and the block flag."""
    per_ip = scored.groupBy(*by, "ip").agg(
        F.count(F.lit(1)).cast("long").alias("clicks"),
        F.coalesce(F.sum(F.when(F.col(prediction) == 1, 1).otherwise(0)), F.lit(0)).cast("long").alias(
            "predicted_downloads"
        ),
    )
    share = (F.col("clicks") - F.col("predicted_downloads")) / F.col("clicks")
    return per_ip.withColumn("suspicious_share", share.cast("double")).withColumn(
        "block", (F.col("clicks") >= min_clicks) & (F.col("suspicious_share") >= min_share)
    )


def ips_to_block(
    scored: DataFrame,
    min_clicks: int = MIN_CLICKS,
    min_share: float = MIN_SHARE,
    limit: int | None = None,
    prediction: str = PREDICTION,
) -> DataFrame:
    """Every address with its summary and a rank by suspicious clicks (desc), then ip (asc).

    With ``limit`` only the top addresses are kept (a top-k, computed per
    partition and merged); otherwise every address is ranked.
    """
    summary = address_summary(scored, min_clicks, min_share, prediction)
    order = [(F.col("clicks") - F.col("predicted_downloads")).desc(), F.col("ip").asc_nulls_last()]
    cols = ["ip", "clicks", "predicted_downloads", "suspicious_share", "block"]
    if limit is not None:
        top = summary.orderBy(*order).limit(limit)
        return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), *cols)
    return global_rank(summary.select(*cols), order)


def _next_of(column: str, rows: DataFrame) -> DataFrame:
    """``column`` and ``_next``: each of its values (days or hours, so few) with the one after it."""
    values = rows.select(column).where(F.col(column).isNotNull()).distinct()
    return values.select(column, F.lead(column).over(Window.orderBy(column)).alias("_next"))


def block_list_changes(scored: DataFrame, batch: str, min_clicks: int = MIN_CLICKS, min_share: float = MIN_SHARE) -> DataFrame:
    """Which addresses entered or left the block list with each batch, compared with the batch before.

    Every batch has a list of its own.  Each address's summary meets the one of the batch before in an
    equal join, so no address's history is gathered in one place.
    """
    summary = address_summary(scored.where(F.col(batch).isNotNull()), min_clicks, min_share, by=[batch])
    now = summary.select(batch, "ip", "clicks", "suspicious_share", "block")
    before = summary.join(F.broadcast(_next_of(batch, scored)), batch).where(F.col("_next").isNotNull()).select(
        F.col("_next").alias(batch), "ip", F.col("suspicious_share").alias("previous_share"), F.col("block").alias("_blocked"))
    both = now.join(before, [batch, "ip"], "full")
    listed, was = F.coalesce("block", F.lit(False)), F.coalesce("_blocked", F.lit(False))
    return both.where(listed != was).select(
        batch, "ip", F.when(listed, "entered").otherwise("left").alias("change"),
        F.coalesce("clicks", F.lit(0)).cast("long").alias("clicks"), "suspicious_share", "previous_share")


def backtest_rules(clicks: DataFrame, day: str, label: str, min_clicks: Sequence[int], min_shares: Sequence[float]) -> DataFrame:
    """What blocking by each day's clicks would have stopped, and cost, on the next day with clicks.

    A rule is a pair of thresholds.  Each address is judged once, by the strictest thresholds
    that it meets; all rules then add up these few groups.
    """
    days = clicks.where(F.col(day).isNotNull())
    per_ip = days.groupBy(day, "ip").agg(F.count("*").alias("clicks"), F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("downloads"))
    share = (F.col("clicks") - F.col("downloads")) / F.col("clicks")
    met = [sum((F.when(value >= level, 1).otherwise(0) for level in sorted(levels)), F.lit(0)) for value, levels in
           ((F.col("clicks"), min_clicks), (share, min_shares))]
    listed = per_ip.select(day, "ip", met[0].alias("_clicks_met"), met[1].alias("_share_met")).where("ip is not null and _clicks_met > 0 and _share_met > 0")
    listed = listed.join(F.broadcast(_next_of(day, days)), day).select(F.col("_next").alias(day), "ip", "_clicks_met", "_share_met")
    groups = listed.join(per_ip, [day, "ip"], "left").groupBy(day, "_clicks_met", "_share_met").agg(
        F.count("*").alias("ips"), F.sum("clicks").alias("stopped"), F.sum("downloads").alias("lost"))
    totals = per_ip.groupBy(day).agg(F.sum("clicks").alias("day_clicks"), F.sum("downloads").alias("day_downloads"))
    rules = [F.explode(F.array(*[F.struct(F.lit(i + 1).alias(f"_{name}"), F.lit(level).cast(kind).alias(f"min_{name}"))
                                 for i, level in enumerate(sorted(levels))])).alias(f"_{name}_rule")
             for name, levels, kind in (("clicks", min_clicks, "long"), ("share", min_shares, "double"))]
    first = F.min(day).over(Window.orderBy(F.lit(0)))  # one row for each day
    grid = totals.withColumn("_first", first).where(F.col(day) > F.col("_first")).select("*", rules[0]).select("*", rules[1]).select(
        day, "day_clicks", "day_downloads", "_clicks_rule.*", "_share_rule.*")
    found = grid.join(groups, day, "left").withColumn("_in", (F.col("_clicks_met") >= F.col("_clicks")) & (F.col("_share_met") >= F.col("_share")))
    sums = [F.coalesce(F.sum(F.when(F.col("_in"), F.col(c))), F.lit(0)).cast("long").alias(name)
            for c, name in (("ips", "blocked_ips"), ("stopped", "blocked_clicks"), ("lost", "lost_downloads"))]
    return found.groupBy(day, "min_clicks", "min_share", "day_clicks", "day_downloads").agg(*sums).select(
        day, "min_clicks", "min_share", "blocked_ips", "blocked_clicks", "lost_downloads", "day_clicks", "day_downloads")
