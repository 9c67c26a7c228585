"""Events of each key in time order, also where one key has most of them.

A window over a key alone would put a busy key's events into one task.  Here events are
range-partitioned by key and time into slices of about equal size, so a busy key fills several of
them.  Windows work within a slice.  What they need from other slices is
small: only the first key of a slice can go on from the slice before, so there
are no more such keys than slices.

Events of one key at one instant are one row, so ties need no order.  Keys must
not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickshield.session import cut_lineage


def in_slices(instants: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``instants`` with the number of their slice, ``_slice``; written, so that it stays the same."""
    ordered = instants.repartitionByRange(*keys, time)
    return cut_lineage(ordered.withColumn("_slice", F.spark_partition_id()), "slices")


def divided_keys(slices: DataFrame, keys: Sequence[str], *parts: Column) -> DataFrame:
    """``parts``, aggregates for each slice, of all keys that may be in more than one slice (no more keys than slices)."""
    first = slices.groupBy("_slice").agg(F.min(F.struct(*keys)).alias("first")).select("first.*").distinct()
    return slices.join(F.broadcast(first), list(keys)).groupBy(*keys, "_slice").agg(*parts)


def running_totals(events: DataFrame, keys: Sequence[str], time: str, *values: str) -> DataFrame:
    """For each key and instant, the sums of ``values`` over the key's events up to and with that instant."""
    slices = in_slices(events.groupBy(*keys, time).agg(*[F.sum(v).alias(v) for v in values]), keys, time)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = divided_keys(slices, keys, *[F.sum(v).alias(v) for v in values]).select(
        *keys, "_slice", *[F.sum(v).over(earlier).alias(f"_before_{v}") for v in values])
    within = Window.partitionBy("_slice", *keys).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = slices.withColumns({v: F.sum(v).over(within) for v in values}).join(F.broadcast(before), [*keys, "_slice"], "left")
    return totals.select(*keys, time, *[(F.col(v) + F.coalesce(f"_before_{v}", F.lit(0))).alias(v) for v in values])


def neighbours(instants: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """``instants`` with the key's instants just before and after each, ``previous`` and ``next``."""
    slices = in_slices(instants, keys, time)
    around = Window.partitionBy(*keys).orderBy("_slice")
    ends = divided_keys(slices, keys, F.min(time).alias("_first"), F.max(time).alias("_last")).select(
        *keys, "_slice", F.lag("_last").over(around).alias("_before"), F.lead("_first").over(around).alias("_after"))
    within = Window.partitionBy("_slice", *keys).orderBy(time)
    found = slices.withColumns({"previous": F.lag(time).over(within), "next": F.lead(time).over(within)})
    found = found.join(F.broadcast(ends), [*keys, "_slice"], "left")
    return found.select(*instants.columns, F.coalesce("previous", "_before").alias("previous"), F.coalesce("next", "_after").alias("next"))


def trailing_counts(
    events: DataFrame, targets: DataFrame, row_id: str, groups: Mapping[str, Sequence[str]], time: str, hours: int
) -> DataFrame:
    """``row_id`` of all ``targets`` with a count for each group: events with the same keys in the last ``hours``.

    An event at the target's instant counts, one exactly ``hours`` earlier doesn't.  Each event is one more when
    it happens and one less when it leaves the window, so counts are running totals.  A count is null if one of its keys is.
    """
    keys = ["_group", "_a", "_b"]
    none = F.lit(0).cast("long")  # in place of a second key
    named = F.array(*[
        F.struct(F.lit(name).alias("_group"), F.col(own[0]).alias("_a"), (F.col(own[1]) if len(own) > 1 else none).alias("_b"))
        for name, own in groups.items()])

    def stacked(rows: DataFrame, *columns: str) -> DataFrame:
        found = rows.select(*columns, time, F.explode(named).alias("k")).select(*columns, time, "k.*")
        return found.where("_a is not null and _b is not null").where(F.col(time).isNotNull())

    arrivals = stacked(events).groupBy(*keys, time).agg(F.count("*").alias("_n"))
    departures = arrivals.select(*keys, (F.col(time) + F.expr(f"INTERVAL {hours} HOURS")).alias(time), (-F.col("_n")).alias("_n"))
    totals = running_totals(arrivals.unionByName(departures), keys, time, "_n")
    found = stacked(targets, row_id).join(totals, [*keys, time])
    counts = [F.max(F.when(F.col("_group") == name, F.col("_n"))).alias(name) for name in groups]
    return targets.select(row_id).join(found.groupBy(row_id).agg(*counts), row_id, "left")
