"""Distributed global ranking without funnelling rows through one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order`` (which must break all ties).

    ``orderBy`` range-partitions and sorts in parallel; each row's position
    inside its sorted partition comes from ``monotonically_increasing_id``
    (partition index in the high bits, row index in the low 33 bits), and a
    running sum over the per-partition row counts (one row per partition)
    gives each partition's offset.  The sorted data is persisted so that both
    uses see the same partitions.
    """
    cols = list(df.columns)
    sorted_ = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .persist()
    )
    sizes = sorted_.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: a bounded broadcast.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    ranked = sorted_.join(F.broadcast(offsets), "_pid")
    rank = (F.col("_off") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1).cast("long")
    return ranked.select(rank.alias(rank_col), *cols)
