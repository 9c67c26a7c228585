"""Exact quantiles and distances of distributions, from running totals over distinct values.

Rows become counts of distinct values before any shuffle; no group of rows is sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshield.operators.timeline import running_totals
from clickshield.session import cut_lineage


def quantiles(rows: DataFrame, key: str, value: str, percents: Mapping[str, int]) -> DataFrame:
    """Per key, the smallest occurring value with at least that percentage of the key's values at or below it.

    Null values don't count; a key without values has no row.
    """
    counted = rows.where(F.col(key).isNotNull() & F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_n"))
    totals = cut_lineage(running_totals(counted, [key], value, "_n"), "totals")
    sizes = totals.groupBy(key).agg(F.max("_n").alias("_all"))
    found = [F.min(F.when(F.col("_n") * 100 >= F.col("_all") * percent, F.col(value))).alias(name) for name, percent in percents.items()]
    return totals.join(sizes, key).groupBy(key).agg(*found)


def compare_distributions(first: DataFrame, second: DataFrame, columns: list[str]) -> DataFrame:
    """Each column's ``rows`` and ``median`` on both sides, and the distance between its distributions.

    The distance is the largest difference, over all values, between the shares of rows at or below the value.
    Nulls don't count; medians and distances that lack a side's values are null.
    """
    def stacked(rows: DataFrame, side: int) -> DataFrame:
        values = F.array(*[F.col(c).cast("long") for c in columns])
        return rows.select(F.posexplode(values).alias("position", "value")).where("value is not null").selectExpr(
            "position", "value", f"{1 - side} as a", f"{side} as b")

    counted = stacked(first, 0).union(stacked(second, 1)).groupBy("position", "value").agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
    totals = cut_lineage(running_totals(counted, ["position"], "value", "a", "b"), "totals")
    sizes = totals.groupBy("position").agg(F.max("a").alias("all_a"), F.max("b").alias("all_b"))
    medians = [F.min(F.when((F.col(s) * 2 >= F.col(f"all_{s}")) & (F.col(s) > 0), F.col("value"))).alias(f"median_{s}") for s in "ab"]
    apart = F.max(F.abs(F.try_divide("a", "all_a") - F.try_divide("b", "all_b"))).alias("distance")
    found = totals.join(sizes, "position").groupBy("position").agg(F.first("all_a").alias("a"), F.first("all_b").alias("b"), *medians, apart)
    names = first.sparkSession.createDataFrame(list(enumerate(columns)), "position long, feature string")
    return names.join(found, "position", "left").select(
        "position", "feature", *[F.coalesce(s, F.lit(0)).cast("long").alias(f"rows_{s}") for s in "ab"], "median_a", "median_b", "distance")
