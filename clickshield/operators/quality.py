"""Data-quality reports on click tables: rule breaks, repeated rows, table profiles, heavy hitters."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickshield.config import LABEL
from clickshield.operators.counts import copy_counts


def _flag(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def labelled_rules() -> dict[str, Column]:
    """Rules a labelled click must obey, each a condition that is true when broken."""
    ids16 = F.lit(False)
    for c in ["app", "device", "os", "channel"]:
        ids16 = ids16 | F.coalesce((F.col(c) < 0) | (F.col(c) > 65535), F.lit(False))
    rules = {f"null_{c}": F.col(c).isNull() for c in ["ip", "app", "device", "os", "channel", "click_time", LABEL]}
    rules.update(
        {
            "bad_label": F.col(LABEL).isNotNull() & ~F.col(LABEL).isin(0, 1),
            "attributed_without_download": F.col("attributed_time").isNotNull() & (F.col(LABEL) == 0),
            "download_without_time": (F.col(LABEL) == 1) & F.col("attributed_time").isNull(),
            "attributed_before_click": F.col("attributed_time") < F.col("click_time"),
            "ip_out_of_range": (F.col("ip") < 0) | (F.col("ip") >= F.lit(1 << 32)),
            "id_over_16_bits": ids16,
        }
    )
    return rules


def rule_breaks(df: DataFrame, rules: Mapping[str, Column], columns: list[str]) -> DataFrame:
    """One row per rule with the rows breaking it, plus ``repeated_rows`` (rows minus distinct rows).

    All rule counts come from one aggregate; repeats from a second aggregate
    over identical rows.
    """
    counts = df.agg(*[_flag(F.coalesce(cond, F.lit(False))).alias(name) for name, cond in rules.items()])
    stacked = counts.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("rule"), F.col(name).alias("rows")) for name in rules])
        ).alias("r")
    ).select("r.rule", "r.rows")
    repeats = (
        copy_counts(df, columns, "_k")
        .agg(F.coalesce(F.sum(F.col("_k") - 1), F.lit(0)).cast("long").alias("rows"))
        .select(F.lit("repeated_rows").alias("rule"), "rows")
    )
    return stacked.unionByName(repeats)


def duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies (nulls equal nulls)."""
    cols = list(columns or df.columns)
    return copy_counts(df, cols, "copies").where(F.col("copies") >= 2)


def profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: table, position, column, type, rows and nulls, from one aggregate."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).cast("long").alias("_rows"),
        *[F.count(F.when(F.col(f.name).isNull(), 1)).cast("long").alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).cast("long").alias("position"),
            F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"_n{i}").alias("nulls"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("e")).select(
        F.lit(table).alias("table"), "e.position", "e.column", "e.type", "rows", "e.nulls"
    )


def top_keys(df: DataFrame, key: str, k: int, label: str | None = None) -> DataFrame:
    """The ``k`` keys with most rows (ties by key ascending), with rank and optional downloads.

    The per-key counts are combined map-side; ``orderBy().limit()`` is a
    distributed top-k, and only ``k`` rows meet in the final window.
    """
    aggs = [F.count(F.lit(1)).cast("long").alias("clicks")]
    if label:
        aggs.append(F.coalesce(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)), F.lit(0)).cast("long").alias("downloads"))
    per_key = df.groupBy(key).agg(*aggs)
    order = [F.col("clicks").desc(), F.col(key).asc_nulls_last()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("rank"), *per_key.columns)


def heavy_hitters(df: DataFrame, key: str, share: float, tracked: int = 100_000) -> DataFrame:
    """Keys above ``share`` of all rows, with estimated counts, from one mergeable sketch pass.

    ``approx_top_k`` keeps a frequent-items sketch per task and merges them,
    so memory is bounded by ``tracked`` whatever the data size.  With its
    error far below ``share / 4`` of the rows, reporting keys estimated above
    ``0.75 * share`` keeps every key above ``share`` and no key at or below
    ``share / 2``.
    """
    k = int(2 / share) + 1
    sketch = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k({key}, {k}, {tracked})").alias("_top"),
    )
    items = sketch.select("_n", F.explode("_top").alias("t")).select(
        "_n", F.col("t.item").alias(key), F.col("t.count").cast("long").alias("est_clicks")
    )
    return items.where(
        F.col(key).isNotNull() & (F.col("est_clicks") > 0.75 * share * F.col("_n"))
    ).select(key, "est_clicks")

