"""Click-frequency counts attached to every click.

The usual idiom is "count per key, then merge the count back onto each
click".  Here it is one aggregate per *finest* key tuple, from which coarser
counts are rolled up on the (much smaller) aggregate, followed by a single
join back to the clicks.  Compared with one window or one join per count this
shuffles click rows once per key tuple instead of once per count, and the
partial (map-side) aggregation collapses hot keys before any shuffle, so one
address holding a large share of all clicks does not land whole in one task.
Joins are left joins and keep the row count; Spark (with AQE) broadcasts a
count table only when its measured size is under the broadcast threshold.

Null semantics: a count whose key has a null is null; nulls never form a
group, yet the row itself is kept.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_N = "_n"

# Tables of distinct rows that one task holds in memory; beyond 200 partitions Spark also sorts rows in memory to shuffle them.
ROWS_PER_COPY_TASK = 1_000_000
MOST_COPY_TASKS = 200


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating null as equal to null, keeping left's key columns."""
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def tuple_counts(df: DataFrame, keys: Sequence[str], value: str | None = None) -> DataFrame:
    """Rows, or non-null values of ``value``, for each distinct ``keys`` tuple (nulls included), in column ``_n``."""
    measure = F.count(F.lit(1)) if value is None else F.count(F.col(value))
    return df.groupBy(*keys).agg(measure.alias(_N))


def add_tuple_counts(first: DataFrame | None, second: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The counts of two sets of rows together, from the counts of each."""
    return second if first is None else first.unionByName(second).groupBy(*keys).agg(F.sum(_N).alias(_N))


def roll_up(base: DataFrame, keys: Sequence[str], counts: Mapping[str, Sequence[str]]) -> DataFrame:
    """Counts of each subset of ``keys`` in ``counts``, from the :func:`tuple_counts` of all ``keys``.

    The result has one row per distinct ``keys`` tuple (nulls included, so the
    table can be joined back null-safely) and one column per count, null
    where the subset's key holds a null.
    """
    table = base
    for name, subset in counts.items():
        subset = list(subset)
        if list(subset) == list(keys):
            table = table.withColumn(name, F.col(_N))
        else:
            rolled = base.groupBy(*subset).agg(F.sum(_N).alias(name))
            table = _null_safe_join(table, rolled, subset)
        table = table.withColumn(
            name, F.when(_any_null(subset), F.lit(None)).otherwise(F.col(name)).cast("long")
        )
    return table.drop(_N)


def count_table(
    df: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Sequence[str]],
    value: str | None = None,
) -> DataFrame:
    """Aggregate ``df`` on ``keys`` and roll the result up to every subset in ``counts``.

    ``counts`` maps an output column name to a subset of ``keys``.  The value
    counted is every row, or the non-null values of ``value`` when given.
    """
    return roll_up(tuple_counts(df, keys, value), keys, counts)


def attach_counts(
    df: DataFrame,
    keys: Sequence[str],
    counts: Mapping[str, Sequence[str]],
    value: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the counts of :func:`count_table` to every row of ``df`` (row count unchanged).

    Counts are taken over ``source`` (default ``df``).  When attaching several
    count tables, pass the original rows as ``source`` so that each table is
    aggregated straight from the scan rather than from earlier joins.
    """
    return attach_table(df, count_table(df if source is None else source, keys, counts, value), keys)


def attach_table(df: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a count table's columns to every row of ``df``; null keys match each other."""
    return _null_safe_join(df, table, keys)


def attach_count_tables(
    df: DataFrame,
    tables: Sequence[tuple[Sequence[str], Mapping[str, Sequence[str]]]],
    value: str | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Attach several count tables, each aggregated from ``source`` (default ``df``) itself, one join per table."""
    out = df
    for keys, counts in tables:
        out = attach_counts(out, list(keys), counts, value, source=df if source is None else source)
    return out


def copy_counts(df: DataFrame, columns: Sequence[str], name: str, rows: int | None = None) -> DataFrame:
    """Each distinct row of ``columns`` (nulls equal nulls) with its number of copies in ``name``.

    Whole rows are mostly distinct, so counting them where they are read would hold every row of a
    file split in memory.  Large tables are dealt out by row first, about
    ``ROWS_PER_COPY_TASK`` to a task.  ``rows`` is the size of ``df`` where it is known.
    """
    tasks = math.ceil((df.count() if rows is None else rows) / ROWS_PER_COPY_TASK)
    if tasks > 1:
        df = df.repartition(min(tasks, MOST_COPY_TASKS), *columns)
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(name))


def count_by_key(df: DataFrame, key: str, name: str | None = None) -> DataFrame:
    """Rows per non-null value of ``key``: columns ``key`` and ``{key}_clicks``."""
    name = name or f"{key}_clicks"
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("long").alias(name))


def count_by_pair(df: DataFrame, a: str, b: str, name: str | None = None) -> DataFrame:
    """Rows per ``(a, b)`` with neither null: columns ``a``, ``b`` and ``{a}_{b}_comb_clicks``."""
    name = name or f"{a}_{b}_comb_clicks"
    return (
        df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        .groupBy(a, b)
        .agg(F.count(F.lit(1)).cast("long").alias(name))
    )


def count_non_null(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Non-null ``value`` entries per group of ``keys`` (0 when all are null); null keys form no group."""
    return (
        df.where(~_any_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.col(value)).cast("long").alias(name))
    )


def group_size(df: DataFrame, groups: Mapping[str, Sequence[str]], method: str = "join") -> DataFrame:
    """Attach the size of each row's group for every key list in ``groups``.

    ``method='join'`` (default) aggregates and joins back, which survives hot
    keys.  ``method='window'`` uses ``count(*) OVER (PARTITION BY keys)``; it
    sends a whole group to one task, so use it only for keys known to be
    evenly spread.  In both forms a size whose key has a null is null.
    """
    if method == "window":
        out = df
        for name, keys in groups.items():
            size = F.count(F.lit(1)).over(Window.partitionBy(*keys))
            out = out.withColumn(name, F.when(_any_null(keys), None).otherwise(size).cast("long"))
        return out
    if method != "join":
        raise ValueError(f"unknown method {method!r}")
    # Group the key lists by their finest tuple so that nested lists share one aggregate.
    remaining = dict(groups)
    tables = []
    while remaining:
        finest = max(remaining.values(), key=len)
        nested = {n: k for n, k in remaining.items() if set(k) <= set(finest)}
        tables.append((list(finest), nested))
        for n in nested:
            remaining.pop(n)
    return attach_count_tables(df, tables)
