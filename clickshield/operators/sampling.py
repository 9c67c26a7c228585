"""Seeded splitting and class rebalancing with exact sizes.

All exact samplers rest on :func:`seeded_rank`, which numbers the rows 1..n in
a repeatable pseudo-random order without a single-partition sort:

1. Identical rows are numbered, and every row gets
   ``h = xxhash64('<purpose>:<seed>', row columns, number)`` and a second such
   hash for ties.  The high bits of ``h`` pick a bucket of about
   ``rows_per_bucket`` rows, so bucket order agrees with ``h`` order.
2. A window per bucket numbers its rows in hash order.
3. A running sum over the bucket-count table (counted map-side before
   any shuffle) gives each bucket's starting offset.

Choosing the first ``k`` rows (splits, samples without replacement) needs
no ranks: only the bucket with the k-th row is sorted, and all rows are
compared with that row's hashes (:func:`seeded_choice`).  Rows are stored once,
each distinct row with its number of copies (:func:`counted_rows`); hashes are
computed from them whenever they are needed, and a sample of a sample
(:func:`downsample`) starts from the same stored rows.

The result depends only on the seed, the purpose and the multiset of rows,
never on partitioning or row order.  Each copy of a repeated row is a
candidate of its own, so copies may land in different parts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickshield.config import LABEL, TEST_FRACTION
from clickshield.operators.counts import copy_counts
from clickshield.session import cut_lineage


def _salt(purpose: str, seed: int) -> Column:
    return F.lit(f"{purpose}:{seed}")


def with_occurrence(
    df: DataFrame, name: str = "occurrence", columns: Sequence[str] | None = None, rows: int | None = None
) -> DataFrame:
    """Number the identical copies of each row 1..k, keeping every copy.

    One aggregate collapses identical rows to a copy count and ``explode`` restores them.
    ``rows`` is the size of ``df`` where it is known.
    """
    cols = list(columns or df.columns)
    grouped = copy_counts(df, cols, "_copies", rows)
    return grouped.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias(name))


def _hashes(columns: Sequence[str], copy: Column, seed: int, purpose: str) -> list[Column]:
    """The seeded hash of a copy of a row, and a second one for ties."""
    return [F.xxhash64(_salt(purpose + end, seed), *columns, copy) for end in ("", "-second")]


def _keyed(df: DataFrame, seed: int, purpose: str, rows: int) -> DataFrame:
    """``df`` with its seeded hashes ``_h, _h2``; copies of a row get hashes of their own.  Written, as it is read again."""
    numbered = with_occurrence(df, "_copy", rows=rows)
    h, h2 = _hashes(df.columns, F.col("_copy"), seed, purpose)
    return cut_lineage(numbered.select(*df.columns, h.alias("_h"), h2.alias("_h2")), "seeded")


def counted_rows(df: DataFrame, rows: int) -> DataFrame:
    """Each distinct row of ``df`` with its number of ``_copies``; written, as samples read it several times."""
    return cut_lineage(copy_counts(df, df.columns, "_copies", rows), "counted")


def _copied(counted: DataFrame, columns: Sequence[str], copies: Column) -> DataFrame:
    """Each row ``copies`` times."""
    return counted.where(copies > 0).select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), copies)).alias("_copy"))


def _bucket(n: int, rows_per_bucket: int) -> Column:
    """The bucket of ``_h``, of about ``rows_per_bucket`` rows; bucket order agrees with hash order."""
    buckets = max(1, math.ceil(n / rows_per_bucket))
    return F.least(F.floor((F.col("_h").cast("double") / float(2**64) + 0.5) * buckets).cast("long"), F.lit(buckets - 1))


def _bucket_offsets(keyed: DataFrame) -> DataFrame:
    """Per bucket: its size and the number of rows in all earlier buckets."""
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_bucket", "_size", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))


def seeded_rank(
    df: DataFrame,
    seed: int,
    purpose: str,
    rank_col: str = "_rank",
    rows: int | None = None,
    rows_per_bucket: int = 50_000,
) -> tuple[DataFrame, int]:
    """Return ``(df with rank_col = 1..n, n)`` in a seeded order; see the module notes.

    The order is that of the rows' hashes, whatever the number of buckets.
    """
    cols = list(df.columns)
    n = df.count() if rows is None else rows
    keyed = _keyed(df, seed, purpose, n).withColumn("_bucket", _bucket(n, rows_per_bucket))
    offsets = _bucket_offsets(keyed).select("_bucket", "_start")
    within = Window.partitionBy("_bucket").orderBy("_h", "_h2")
    ranked = keyed.withColumn("_pos", F.row_number().over(within)).join(offsets, "_bucket")
    return ranked.select(*cols, (F.col("_start") + F.col("_pos")).cast("long").alias(rank_col)), n


def copies_chosen(
    counted: DataFrame, columns: Sequence[str], copies: Column, k: int, n: int, seed: int, purpose: str,
    rows_per_bucket: int = 50_000,
) -> Column:
    """How many of a row's ``copies`` are among the first ``k`` of all ``n`` rows in the order of :func:`seeded_rank`.

    The bucket table tells where the k-th row falls; only that bucket is
    sorted, and copies count up to the k-th row's hashes.
    """
    if k <= 0:
        return F.lit(0).cast("long")
    if k >= n:
        return copies
    h, h2 = _hashes(columns, F.col("_copy"), seed, purpose)
    keyed = _copied(counted, columns, copies).select(h.alias("_h"), h2.alias("_h2"))
    bucketed = keyed.withColumn("_bucket", _bucket(n, rows_per_bucket))
    edge = _bucket_offsets(bucketed).where(F.col("_start") < k).orderBy(F.desc("_start")).first()
    last = (
        bucketed.where(F.col("_bucket") == edge["_bucket"])
        .orderBy("_h", "_h2")
        .limit(k - edge["_start"])
        .agg(F.max(F.struct("_h", "_h2")).alias("last"))
        .first()["last"]
    )

    def first(copy: Column) -> Column:
        h, h2 = _hashes(columns, copy, seed, purpose)
        return (h < last["_h"]) | ((h == last["_h"]) & (h2 <= last["_h2"]))

    one = F.lit(1).cast("long")
    several = F.size(F.filter(F.sequence(one, copies), first)).cast("long")
    return F.when(copies == 0, 0).when(copies == 1, first(one).cast("long")).otherwise(several)


def seeded_choice(
    df: DataFrame,
    k: int,
    seed: int,
    purpose: str,
    flag: str = "_chosen",
    rows: int | None = None,
    rows_per_bucket: int = 50_000,
) -> DataFrame:
    """Flag exactly the ``k`` rows that come first in the seeded order of :func:`seeded_rank`."""
    n = df.count() if rows is None else rows
    if k <= 0:
        return df.withColumn(flag, F.lit(False))
    if k >= n:
        return df.withColumn(flag, F.lit(True))
    counted = counted_rows(df, n)
    chosen = copies_chosen(counted, df.columns, F.col("_copies"), k, n, seed, purpose, rows_per_bucket)
    numbered = _copied(counted.withColumn("_first", chosen), [*df.columns, "_first"], F.col("_copies"))
    return numbered.select(*df.columns, (F.col("_copy") <= F.col("_first")).alias(flag))


def test_rows(n: int, fraction: float = TEST_FRACTION) -> int:
    """Size of the test part: ``ceil(fraction * n)``."""
    return math.ceil(fraction * n - 1e-9)


def train_test_split(
    df: DataFrame, seed: int, fraction: float = TEST_FRACTION, part_col: str = "part", rows: int | None = None
) -> DataFrame:
    """Unstratified split: exactly ``ceil(fraction * n)`` rows get ``part = 'test'``, the rest ``'train'``."""
    n = df.count() if rows is None else rows
    chosen = seeded_choice(df, test_rows(n, fraction), seed, "split", rows=n)
    part = F.when(F.col("_chosen"), F.lit("test")).otherwise(F.lit("train"))
    return chosen.select(*df.columns, part.alias(part_col))


def sample_exact(df: DataFrame, n_rows: int, seed: int, purpose: str = "without", rows: int | None = None) -> DataFrame:
    """Exactly ``n_rows`` rows drawn without replacement; each copy is a separate candidate."""
    n = df.count() if rows is None else rows
    if n_rows > n:
        raise ValueError(f"cannot draw {n_rows} rows without replacement from {n}")
    return seeded_choice(df, n_rows, seed, purpose, rows=n).where(F.col("_chosen")).drop("_chosen")


def repeated(counted: DataFrame, columns: Sequence[str], copies: Column) -> DataFrame:
    """``columns`` of each row of ``counted``, ``copies`` times."""
    return _copied(counted, columns, copies).select(*columns)


def sample_counted(counted: DataFrame, columns: Sequence[str], n_rows: int, n: int, seed: int, purpose: str) -> DataFrame:
    """:func:`sample_exact` of ``n`` rows that are stored as distinct ``columns`` with their number of ``_copies``."""
    chosen = copies_chosen(counted, columns, F.col("_copies"), n_rows, n, seed, purpose)
    return repeated(counted.withColumn("_taken", chosen), columns, F.col("_taken"))


def sample_with_replacement(
    df: DataFrame, n_rows: int, seed: int, purpose: str = "with", rows: int | None = None
) -> DataFrame:
    """Exactly ``n_rows`` independent uniform draws with replacement.

    Draw ``i`` picks rank ``1 + hash(seed, i) mod n``; the draws are a
    ``range`` DataFrame joined to the ranked rows, so no draw list is built
    on the Spark driver.
    """
    ranked, n = seeded_rank(df, seed, purpose, rows=rows)
    if n == 0:
        raise ValueError("cannot draw from an empty DataFrame")
    spark = df.sparkSession
    draws = spark.range(1, n_rows + 1).select(
        (F.pmod(F.xxhash64(_salt(purpose + "-draw", seed), F.col("id")), F.lit(n)) + 1).alias("_rank")
    )
    return draws.join(ranked, "_rank").drop("_rank")


def class_sizes(df: DataFrame, label: str = LABEL, copies: Column | None = None) -> tuple[int, int]:
    """``(positives, negatives)`` of a 0/1 label, where a row may stand for several ``copies``; one small aggregate."""
    copies = F.lit(1) if copies is None else copies
    row = df.agg(
        F.sum(F.when(F.col(label) == 1, copies).otherwise(0)).alias("p"),
        F.sum(F.when(F.col(label) == 0, copies).otherwise(0)).alias("q"),
    ).first()
    return int(row["p"] or 0), int(row["q"] or 0)


def downsample(
    df: DataFrame,
    seed: int,
    label: str = LABEL,
    fraction: float = TEST_FRACTION,
    part_col: str = "part",
    rows: int | None = None,
) -> DataFrame:
    """Split, then keep every training positive and as many training negatives (the test part is untouched).

    Returns the test part with ``part = 'test'`` and the balanced training
    rows with ``part = 'train'``.  Fails when the training part has no
    positive or more positives than negatives.
    """
    n, cols = df.count() if rows is None else rows, df.columns
    counted = counted_rows(df, n)
    in_test = copies_chosen(counted, cols, F.col("_copies"), test_rows(n, fraction), n, seed, "split")
    counted = counted.withColumn("_test", in_test).withColumn("_train", F.col("_copies") - F.col("_test"))
    p, q = class_sizes(counted, label, F.col("_train"))
    if p == 0:
        raise ValueError("the training part has no positive row")
    if p > q:
        raise ValueError(f"the training part has more positives ({p}) than negatives ({q})")
    positives, negatives = counted.where(F.col(label) == 1), counted.where(F.col(label) == 0)
    kept = copies_chosen(negatives, cols, F.col("_train"), p, q, seed, "downsample")
    parts = [(counted, F.col("_test"), "test"), (positives, F.col("_train"), "train"), (negatives, kept, "train")]
    test, *train = [_copied(rows.withColumn("_taken", taken), cols, F.col("_taken")).select(*cols, F.lit(part).alias(part_col))
                    for rows, taken, part in parts]
    return test.unionByName(train[0].unionByName(train[1]))


def upsample(
    df: DataFrame,
    seed: int,
    label: str = LABEL,
    fraction: float = TEST_FRACTION,
    part_col: str = "part",
    rows: int | None = None,
) -> DataFrame:
    """Split, keep every training negative and replace the positives with as many draws with replacement."""
    split = train_test_split(df, seed, fraction, part_col, rows=rows)
    train = split.where(F.col(part_col) == "train").drop(part_col)
    p, q = class_sizes(train, label)
    if p == 0:
        raise ValueError("the training part has no positive row")
    drawn = sample_with_replacement(train.where(F.col(label) == 1), q, seed, "upsample", rows=p)
    balanced = train.where(F.col(label) == 0).unionByName(drawn)
    return split.where(F.col(part_col) == "test").unionByName(balanced.withColumn(part_col, F.lit("train")))


def bernoulli_split(df: DataFrame, seed: int, fraction: float = TEST_FRACTION, part_col: str = "part") -> DataFrame:
    """Cheap split: each row is 'test' independently with probability ``fraction``.

    The test size is only approximately ``fraction * n``; the assignment
    repeats for a fixed seed and partitioning.
    """
    return df.withColumn(part_col, F.when(F.rand(seed) < fraction, "test").otherwise("train"))


def sample_fraction(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row (every copy separately) with probability ``fraction``, independent of partitioning."""
    cols = list(df.columns)
    numbered = with_occurrence(df, "_occ")
    u = F.pmod(F.xxhash64(_salt("fraction", seed), *cols, F.col("_occ")), F.lit(1 << 53)) / float(1 << 53)
    return numbered.where(u < fraction).select(*cols)
