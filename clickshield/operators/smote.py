"""SMOTE: synthetic minority rows interpolated between nearby positives.

Each synthetic row is ``x + u * (y - x)`` for a training positive ``x``
drawn uniformly, ``y`` one of its ``k`` nearest other positives (Euclidean
distance on the id columns) drawn uniformly, and ``u`` uniform in [0, 1).

Nearest neighbours are found without comparing all pairs:

* identical id vectors collapse into one weighted point;
* points are placed on a grid of cell size ``s``; each point that still
  lacks an answer is paired only with the points in the 3**d cells around
  its own, which contain every point within distance ``s`` of it;
* an answer whose k-th neighbour lies within distance ``s`` is exact
  (anything outside the surrounding cells is farther than ``s``); the other
  points go to the next round with ``s`` doubled.

The first ``s`` is the widest at which cells hold few points, however the ids
cluster, so compared pairs grow in line with the points.  Dense regions finish
there, and sparse points once the cells are wide enough.  Draws come from seeded hashes of the draw number, so
the output does not depend on partitioning.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickshield.config import LABEL
from clickshield.operators.sampling import seeded_rank
from clickshield.session import cut_lineage

_UNIT = float(1 << 53)
CELL_POINTS = 16


def _cells(df: DataFrame, cols: Sequence[str], size: int, prefix: str) -> list[Column]:
    return [F.floor(F.col(c) / F.lit(size)).cast("long").alias(f"{prefix}{i}") for i, c in enumerate(cols)]


def start_cell(vectors: DataFrame, cols: Sequence[str], widest: int) -> int:
    """The largest power of two at which a vector shares its cell with ``CELL_POINTS`` vectors at most, on average.

    Distinct whole-numbered vectors are alone in cells of size 1, so there always is one.
    """
    sizes = [1 << i for i in range(widest.bit_length() + 1)]
    placed = vectors.select(*cols, F.explode(F.array(*[F.lit(size) for size in sizes])).alias("_size"))
    cells = placed.groupBy("_size", *[F.floor(F.col(c) / F.col("_size")).alias(f"_c{i}") for i, c in enumerate(cols)]).count()
    crowding = cells.groupBy("_size").agg((F.sum(F.col("count") * F.col("count")) / F.sum("count")).alias("_shared"))
    return crowding.where(F.col("_shared") <= CELL_POINTS).agg(F.max("_size")).first()[0] or 1


def nearest_neighbours(
    points: DataFrame, cols: Sequence[str], k: int, weighted: bool, start_size: int | None = None,
    enough: int | None = None,
) -> DataFrame:
    """Neighbour slots of every distinct vector: ``cols``, ``slot`` (1..k) and ``n_<col>`` for the neighbour.

    ``points`` holds one row per positive.  With ``weighted`` the k slots are
    filled by the nearest other *rows*: first the other copies of the same
    vector (distance 0), then other vectors, each repeated by its number of
    copies, ties broken by the vectors' column order.  Without it each
    distinct vector is one point and copies of the query vector are not
    neighbours; a vector with fewer than ``k`` other vectors gets them all.

    The search for a vector ends once its ``enough`` nearest (default ``k``) are
    certain.  With fewer than ``k`` it may return fewer slots, always the nearest.
    """
    cols = list(cols)
    vectors = cut_lineage(points.groupBy(*cols).agg(F.count(F.lit(1)).alias("_w")), "vectors")
    span = vectors.agg(*[(F.max(c) - F.min(c)).alias(c) for c in cols]).first()
    widest = max([int(span[c] or 0) for c in cols] + [1])
    offsets = F.array(
        *[F.struct(*[F.lit(o).alias(f"o{i}") for i, o in enumerate(combo)]) for combo in itertools.product((-1, 0, 1), repeat=len(cols))]
    )
    enough = k if enough is None else enough
    pending = vectors.select(*cols, "_w")
    slots = None
    size = start_size or start_cell(vectors, cols, widest)
    while True:
        last = size > widest
        data = vectors.select(*[F.col(c).alias(f"n_{c}") for c in cols], F.col("_w").alias("_nw"), *_cells(vectors, cols, size, "_c"))
        queries = pending.select(*cols, "_w", *_cells(pending, cols, size, "_q"), F.explode(offsets).alias("_o"))
        queries = queries.select(
            *cols, "_w", *[(F.col(f"_q{i}") + F.col(f"_o.o{i}")).alias(f"_c{i}") for i in range(len(cols))]
        )
        pairs = queries.join(data, [f"_c{i}" for i in range(len(cols))]).where(
            ~F.greatest(*[F.col(c) != F.col(f"n_{c}") for c in cols]).eqNullSafe(F.lit(False))
        )
        d2 = sum((F.col(c) - F.col(f"n_{c}")) * (F.col(c) - F.col(f"n_{c}")) for c in cols)
        pairs = pairs.withColumn("_d2", d2.cast("long"))
        own = (F.col("_w") - 1) if weighted else F.lit(0)
        weight = F.col("_nw") if weighted else F.lit(1)
        order = Window.partitionBy(*cols).orderBy("_d2", *[f"n_{c}" for c in cols])
        # Each other vector fills a slot at least, so the nearest k suffice.
        nearest = pairs.withColumn("_at", F.row_number().over(order)).where(F.col("_at") <= k).drop("_at")
        ranked = nearest.withColumn("_own", own.cast("long")).withColumn(
            "_cum", F.col("_own") + F.sum(weight).over(order.rowsBetween(Window.unboundedPreceding, 0))
        ).withColumn("_before", F.col("_cum") - weight)
        ranked = cut_lineage(ranked, "candidates")
        # Distance at which enough slots are filled, per query vector.
        filled = ranked.where((F.col("_cum") >= enough) & (F.col("_before") < enough)).select(*cols, F.col("_d2").alias("_dk"))
        status = pending.select(*cols, ((F.col("_w") - 1) if weighted else F.lit(0)).alias("_own0")).join(
            filled, cols, "left"
        )
        done = status.where(
            (F.col("_own0") >= enough)
            | (F.col("_dk").isNotNull() & (F.col("_dk") <= F.lit(size) * F.lit(size)))
            | F.lit(last)
        ).select(*cols)
        done = cut_lineage(done, "answered")
        taken = ranked.join(done, cols, "left_semi").where(
            (F.col("_before") < k) & ((F.col("_d2") <= F.lit(size) * F.lit(size)) | F.lit(last))
        )
        other_slots = taken.select(
            *cols, *[f"n_{c}" for c in cols],
            F.explode(F.sequence(F.col("_before") + 1, F.least(F.col("_cum"), F.lit(k)))).alias("slot"),
        )
        part = other_slots
        if weighted:
            self_slots = (
                vectors.join(done, cols, "left_semi")
                .where(F.col("_w") > 1)
                .select(*cols, *[F.col(c).alias(f"n_{c}") for c in cols],
                        F.explode(F.sequence(F.lit(1), F.least(F.col("_w") - 1, F.lit(k)))).alias("slot"))
            )
            part = part.unionByName(self_slots)
        part = part.select(*cols, F.col("slot").cast("long").alias("slot"), *[f"n_{c}" for c in cols])
        part = cut_lineage(part, "slots")
        slots = part if slots is None else slots.unionByName(part)
        pending = cut_lineage(pending.join(done, cols, "left_anti"), "pending")
        if pending.isEmpty() or last:
            break
        size *= 2
    return slots


def smote(
    train: DataFrame,
    cols: Sequence[str],
    seed: int,
    k: int = 5,
    weighted: bool = True,
    label: str = LABEL,
) -> DataFrame:
    """Training rows plus synthetic positives until the classes are 1:1.

    Output: ``cols`` as doubles, the label, and ``synthetic``.  With
    ``weighted`` the neighbours are the exact k nearest other positive rows
    (fails with fewer than k + 1 positives).  Otherwise they are one to k of the
    nearest distinct vectors, which takes fewer rounds of the search, and
    positives without any neighbour are never drawn as ``x``.
    """
    cols = list(cols)
    positives = train.where(F.col(label) == 1).select(*cols)
    p = positives.count()
    q = train.where(F.col(label) == 0).count()
    if weighted and p < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} positives, found {p}")
    if p == 0:
        raise ValueError("SMOTE needs positives")
    original = train.select(
        *[F.col(c).cast("double").alias(c) for c in cols], F.col(label).cast("long").alias(label),
        F.lit(False).alias("synthetic"),
    )
    wanted = q - p
    if wanted <= 0:
        return original
    slots = cut_lineage(nearest_neighbours(positives, cols, k, weighted, enough=k if weighted else 1), "neighbours")
    counts = slots.groupBy(*cols).agg(F.count(F.lit(1)).alias("_k"))
    usable = positives.join(counts, cols)  # positives whose vector has at least one neighbour
    ranked, n = seeded_rank(usable.select(*cols), seed, "smote-x")
    if n == 0:
        raise ValueError("no positive has a neighbour")
    ranked = ranked.join(counts, cols)
    salt = f"smote:{seed}"
    draws = train.sparkSession.range(wanted).select(
        (F.pmod(F.xxhash64(F.lit(salt + ":x"), "id"), F.lit(n)) + 1).alias("_rank"),
        F.xxhash64(F.lit(salt + ":y"), "id").alias("_hy"),
        (F.pmod(F.xxhash64(F.lit(salt + ":u"), "id"), F.lit(1 << 53)) / F.lit(_UNIT)).alias("_u"),
    )
    picked = draws.join(ranked, "_rank").withColumn("slot", (F.pmod("_hy", F.col("_k")) + 1).cast("long"))
    joined = picked.join(slots, [*cols, "slot"])
    synthetic = joined.select(
        *[(F.col(c) + F.col("_u") * (F.col(f"n_{c}") - F.col(c))).cast("double").alias(c) for c in cols],
        F.lit(1).cast("long").alias(label),
        F.lit(True).alias("synthetic"),
    )
    return original.unionByName(synthetic)
