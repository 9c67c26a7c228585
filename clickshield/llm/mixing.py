"""Mix sources to target shares by balanced sampling of whole documents.

A source's target divides by its size into a rate.  Every document is taken
``floor(rate)`` times, and once more with probability ``rate - floor(rate)``.
The cube method draws these last copies: inclusion probabilities move through
the null space of the constraints, which keeps each source's numbers of words
and of documents at their expected values, until all but two documents of a
block are decided.  The undecided ones of all blocks meet in new blocks, and
the last two of a source are settled towards its target.

The draw depends on the rows and the seed alone, not on their partitioning.
Null texts have no words; null sources form a source of their own, the last in
order.  A source without words has target 0.  Repeated rows are separate
documents.  An empty table gives an empty mix.
"""

from __future__ import annotations

import random
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickshield.session import cut_lineage

BLOCK = 1000  # documents that one task balances at a time


def word_count(column: str) -> Column:
    """Words between ASCII white space."""
    text = F.regexp_replace(F.col(column), r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(text, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: list[int], most: float) -> DataFrame:
    """Add ``target`` to ``source, source_size``: shares by weight, none above ``most`` times its source's size.

    What a capped source can't take is shared among the others by weight, again
    and again; the end of that is one level ``target / weight`` for all sources
    that aren't capped.  Sources are capped in order of size / weight, so running
    sums over that order give the level.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.expr(
        f"(row_number() over (order by source asc nulls last) - 1) % {len(weights)}") + 1).cast("int"))
    cap = f"{most}D * source_size"
    order = f"(order by {cap} / weight, source asc nulls last rows between unbounded preceding and current row)"
    levels = sources.withColumn("weight", weight).withColumns({
        "level": F.expr(f"(sum(source_size) over () - (sum({cap}) over {order} - {cap}))"
                        f" / (sum(weight) over () - (sum(weight) over {order} - weight))")})
    # The first source whose cap is above the level of those from it on isn't capped, nor are those after it.
    level = F.expr(f"min(case when {cap} / weight >= level then struct({cap} / weight as at, level) end) over ()")
    return levels.withColumn("level", level["level"]).withColumn(
        "target", F.expr(f"least({cap}, coalesce(level * weight, {cap}))")).drop("weight", "level")


def fly(sizes: list[int], chances: list[float], draw: random.Random) -> list[float]:
    """Move the chances to 0 or 1, keeping their sum and their sum weighted by size, until two are left."""
    chances = list(chances)
    held: list[int] = []
    for new in range(len(sizes)):
        held.append(new)
        if len(held) < 3:
            continue
        a, b, c = (sizes[i] for i in held)
        way = [b - c, c - a, a - b] if (a, b) != (b, c) else [1, -1, 0]
        up = min(((1 - chances[i]) if d > 0 else chances[i]) / abs(d) for i, d in zip(held, way) if d)
        down = min((chances[i] if d > 0 else (1 - chances[i])) / abs(d) for i, d in zip(held, way) if d)
        step = up if draw.random() * (up + down) < down else -down
        for i, d in zip(held, way):
            value = chances[i] + step * d
            chances[i] = 0.0 if value < 1e-9 else 1.0 if value > 1 - 1e-9 else value
        held = [i for i in held if 0 < chances[i] < 1]
    return chances


def land(sizes: list[int], chances: list[float]) -> list[float]:
    """Settle the last few chances so that the words taken are nearest to their expected number."""
    open_ = [i for i, chance in enumerate(chances) if 0 < chance < 1]
    goal = sum(sizes[i] * chances[i] for i in open_)
    best = min(product((0.0, 1.0), repeat=len(open_)), key=lambda take: abs(sum(sizes[i] * x for i, x in zip(open_, take)) - goal))
    for i, value in zip(open_, best):
        chances[i] = value
    return chances


def mix_sources(documents: DataFrame, weights: list[int] = [1, 2, 3], most: int = 3, seed: int = 7) -> DataFrame:
    """``doc_id, source, row_hash, repeat, size, source_size, target, copies, taken`` of every document.

    Rows that are equal in all columns have one ``row_hash`` and are numbered by ``repeat``, so each has a draw of its own.  ``weights`` repeat over the sources in code point order.  ``copies`` is how
    often the mix takes the document (``most`` times at the highest) and ``taken``
    the words it thereby takes.
    """
    rows = documents.select("doc_id", "source", F.xxhash64(*documents.columns).alias("row_hash"), word_count("text").alias("size"))
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("n"))
    units = cut_lineage(counted.select(*rows.columns, F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("repeat")), "mix-sizes")
    sources = source_targets(units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")),
                             weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = units.join(sources.withColumn("rate", rate), units["source"].eqNullSafe(sources["source"])).select(
        units["*"], "source_size", "target", F.floor("rate").alias("copies"),
        (F.col("rate") - F.floor("rate")).alias("chance"), F.ceil(F.col("n") / BLOCK).alias("blocks"))

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "row_hash", "repeat"], ignore_index=True)
        draw = random.Random(f"{seed}/{rows['source'][0]}/{rows['blocks'][0]}/{rows['block'][0]}")
        sizes = rows["size"].tolist()
        chances = fly(sizes, rows["chance"].tolist(), draw)
        return rows.assign(chance=land(sizes, chances) if rows["blocks"][0] == 1 else chances)

    done = []
    while True:
        rows = rows.withColumn("block", F.pmod(F.xxhash64("row_hash", "repeat", F.lit(seed)), "blocks"))
        rows = cut_lineage(rows.groupBy("source", "blocks", "block").applyInPandas(settle, rows.schema), "mix-flight")
        is_open = F.expr("chance > 0 and chance < 1")
        done.append(rows.where(~is_open))
        rows = rows.where(is_open)
        if rows.isEmpty():
            break
        # Two of each block are left at most.
        rows = rows.withColumn("blocks", F.ceil(F.col("blocks") * 2 / BLOCK))
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.union(part)
    return mixed.withColumn("copies", F.col("copies") + F.col("chance").cast("long")).select(
        "doc_id", "source", "row_hash", "repeat", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def take_mix(documents: DataFrame, weights: list[int] = [1, 2, 3], most: int = 3, seed: int = 7) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it.

    Rows that are equal in all columns become one row, taken as often as all of them together.
    """
    taken = cut_lineage(mix_sources(documents, weights, most, seed).groupBy("row_hash").agg(
        F.sum("copies").cast("int").alias("_copies"), F.count("*").alias("_rows")).where("_copies > 0"), "mix-taken")
    keyed = documents.select(F.struct("*").alias("_row"), F.xxhash64(*documents.columns).alias("row_hash"))
    once = keyed.join(taken.where("_rows = 1"), "row_hash").select("_row", "_copies")
    repeated = keyed.join(taken.where("_rows > 1"), "row_hash").groupBy("row_hash", "_copies").agg(F.first("_row").alias("_row"))
    rows = once.unionByName(repeated.select("_row", "_copies"))
    return rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select("_row.*")
