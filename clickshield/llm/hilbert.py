"""Sharding along a Hilbert curve, so that files can be skipped by several columns at once.

Each chosen column is quantised into cells of about equal row counts, the cells
are ordered along a Hilbert curve, and the curve is cut into runs with equal
numbers of rows.  Rows that are close in all the columns end up in the same
run, which keeps the minimum and maximum of every column narrow in each file.

Nulls take the first cell.  Rows that tie on the curve follow the tie-break
columns; rows that also tie there are alike and may take each other's place.
An empty table gives an empty result.  Input columns named like an output
column (``curve``, ``shard``, ``slot``) are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickshield.operators.distributions import quantiles
from clickshield.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id() keeps the row within its partition in these bits


def quantise(df: DataFrame, dimensions: list[str], bits: int) -> list[Column]:
    """The cell, from 0 to 2**bits - 1, of each dimension; bounds are quantiles over all rows.

    Strings are compared as a whole, so values with a long common prefix get cells of their own.
    """
    kinds = dict(df.dtypes)
    shares = [i / 2**bits for i in range(1, 2**bits)]
    numbers = [name for name in dimensions if kinds[name] != "string"]
    bounds = {}
    if numbers:
        bounds = df.agg(*[F.percentile_approx(F.col(name).cast("double"), shares).alias(name) for name in numbers]).first().asDict()
    for name in dimensions:
        if name not in bounds:
            percents = {f"b{i}": 100 * share for i, share in enumerate(shares)}
            bounds[name] = quantiles(df.select(F.lit(0).alias("all"), F.col(name).alias("value")), "all", "value", percents).drop("all").first()
    cells = []
    for name in dimensions:
        value = F.col(name) if kinds[name] == "string" else F.col(name).cast("double")
        below = [F.coalesce((value > F.lit(limit)).cast("int"), F.lit(0)) for limit in sorted(set(bounds[name] or []))]
        cells.append(reduce(lambda a, b: a + b, below, F.lit(0)))
    return cells


def curve_index(df: DataFrame, cells: list[Column], bits: int, name: str) -> DataFrame:
    """Add each row's position on the Hilbert curve through the grid of ``cells``.

    The cells' coordinates are turned bit by bit from the coarsest to the finest
    half, put into Gray code, and their bits interleaved.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(axis).alias("axis"), F.lit(1 << bit).alias("half"))
                      for bit in range(bits - 1, 0, -1) for axis in range(n)])

    def turn(at: Column, step: Column) -> Column:
        low, own = step["half"] - 1, F.element_at(at, step["axis"] + 1)
        upper = own.bitwiseAND(step["half"]) != 0
        swap = F.element_at(at, 1).bitwiseXOR(own).bitwiseAND(low)
        change = F.when(upper, low).otherwise(swap)
        return F.transform(at, lambda value, axis: F.when(
            (axis == 0) | (~upper & (axis == step["axis"])), value.bitwiseXOR(change)).otherwise(value))

    turned = df.withColumn(name, F.aggregate(steps, F.array(*cells), turn) if bits > 1 else F.array(*cells))
    gray = [reduce(lambda a, b: a.bitwiseXOR(b), [F.col(name)[k] for k in range(axis + 1)]) for axis in range(n)]
    turned = turned.withColumn(name, F.array(*gray))
    last = F.col(name)[n - 1]
    flips = [F.when(last.bitwiseAND(F.lit(1 << bit)) != 0, F.lit((1 << bit) - 1)).otherwise(F.lit(0))
             for bit in range(bits - 1, 0, -1)]
    flip = reduce(lambda a, b: a.bitwiseXOR(b), flips, F.lit(0))
    turned = turned.withColumn(name, F.transform(F.col(name), lambda value: value.bitwiseXOR(flip)))
    places = [F.shiftleft(F.shiftright(F.col(name)[axis], bit).bitwiseAND(F.lit(1)).cast("long"), bit * n + n - 1 - axis)
              for bit in range(bits) for axis in range(n)]
    return turned.withColumn(name, reduce(lambda a, b: a + b, places))


def hilbert_shards(df: DataFrame, dimensions: list[str], ties: list[str], shards: int = 8, bits: int = 4) -> DataFrame:
    """Add ``curve``, ``shard`` (0 to shards - 1) and ``slot`` (0, 1, 2... within the shard).

    Shards are consecutive runs of the curve whose row counts differ by one at
    most.  Rows are range-partitioned by curve position and tie-break columns,
    so a crowded cell spreads over several tasks; global row numbers come from
    the partitions' row counts.
    """
    df = curve_index(df, quantise(df, dimensions, bits), bits, "curve")
    order = ["curve", *ties]
    ordered = cut_lineage(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("slot", F.monotonically_increasing_id()),
        "curve-order")
    sizes = (ordered.groupBy(F.shiftright("slot", _ROW_BITS).alias("part")).agg(F.count("*").alias("n"))
             .selectExpr("part", "sum(n) over (order by part) - n as before", "sum(n) over () as total"))
    placed = (ordered.withColumn("shard", F.shiftright("slot", _ROW_BITS)).join(
        F.broadcast(sizes), F.col("shard") == F.col("part"))  # one row for each partition
        .withColumn("slot", F.col("before") + F.col("slot").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)))
        .withColumn("shard", F.expr(f"cast(slot * {shards} div total as int)"))
        .withColumn("slot", F.expr(f"slot - (shard * total + {shards - 1}) div {shards}")))
    return placed.drop("part", "before", "total")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the shards as Parquet folders ``shard=N``, each in curve order."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
