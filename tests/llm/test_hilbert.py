"""Cells and curve order of shards."""

import itertools

from pyspark.sql import functions as F

from clickshield.llm import hilbert


def test_values_with_a_common_prefix_have_cells_of_their_own(spark):
    rows = spark.range(80).select((F.col("id") % 8).alias("site"), F.concat(F.lit("https://site"), F.col("id") % 8).alias("source"))
    rows = rows.union(spark.createDataFrame([(None, None)], rows.schema))
    cell, = hilbert.quantise(rows, ["source"], 4)
    found = {(row.site, row.cell) for row in rows.select("site", cell.alias("cell")).collect()}
    cells = dict(found)
    assert len(found) == 9 and cells.pop(None) == 0
    assert [cells[site] for site in range(8)] == list(range(8))


def test_neighbours_on_the_curve_are_neighbours_in_the_grid(spark):
    for axes, bits in ((2, 3), (3, 2)):
        names = [f"c{axis}" for axis in range(axes)]
        grid = spark.createDataFrame(list(itertools.product(range(2**bits), repeat=axes)), ", ".join(f"{n} int" for n in names))
        rows = hilbert.curve_index(grid, [F.col(name) for name in names], bits, "curve").orderBy("curve").collect()
        assert [row.curve for row in rows] == list(range(2**(bits * axes)))
        assert all(sum(abs(a[name] - b[name]) for name in names) == 1 for a, b in itertools.pairwise(rows))
