"""Exact top-k search by inner product, with score histograms instead of sorting.

Vectors become integers, ``floor(scale * x)``, so scores are exact.  Queries go to
all tasks in blocks of a fixed size.  For a block, every task scores its rows
and reports, for each query, a histogram of its highest scores; summed up, these
show the bin that holds the k-th highest score.  That bin is divided again until
it is a single score.  A last pass keeps what is above that score and, of the
rows that tie at it, those with the smallest ids.

Vectors that are null, or hold null or non-finite components, and rows with a
null id take no part.  Missing trailing components count as zero.  Of rows that
repeat a query's id, each is searched for, and none of them is a result of
that id.  With fewer than k candidates, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickshield.session import cut_lineage

QUERIES = 2048  # queries in a block
BINS = 1024  # histogram bins for each level


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, vector``, an array of longs, without the rows that take no part."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"))


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of whole numbers, as floats if every score surely stays exact in them."""
    rows = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows


def products(rows: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """All inner products, as integers."""
    if float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1] < 2.0**53:
        return (rows.astype(np.float64) @ queries.T.astype(np.float64)).astype(np.int64)
    return rows @ queries.T


def search_block(rows: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int, low: int, high: int) -> DataFrame:
    """``query, query_id, vec_id, score``: at least the k best rows of each query, and few more."""
    block = rows.sparkSession.sparkContext.broadcast((ids, queries))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        ids, queries = block.value
        for batch in batches:
            for at in range(0, len(batch), 2048):
                own = batch["vec_id"].to_numpy(np.int64)[at:at + 2048]
                scores = products(as_matrix(batch["vector"].iloc[at:at + 2048], queries.shape[1]), queries)
                yield own, scores, own[:, None] != ids[None, :]

    # For each query: the k-th score lies in [bottom, bottom + width), with `above` rows beyond it.
    bottom, above = np.full(len(ids), low), np.zeros(len(ids), np.int64)
    width = 1
    while low + width <= high:
        width *= BINS
    while width > 1:
        width //= BINS

        def count(batches: Iterator[pd.DataFrame], bottom=bottom, width=width) -> Iterator[pd.DataFrame]:
            sums = np.zeros((len(bottom), BINS), np.int64)
            for _, scores, others in scored(batches):
                bins = (scores - bottom) // width
                at, query = np.nonzero(others & (bins >= 0) & (bins < BINS))
                sums += np.bincount(query * BINS + bins[at, query], minlength=sums.size).reshape(sums.shape)
            beyond = sums[:, ::-1].cumsum(1)[:, ::-1] - sums
            query, bins = np.nonzero((sums > 0) & (beyond < k))  # lower bins can't hold the k-th score
            yield pd.DataFrame({"query": query, "bin": bins, "n": sums[query, bins]})

        found = rows.mapInPandas(count, "query long, bin long, n long").groupBy("query", "bin").agg(F.sum("n").alias("n"))
        # A few bins for each of the block's queries.
        ranked = found.selectExpr("query", "bin", "n", "sum(n) over (partition by query order by bin desc) - n as before")
        wanted = rows.sparkSession.createDataFrame(pd.DataFrame({"query": np.arange(len(ids)), "above": above}))
        reached = ranked.join(wanted, "query").where(f"above + before < {k}").groupBy("query").agg(
            F.min("bin").alias("bin"), F.max("before").alias("before")).toPandas()
        chosen = np.zeros(len(ids), np.int64)
        chosen[reached["query"]] = reached["bin"]
        more = np.zeros(len(ids), np.int64)
        more[reached["query"]] = reached["before"]
        bottom, above = bottom + chosen * width, above + more

    def pick(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"query": [], "vec_id": [], "score": []}, dtype="int64")
        for own, scores, others in scored(batches):
            at, query = np.nonzero(others & (scores >= bottom))
            new = pd.DataFrame({"query": query, "vec_id": own[at], "score": scores[at, query]})
            best = pd.concat([best, new]).sort_values(["query", "score", "vec_id"], ascending=[True, False, True])
            best = best.groupby("query").head(k)
        yield best.assign(query_id=block.value[0][best["query"]])

    return rows.mapInPandas(pick, "query long, vec_id long, score long, query_id long")


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` highest scores of each query; ties go to the smaller vec_id."""
    rows = cut_lineage(whole_vectors(vectors, scale), "vectors")
    width, largest = rows.agg(F.max(F.size("vector")), F.max(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))).first()
    queries = cut_lineage(rows.where(is_query).sort("vec_id", "vector").select(
        "vec_id", "vector", F.monotonically_increasing_id().alias("at")), "queries")
    bound = int(largest or 0) + 1  # no inner product exceeds the largest squared length
    found = None
    count = -(-queries.count() // QUERIES)
    for block in range(count):
        own = queries.where(F.pmod(F.xxhash64("at"), F.lit(count)) == block).toPandas()
        part = search_block(rows, own["vec_id"].to_numpy(np.int64), as_matrix(own["vector"], width), k, -bound, bound)
        part = part.withColumn("query", F.col("query") + block * (1 << 32))
        found = part if found is None else found.union(part)
    if found is None:
        return rows.limit(0).selectExpr("vec_id as query_id", "1 as rank", "vec_id", "vec_id as score")
    ranked = found.withColumn("rank", F.expr("row_number() over (partition by query order by score desc, vec_id)"))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
