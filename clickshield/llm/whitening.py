"""Whitening of embeddings: uncorrelated components of unit variance, the strongest first.

Vectors become whole numbers, ``floor(scale * x)``, and each distinct vector counts
once, so copies don't shift the fit.  Spark sums up the vectors, then the
scatter matrix of the centred vectors.  That matrix, one number for each pair of
dimensions, is factored by Cholesky with pivots.  One-sided Jacobi rotations then
make the columns of the triangular factor orthogonal: their squared norms are the
eigenvalues of the covariance, and the columns divided by their norms its components.

Rows whose vector is null, or holds null or non-finite entries, take no part.
Missing trailing entries count as zero.  Directions without variance have no
component, so there may be fewer components than asked for; equal vectors alone, or no rows,
have none, and no row is returned.  Repeated ids and null ids keep a row each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshield.session import cut_lineage


def cholesky_factor(scatter: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T == scatter``, a column for each pivot above the rounding error."""
    rest, columns = scatter.copy(), []
    smallest = len(scatter) * np.finfo(float).eps * max(scatter.diagonal().max(initial=0), 0)
    for _ in range(len(scatter)):
        pivot = rest.diagonal().argmax()
        if rest[pivot, pivot] <= smallest:
            break
        columns.append(rest[:, pivot] / np.sqrt(rest[pivot, pivot]))
        rest -= np.outer(columns[-1], columns[-1])
        rest[pivot, :] = rest[:, pivot] = 0
    return np.stack(columns, 1) if columns else np.zeros((len(scatter), 0))


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` after rotating pairs of its columns until every two are orthogonal."""
    turned, rotated = factor.copy(), True
    while rotated:
        rotated = False
        for p in range(turned.shape[1] - 1):
            for q in range(p + 1, turned.shape[1]):
                a, b, c = turned[:, p] @ turned[:, p], turned[:, q] @ turned[:, q], turned[:, p] @ turned[:, q]
                if abs(c) > 1e-15 * np.sqrt(a * b):
                    rotated = True
                    slope = (b - a) / (2 * c)
                    tangent = (1 if slope >= 0 else -1) / (abs(slope) + np.hypot(1, slope))
                    cosine = 1 / np.hypot(1, tangent)
                    turned[:, [p, q]] = turned[:, [p, q]] @ (cosine * np.array([[1, tangent], [-tangent, 1]]))
    return turned


@dataclass(frozen=True)
class Whitening:
    """A fit: ``count`` distinct vectors, their ``sums``, components as columns with their variances, and the whole variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float

    def whiten(self, vectors: pd.Series) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances))

    def centred(self, vectors: pd.Series) -> np.ndarray:
        return (self.count * np.stack(vectors) - self.sums) / self.count

    def deviations(self, vectors: pd.Series) -> list[int]:
        """Squared distance of each vector from the mean, times the squared count, exact."""
        apart = self.count * np.stack(vectors) - self.sums
        if float(np.abs(apart).max(initial=0))**2 * apart.shape[1] >= 2.0**63:
            apart = apart.astype(object)
        return [int(row @ row) for row in apart]


def product_sums(vectors: DataFrame, rows_of) -> np.ndarray:
    """The sum of ``r.T @ r`` over all vectors, where ``rows_of`` turns vectors into rows ``r``."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            for at in range(0, len(batch), 4096):
                rows = rows_of(batch["vector"].iloc[at:at + 4096])
                total = total + rows.T @ rows
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(), "value": total.ravel()})

    found = vectors.mapInPandas(partial, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    width = int(found["i"].max()) + 1 if len(found) else 0
    out = np.zeros((width, width))
    out[found["i"], found["j"]] = found["value"]
    return out


def fit_whitening(distinct: DataFrame, components: int) -> Whitening:
    """Learn from all of the ``distinct`` vectors."""
    count = distinct.count()
    sums = distinct.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("s")).sort("i").toPandas()
    sums = sums["s"].to_numpy(np.int64)
    start = Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), 0.0)
    covariance = product_sums(distinct, start.centred) / max(count, 1)
    turned = orthogonal_columns(cholesky_factor(covariance))
    norms = np.sqrt((turned**2).sum(0))
    strongest = np.argsort(-norms, kind="stable")[:components]
    return Whitening(count, sums, turned[:, strongest] / norms[strongest], norms[strongest]**2, float(covariance.trace()))


def whiten_embeddings(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each row and component.

    ``n`` is the number of distinct vectors, ``deviation`` the squared distance from the mean times ``n * n``,
    ``explained`` the component's share of the variance, and ``identity_error`` how far the whitened
    vectors' covariance is from the identity.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.coalesce(finite, F.lit(False))).select("vec_id", whole.alias("vector"))
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("vector")))
    rows = cut_lineage(rows.withColumn("vector", padded), "vectors")
    distinct = cut_lineage(rows.select("vector").distinct(), "distinct-vectors")
    fit = fit_whitening(distinct, components)
    found = product_sums(distinct, lambda own: np.hstack([fit.whiten(own), np.ones((len(own), 1))])) / max(fit.count, 1)
    means = found[:-1, -1:]
    error = float(np.abs(found[:-1, :-1] - means @ means.T - np.eye(len(means))).max(initial=0))
    shares = [float(v / fit.total) for v in fit.variances]

    @F.pandas_udf("deviation long, whitened array<double>")
    def whitened(own: pd.Series) -> pd.DataFrame:
        if not len(own):
            return pd.DataFrame({"deviation": [], "whitened": []})
        return pd.DataFrame({"deviation": fit.deviations(own), "whitened": list(fit.whiten(own))})

    placed = rows.select("vec_id", whitened("vector").alias("found")).select(
        "vec_id", "found.deviation", F.posexplode("found.whitened").alias("at", "whitened"))
    explained = F.element_at(F.array(*map(F.lit, shares)), F.col("at") + 1) if shares else F.lit(None).cast("double")
    return placed.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation",
                         "whitened", explained.alias("explained"), F.lit(error).alias("identity_error"))
