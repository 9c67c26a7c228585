"""Whitened vectors against an eigendecomposition of the covariance, over a small table and made-up odd rows."""

import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickshield.llm import queries, whitening


@pytest.mark.parametrize("rank", [0, 1, 5])
def test_factor_and_rotations_give_eigenvalues(rank):
    made = np.random.default_rng(rank).normal(size=(5, rank)) * np.array([1, 10, 1e-3, 1, 100])[:, None]
    scatter = made @ made.T
    factor = whitening.cholesky_factor(scatter)
    assert factor.shape[1] == rank and factor @ factor.T == pytest.approx(scatter, rel=1e-9, abs=1e-9)
    turned = whitening.orthogonal_columns(factor)
    assert np.sort((turned**2).sum(0)) == pytest.approx(np.linalg.eigvalsh(scatter)[5 - rank:], rel=1e-6, abs=1e-9)


def test_components_are_those_of_the_covariance(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = pq.read_table(os.path.join(folder, "embeddings.parquet")).to_pylist()
    vectors = {r["vec_id"]: np.floor(np.array(r["embedding"], np.float64) * 256).astype(np.int64) for r in table}
    fit = np.unique(np.stack(list(vectors.values())), axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows, signs = queries.whitened_vectors(spark, folder).collect(), defaultdict(set)
    assert len(rows) == 4 * len(vectors)
    for r in rows:
        apart = len(fit) * vectors[r.vec_id] - fit.sum(0)
        assert r.n == len(fit) and r.deviation == int(apart @ apart) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-r.component] / values.sum())
        expected = apart / len(fit) @ axes[:, -r.component] / np.sqrt(values[-r.component])
        assert abs(r.whitened) == pytest.approx(abs(expected), abs=1e-6)
        if abs(expected) > 1e-3:
            signs[r.component].add(np.sign(expected * r.whitened))
    assert all(len(found) == 1 for found in signs.values())


def test_odd_and_equal_vectors(spark):
    # Made-up vectors: null, not finite, shorter ones, repeats and a null id.
    made = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [3.0]), (None, [0.0, 2.0]), (3, None), (4, [None, 1.0]), (5, [float("nan"), 1.0]),
            (6, [float("-inf"), 0.0]), (7, [])]
    frame = spark.createDataFrame([(*m, 1.5) for m in made], "vec_id long, embedding array<float>, whitened double")
    rows = whitening.whiten_embeddings(frame).collect()
    assert sorted((r.vec_id or 0, r.component) for r in rows) == sorted((i, c) for i in (0, 1, 1, 2, 7) for c in (1, 2))
    assert all(r.n == 4 for r in rows)
    assert whitening.whiten_embeddings(frame.where("vec_id = 1")).isEmpty()
    assert whitening.whiten_embeddings(frame.limit(0)).isEmpty()
