"""SMOTE against a brute-force neighbour search over the same positives."""

from __future__ import annotations

import numpy as np

from clickshield.config import RAW_IDS
from clickshield.operators.smote import nearest_neighbours, smote, start_cell


def _brute_slots(rows, k, weighted):
    vectors = sorted(set(rows))
    counts = {v: rows.count(v) for v in vectors}
    out = {}
    for v in vectors:
        others = sorted((w for w in vectors if w != v), key=lambda w: (sum((a - b) ** 2 for a, b in zip(v, w)), w))
        seq = [v] * (counts[v] - 1) if weighted else []
        for w in others:
            seq.extend([w] * (counts[w] if weighted else 1))
        out[v] = seq[:k]
    return out


def _slots(df, cols):
    got = {}
    for r in df.collect():
        v = tuple(r[c] for c in cols)
        got.setdefault(v, {})[r.slot] = tuple(r[f"n_{c}"] for c in cols)
    return {v: [s[i] for i in sorted(s)] for v, s in got.items()}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    # Made-up id vectors with repeats and a tight cluster, for the test.
    pts = [tuple(int(x) for x in rng.integers(0, 40, 2)) for _ in range(60)] + [(5, 5)] * 7 + [(6, 5)] * 2
    df = spark.createDataFrame(pts, "a long, b long")
    for weighted in (True, False):
        assert _slots(nearest_neighbours(df, ["a", "b"], 5, weighted, start_size=1), ["a", "b"]) == _brute_slots(pts, 5, weighted)


def test_search_starts_with_few_vectors_in_a_cell(spark):
    # Made-up vectors: a dense square, and one far away that widens the span.
    pts = [(x, y) for x in range(40) for y in range(40)] + [(1_000_000, 0)]
    df = spark.createDataFrame(pts, "a long, b long")
    assert start_cell(df, ["a", "b"], 1_000_000) == 4


def test_early_ended_search_gives_the_nearest(spark):
    rng = np.random.default_rng(4)
    pts = list({tuple(int(x) for x in rng.integers(0, 60, 2)) for _ in range(150)})  # made up for the test
    df = spark.createDataFrame(pts, "a long, b long")
    found = _slots(nearest_neighbours(df, ["a", "b"], 5, False, enough=1), ["a", "b"])
    brute = _brute_slots(pts, 5, False)
    assert set(found) == set(pts)
    assert all(own and own == brute[v][:len(own)] for v, own in found.items())


def _on_segment(s, x, y):
    d = y - x
    if not d.any():
        return np.allclose(s, x)
    u = float(np.dot(s - x, d) / np.dot(d, d))
    return -1e-9 <= u < 1 and np.allclose(x + u * d, s, atol=1e-6)


def test_smote_needs_six_positives(spark):
    rows = [(i, 1, 1, 1, 1) for i in range(5)] + [(i, 2, 2, 2, 0) for i in range(20)]
    df = spark.createDataFrame(rows, "app long, device long, os long, channel long, is_attributed long")
    try:
        smote(df, RAW_IDS, 27)
    except ValueError as err:
        assert "at least 6" in str(err)
    else:
        raise AssertionError("expected a failure")
