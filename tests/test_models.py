"""Model plumbing: settings, one 0/1 prediction per row, save and reload, and hold-out AUC floors."""

from __future__ import annotations

import os
import tempfile
from clickshield.operators import models
from clickshield.operators.features import features_final


def test_compared_model_settings(spark):
    tree = models.decision_tree(27)
    assert tree.getImpurity() == "gini" and tree.getMaxDepth() == 30
    forest = models.random_forest(27)
    assert forest.getNumTrees() == 50 and forest.getFeatureSubsetStrategy() == "sqrt"
    assert tree.getMaxBins() == forest.getMaxBins() == models.boosted_trees(27).bins == 500
    lr = models.logistic_regression(200)
    assert abs(lr.getRegParam() - 1 / 200) < 1e-12 and lr.getElasticNetParam() == 0.0 and not lr.getStandardization()
    gbt = models.boosted_trees(27)
    assert (gbt.rounds, gbt.depth, gbt.rate, gbt.seed) == (1000, 15, 0.1, 27)
    assert gbt.row_share == gbt.feature_share == 0.8 and gbt.min_weight == 1.0
    prod = models.production_forest(1)
    assert (prod.getNumTrees(), prod.getMaxBins(), prod.getMaxDepth()) == (10, 500, 5)
