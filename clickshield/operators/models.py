"""Classifiers: the production forest and the five compared models.

All but the boosted trees come from ``pyspark.ml`` and read the features packed by
:func:`assembler` into ``feature_vector`` (unscaled, unencoded, fixed order) and
the label as a double.  Settings follow the project's models; every model that takes a seed
is seeded.
"""

from __future__ import annotations

import math
import os
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshield.config import FINAL_FEATURES, LABEL, PREDICTION, VECTOR_COLUMN
from clickshield.operators.boosting import BoostedTreesClassifier
from clickshield.operators.forest import ForestClassifier

MODEL_NAMES = ["decision_tree", "random_forest", "logistic_regression", "linear_svm", "boosted_trees"]

# Spark's tree learners accept depths up to 30; "unlimited" depth maps to that.
MAX_TREE_DEPTH = 30

# Candidate thresholds per continuous feature.  Spark bins features (32 bins by
# default); the compared models split on exact values, so they get many bins,
# as many as the production forest.
TREE_BINS = 500


def assembler(features: Sequence[str] = FINAL_FEATURES) -> VectorAssembler:
    """Pack ``features`` into ``feature_vector``; rows with a null feature are an error."""
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR_COLUMN, handleInvalid="error")


def decision_tree(seed: int) -> DecisionTreeClassifier:
    """Single tree, Gini impurity, depth up to 30."""
    return DecisionTreeClassifier(
        featuresCol=VECTOR_COLUMN, labelCol=LABEL, impurity="gini", maxDepth=MAX_TREE_DEPTH, maxBins=TREE_BINS,
        seed=seed,
    )


def random_forest(seed: int, trees: int = 50) -> RandomForestClassifier:
    """Forest of ``trees`` Gini trees, depth up to 30, sqrt(features) tried per split."""
    return RandomForestClassifier(
        featuresCol=VECTOR_COLUMN, labelCol=LABEL, numTrees=trees, impurity="gini",
        maxDepth=MAX_TREE_DEPTH, maxBins=TREE_BINS, featureSubsetStrategy="sqrt", seed=seed,
    )


def deep_trees(settings: DecisionTreeClassifier | RandomForestClassifier, features: Sequence[str]) -> ForestClassifier:
    """A learner with the same settings that takes one task for each tree, for trees of any depth."""
    forest = isinstance(settings, RandomForestClassifier)
    return ForestClassifier(
        features, settings.getSeed(), settings.getNumTrees() if forest else 1, settings.getMaxDepth(),
        tried=math.ceil(math.sqrt(len(features))) if forest else None, resampled=forest, bins=settings.getMaxBins(),
    )


def logistic_regression(train_rows: int) -> LogisticRegression:
    """L2 logistic regression with intercept, penalty 1/train_rows (C = 1), unscaled features."""
    return LogisticRegression(
        featuresCol=VECTOR_COLUMN, labelCol=LABEL, regParam=1.0 / max(train_rows, 1),
        elasticNetParam=0.0, standardization=False, fitIntercept=True, threshold=0.5, maxIter=100,
    )


def linear_svm(train_rows: int) -> LinearSVC:
    """Linear SVM (hinge loss) with intercept, L2 penalty 1/train_rows (C = 1), unscaled features."""
    return LinearSVC(
        featuresCol=VECTOR_COLUMN, labelCol=LABEL, regParam=1.0 / max(train_rows, 1),
        standardization=False, fitIntercept=True, maxIter=100,
    )


def boosted_trees(seed: int, features: Sequence[str] = FINAL_FEATURES, rounds: int = 1000) -> BoostedTreesClassifier:
    """Logistic boosting: rate 0.1, ``rounds`` rounds, depth 15, row and feature sampling 0.8."""
    return BoostedTreesClassifier(features, seed, rounds, rate=0.1, depth=15, row_share=0.8, feature_share=0.8, bins=TREE_BINS)


def estimator(name: str, seed: int, train_rows: int):
    """The compared ``pyspark.ml`` model called ``name`` with its settings."""
    if name == "decision_tree":
        return decision_tree(seed)
    if name == "random_forest":
        return random_forest(seed)
    if name == "logistic_regression":
        return logistic_regression(train_rows)
    if name == "linear_svm":
        return linear_svm(train_rows)
    raise ValueError(f"unknown model {name!r}")


def production_forest(seed: int) -> RandomForestClassifier:
    """The saved production model's forest: 10 trees, 500 threshold bins, depth 5."""
    return RandomForestClassifier(
        featuresCol=VECTOR_COLUMN, labelCol=LABEL, numTrees=10, maxBins=500, maxDepth=5, seed=seed
    )


ROWS_PER_FIT_PARTITION = 1_000_000


def sized_for_fit(train: DataFrame, train_rows: int | None = None) -> DataFrame:
    """``train`` with about ``ROWS_PER_FIT_PARTITION`` rows per partition and the label as a double.

    Iterative learners run one Spark job per iteration or tree level; a small
    training set spread over many tiny partitions would pay task scheduling
    on every one of them, while a large one keeps its parallelism.
    """
    rows = train.count() if train_rows is None else train_rows
    parts = max(1, -(-rows // ROWS_PER_FIT_PARTITION))
    if train.rdd.getNumPartitions() > parts:
        train = train.coalesce(parts)
    return train.withColumn(LABEL, F.col(LABEL).cast("double"))


def fit_pipeline(
    train: DataFrame, seed: int, features: Sequence[str] = FINAL_FEATURES, train_rows: int | None = None
) -> PipelineModel:
    """Fit the production pipeline: pack features, then the 10-tree forest."""
    pipeline = Pipeline(stages=[assembler(features), production_forest(seed)])
    return pipeline.fit(sized_for_fit(train, train_rows))


def fit_model(name: str, train: DataFrame, seed: int, features: Sequence[str], train_rows: int) -> PipelineModel:
    """Fit one compared model as a two-stage pipeline (packing, then the estimator)."""
    pipeline = Pipeline(stages=[assembler(features), estimator(name, seed, train_rows)])
    return pipeline.fit(sized_for_fit(train, train_rows))


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a 0/1 ``prediction`` to every row and drop the model-internal vector columns."""
    scored = model.transform(df)
    internal = [c for c in [VECTOR_COLUMN, "rawPrediction", "probability"] if c in scored.columns]
    return scored.drop(*internal).withColumn(PREDICTION, F.col(PREDICTION).cast("double"))


def save_model(model: PipelineModel, path: str) -> None:
    """Make ``model`` the current one under ``path``, in place of any earlier one.

    Each save has a folder of its own, listed in ``{path}/versions`` once it is
    complete, so readers never meet a half-written model and none is deleted.
    """
    spark = SparkSession.getActiveSession()
    name = f"model-{uuid.uuid4().hex}"
    model.save(os.path.join(path, name))
    saved = spark.createDataFrame([(name, time.time_ns())], "name string, saved_at long")
    saved.coalesce(1).write.mode("append").parquet(os.path.join(path, "versions"))


def load_model(path: str) -> PipelineModel:
    """Load the pipeline last saved under ``path``."""
    versions = SparkSession.getActiveSession().read.parquet(os.path.join(path, "versions"))
    return PipelineModel.load(os.path.join(path, versions.orderBy(F.desc("saved_at")).first()["name"]))


def is_saved(path: str) -> bool:
    """Whether a model has been saved under ``path``."""
    try:
        return not SparkSession.getActiveSession().read.parquet(os.path.join(path, "versions")).isEmpty()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
