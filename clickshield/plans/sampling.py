"""Named splitting, sampling and rebalancing queries over the labelled clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickshield.config import EXPERIMENT_SEED, LABEL, LABELLED_COLUMNS, TRAINING_SEED
from clickshield.operators import sampling as smp
from clickshield.sources.tables import labelled_clicks


def hold_out_split(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 75/25 split of all labelled clicks, exactly ceil(n/4) test rows (seed 27)."""
    return smp.train_test_split(labelled_clicks(spark, folder), EXPERIMENT_SEED)


def approx_split(spark: SparkSession, folder: str) -> DataFrame:
    """Fractional 75/25 split, each row independently (seed 27)."""
    return smp.bernoulli_split(labelled_clicks(spark, folder), EXPERIMENT_SEED)


def sample_clicks_fraction(spark: SparkSession, folder: str) -> DataFrame:
    """Seeded 1% sample of labelled clicks, each copy kept independently (seed 27)."""
    return smp.sample_fraction(labelled_clicks(spark, folder), 0.01, EXPERIMENT_SEED)


def sample_negatives_exact(spark: SparkSession, folder: str) -> DataFrame:
    """As many non-download rows as there are downloads, without replacement (seed 1)."""
    clicks = labelled_clicks(spark, folder)
    p, q = smp.class_sizes(clicks)
    if p == 0:
        raise ValueError("no positive rows")
    if p > q:
        raise ValueError(f"more positives ({p}) than negatives ({q})")
    return smp.sample_exact(clicks.where(F.col(LABEL) == 0), p, TRAINING_SEED, "negatives", rows=q)


def sample_positives_with_replacement(spark: SparkSession, folder: str) -> DataFrame:
    """As many download rows as there are non-downloads, drawn with replacement (seed 27)."""
    clicks = labelled_clicks(spark, folder)
    p, q = smp.class_sizes(clicks)
    if p == 0:
        raise ValueError("no positive rows")
    return smp.sample_with_replacement(clicks.where(F.col(LABEL) == 1), q, EXPERIMENT_SEED, "positives", rows=p)


def downsampled_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Production rebalancing (seed 1): untouched test part plus a 1:1 downsampled training part."""
    return smp.downsample(labelled_clicks(spark, folder), TRAINING_SEED)


def upsampled_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """Notebook rebalancing (seed 27): untouched test part plus negatives and as many positive draws."""
    return smp.upsample(labelled_clicks(spark, folder), EXPERIMENT_SEED)


def labelled_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every labelled click with an occurrence number among its identical copies."""
    return smp.with_occurrence(labelled_clicks(spark, folder))


LABELLED_ROW_KEYS_SQL = (
    f"SELECT {', '.join(LABELLED_COLUMNS)}, CAST(row_number() OVER (PARTITION BY "
    f"{', '.join(LABELLED_COLUMNS)}) AS BIGINT) AS occurrence FROM train_clicks"
)


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per class of the label, null included."""
    per_class = labelled_clicks(spark, folder).groupBy(LABEL).agg(F.count(F.lit(1)).cast("long").alias("rows"))
    # At most a handful of classes: a global window over this table is tiny.
    total = F.sum("rows").over(Window.partitionBy())
    return per_class.select(LABEL, "rows", (F.col("rows") / total).alias("share"))


CLASS_COUNTS_SQL = """
SELECT is_attributed, CAST(count(*) AS BIGINT) AS rows,
       count(*) / sum(count(*)) OVER () AS share
FROM train_clicks GROUP BY is_attributed
"""
