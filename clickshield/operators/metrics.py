"""Model scores: hard-label AUC, ranking AUC and the confusion matrix.

Each metric is one aggregate over (label, prediction) pairs; nothing but the
final numbers reaches the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickshield.config import LABEL, PREDICTION


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def confusion_counts(df: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """One row of ``tp, fp, tn, fn`` counts (class 1 is positive); null labels are ignored."""
    y = F.col(label).cast("double")
    p = F.col(prediction).cast("double")
    labelled = df.where(F.col(label).isNotNull())

    def cnt(cond: Column) -> Column:
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")

    return labelled.agg(
        cnt((y == 1) & (p == 1)).alias("tp"),
        cnt((y == 0) & (p == 1)).alias("fp"),
        cnt((y == 0) & (p != 1)).alias("tn"),
        cnt((y == 1) & (p != 1)).alias("fn"),
    )


def hard_label_auc(df: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """AUC of hard 0/1 predictions, i.e. balanced accuracy ``(TPR + TNR) / 2``; null if a class is absent."""
    c = confusion_counts(df, label, prediction)
    pos = F.col("tp") + F.col("fn")
    neg = F.col("tn") + F.col("fp")
    auc = F.when((pos == 0) | (neg == 0), F.lit(None).cast("double")).otherwise(
        (F.col("tp") / pos + F.col("tn") / neg) / 2
    )
    return c.select("tp", "fn", "tn", "fp", auc.alias("auc"))


def auc_value(df: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> float | None:
    """:func:`hard_label_auc` as a Python float (None when a class is absent)."""
    return hard_label_auc(df, label, prediction).first()["auc"]


def confusion_metrics(df: DataFrame, label: str = LABEL, prediction: str = PREDICTION) -> DataFrame:
    """Confusion matrix with accuracy, precision, recall and F1; a ratio with a zero denominator is null."""
    c = confusion_counts(df, label, prediction)
    tp, fp, tn, fn = (F.col(x) for x in ["tp", "fp", "tn", "fn"])
    return c.select(
        "tp", "fp", "tn", "fn",
        _ratio(tp + tn, tp + fp + tn + fn).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def ranking_auc(df: DataFrame, score: str, label: str = LABEL, buckets: int = 64) -> DataFrame:
    """Exact ranking AUC of a continuous ``score`` (ties count one half) without a global sort.

    Rows collapse to one row per distinct score with positive and negative
    counts.  Distinct scores are cut into ranges at approximate quantiles; a
    running sum over the small per-range table gives each range's offset, and
    a window per range finishes the exact count of negatives below every
    score.  Result: one row ``positives, negatives, auc`` (null if a class is
    absent).
    """
    labelled = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    per_score = labelled.groupBy(F.col(score).cast("double").alias("_s")).agg(
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col(label) != 1, 1).otherwise(0)).cast("long").alias("_neg"),
    ).persist()
    probs = [i / buckets for i in range(1, buckets)]
    cuts = sorted(set(per_score.approxQuantile("_s", probs, 0.001))) if buckets > 1 else []
    cut_array = F.array(*[F.lit(float(x)) for x in cuts]) if cuts else F.array().cast("array<double>")
    bucketed = per_score.withColumn("_b", F.size(F.filter(cut_array, lambda x: x < F.col("_s"))))
    sizes = bucketed.groupBy("_b").agg(F.sum("_neg").alias("_bn"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # At most ``buckets`` rows: a bounded broadcast.
    offsets = sizes.select("_b", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.join(F.broadcast(offsets), "_b").withColumn(
        "_below", F.col("_off") + F.coalesce(F.sum("_neg").over(within), F.lit(0))
    )
    totals = ranked.agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"),
        F.sum(F.col("_pos").cast("double") * (F.col("_below") + 0.5 * F.col("_neg"))).alias("_wins"),
    )
    auc = F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None).cast("double")).otherwise(
        F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives"))
    )
    return totals.select("positives", "negatives", auc.alias("auc"))
