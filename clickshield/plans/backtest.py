"""How well the production model predicts a day that it has not seen.

For each day a model learns from all days before it, and scores the day as one batch.  Feature counts of
the days before are kept as count tables: each day's clicks are counted once and added to them, so
no day is counted again for the days that follow.  Rows are stored once, each distinct one with its number of
copies, and every day's training rows are drawn from these.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshield.config import FINAL_FEATURES, LABEL, TRAINING_REQUIRED, TRAINING_SEED
from clickshield.operators import metrics, models
from clickshield.operators.counts import add_tuple_counts, copy_counts, tuple_counts
from clickshield.operators.features import FINAL_COUNT_TABLES, drop_null_rows, features_final, features_from_counts
from clickshield.operators.sampling import repeated, sample_counted
from clickshield.session import cut_lineage
from clickshield.sources.tables import labelled_clicks, training_table

BACKTEST_SCHEMA = "test_day date, train_rows long, test_rows long, test_downloads long, auc double"


def backtest_days(clicks: DataFrame, seed: int = TRAINING_SEED) -> DataFrame:
    """One row for each day with clicks but the first: sizes, and the hard-label AUC of a model of the earlier days.

    Rows with a null required field are set aside.  A model learns from all earlier downloads and as many other
    clicks; without downloads, or with fewer others, there is none and the AUC is null.
    """
    valid = drop_null_rows(clicks, TRAINING_REQUIRED).select(*TRAINING_REQUIRED, F.to_date("click_time").alias("day"))
    columns, size = valid.columns, valid.count()
    # Equal rows fall on the same day, so their copies are counted once for all days.
    stored = cut_lineage(copy_counts(valid, columns, "_copies", size), "days", by=["day"])
    valid = repeated(stored, columns, F.col("_copies"))
    positive = F.col(LABEL) == 1
    days = valid.groupBy("day").agg(F.count("*").alias("clicks"), F.count_if(positive).alias("downloads")).sort("day").collect()
    counted: list[DataFrame | None] = [None] * len(FINAL_COUNT_TABLES)
    downloads = others = 0
    rows = []
    for before, today in pairwise(days):
        last = valid.where(F.col("day") == before["day"])
        counted = [cut_lineage(add_tuple_counts(table, tuple_counts(last, keys), keys), "counts")
                   for table, (keys, _) in zip(counted, FINAL_COUNT_TABLES)]
        downloads, others = downloads + before["downloads"], others + before["clicks"] - before["downloads"]
        auc, train_rows = None, 0
        if 0 < downloads <= others:
            earlier, train_rows = F.col("day") < today["day"], 2 * downloads
            drawn = sample_counted(stored.where(earlier & ~positive), columns, downloads, others, seed, "backtest")
            chosen = valid.where(earlier & positive).unionByName(drawn)
            train = cut_lineage(features_from_counts(chosen, counted, keep_after=[LABEL]), "backtest")
            # A forest draws rows by their place, so equal rows must come in the same order whatever else was read.
            train = training_table(train).repartition(-(-train_rows // models.ROWS_PER_FIT_PARTITION), *FINAL_FEATURES, LABEL)
            model = models.fit_pipeline(train.sortWithinPartitions(*FINAL_FEATURES, LABEL), seed, train_rows=train_rows)
            batch = features_final(valid.where(F.col("day") == today["day"]), keep_after=[LABEL])
            auc = metrics.auc_value(models.predict(model, training_table(batch)))
        rows.append((today["day"], train_rows, today["clicks"], today["downloads"], auc))
    return clicks.sparkSession.createDataFrame(rows, BACKTEST_SCHEMA)


def rolling_day_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every day of labelled clicks but the first, predicted from the days before it."""
    return backtest_days(labelled_clicks(spark, folder))
