"""Reading the stored click tables and forcing the model-boundary schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickshield.config import FEED_COLUMNS, FINAL_FEATURES, LABEL, LABELLED_COLUMNS, UNLABELLED_COLUMNS

LABELLED_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in LABELLED_COLUMNS[:5]]
    + [
        T.StructField("click_time", T.TimestampNTZType()),
        T.StructField("attributed_time", T.TimestampNTZType()),
        T.StructField("is_attributed", T.LongType()),
    ]
)

UNLABELLED_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in UNLABELLED_COLUMNS[:6]]
    + [T.StructField("click_time", T.TimestampNTZType())]
)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.LongType()) for c in FEED_COLUMNS[2:8]]
    + [T.StructField("click_time", T.TimestampNTZType())]
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``{folder}/{name}.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def folder_pattern(folder: str, name: str) -> str:
    """:func:`table_path` as a pattern, so that a stream takes a table that is one file as well as a folder of files."""
    return os.path.join(folder, f"{{{name}.parquet}}")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def labelled_clicks(spark: SparkSession, folder: str, name: str = "train_clicks") -> DataFrame:
    """Labelled clicks with the fixed 8-column schema."""
    return conform(read_table(spark, folder, name), LABELLED_SCHEMA)


def unlabelled_clicks(spark: SparkSession, folder: str, name: str = "test_clicks") -> DataFrame:
    """Unlabelled clicks with the fixed 7-column schema."""
    return conform(read_table(spark, folder, name), UNLABELLED_SCHEMA)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns in order, cast to its types (a single projection)."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def training_table(features: DataFrame) -> DataFrame:
    """Model-boundary table: the 14 features as longs and the label as a double."""
    return features.select(
        *[F.col(c).cast("long").alias(c) for c in FINAL_FEATURES],
        F.col(LABEL).cast("double").alias(LABEL),
    )
