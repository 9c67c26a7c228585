"""A table of running totals by key that a stream keeps current.

Keys are dealt into buckets, and every bucket has room for two copies.  A
micro-batch adds its changes to the buckets they fall into and to no others: it
reads their live copies, writes the new totals into the spare ones, and then
publishes which copies are live from now on.  So the table is right after every
micro-batch, a stop at any point leaves the last published totals in place, and
a micro-batch that is repeated after a stop isn't added twice.

A reader that began before a micro-batch still finds its copies until the end of
that micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickshield.streaming.batches import write_batch, written_batches


class RunningTotals:
    """Sums of ``totals`` (long columns) for each value of ``keys``, stored under ``path``.

    ``keys`` has the type of each key column; null is a value like any other.  The first micro-batch fixes the
    number of buckets: ``buckets``, or else the session's number of shuffle partitions.  A bucket is one task's work.
    """

    def __init__(self, spark: SparkSession, path: str, keys: dict[str, str], totals: list[str], buckets: int | None = None):
        self.spark = spark
        self.rows, self.published = os.path.join(path, "rows"), os.path.join(path, "published")
        self.keys, self.totals = list(keys), totals
        self.schema = ", ".join(f"{name} {kind}" for name, kind in [*keys.items(), *((name, "long") for name in totals)])
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _live(self) -> tuple[int, list[int | None]]:
        """The last micro-batch in the table, and which copy of each bucket is live (None: it has no rows yet)."""
        batches = written_batches(self.spark, self.published)
        if not batches:
            return -1, [None] * self.buckets
        last = batches[-1]
        found = self.spark.read.schema("bucket int, copy int").parquet(os.path.join(self.published, f"batch_id={last}"))
        return last, [row["copy"] for row in found.orderBy("bucket").collect()]  # one row for each bucket

    def _read(self, copies: dict[int, int | None]) -> DataFrame:
        """The stored rows of these buckets' copies."""
        paths = [os.path.join(self.rows, f"bucket={bucket}", f"copy={copy}") for bucket, copy in copies.items() if copy is not None]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's changes, which may be negative, to the totals; does nothing if they are in already."""
        last, live = self._live()
        if last >= batch_id:
            return
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(len(live))).cast("int").alias("bucket")
        sums = [F.sum(name).cast("long").alias(name) for name in self.totals]
        changes = changes.groupBy(*self.keys).agg(*sums).persist()
        touched = sorted(row["bucket"] for row in changes.select(bucket).distinct().collect())
        if touched:
            before = self._read({number: live[number] for number in touched})
            spare = [0 if copy is None else 1 - copy for copy in live]
            merged = before.unionByName(changes).select("*", bucket).repartition("bucket").groupBy("bucket", *self.keys).agg(*sums)
            merged = merged.withColumn("copy", F.element_at(F.lit(spare), F.col("bucket") + 1))
            # Totals that return to zero stay stored, so each touched bucket has rows that replace its spare copy.
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("bucket", "copy").parquet(self.rows))
            for number in touched:
                live[number] = spare[number]
        changes.unpersist()
        rows = self.spark.createDataFrame(list(enumerate(live)), "bucket int, copy int")
        write_batch(rows.coalesce(1), self.published, batch_id)

    def current(self) -> DataFrame:
        """The totals as of the last micro-batch, without keys whose totals are all zero."""
        rows = self._read(dict(enumerate(self._live()[1])))
        return rows.where(" or ".join(f"{name} != 0" for name in self.totals))
