"""Digests of texts that are spread over many rows.

A hash has to read a text in order, so the rows of one key pass through one task, sorted by
Spark.  The task keeps the state of its hashes alone, not the rows, so a key may have any number of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame


def in_order(rows: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """All rows of a key together in one partition, sorted; null keys belong together."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def joined_digests(rows: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``key``, and for each text column the ``{column}_sha256`` and ``{column}_chars`` of all its texts joined.

    The ``rows`` of a key have to come together and in order (see :func:`in_order`).  Null texts count as empty.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, hashes, chars = None, [], []

        def finished() -> pa.RecordBatch:
            values = [x for h, n in zip(hashes, chars) for x in (h.hexdigest(), n)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip([current, *values], schema)], schema=schema)

        schema = pa.schema([(key, pa.int64())] + [f for c in columns for f in ((f"{c}_sha256", pa.string()), (f"{c}_chars", pa.int64()))])
        for batch in batches:
            for own, *texts in zip(*(batch.column(c).to_pylist() for c in (key, *columns))):
                if not hashes or own != current:
                    if hashes:
                        yield finished()
                    current, hashes, chars = own, [hashlib.sha256() for _ in columns], [0] * len(columns)
                for i, text in enumerate(texts):
                    hashes[i].update((text or "").encode())
                    chars[i] += len(text or "")
        if hashes:
            yield finished()

    fields = ", ".join(f"{c}_sha256 string, {c}_chars long" for c in columns)
    return rows.select(key, *columns).mapInArrow(digest, f"{key} long, {fields}")
