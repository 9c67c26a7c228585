"""Near-duplicate documents by SimHash fingerprints within a few differing bits.

A document's words (ASCII letters lower-cased, split at ASCII white space) form
shingles of four words.  Bit ``i`` of the 64-bit fingerprint is set when more
than half of the shingles' XXH64 hashes have it set.  Documents link when their
fingerprints differ in at most ``radius`` bits, and linked documents form
components.

Candidate pairs come from the generalised pigeonhole principle.  The 64 bits
are split into ``m`` parts, correlated bits together, and part ``i`` gets its own
threshold ``t_i`` with ``sum(t_i) = radius - m + 1``: fingerprints within the
radius must agree in some part up to that part's threshold (-1: the part isn't
probed).  Dynamic programming picks the thresholds with the least estimated
work, and the number of parts is the one with the least total.  The choice
only steers the work; every pair within the radius is found for any choice.

Null texts and texts without words have fingerprint zero.  Rows with a null
``doc_id`` take part; a component of only such rows has a null id.  Repeated
rows share their component.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshield.llm.components import connected_components
from clickshield.session import cut_lineage

BITS = 64
SAMPLE = 2000  # fingerprints for the estimates; a bound, whatever the size of the corpus
CROWD = 20_000  # fingerprints that one bucket may hold before it is divided by further bits
ROW_COST, PAIR_COST = 5e-6, 5e-9  # seconds for a probed row and for a compared pair


def fingerprint(text: str | None, width: int = 4) -> int:
    """The text's SimHash over shingles of ``width`` words, as a signed 64-bit integer."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(width, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())], np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8").view(np.uint8)
        ones += np.unpackbits(part, bitorder="little").reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, width: int = 4) -> DataFrame:
    """``doc_id, fingerprint`` (a long) of every document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, width) for text in texts], dtype="int64")

    return documents.select("doc_id", simhash("text").alias("fingerprint"))


def correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the columns of ``bits`` into parts of about equal size, each grown by its most correlated bits."""
    centred = bits - bits.mean(0)
    scale = np.sqrt((centred**2).sum(0))
    alike = np.abs(centred.T @ centred) / np.maximum(np.outer(scale, scale), 1e-9)
    left, out = list(range(BITS)), []
    for i in range(parts):
        own = [left.pop(0)]
        while len(own) < (BITS + i) // parts:
            own.append(left.pop(int(np.argmax(alike[np.ix_(left, own)].mean(1)))))
        out.append(own)
    return out


def ball(width: int, radius: int) -> int:
    """The number of bit strings within ``radius`` of one of ``width`` bits."""
    return sum(math.comb(width, k) for k in range(radius + 1))


def choose_probes(sample: np.ndarray, total: int, radius: int) -> list[tuple[list[int], int]]:
    """The parts to probe and their thresholds, by least estimated work for ``total`` fingerprints."""
    bits = np.unpackbits(sample.astype("<i8").view(np.uint8), bitorder="little").reshape(-1, BITS).astype(float)
    best: tuple[float, list[tuple[list[int], int]]] = (math.inf, [])
    for count in range(2, radius + 2) if radius else [1]:
        parts = correlated_parts(bits, count)
        budget = radius - count + 1
        # plans[s]: least cost and thresholds of the parts so far, with thresholds adding up to s
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for own in parts:
            one = bits[:, own]
            apart = one.sum(1)[:, None] + one.sum(1)[None, :] - 2 * one @ one.T
            apart = apart[np.triu_indices(len(one), 1)]
            grown: dict[int, tuple[float, list[int]]] = {}
            for limit in range(-1, budget + count):
                cost = 0.0
                if limit >= 0:
                    share = max(float((apart <= limit).mean()) if len(apart) else 0.0, ball(len(own), limit) / 2.0**len(own))
                    cost = total * ball(len(own), limit) * ROW_COST + total**2 / 2 * share * PAIR_COST
                for spent, (so_far, limits) in plans.items():
                    if so_far + cost < grown.get(spent + limit, (math.inf,))[0]:
                        grown[spent + limit] = (so_far + cost, [*limits, limit])
            plans = grown
        cost, limits = plans[budget]
        if cost < best[0]:
            best = (cost, [(own, limit) for own, limit in zip(parts, limits) if limit >= 0])
    return best[1]


def spanning_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect what is connected within ``radius`` among distinct ``values``, without all pairs."""
    while len(values) > 1:
        reached, values = [values[0]], values[1:]
        while reached and len(values):
            one = reached.pop()
            near = np.bitwise_count(values ^ one) <= radius
            if near.any():
                found = values[near]
                yield from ((int(one), int(other)) for other in found)
                reached.extend(found)
                values = values[~near]


def link_buckets(radius: int):
    """Link the fingerprints of each bucket; rows come sorted by bucket, and a bucket may span batches."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = np.empty((0, 3), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, batch[["mask", "bits", "fingerprint"]].to_numpy(np.int64)])
            cuts = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
            last = cuts[-1] if len(cuts) else 0
            yield linked(rows[:last], cuts[:-1])
            rest = rows[last:]
        yield linked(rest, [])

    def linked(rows: np.ndarray, cuts) -> pd.DataFrame:
        found = [pair for own in np.split(rows[:, 2], cuts) if len(own) > 1
                 for pair in spanning_links(np.unique(own), radius)]
        return pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])

    return run


def spread(parts: list[tuple[list[int], int]]):
    """Put each row into the buckets of ``parts``: its own bits there, and all within the part's threshold.

    A row that is in a bucket already (``mask``, ``bits``) goes to buckets that also fix the part's bits.
    """
    flips = []
    for own, limit in parts:
        mask = sum(1 << b for b in own)
        changed = [sum(1 << b for b in some) for k in range(limit + 1) for some in combinations(own, k)]
        flips.append((np.uint64(mask).astype(np.int64), np.array(changed, np.uint64).astype(np.int64)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fixed, bits, own = (batch[name].to_numpy(np.int64) for name in ("mask", "bits", "fingerprint"))
            for mask, changed in flips:
                for flip in changed:
                    yield pd.DataFrame({"mask": fixed | mask, "bits": bits | ((own ^ flip) & mask), "fingerprint": own})

    return run


def near_links(distinct: DataFrame, radius: int = 4, crowd: int = CROWD) -> DataFrame:
    """Links ``a, b`` whose components are those of all pairs of distinct ``fingerprint`` within ``radius`` bits.

    A bucket with more than ``crowd`` fingerprints is divided again: what agrees
    on its bits and is within the radius must also agree on one of radius + 1
    parts of the other bits.  Distinct fingerprints make this end.
    """
    schema = "mask long, bits long, fingerprint long"
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("fingerprint"), "fingerprint").limit(SAMPLE).toPandas()["fingerprint"]
    rows = distinct.select(F.lit(0).cast("long").alias("mask"), F.lit(0).cast("long").alias("bits"), "fingerprint")
    rows = cut_lineage(rows.mapInPandas(spread(choose_probes(sample.to_numpy(np.int64), total, radius)), schema), "probes")
    settled = []
    while True:
        crowded = rows.groupBy("mask", "bits").count().where(F.col("count") > crowd).drop("count")
        masks = [row["mask"] for row in crowded.select("mask").distinct().collect()]  # a few for each division
        if not masks:
            break
        settled.append(rows.join(crowded, ["mask", "bits"], "left_anti"))
        hot = rows.join(crowded, ["mask", "bits"], "left_semi")
        parts = []
        for mask in masks:
            free = [b for b in range(BITS) if not mask >> b & 1]
            split = [(free[i::radius + 1], 0) for i in range(radius + 1) if free[i::radius + 1]]
            parts.append(hot.where(F.col("mask") == mask).mapInPandas(spread(split), schema))
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.union(part)
        rows = cut_lineage(rows.distinct(), "probes")
    for part in settled:
        rows = rows.union(part)
    return (rows.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .mapInPandas(link_buckets(radius), "a long, b long"))


def near_duplicates(documents: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` (the component's smallest doc_id) of every document."""
    marked = cut_lineage(fingerprints(documents, width), "fingerprints")
    lowest = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    roots = connected_components(near_links(lowest.select("fingerprint"), radius))
    rooted = lowest.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    ids = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return marked.join(rooted.join(ids, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one(documents: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near duplicates: of each component, the row with the smallest doc_id stays.

    Rows without a doc_id come last; rows that tie may take each other's place.
    """
    # Written, so that rows keep their numbers.
    rows = cut_lineage(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    found = near_duplicates(rows.select(place.alias("doc_id"), "text"), width, radius)
    kept = found.where("doc_id._row = component_id._row").select("doc_id._row")
    return rows.join(kept, "_row", "left_semi").select(documents.columns)
