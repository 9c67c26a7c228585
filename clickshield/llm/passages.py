"""Remove passages that occur more than once in a corpus.

A window is ``window`` consecutive words of one document (split at ASCII white
space).  Words covered by a window that also starts elsewhere, in the same
document or another, are removed; windows are judged on the input.

1. Of the short phrases within each window, the one with the lowest hash is the
   window's anchor.  Equal windows have equal anchors, and neighbouring windows
   mostly share theirs, so anchors are few.  Anchors found twice are recurring.
2. Only windows with a recurring anchor are compared, by 64-bit hashes of all
   their words.  A text that occurs twice as a whole is compared once, and
   all of its windows count as repeated.
3. The repeated windows' places go back to their documents, where the words are cut.

Counts are summed before they are shuffled, so a passage that very many
documents share is no hot spot.  Null texts have no words.  Rows are matched by
their texts alone: null or repeated ids do no harm, and repeated rows count as
repeated texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshield.session import cut_lineage

PHRASE = 8  # words in an anchor
PORTION = 1_000_000  # characters whose words are compared at a time, beyond the last text's
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words, from the hashes of the words; a run's comes from those of its halves."""

    def joined(length: int) -> np.ndarray:
        if length == 1:
            return words
        half = length // 2
        runs = joined(half)
        runs = runs[:-half] * np.uint64(pow(int(FACTOR), half, 1 << 64)) + runs[half:]
        return runs[:-1] * FACTOR + words[length - 1:] if length % 2 else runs

    if len(words) < length:
        return np.zeros(0, np.uint64)
    out = joined(length)
    return (out ^ out >> np.uint64(31)) * FACTOR


def extremes(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values, size = choose(values[:-size], values[size:]), size * 2
    rest = width - size
    return choose(values[:-rest], values[rest:]) if rest else values


class Words:
    """The words of several texts in a row, as hashes; ``owner`` and ``place`` tell each one's text and place in it."""

    def __init__(self, texts: Iterable[str | None]):
        split = [split_words(text) for text in texts]
        counts = np.array([len(own) for own in split])
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(split)), np.uint64, counts.sum())
        self.owner = np.repeat(np.arange(len(split)), counts)
        self.place = np.arange(len(self.owner)) - np.repeat(counts.cumsum() - counts, counts)

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All phrases' hashes, each window's anchor (the lowest in it), and which windows lie in one text."""
        phrases = run_hashes(self.hashes, min(PHRASE, window))
        lowest = extremes(phrases, window - min(PHRASE, window) + 1, np.minimum)
        return phrases, lowest, self.owner[:len(lowest)] == self.owner[window - 1:]


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches' rows in portions of about ``PORTION`` characters of text."""
    for batch in batches:
        ends = batch["text"].str.len().cumsum()
        for _, rows in batch.groupby((ends // PORTION).to_numpy(), sort=False):
            yield rows


def covered(starts: np.ndarray, count: int, window: int) -> np.ndarray:
    """Which of ``count`` words the windows at ``starts`` cover."""
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return edges.cumsum()[:count] > 0


def find_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """``key, text, starts``: distinct texts that hold repeated windows, with the places where these start.

    ``key`` is ``xxhash64(text)``.
    """

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in portions(batches):
            words = Words(rows["text"])
            if len(words.hashes) >= window:
                phrases, lowest, whole = words.anchors(window)
                # A phrase is an anchor if it equals the highest anchor of the windows around it.
                around = np.pad(np.where(whole, lowest, 0), len(phrases) - len(lowest))
                at = np.flatnonzero(extremes(around, len(phrases) - len(lowest) + 1, np.maximum) == phrases)
                found = pd.DataFrame({"key": rows["key"].to_numpy()[words.owner[at]], "anchor": phrases[at].view(np.int64)})
                yield found.groupby(["key", "anchor"], sort=False).size().reset_index(name="n")

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in portions(batches):
            words = Words(rows["text"])
            _, lowest, whole = words.anchors(window)
            at = np.flatnonzero(whole & np.isin(lowest.view(np.int64), np.concatenate(rows["anchors"].to_list())))
            own = words.owner[at]
            yield pd.DataFrame({"key": rows["key"].to_numpy()[own], "start": words.place[at],
                                "hash": run_hashes(words.hashes, window)[at].view(np.int64), "n": rows["copies"].to_numpy()[own]})

    rows = documents.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("key"))
    places = cut_lineage(rows.select("key", "text").mapInPandas(anchors, "key long, anchor long, n long"), "anchors")
    # Written first, so that Spark can split the joins' hot keys.
    recurring = cut_lineage(places.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"), "anchors")
    wanted = places.select("key", "anchor").join(recurring, "anchor").groupBy("key").agg(F.collect_set("anchor").alias("anchors"))
    # One row stands for all copies of a text.
    copies = rows.groupBy("key").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"))
    texts = cut_lineage(rows.join(wanted.join(copies, "key"), "key").where(F.col("doc_id").eqNullSafe(F.col("first")))
                        .select("key", "text", "copies", "anchors"), "recurring")
    found = cut_lineage(texts.mapInPandas(windows, "key long, start long, hash long, n long"), "windows")
    repeated = cut_lineage(found.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash"), "windows")
    starts = found.where("n = 1").join(repeated, "hash").groupBy("key").agg(F.collect_set("start").alias("starts"))
    whole = F.when(F.col("copies") > 1, F.array().cast("array<long>")).otherwise(F.col("starts"))
    return texts.join(starts, "key", "left").select("key", "text", "copies", whole.alias("starts")).where(
        "starts is not null").dropDuplicates(["key"])


def cut_repeats(documents: DataFrame, window: int = 35) -> DataFrame:
    """``doc_id, n_words, n_removed, kept_sha256`` of every document, the digest over the kept words joined by blanks."""

    @F.pandas_udf("n_words long, kept_sha256 string")
    def whole(texts: pd.Series) -> pd.DataFrame:
        words = [split_words(text) for text in texts]
        return pd.DataFrame({"n_words": [len(own) for own in words],
                             "kept_sha256": [hashlib.sha256(b" ".join(own)).hexdigest() for own in words]})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, text, copies, starts in zip(batch["key"], batch["text"], batch["copies"], batch["starts"]):
                words = split_words(text)
                gone = covered(np.asarray(starts, np.int64), len(words), window) if copies == 1 else np.ones(len(words), bool)
                kept = b" ".join([word for word, out in zip(words, gone.tolist()) if not out])
                rows.append((key, int(gone.sum()), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(rows, columns=["key", "removed", "sha256"])

    changed = find_repeats(documents, window).mapInPandas(cut, "key long, removed long, sha256 string")
    every = documents.select("doc_id", F.xxhash64("text").alias("key"), whole("text").alias("own"))
    return every.join(changed, "key", "left").select(
        "doc_id", "own.n_words", F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("sha256", "own.kept_sha256").alias("kept_sha256"))
