"""Toxic documents and the sentences that make them so, learned from labels of whole documents.

Multiple-instance learning: a sentence has a hidden probability of being toxic,
a logistic function of the word parts it holds, and a passage is toxic if any
of its sentences is (noisy-or).  A document is as toxic as its worst passage, or
by a small chance that is the same for all documents, so length alone doesn't
make one toxic.  Passages are runs of sentences with weighted parts; what
repeats the parts of an earlier sentence adds nothing.  Weights are fitted to
the documents' labels, so sentences need no labels.  The parts are those that
toxic documents hold most beyond their share, which also catches words built
from a known stem.

Null and empty texts have no sentences.  Labels that are null, or belong
to no document, are ignored; of a document's labels the highest counts.  Without
any labels every score is the prior for no toxicity.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshield.session import cut_lineage

SAMPLE = 10_000  # labelled documents to learn from, at most
PARTS = 1000  # word parts with a weight, at most
PASSAGE = 10  # sentences with weighted parts that are judged together
STEPS = 400
WORD, SENTENCE = re.compile(r"\w+"), re.compile(r"[^.!?\n]+[.!?\n]*")


def word_parts(word: str) -> set[str]:
    """The word between angle brackets, and its runs of four to seven characters."""
    word = f"<{word}>"
    return {word} | {word[at:at + n] for n in range(4, 8) for at in range(len(word) - n + 1)}


def passages(log_odds: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For the passage from each sentence on, minus the log chance that it is clean, and its end.

    ``ends`` has the end of each sentence's document.
    """
    sums = np.append(0.0, np.cumsum(np.logaddexp(0.0, log_odds)))
    starts = np.arange(len(log_odds))
    stops = np.minimum(starts + PASSAGE, ends)
    return sums[stops] - sums[starts], stops


@dataclass
class ToxicityModel:
    """Weights of word parts, the bias of a sentence with any, and the log odds of a document without such sentences."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -8.0
    leak: float = -8.0

    def score(self, text: str | None, words: dict[str, tuple[str, ...]]) -> tuple[float, list[str]]:
        """The document's probability of being toxic, and its sentences that are more likely toxic than not.

        ``words`` remembers the weighted parts of words seen before.
        """
        distinct: dict[tuple[str, ...], float] = {}
        offending = []
        for sentence in SENTENCE.findall(text or ""):
            found: set[str] = set()
            for word in WORD.findall(sentence.lower()):
                parts = words.get(word)
                if parts is None:
                    if len(words) > 200_000:
                        words.clear()
                    parts = words[word] = tuple(p for p in word_parts(word) if p in self.weights)
                found.update(parts)
            if found:
                key = tuple(sorted(found))
                odds = distinct[key] = self.bias + sum(map(self.weights.__getitem__, key))
                if odds >= 0:
                    offending.append(sentence.strip())
        worst = passages(np.array(list(distinct.values())), np.array(len(distinct)))[0].max(initial=0.0)
        return float(-np.expm1(-worst - np.logaddexp(0.0, self.leak))), offending


def choose_parts(sample: DataFrame) -> list[str]:
    """The word parts with the most weight of evidence for toxicity over the documents of the sample."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, list[int]] = defaultdict(lambda: [0, 0])
        for batch in batches:
            for word, toxic, clean in zip(batch["word"], batch["toxic"], batch["clean"]):
                for part in word_parts(word):
                    own = sums[part]
                    own[0] += toxic
                    own[1] += clean
        yield pd.DataFrame([(part, *own) for part, own in sums.items() if own[0]], columns=["part", "toxic", "clean"])

    toxic, total = (int(n or 0) for n in sample.agg(F.sum("toxic"), F.count("*")).first())
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"(?U)(\w+)")))).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (total - toxic + 1))
    parts = (words.mapInPandas(count, "part string, toxic long, clean long").groupBy("part")
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).withColumn("odds", odds))
    best = parts.where("toxic >= 4 and odds > 1").orderBy(F.desc(F.col("toxic") * F.col("odds")), "part").limit(PARTS)
    return [row["part"] for row in best.select("part").collect()]


def fit(sentences: pd.DataFrame, parts: list[str]) -> ToxicityModel:
    """Fit the model; a row has a document's ``toxic`` and the parts ``found`` in its distinct sentences."""
    toxic = sentences["toxic"].to_numpy(float)
    own = [list(map(list, found)) for found in sentences["found"]]
    counts = np.array([len(found) for found in own])
    document, ends = np.repeat(np.arange(len(own)), counts), np.repeat(np.cumsum(counts), counts)
    held = [found for document_ in own for found in document_]
    sentence = np.repeat(np.arange(len(held)), [len(found) for found in held])
    part = np.array([p for found in held for p in found], np.int64)
    weights = np.zeros(len(parts) + 2)  # the last two are the bias and the leak
    weights[-2:] = -6.0
    at = np.arange(len(held))
    first, stop = np.zeros(len(own), np.int64), np.zeros(len(own), np.int64)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, STEPS + 1):
        odds = np.bincount(sentence, weights[part], len(held)) + weights[-2]
        totals, stops = passages(odds, ends)
        order = np.lexsort((totals, document))
        worst = order[np.flatnonzero(np.diff(document[order], append=-1))]
        first[document[worst]], stop[document[worst]] = worst, stops[worst]
        judged = (at >= first[document]) & (at < stop[document])
        log_clean = -np.bincount(document[worst], totals[worst], len(own)) - np.logaddexp(0, weights[-1])
        chance = np.clip(-np.expm1(log_clean), 1e-9, 1 - 1e-9)
        pull = toxic / chance - 1
        change = judged * pull[document] / (1 + np.exp(-odds))
        leak = pull.sum() / (1 + np.exp(-weights[-1]))
        slope = np.append(np.bincount(part, change[sentence], len(parts)), [change.sum(), leak]) / len(own)
        slope[:-2] -= 2e-4 * weights[:-2]
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights += 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(dict(zip(parts, weights[:-2].tolist())), float(weights[-2]), float(weights[-1]))


def learn_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from ``labels(doc_id, toxic)``: up to ``sample`` labelled documents, chosen by a hash of their id."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = cut_lineage(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `sample` rows at most
                        .select("text", F.col("toxic").cast("long").alias("toxic")), "labelled").repartition(16)
    parts = choose_parts(texts)
    if not parts:
        return ToxicityModel()
    numbers = {part: i for i, part in enumerate(parts)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                every = dict.fromkeys(
                    tuple(sorted({numbers[p] for w in WORD.findall(s.lower()) for p in word_parts(w) if p in numbers}))
                    for s in SENTENCE.findall(text or ""))
                found = [list(own) for own in every if own]
                rows.append((toxic, len(found), found))
            yield pd.DataFrame(rows, columns=["toxic", "size", "found"])

    found = texts.mapInPandas(find, "toxic long, size long, found array<array<long>>").toPandas()
    return fit(found.sort_values(["toxic", "size"], kind="stable"), parts)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with ``score`` and ``offending``, their toxic sentences, added."""
    learned = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, offending array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        words: dict[str, tuple[str, ...]] = {}
        return pd.DataFrame([learned.value.score(text, words) for text in texts], columns=["score", "offending"])

    return documents.withColumn("score", score("text")).withColumns(
        {"offending": F.col("score.offending"), "score": F.col("score.score")})
