"""The language of documents by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams in order.  A document's own
list is compared to each profile: every n-gram counts by how far out of place it
is, and the language with the least sum wins.

Texts that are null or without letters are ``und`` with score 0, and so is every
text when there is nothing to learn from.  Rows with a null language teach
nothing.  Repeated rows each count.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshield.session import cut_lineage

SAMPLE = 1000  # documents to learn a language from, at most
RANKS = 300  # n-grams in a profile
WORD = re.compile(r"[^\W\d_]+")


class Grams(dict):
    """The n-grams of words, of one to three characters, remembered for words that recur."""

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > 300_000:
            self.clear()
        text = f" {word} "
        found = self[word] = tuple(text[at:at + n] for n in (1, 2, 3) for at in range(n == 1, len(text) - n + 1 - (n == 1)))
        return found


def count_grams(text: str | None, grams: Grams) -> Counter[str]:
    return Counter(chain.from_iterable(map(grams.__getitem__, WORD.findall((text or "").lower()))))


def ranked(counts: Counter[str]) -> list[str]:
    """The most frequent n-grams in order; ties in order of the n-gram."""
    return [gram for gram, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:RANKS]]


def sample_ends(documents: DataFrame, sample: int) -> DataFrame:
    """For each ``lang``, the ``sample``-th lowest of its distinct values ``at``, or the highest of fewer, as ``last``.

    ``at`` is a hash without a sign.  Half of all hashes have the most binary digits, a quarter have one less, and so on.
    So counts by digits tell below which length there are enough hashes, and only these few are put in order.
    """
    digits = F.length(F.bin("at"))
    sizes = documents.groupBy("lang", digits.alias("digits")).agg(F.approx_count_distinct("at").alias("n"))
    # Twice the sample, since the counts are estimates.
    most = sizes.selectExpr("lang", "digits", "sum(n) over (partition by lang order by digits) - n as before").where(
        f"before < {2 * sample}").groupBy("lang").agg(F.max("digits").alias("most"))
    # Written, so that Spark knows how few rows it has and doesn't deal the documents out by language.
    low = documents.join(cut_lineage(most, "language-digits"), "lang").where(digits <= F.col("most")).select("lang", "at").distinct()
    return low.selectExpr("lang", "at", "row_number() over (partition by lang order by at) as n").where(
        f"n <= {sample}").groupBy("lang").agg(F.max("at").alias("last"))


def learn_languages(documents: DataFrame, sample: int = SAMPLE) -> dict[str, dict[str, int]]:
    """The rank of each n-gram in each language's profile, from ``text`` and ``lang``.

    Up to ``sample`` documents of a language are used, those with the lowest hash of their id and text size;
    repeated rows count as one of them.
    """
    known = documents.where("lang is not null and text is not null")
    order = F.shiftrightunsigned(F.xxhash64("doc_id", F.length("text")), 1)
    hashes = cut_lineage(known.select("lang", order.alias("at")), "language-hashes")
    last = cut_lineage(sample_ends(hashes, sample), "languages")
    chosen = known.select("lang", "text", order.alias("at")).join(last, "lang").where("at <= last").select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, Counter[str]] = defaultdict(Counter)
        grams = Grams()
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                sums[lang].update(count_grams(text, grams))
        yield pd.DataFrame([(lang, gram, n) for lang, own in sums.items() for gram, n in own.items()],
                           columns=["lang", "gram", "n"])

    sums = chosen.mapInPandas(count, "lang string, gram string, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = sums.selectExpr("lang", "gram", "row_number() over (partition by lang order by n desc, gram) as at")
    profiles: dict[str, dict[str, int]] = defaultdict(dict)
    for lang, gram, at in top.where(f"at <= {RANKS}").collect():
        profiles[lang][gram] = at - 1
    return dict(sorted(profiles.items()))


def predict_language(documents: DataFrame, profiles: dict[str, dict[str, int]]) -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` added.

    The score is the runner-up's share of the two least distances: 0.5 for a tie, 1 for a perfect match.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        grams = Grams()
        rows = []
        for text in texts:
            # WORD takes numbers such as ² and ½ as well; they alone are no language.
            own = ranked(count_grams(text, grams)) if any(map(str.isalpha, text or "")) else []
            found = sorted((sum(abs(profile.get(gram, RANKS + at) - at) for at, gram in enumerate(own)), lang)
                           for lang, profile in profiles.items()) if own else []
            if not found:
                rows.append(("und", 0.0))
            else:
                best, second = found[0][0], found[1][0] if len(found) > 1 else RANKS * len(own)
                rows.append((found[0][1], second / (best + second) if second else 0.5))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    return documents.withColumn("score", predict("text")).withColumns(
        {"lang_pred": F.col("score.lang_pred"), "score": F.col("score.score")})
