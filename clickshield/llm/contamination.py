"""Benchmark passages in training documents, found with a suffix automaton of the test items.

Words are runs of ASCII letters and digits and of characters beyond ASCII, with
ASCII letters lower-cased.  A generalised suffix automaton of all items' word
sequences reads each document once and keeps the length of the longest match
that ends at the current word.  A match of ``window`` words, or of a whole item
that is shorter, marks its words as hit.

Items with null texts or without words match nothing; items of one id count
once, and items without an id mark words but are not named.  Null documents
have no words.  An empty benchmark hits nothing.  Repeated documents each give
their own row, and columns that aren't needed are ignored or passed on.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ITEM_WORDS = 200_000  # words of items in one automaton; a larger benchmark is dealt to several
_TABLE = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else b + 32 if 65 <= b < 91 else 32 for b in range(256))


def as_words(text: str | None) -> bytes:
    """The text in UTF-8 with words as they are compared and blanks elsewhere, byte for byte in place."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TABLE)


class SuffixAutomaton:
    """All word sequences within a set of items; states stand for sequences with the same occurrences."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [0], [0]
        found = [(name, words) for name, text in items if (words := as_words(text).split())]
        for _, words in found:
            state = 0
            for word in words:
                state = self._extend(state, word)
        #: For a state, the window lengths that end there and the items they occur in.
        self.ends: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for name, words in found:
            size = min(window, len(words))
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= size:
                    own = state
                    while self.length[self.link[own]] >= size:
                        own = self.link[own]
                    self.ends[own][size].update({name} - {None})
        self.ends = {state: dict(sizes) for state, sizes in self.ends.items()}
        #: For each state, the nearest one on its chain of suffixes at which a window ends, or 0.
        self.nearest = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.ends else self.nearest[self.link[state]]

    def _add(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes) -> int:
        """The state of ``state``'s longest sequence followed by ``word``, made apart from longer ones if need be."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        own = self._add(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = own
        while self.next[state].get(word) == old:
            self.next[state][word] = own
            if not state:
                break
            state = self.link[state]
        return own

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, state = self._add(self.length[last] + 1, 0, {}), last
        while word not in self.next[state]:
            self.next[state][word] = new
            if not state:
                return new
            state = self.link[state]
        self.link[new] = self._split(state, word)
        return new

    def read(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Runs ``[first, end)`` of hit words, in order, and the items that they come from."""
        follow, link, length, nearest, ends = self.next, self.link, self.length, self.nearest, self.ends
        runs: list[list[int]] = []
        items: set[str] = set()
        state = matched = 0
        for at, word in enumerate(words, 1):
            step = follow[state].get(word)
            if step is None:
                while state and step is None:
                    state = link[state]
                    step = follow[state].get(word)
                if step is None:
                    matched = 0
                    continue
                matched = length[state]
            state = step
            matched += 1
            end = nearest[state]
            while end:
                for size, names in ends[end].items():
                    if size <= matched:
                        items |= names
                        first = at - size
                        while runs and runs[-1][1] >= first:
                            first = min(first, runs.pop()[0])
                        runs.append([first, at])
                end = nearest[link[end]]
        return runs, items


def cut_runs(text: str, runs: list[list[int]]) -> str:
    """The text without the given runs of words."""
    data, spans = text.encode("utf-8", "surrogatepass"), [m.span() for m in re.finditer(rb"[^ ]+", as_words(text))]
    kept, at = [], 0
    for first, end in runs:
        kept.append(data[at:spans[first][0]])
        at = spans[end - 1][1]
    return b"".join([*kept, data[at:]]).decode("utf-8", "surrogatepass")


def merge_runs(runs: list[list[int]]) -> list[list[int]]:
    """Overlapping and touching runs joined, in order."""
    out: list[list[int]] = []
    for first, end in sorted(map(list, runs)):
        if out and first <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([first, end])
    return out


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents with ``n_words``, ``hit_runs`` (word positions) and ``items`` (ids as strings) added.

    The items' automata go to every task.  Each holds ``ITEM_WORDS`` words at most
    (or one longer item), and documents stream through one after the other.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, math.ceil(size / 2 / ITEM_WORDS))  # a word and its blank take two bytes at least
    schema = T.StructType([f for f in documents.schema if f.name not in ("n_words", "hit_runs", "items")])
    rows = documents.select(schema.names).withColumns({
        "n_words": F.lit(0).cast("long"), "hit_runs": F.lit(None).cast("array<array<long>>"),
        "items": F.lit(None).cast("array<string>")})
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        automaton = documents.sparkSession.sparkContext.broadcast(SuffixAutomaton([tuple(row) for row in own], window))

        def scan(batches: Iterator[pd.DataFrame], automaton=automaton) -> Iterator[pd.DataFrame]:
            for batch in batches:
                counts, all_runs, all_items = [], [], []
                for text, runs, names in zip(batch["text"], batch["hit_runs"], batch["items"]):
                    words = as_words(text).split()
                    new, found = automaton.value.read(words)
                    counts.append(len(words))
                    all_runs.append(merge_runs([*(runs if runs is not None else []), *new]))
                    all_items.append(sorted({*(names if names is not None else []), *found}))
                yield batch.assign(n_words=counts, hit_runs=all_runs, items=all_items)

        rows = rows.mapInPandas(scan, rows.schema)
    return rows


def remove_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10, max_share: float = 0.5) -> DataFrame:
    """The documents without benchmark passages.

    Hit runs are cut out of the texts (and ``n_chars`` follows).  A document of
    whose words more than ``max_share`` are hit goes as a whole.
    """
    cut = F.pandas_udf(lambda texts, runs: pd.Series(
        [cut_runs(text, own) if len(own) else text for text, own in zip(texts, runs)], dtype=object), "string")
    hit = F.aggregate("hit_runs", F.lit(0).cast("long"), lambda n, run: n + run[1] - run[0])
    found = find_contamination(documents, benchmark, window).where(hit <= F.col("n_words") * max_share)
    found = found.withColumn("text", cut("text", "hit_runs"))
    if "n_chars" in documents.columns:
        found = found.withColumn("n_chars", F.when(F.size("hit_runs") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return found.select(documents.columns)
