"""Repair of conversations whose turns are blank, repeated, cut short or out of order.

A repaired conversation alternates: perhaps a system turn, then a user and an assistant in turn, until an
assistant ends it.  Edits reach that at the lowest cost: keep a row, give it another role, delete it, or
insert an empty turn.  Blank and repeated rows have to go, and truncated rows that stay cost extra.

The search is Knuth's lightest derivation.  An item says that the first ``i`` rows
are done and which role came last; each edit derives an item from another.
An item weighs its cost and then its audit, the initials of the edits so far.  Every edit makes an item heavier,
so the lightest item on the agenda is final when it is taken off, and the search ends with the goal.
Of equal costs, the audit first in ASCII order wins.

Long conversations are searched in blocks of ``BLOCK`` rows, from each role that may come before to each that
may come last, and the best ways through the blocks are joined; the result is the same.  A task holds two
letters for each row of a conversation, never its texts.

Rows are ordered by turn (nulls first), then role and a digest of the text.  Null roles and texts count as empty.  A role
counts by its initial; one that is not s, u or a can't stay.  Rows with a null conv_id are one conversation.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickshield.llm.ordered_text import in_order
from clickshield.session import cut_lineage

BLOCK = 256
BLANKS = " \t\n\x0b\x0c\r"
RENAME, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3  # costs
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}  # the role after each last one
ROLES = {"u": "user", "a": "assistant"}
DONE = ("", "a")  # last roles of a whole conversation

Weight = tuple[int, str]


def derive(rows: list[str], last: str, goals: tuple[str, ...], first_goal: bool) -> dict[str, Weight]:
    """The lightest ways from ``last`` through all rows to the ``goals``, or to the lightest goal alone.

    A row is its role's initial and its fault: b(lank), d(uplicate), t(runcated) or none.
    """
    agenda, final, found = [(0, "", 0, last)], set(), {}
    while agenda:
        cost, audit, done, last = heapq.heappop(agenda)
        if (done, last) in final:
            continue
        final.add((done, last))
        if done == len(rows) and last in goals:
            found[last] = (cost, audit)
            if first_goal or len(found) == len(goals):
                break
        then = NEXT[last]
        heapq.heappush(agenda, (cost + INSERT, audit + "I", done, then))
        if done < len(rows):
            heapq.heappush(agenda, (cost + DELETE, audit + "D", done + 1, last))
            role, fault = rows[done][:-1], rows[done][-1]
            if fault not in "bd":
                extra = TRUNCATED if fault == "t" else 0
                heapq.heappush(agenda, (cost + RENAME + extra, audit + "R", done + 1, then))
                if role == then or (role, last) == ("s", ""):
                    heapq.heappush(agenda, (cost + extra, audit + "K", done + 1, role))
    return found


def cheapest_edits(rows: list[str]) -> Weight:
    """Cost and audit of the best repair of a conversation's rows."""
    ways = {"": (0, "")}
    for at in range(0, max(len(rows), 1), BLOCK):
        ends = at + BLOCK >= len(rows)
        after: dict[str, Weight] = {}
        for last, (cost, audit) in ways.items():
            for to, (more, edits) in derive(rows[at:at + BLOCK], last, DONE if ends else tuple(NEXT), ends).items():
                after[to] = min(after.get(to, (cost + more, audit + edits)), (cost + more, audit + edits))
        ways = after
    return min(ways.values())


def by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Sorted rows, conversation by conversation; each has to be read to its end before the next."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return itertools.groupby(rows, key=lambda row: row[0])


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, size)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)


REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]


def find_repairs(rows: DataFrame) -> DataFrame:
    """Per conversation of ``conv_id, turn, role, text``: its faults, and the cost and audit of its repair.

    ``gaps`` are turns missing between the first and the last, ``illegal`` neighbours that don't alternate.
    Of a row's faults the first counts: blank, duplicate of an earlier row, truncated (no end of a sentence).
    """
    end = F.rtrim("text", F.lit(BLANKS))
    facts = with_text_key(rows).select(
        "conv_id", "turn", "role", "text_key", F.substring("role", 1, 1).alias("initial"),
        F.when(end == "", "b").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    before = F.expr("row_number() over (partition by conv_id, role, text_key order by turn)")
    facts = facts.withColumn("seen", before > 1)
    fault = F.when(F.col("seen") & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    ordered = in_order(facts, "conv_id", ["turn", "role", "text_key", "seen"]).select(
        "conv_id", "turn", "initial", F.concat("initial", fault).alias("row"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64())] + [(c, pa.int64()) for c in REPORT] + [("audit", pa.string())])

        def reports() -> Iterator[tuple]:
            for conversation, own in by_conversation(batches):
                held, first, turn, turns, illegal, before = [], None, None, 0, 0, None
                for _, number, initial, row in own:
                    if number is not None and number != turn:
                        first, turn, turns = number if first is None else first, number, turns + 1
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    held.append(row)
                faults = [sum(row[-1] == f for row in held) for f in "bdt"]
                gaps = turn - first + 1 - turns if turns else 0
                yield conversation, gaps, *faults, illegal, *cheapest_edits(held)

        return in_batches(reports(), schema)

    return ordered.mapInArrow(report, "conv_id long, " + ", ".join(f"{c} long" for c in REPORT) + ", audit string")


def with_text_key(rows: DataFrame) -> DataFrame:
    """``rows`` with empty strings for nulls, and a digest of each text to sort and compare by."""
    filled = rows.select("conv_id", F.col("turn").cast("long"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    return filled.withColumn("text_key", F.unhex(F.sha2("text", 256)))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report of :func:`find_repairs`, and all repaired turns: ``conv_id, position, role, text, edit``.

    The turns of a conversation come together and in order.
    """
    found = cut_lineage(find_repairs(rows), "repairs")
    audits = found.selectExpr("conv_id", "0 as part", "null as turn", "'' as role", "audit as text", "null as text_key")
    both = audits.unionByName(with_text_key(rows).withColumn("part", F.lit(1)))
    ordered = in_order(both, "conv_id", ["part", "turn", "role", "text_key"]).select("conv_id", "role", "text")

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), *((c, pa.string()) for c in ("role", "text", "edit"))])

        def turns() -> Iterator[tuple]:
            for conversation, own in by_conversation(batches):
                last, position = "", 0
                for edit in next(own)[2]:
                    _, role, text = (None, "", "") if edit == "I" else next(own)
                    if edit != "D":
                        role = role if edit == "K" else ROLES[NEXT[last]]
                        last, position = role[0], position + 1
                        yield conversation, position, role, text, edit

        return in_batches(turns(), schema)

    return found, ordered.mapInArrow(repaired, "conv_id long, position long, role string, text string, edit string")
