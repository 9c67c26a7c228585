"""Chats of many layouts as one training format, with the spans that a model learns from.

A record is a JSON object.  The paths of its fields, nested ones included, are
hashed, and that fingerprint selects the declared :class:`Layout` that says where
its turns are.  Fields that no layout names don't count.

Each turn is then written as ``<|role|>text<|end|>`` and a line end.  So that a text
can't close its turn or open another, ``<|`` inside it becomes ``<\\|``, and ``<\\``
becomes ``<\\\\``; :func:`unescape` takes both back.  The output has a row for each
turn, so a chat may be of any length; in order of ``turn``, ``place`` and ``piece`` they are
the chat.  Texts of assistants are what a model learns: ``loss_start`` and ``loss_chars`` mark them.

A null text or role counts as empty.  Repeated rows stay.  A record that is null, no JSON object, or of
no known layout gives one row with a null ``layout`` and ``piece``, so that it can be looked into.
"""

from __future__ import annotations

import hashlib
import itertools
import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"
END = "<|end|>\n"


@dataclass(frozen=True)
class Layout:
    """Where a kind of record has its turns.

    With ``each``, the field of that name lists the turns, and ``role`` and ``text`` name fields of an entry; without it,
    and with ``role``, the record is one turn.  ``turns`` are fixed roles with the fields that make their text.
    ``optional`` fields may be missing.  ``names`` translates roles.
    """

    name: str
    each: str = ""
    role: str = ""
    text: str = ""
    turns: Sequence[tuple[str, tuple[str, ...]]] = ()
    optional: tuple[str, ...] = ()
    names: dict[str, str] = field(default_factory=dict)

    def paths(self) -> list[str]:
        inside = f"{self.each}[]." if self.each else ""
        own = [inside + self.role, inside + self.text] if self.role else []
        return ([self.each] if self.each else []) + own + [path for _, parts in self.turns for path in parts]

    def read(self, record: dict) -> list[dict[str, str]] | None:
        """The record's turns; None if what should list them doesn't."""
        if not self.role:
            found = [(role, [record[part] for part in parts if record.get(part)]) for role, parts in self.turns]
            return [{"role": role, "text": "\n\n".join(map(as_text, parts))} for role, parts in found if parts or role != "system"]
        entries = (record[self.each] or []) if self.each else [record]
        if not isinstance(entries, list) or not all(isinstance(one, dict) for one in entries):
            return None
        roles = [as_text(one.get(self.role)) for one in entries]
        return [{"role": self.names.get(role, role), "text": as_text(one.get(self.text))} for role, one in zip(roles, entries)]


LAYOUTS = (
    Layout("turn", role="role", text="text"),
    Layout("messages", each="messages", role="role", text="content"),
    Layout("exchange", each="conversations", role="from", text="value", names={"human": "user", "gpt": "assistant"}),
    Layout("prompt", turns=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), optional=("system",)),
    Layout("completion", turns=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout("instruction", turns=(("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
           optional=("system", "input")),
)


def as_text(value) -> str:
    return "" if value is None else value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def field_paths(value, at: str = "") -> set[str]:
    """Paths of all fields within a JSON value; entries of a list share theirs."""
    if isinstance(value, dict):
        inside = [({f"{at}{name}"}, field_paths(part, f"{at}{name}.")) for name, part in value.items()]
        return set().union(*itertools.chain(*inside))
    if isinstance(value, list):
        return set().union(*(field_paths(part, f"{at[:-1]}[].") for part in value))
    return set()


def fingerprint(paths: Iterable[str]) -> bytes:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).digest()


def by_fingerprint(layouts: Sequence[Layout]) -> tuple[dict[bytes, Layout], set[str]]:
    """The layout of each fingerprint, also without optional fields, and all paths that matter."""
    table = {}
    for layout in layouts:
        for count in range(len(layout.optional) + 1):
            for missing in itertools.combinations(layout.optional, count):
                table[fingerprint(set(layout.paths()) - set(missing))] = layout
        if layout.each:
            table.setdefault(fingerprint([layout.each]), layout)  # an empty list of turns
    return table, {path for layout in layouts for path in layout.paths()}


def read_turns(record: Column, layouts: Sequence[Layout] = LAYOUTS) -> Column:
    """``layout`` and ``turns``, a list of ``role, text``, of JSON records; both null where no layout fits."""
    table, known = by_fingerprint(layouts)

    @F.pandas_udf("layout string, turns array<struct<role string, text string>>")
    def read(records: pd.Series) -> pd.DataFrame:
        found = []
        for text in records:
            try:
                value = json.loads(text) if text else None
            except ValueError:
                value = None
            layout = table.get(fingerprint(field_paths(value) & known)) if isinstance(value, dict) else None
            turns = layout and layout.read(value)
            found.append((None if turns is None else layout.name, turns))
        return pd.DataFrame(found, columns=["layout", "turns"])

    return read(record)


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<([|\\])", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\([|\\])", r"<$1")


def turn_records(turns: DataFrame) -> DataFrame:
    """A table with a row for each turn (``conv_id, turn, role, text``) as records."""
    return turns.select("conv_id", "turn", F.to_json(F.struct("role", "text"), {"ignoreNullFields": "false"}).alias("record"))


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """``conv_id, turn, place, layout, piece, loss_start, loss_chars`` from ``conv_id, turn, record``.

    ``place`` numbers the turns of one record; positions count characters of ``piece`` from 0.
    """
    found = records.select("conv_id", "turn", read_turns(F.col("record"), layouts).alias("found"))
    turns = found.select("conv_id", "turn", "found.layout", F.posexplode_outer("found.turns").alias("place", "one"))
    mark = F.concat(F.lit("<|"), F.url_encode("one.role"), F.lit("|>"))
    text, learned = escape(F.col("one.text")), F.col("one.role") == LEARNED_ROLE
    return turns.where("layout is null or place is not null").select(
        "conv_id", "turn", "place", "layout", F.concat(mark, text, F.lit(END)).alias("piece"),
        F.when(learned, F.length(mark)).alias("loss_start"), F.when(learned, F.length(text)).alias("loss_chars"))


def parse_chats(formatted: DataFrame) -> DataFrame:
    """The turns in formatted pieces: ``role`` and ``text`` besides all columns, and ``learned``, the text under the loss mask."""
    start = F.locate("|>", "piece") + 2
    role = F.url_decode(F.substring("piece", F.lit(3), start - 5))
    text = F.substring("piece", start, F.length("piece") - start + 1 - len(END))
    learned = F.substring("piece", F.col("loss_start") + 1, F.col("loss_chars"))
    return formatted.select("*", role.alias("role"), unescape(text).alias("text"), unescape(learned).alias("learned"))
