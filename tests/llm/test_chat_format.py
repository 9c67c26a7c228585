"""Formatted chats: layouts recognised by their fields, and an exact way back for all texts."""

import itertools
import json

from clickshield.llm import chat_format

# Made-up chats, each in another layout.
CHATS = [
    ({"role": "user", "text": None, "score": 3}, "turn", [("user", "")]),
    ({"messages": [{"role": "user", "content": "Hi", "id": 1}, {"role": "assistant", "content": "Ho"}]}, "messages",
     [("user", "Hi"), ("assistant", "Ho")]),
    ({"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Ho"}]}, "exchange", [("user", "Hi"), ("assistant", "Ho")]),
    ({"prompt": "Hi", "response": "Ho"}, "prompt", [("user", "Hi"), ("assistant", "Ho")]),
    ({"prompt": "Hi", "completion": "Ho"}, "completion", [("user", "Hi"), ("assistant", "Ho")]),
    ({"instruction": "Add", "input": "1 2", "output": "3", "system": "Count"}, "instruction",
     [("system", "Count"), ("user", "Add\n\n1 2"), ("assistant", "3")]),
    ({"instruction": "Sing", "output": "La"}, "instruction", [("user", "Sing"), ("assistant", "La")]),
    ({"messages": []}, "messages", []), ({"messages": "Hi"}, None, []), ({"title": "Hi"}, None, []), ([1], None, []),
]


def test_layouts(spark):
    records = [(i, None, json.dumps(record), "x") for i, (record, _, _) in enumerate(CHATS)] + [(98, 1, None, "x"), (99, 1, "{no json", "x")]
    formatted = chat_format.format_chats(spark.createDataFrame(records, "conv_id long, turn long, record string, layout string"))
    found = {key: list(rows) for key, rows in itertools.groupby(
        chat_format.parse_chats(formatted).sort("conv_id", "place").collect(), key=lambda r: r.conv_id)}
    for i, (_, layout, turns) in enumerate(CHATS):
        rows = found.get(i, [])
        assert [(r.role, r.text) for r in rows if r.layout] == turns
        assert {r.layout for r in rows} == ({layout} if turns or not layout else set())
        assert [r.learned for r in rows if r.learned is not None] == [text for role, text in turns if role == "assistant"]
    assert found[98][0].piece is found[99][0].piece is None


def test_control_strings_come_back(spark):
    parts = ["<", "|", "\\", "end|>", "<|end|>\n", "\n", "x"]
    texts = ["".join(p) for n in range(5) for p in itertools.product(parts, repeat=n)] + ["\\" * 100_000, "<" * 100_000]
    rows = [(i, 0, role, text) for i, text in enumerate(texts) for role in ("assistant", "a |>\n" + text[:9])]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat_format.format_chats(chat_format.turn_records(turns))
    back = chat_format.parse_chats(formatted).collect()
    assert sorted((r.conv_id, r.role, r.text) for r in back) == sorted((i, role, text) for i, _, role, text in rows)
    for r in back:
        assert r.piece.count("<|") == 2 and r.piece.endswith("<|end|>\n")
        assert r.learned == (r.text if r.role == "assistant" else None)
