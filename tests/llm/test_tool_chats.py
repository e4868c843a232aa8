"""Tool calls linked to their results; all messages are made up for the test."""

from __future__ import annotations

from cepage.llm.tool_chats import format_tool_chats


def test_calls_are_ordered_and_checked(spark):
    messages = spark.createDataFrame([
        (1, 1, "user", "hi \"you\"", None, None, None),
        (1, 2, "tool", "late result", "b", None, None),  # lands before its call
        (1, 3, "assistant", None, "b", "find", '{"q": "@result:a", "n": 2}'),
        (1, 4, "assistant", None, "a", "find", '{"n": 1,  "q": "x"}'),
        (1, 5, "tool", "first", "a", None, None),
        (1, 6, "assistant", None, "c", "find", '{"n": "one"}'),
        (1, 7, "assistant", None, "d", "other", "{}"),
        (1, 8, "assistant", None, "e", "find", "not json"),
        (1, 9, "assistant", None, "f", "find", '{"q": "@result:f"}'),
        (1, 10, "tool", None, "z", None, None),
        (1, 11, None, None, None, None, None),
    ], "conv_id long, turn int, role string, text string, call_id string, tool string, arguments string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "bigint", False)],
                                  "tool string, parameter string, type string, required boolean")
    rows = sorted(format_tool_chats(messages, tools).collect(), key=lambda r: (r.place, r.depth, r.turn, r.json))
    assert len(rows) == messages.count()
    order = [(r.role, r.call_id) for r in rows if r.call_id in ("a", "b")]
    assert order == [("assistant", "a"), ("tool", "a"), ("assistant", "b"), ("tool", "b")]
    problems = {(r.role, r.call_id): r.problem for r in rows}
    assert problems["assistant", "a"] is None
    assert problems["assistant", "c"] == "missing q"
    assert problems["assistant", "d"] == "unknown tool"
    assert problems["assistant", "e"] == "arguments are not a JSON object"
    assert problems["assistant", "f"] == "calls wait for each other"
    assert problems["tool", "z"] == "no call"
    assert rows[0].json == '{"content":"hi \\"you\\"","role":"user"}'
    assert '"arguments":{"n":1,"q":"x"}' in next(r.json for r in rows if r.role == "assistant" and r.call_id == "a")


def test_empty_tables(spark):
    messages = spark.createDataFrame([], "conv_id long, turn int, role string, text string, call_id string, "
                                         "tool string, arguments string")
    tools = spark.createDataFrame([], "tool string, parameter string, type string, required boolean")
    assert format_tool_chats(messages, tools).count() == 0
