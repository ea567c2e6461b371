"""All chats in this file are made up for the tests."""

import json

import pytest

from nextbuy.llm.tool_calls import format_chats

SCHEMAS = [("find", "q", "string", True), ("find", "n", "integer", False), ("add", "a", "number", True), ("add", "a", "number", True)]


@pytest.fixture
def chat(spark):
    def build(messages, calls, results):
        df = format_chats(
            spark.createDataFrame(messages, "conv_id long, turn long, role string, text string"),
            spark.createDataFrame(calls, "conv_id long, turn long, call_id string, tool string, arguments string"),
            spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
            spark.createDataFrame(SCHEMAS, "tool string, field string, type string, required boolean"),
        )
        key = lambda r: [(v is not None, v) for v in (r.conv_id, r.turn, r.level, r.call_id, r.part)]
        return sorted(df.collect(), key=key)

    return build


def test_events_are_linked_ordered_and_canonical(chat):
    calls = [(1, 1, "b", "find", '{"n": 2, "q": "x"}'), (1, 1, "a", "add", '{"a": "$result:b"}'), (1, 1, "b", "find", '{"n": 2, "q": "x"}')]
    rows = chat([(1, 0, "user", "hi"), (1, 1, "assistant", "wait")], calls, [(1, 3, "a", "2"), (1, 2, "b", "found"), (1, 2, "zz", "lost")])
    assert [r.message for r in rows] == [
        '{"content":"hi","role":"user"}',
        '{"content":"wait","role":"assistant"}',
        '{"arguments":"{\\"n\\":2,\\"q\\":\\"x\\"}","name":"find","role":"assistant","tool_call_id":"b"}',
        '{"content":"found","role":"tool","tool_call_id":"b"}',
        '{"arguments":"{\\"a\\":\\"$result:b\\"}","name":"add","role":"assistant","tool_call_id":"a"}',
        '{"content":"2","role":"tool","tool_call_id":"a"}',
        '{"content":"lost","role":"tool","tool_call_id":"zz"}',
    ]
    assert all(r.errors == [] for r in rows[:-1]) and (rows[-1].turn, rows[-1].errors) == (2, ["no call"])


def test_calls_numbered_anew_in_each_turn_keep_their_results(chat):
    calls = [(1, t, "call_0", "find", '{"q": "%d"}' % t) for t in (1, 3, 5)] + [(1, 5, "call_1", "find", '{"q": "$result:call_0"}'), (1, 3, "call_1", "find", '{"q": "$result:call_1"}')]
    results = [(1, t + 1, "call_0", f"found {t}") for t in (1, 3, 5)] + [(1, 0, "call_0", "early"), (1, 2, "call_0", "found twice")]
    rows = chat([], calls, results)
    said = [(r.turn, r.level, json.loads(r.message).get("content"), r.errors) for r in rows if r.part == 2]
    last = (1 << 31) - 1
    assert said == [
        (0, last, "early", ["no call"]), (1, 0, "found 1", []), (2, last, "found twice", ["repeated result"]), (3, 0, "found 3", []), (5, 0, "found 5", []),
    ]
    assert [(r.turn, r.call_id, r.level, r.errors) for r in rows if r.part == 1] == [
        (1, "call_0", 0, []), (3, "call_0", 0, []), (3, "call_1", last, ["no result", "circular"]), (5, "call_0", 0, []), (5, "call_1", 1, ["no result"]),
    ]


def test_errors_of_calls(chat):
    bad = {
        "type": ("find", '{"q": 5, "n": "many"}', ["type n", "type q"]),
        "missing": ("find", '{"m": 1}', ["missing q", "unknown m"]),
        "json": ("find", "{broken", ["not an object"]),
        "list": ("find", "[1]", ["not an object"]),
        "null": ("find", None, ["not an object"]),
        "tool": ("fly", "{}", ["unknown tool"]),
        "self": ("find", '{"q": "$result:self"}', ["circular"]),
        "later": ("find", '{"q": "$result:next"}', ["later result next"]),
        "none": ("find", '{"q": "$result:gone"}', ["unknown result gone"]),
    }
    calls = [(1, 1, k, tool, a) for k, (tool, a, _) in bad.items()] + [(1, 2, "next", "find", '{"q": ""}'), (1, 2, "silent", "find", '{"q": ""}')]
    rows = chat([], calls, [(1, 2, c[2], "ok") for c in calls if c[2] != "silent"])
    errors = {json.loads(r.message)["tool_call_id"]: r.errors for r in rows if r.part == 1}
    assert errors == {k: e for k, (_, _, e) in bad.items()} | {"next": [], "silent": ["no result"]}


def test_odd_rows(chat):
    assert chat([], [], []) == []
    rows = chat([(None, None, None, None), (1, 1, "user", "x"), (1, 1, "user", "x")], [(None, 1, "a", "find", "{}"), (1, 1, None, "find", "{}")], [(1, 1, None, "r")])
    assert [r.message for r in rows if r.part == 0] == ["{}", '{"content":"x","role":"user"}', '{"content":"x","role":"user"}']
    assert sorted((r.part, r.errors) for r in rows if r.part) == [(1, ["missing q", "no result", "no identifier"])] * 2 + [(2, ["no call"])]
