"""Tool-call formatting on small conversations made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from gridcast.llm.tool_calls import argument_errors, format_tool_calls

SCHEMAS = {"add": {"properties": {"a": {"type": "number"}, "b": {"type": "integer"}}, "required": ["a", "b"]}, "say": {"properties": {"what": {"type": "string"}}}}
CALLS = "conv_id long, turn long, call_id string, name string, arguments string, after array<string>, content string"
RESULTS = "conv_id long, turn long, call_id string, content string, name string"


@pytest.fixture(scope="module")
def found(spark):
    calls = [
        (1, 0, "x", "add", '{"b": 2, "a": {"z": 1, "c": [1, 2]}}', [], None),
        (1, 1, "y", "add", '{ "b": 2, "a": 1.5 }', ["x", "nowhere"], "other"),
        (1, 2, "z", "say", '{"what": "é \\" \\n", "more": 1}', ["y", "x"], None),
        (1, 2, "z", "say", '{"what": "é \\" \\n", "more": 1}', ["y", "x"], None),
        (1, 9, "x", "say", "{}", ["z"], None),
        (2, 0, "x", "add", "not json", ["y"], None),
        (2, 1, "y", "draw", "{}", ["x"], None),
        (3, 0, "p", "add", "[1]", None, None),
        (None, 0, "x", "say", "{}", ["x"], None),
        (3, 1, None, None, None, [], None),
        (3, 1, None, None, None, [], None),
    ]
    results = [(1, 1, "x", "first", None), (1, 5, "x", "second", None), (1, 3, "z", None, None), (9, 1, "x", "no call", None), (None, 1, "x", "no conversation", None)]
    return format_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()


def test_calls_are_linked_ordered_and_checked(found):
    rows = {(r.conv_id, r.call_id): (r.step, r.answered, r.errors) for r in found if r.turn != 9}
    assert len(found) == 10
    assert [(r.call_id, r.step, r.answered, r.errors) for r in found if r.turn == 9] == [("x", 3, False, [])]
    assert rows == {
        (1, "x"): (0, True, ["a is no number"]),
        (1, "y"): (1, False, []),
        (1, "z"): (2, True, ["unknown more"]),
        (2, "x"): (None, False, ["arguments are no JSON object"]),
        (2, "y"): (None, False, ["unknown tool"]),
        (3, "p"): (0, False, ["arguments are no JSON object"]),
        (None, "x"): (0, False, []),
        (3, None): (0, False, ["arguments are no JSON object"]),
    }


def test_json_is_canonical(found):
    texts = {(r.conv_id, r.call_id): r.json for r in sorted(found, key=lambda r: -r.turn)}
    assert texts[1, "x"] == '{"arguments":{"a":{"c":[1,2],"z":1},"b":2},"id":"x","name":"add","result":"first"}'
    for text in texts.values():
        assert json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"), ensure_ascii=False) == text


def test_ids_that_each_turn_uses_anew(spark):
    # Calls and results made up for the test.
    calls = [(1, t, f"call-{k}", "say", f'{{"what":"{t}{k}"}}', ["call-0"] if k else [], None) for t in (1, 3, 5) for k in (0, 1)]
    calls += [(1, 5, "call-1", "say", '{"what":"other"}', [], None), calls[0]]
    results = [(1, t + 1, f"call-{k}", f"result {t}{k}", None) for t in (1, 5) for k in (0, 1)]
    found = format_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), SCHEMAS).collect()
    texts = [json.loads(r.json) for r in found]
    assert sorted((r.turn, r.call_id, r.step, t["arguments"]["what"], t["result"]) for r, t in zip(found, texts, strict=True) if r.turn != 3) == [
        (1, "call-0", 0, "10", "result 10"),
        (1, "call-1", 1, "11", "result 11"),
        (5, "call-0", 0, "50", "result 50"),
        (5, "call-1", 1, "51", "result 51"),
        (5, "call-1", 1, "other", "result 51"),
    ]
    assert [r.answered for r in found if r.turn == 3] == [False, False]


def test_schema_rules(spark):
    # Tool schema and arguments made up for the test.
    schema = {
        "properties": {
            "any": {}, "size": {"type": ["integer", "null"], "minimum": 1, "maximum": 9}, "unit": {"enum": ["kW", 2]},
            "place": {"type": "object", "properties": {"city": {"type": "string"}}, "required": ["city"]},
        },
        "required": ["any"],
    }
    cases = {
        '{"any":[1]}': [], '{"any":null,"size":null}': [], '{"size":3}': ["missing any"],
        '{"any":1,"size":10}': ["size is above 9"], '{"any":1,"size":0,"unit":"W"}': ["size is below 1", "unit has a value that isn't allowed"],
        '{"any":1,"unit":2,"size":"x"}': ["size is no integer or null"], '{"any":1,"place":{}}': ["missing place.city"],
        '{"any":1,"place":{"city":4}}': ["place.city is no string"], '{"any":1,"place":"here"}': ["place is no object"],
    }
    rows = spark.createDataFrame([(k,) for k in cases], "arguments string")
    found = rows.select("arguments", argument_errors(F.lit("t"), F.col("arguments"), {"t": schema}).alias("errors")).collect()
    assert {r.arguments: r.errors for r in found} == cases


def test_empty_tables(spark):
    assert format_tool_calls(spark.createDataFrame([], CALLS), spark.createDataFrame([], RESULTS), SCHEMAS).count() == 0
