"""Linking, order, validation and serialisation of tool calls.  All calls and results are made up for the test."""

from __future__ import annotations

from canvaslake.llm.tool_calls import link_tool_calls

SCHEMAS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer", "minimum": 0}, "b": {"type": ["integer", "null"]}, "tags": {"type": "array", "items": {"enum": ["x", "y"]}}},
        "required": ["a"],
        "additionalProperties": False,
    }
}
CALLS = "conv_id long, call_id string, after string, tool string, arguments string, result string"


def linked(spark, calls, results):
    table = spark.createDataFrame([(*x, "clash") for x in calls], CALLS)
    rows = link_tool_calls(table, spark.createDataFrame(results, "conv_id long, call_id string, result string"), SCHEMAS).collect()
    assert len(rows) == len({(r.conv_id, r.call_id) for r in rows})
    return rows


def test_calls(spark):
    chain = [(7, f"n{i}", f"n{i - 1}" if i else None, "add", '{"a": 1}') for i in range(40)]
    calls = [
        (1, "a", None, "add", '{"b": null, "a": 1}'),
        (1, "a", None, "add", '{"b": null, "a": 1}'),
        (1, "b", "a", "add", '{"a": -1, "c": 2, "tags": ["x", "z"]}'),
        (1, "c", "unknown", "other", "{}"),
        (1, None, None, "add", "{}"),
        (None, "d", "d", "add", "not json"),
        (2, "e", None, None, None),
    ]
    results = [(1, "a", '{"sum": 1}'), (1, "b", "plain é"), (None, "d", None), (1, "z", "1"), (1, None, "2"), (1, "a", '{"sum": 1}')]
    found = linked(spark, calls + chain, results)
    rows = {r.call_id: r for r in found}
    assert rows["a"].json == '{"arguments":{"a":1,"b":null},"id":"a","name":"add","result":{"sum":1}}'
    assert rows["a"].faults == [] and rows["a"].step == 0
    assert rows["b"].faults == ["$.a: out of range", "$.c: unknown", "$.tags[1]: not an allowed value"] and rows["b"].step == 1
    assert rows["c"].faults == ["$: unknown tool", "no result"] and rows["c"].step == 0
    assert rows["d"].faults == ["$: not JSON", "waits for itself"] and rows["d"].step is None
    assert [rows[f"n{i}"].step for i in range(40)] == list(range(40))
    assert len(found) == len(rows) == 45


def test_ids_count_within_their_conversation(spark):
    calls = [(c, f"call_{i}", f"call_{i - 1}", "add", f'{{"a": {c}}}') for c in (1, 2) for i in range(1, 2 + c)]
    rows = linked(spark, calls, [(2, "call_1", "20"), (1, "call_1", "10"), (2, "call_3", "23")])
    got = {(r.conv_id, r.call_id): (r.step, r.json.rpartition(":")[2], r.faults) for r in rows}
    assert got == {
        (1, "call_1"): (0, "10}", []),
        (1, "call_2"): (1, "null}", ["no result"]),
        (2, "call_1"): (0, "20}", []),
        (2, "call_2"): (1, "null}", ["no result"]),
        (2, "call_3"): (2, "23}", []),
    }


def test_empty(spark):
    assert linked(spark, [], []) == []


def test_deeply_nested_json_is_kept_as_text(spark):
    deep = [(i, "a", None, "add", f'{{"a": 1, "tags": {"[" * depth}{"]" * depth}}}') for i, depth in enumerate((50, 900, 200_000))]
    rows = {r.conv_id: r for r in linked(spark, deep, [(i, "a", call[4]) for i, call in enumerate(deep)])}
    assert "$: not JSON" not in rows[0].faults and "$: not JSON" in rows[2].faults
