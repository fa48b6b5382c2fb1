"""Link tool calls to their results and write them as canonical JSON, ready for chat training data.

A call has an id, a tool name and JSON arguments, and may name in ``after`` the
call whose result it needs.  Ids count within their conversation only, so calls
meet their results in a hash join on conversation and id.  Their order within a
conversation is topological: a call's ``step`` is the number of calls it has to
wait for, found by following ``after`` twice as far in every round, so that a
chain of n calls takes log2(n) joins and no conversation is gathered in one task.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvaslake.session import checkpoint_root

_TYPES = {
    "array": list, "boolean": bool, "integer": int, "null": type(None), "number": (int, float), "object": dict, "string": str,
}


def violations(value: object, schema: dict, path: str = "$") -> Iterator[str]:
    """Where a JSON value breaks a schema (type, enum, minimum, maximum, required, properties, additionalProperties, items)."""
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = [isinstance(value, _TYPES[k]) and (not isinstance(value, bool) or k == "boolean") for k in kinds]
    if kinds and not any(fits):
        yield f"{path}: not of type {' or '.join(kinds)}"
        return
    if "enum" in schema and value not in schema["enum"]:
        yield f"{path}: not an allowed value"
    if isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            yield f"{path}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        yield from (f"{path}.{name}: missing" for name in schema.get("required", []) if name not in value)
        for name, item in value.items():
            if name in known:
                yield from violations(item, known[name], f"{path}.{name}")
            elif schema.get("additionalProperties") is False:
                yield f"{path}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            yield from violations(item, schema["items"], f"{path}[{i}]")


def canonical_json(value: object) -> str:
    """JSON with sorted keys and no spaces; equal values have equal texts."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


_SAFE_DEPTH = 100  # levels that any value may have


def _loaded(text: str | None) -> tuple[object, bool]:
    """A JSON value, or the text itself if it is none or too deeply nested to be written again."""
    try:
        value = json.loads(text)
        if text.count("[") + text.count("{") > _SAFE_DEPTH:
            canonical_json([[value]])
        return value, True
    except (TypeError, ValueError, RecursionError):
        return text, False


def _steps(calls: DataFrame) -> DataFrame:
    """``_id, step`` of every call; null for calls that wait for themselves."""
    ids = calls.select(F.col("call").alias("_id"))
    needs = calls.select("call", F.struct("call.conv_id", F.col("after").alias("call_id")).alias("need")).join(ids, F.col("need") == F.col("_id"), "left")
    # A call that names an unknown one waits for nothing.
    reach = needs.select("call", F.col("_id").alias("ahead"), F.when(F.col("_id").isNull(), 0).otherwise(1).cast("long").alias("step")).checkpoint()
    waiting = reach.where("ahead IS NOT NULL").count()
    while waiting:
        further = reach.select(F.col("call").alias("ahead"), F.col("ahead").alias("next"), F.col("step").alias("more"))
        reach = reach.join(further, "ahead", "left").select(
            "call", F.col("next").alias("ahead"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")
        ).checkpoint()
        before, waiting = waiting, reach.where("ahead IS NOT NULL").count()
        if waiting == before:
            break
    return reach.select(F.col("call").alias("_id"), F.when(F.col("ahead").isNull(), F.col("step")).alias("step"))


def _serialised(schemas: dict[str, dict]) -> Column:
    def serialise(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in parts:
            rows = []
            for call_id, tool, arguments, result in zip(*(x.astype(object).where(x.notna(), None) for x in columns), strict=True):
                value, is_json = _loaded(arguments)
                faults = ["$: not JSON"] if not is_json else ["$: unknown tool"] if tool not in schemas else list(violations(value, schemas[tool]))
                rows.append((canonical_json({"arguments": value, "id": call_id, "name": tool, "result": _loaded(result)[0]}), faults))
            yield pd.DataFrame(rows, columns=["json", "faults"])

    return F.pandas_udf(serialise, "json string, faults array<string>")("call.call_id", "tool", "arguments", "result")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per call: its conversation, step, canonical JSON with the result, and what is wrong with it.

    ``calls``: conv_id, call_id, after, tool, arguments (JSON text).
    ``results``: conv_id, call_id, result (JSON or plain text).  ``schemas``: the
    JSON schema of each tool's arguments.  Other columns are ignored.

    Of a conversation's calls with the same id the smallest row counts, and so of
    its results.  Rows without a conversation count as one conversation.  Calls
    without an id are left out, as nothing can answer them, and results without
    a call too.  ``faults`` lists broken schema rules, "no result" and "waits
    for itself"; it is empty for a call that can be used.
    """
    checkpoint_root(calls.sparkSession)
    smallest = lambda rows, *names: (
        rows.where("call_id IS NOT NULL").groupBy("conv_id", "call_id").agg(F.min(F.struct(*names)).alias("_row"))
        .select(F.struct("conv_id", "call_id").alias("call"), "_row.*")
    )
    calls = smallest(calls, "after", "tool", "arguments").checkpoint()
    answers = smallest(results, "result").select(F.col("call").alias("_answers"), "result")
    steps = _steps(calls)
    linked = calls.join(answers, F.col("call") == F.col("_answers"), "left").join(steps, F.col("call") == F.col("_id"))
    written = linked.withColumn("_out", _serialised(schemas))
    more = F.array_compact(F.array(
        F.when(F.col("_answers").isNull(), F.lit("no result")), F.when(F.col("step").isNull(), F.lit("waits for itself"))
    ))
    return written.select("call.conv_id", "step", "call.call_id", F.col("_out.json").alias("json"), F.concat("_out.faults", more).alias("faults"))
