"""Chat formatting of tool calls: linked to their results, ordered, validated and written as canonical JSON.

Everything runs in Spark's own functions.  Calls and results are joined on
conversation and call id.  A call may name calls that must come before it;
its step is one more than the latest of theirs, found round by round from the
calls that wait for none.  Arguments are checked against the tool's schema.
The JSON has sorted keys and no spaces, so equal calls give equal text.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.session import run_dir, write_and_reload

#: JSON schema types by the beginning of Spark's name for a value's type.
JSON_TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
    "null": ["VOID"],
}


def value_errors(value: Column, rule: Mapping, place: str) -> list[Column]:
    """Messages (or NULLs) on how a variant ``value``, found at ``place``, breaks a JSON schema rule.

    Checked are ``type`` (one or several), ``enum``, ``minimum``, ``maximum``,
    ``required`` and, for objects, the rules of their ``properties``.  A missing
    value breaks none of them.
    """
    kind = F.schema_of_variant(value)
    kinds = [rule["type"]] if isinstance(rule.get("type"), str) else list(rule.get("type", []))
    found = []
    if kinds:
        fits = F.lit(False)
        for start in [s for k in kinds for s in JSON_TYPES[k]]:
            fits = fits | kind.startswith(start)
        found.append(F.when(kind.isNotNull() & ~fits, F.lit(f"{place} is no {' or '.join(kinds)}")))
    if "enum" in rule:
        allowed = [F.to_json(F.parse_json(F.lit(json.dumps(v)))) for v in rule["enum"]]
        found.append(F.when(kind.isNotNull() & ~F.to_json(value).isin(*allowed), F.lit(f"{place} has a value that isn't allowed")))
    number = F.when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), F.try_variant_get(value, "$", "double"))
    if "minimum" in rule:
        found.append(F.when(number < rule["minimum"], F.lit(f"{place} is below {rule['minimum']}")))
    if "maximum" in rule:
        found.append(F.when(number > rule["maximum"], F.lit(f"{place} is above {rule['maximum']}")))
    properties = rule.get("properties", {})
    for key in dict.fromkeys([*properties, *rule.get("required", [])]):
        inner, name = F.try_variant_get(value, f"$['{key}']", "variant"), f"{place}.{key}" if place else key
        if key in rule.get("required", []):
            found.append(F.when(kind.startswith("OBJECT") & F.schema_of_variant(inner).isNull(), F.lit(f"missing {name}")))
        found += value_errors(inner, properties.get(key, {}), name)
    return found


def argument_errors(name: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with a call's ``arguments`` (JSON text), as an array of messages.

    ``schemas`` has a JSON schema for each tool; see ``value_errors`` for what
    is checked.  Arguments that the schema doesn't name are errors too.
    """
    parsed = F.try_parse_json(arguments)
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    errors = F.when(F.lit(False), F.array().cast("array<string>"))
    for tool, schema in schemas.items():
        checks = value_errors(parsed, {k: v for k, v in schema.items() if k in ("properties", "required")}, "")
        known = F.array(*[F.lit(key) for key in sorted(schema.get("properties", {}))]).cast("array<string>")
        unknown = F.transform(F.array_except(F.json_object_keys(arguments), known), lambda key: F.concat(F.lit("unknown "), key))
        errors = errors.when(name == tool, F.concat(F.array_compact(F.array(*checks).cast("array<string>")), F.array_sort(unknown)))
    return F.when(~is_object, F.array(F.lit("arguments are no JSON object"))).otherwise(F.coalesce(errors, F.array(F.lit("unknown tool"))))


def _latest(turns: Column, fits: Callable[[Column], Column]) -> Column:
    return F.array_max(F.filter(turns, fits))


def call_steps(calls: DataFrame) -> DataFrame:
    """Step of the calls of each id and turn (conv_id, call_id, turn, after: ids of the calls that must come before), from 0.

    An id that several turns use means its latest call so far, or its first one
    if all come later.  Ids in ``after`` that name no call of the conversation
    are ignored.  Calls that wait for each other in a circle have no step (NULL).
    """
    folder = run_dir(calls.sparkSession, "call_steps")
    ids, before = ["conv_id", "call_id", "turn"], ["conv_id", "before", "before_turn"]
    nodes = calls.select(*ids).distinct()
    named = nodes.groupBy("conv_id", F.col("call_id").alias("before")).agg(F.collect_set("turn").alias("turns"))
    earlier = _latest(F.col("turns"), lambda t: (t < F.col("turn")) | ((t == F.col("turn")) & (F.col("before") != F.col("call_id"))))
    waits = calls.select(*ids, F.explode("after").alias("before")).distinct().join(named, ["conv_id", "before"])
    waits = write_and_reload(waits.select(*ids, "before", F.coalesce(earlier, F.array_min("turns")).alias("before_turn")), f"{folder}/waits")
    ready = write_and_reload(nodes.join(waits, ids, "left_anti"), f"{folder}/steps/step=0")
    number = 0
    while not ready.isEmpty():
        number += 1
        # Only links still open are looked at again, so finished conversations cost nothing.
        done = ready.select(*ids, F.lit(True).alias("done")).toDF(*before, "done")
        links = write_and_reload(waits.join(done, before, "left"), f"{folder}/links/{number}")
        free = links.groupBy(*ids).agg(F.count("*").alias("open"), F.count("done").alias("done")).where("open = done")
        ready = write_and_reload(free.select(*ids), f"{folder}/steps/step={number}")
        waits = links.where("done IS NULL").drop("done")
    steps = calls.sparkSession.read.parquet(f"{folder}/steps")
    return nodes.join(steps, ids, "left")


def format_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call, with its result, step, errors and canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), after (ids
    of earlier calls); ``results``: conv_id, turn, call_id, content.  Only exact
    repeats of a call are merged: a conversation may use an id anew.  A result
    belongs to the latest call of its id that isn't after it, and a call has the
    first of its results (within a turn the smallest text); a result without a
    turn counts as the last one.  Results without a call are left out.
    Calls without conv_id or call_id are formatted too, each by itself, at step 0.
    Ordering by conv_id, step and turn gives a topological order.  Empty
    tables give no rows; other columns are ignored.
    """
    ids = ["conv_id", "call_id"]
    has_ids = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    body = ["turn", "name", "arguments", "after"]
    # Calls without a turn come first, results without one last.
    turn_or = lambda missing: F.coalesce(F.col("turn").cast("long"), F.lit(missing))
    different = calls.where(has_ids).select(*ids, *body).distinct().withColumn("at", turn_or(-(2**63)))
    timed = [*ids, "at"]
    turns = different.groupBy(*ids).agg(F.collect_set("at").alias("turns"))
    owned = results.where(has_ids).select(*ids, turn_or(2**63 - 1).alias("result_turn"), "content").join(turns, ids)
    owned = owned.withColumn("at", _latest(F.col("turns"), lambda t: t <= F.col("result_turn")))
    answers = owned.groupBy(*timed).agg(F.min(F.struct("result_turn", "content")).alias("result")).select(*timed, F.col("result.content").alias("content"), F.lit(True).alias("answered"))
    steps = call_steps(different.select(*ids, F.col("at").alias("turn"), "after")).withColumnRenamed("turn", "at")
    linked = different.join(answers, timed, "left").join(steps, timed).drop("at")
    alone = calls.where(~has_ids).select(*ids, *body, F.lit(None).cast("string").alias("content"), F.lit(None).cast("boolean").alias("answered"), F.lit(0).alias("step"))
    every = linked.union(alone).withColumn("errors", argument_errors(F.col("name"), F.col("arguments"), schemas))
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.to_json(F.struct(F.col("arguments").alias("invalid"))))
    quoted = lambda column: F.coalesce(F.regexp_extract(F.to_json(F.struct(F.col(column).alias("v"))), r"(?s)^\{\"v\":(.*)\}$", 1), F.lit(""))
    text = lambda column: F.when(F.col(column).isNull(), F.lit("null")).otherwise(quoted(column))
    formatted = F.concat(F.lit('{"arguments":'), arguments, F.lit(',"id":'), text("call_id"), F.lit(',"name":'), text("name"), F.lit(',"result":'), text("content"), F.lit("}"))
    return every.select(*ids, "turn", "step", F.coalesce("answered", F.lit(False)).alias("answered"), "errors", formatted.alias("json"))
