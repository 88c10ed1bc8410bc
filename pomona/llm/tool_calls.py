"""Tool calls linked to their results, in an order that can be replayed.

Calls and results are joined by conversation and identifier. A call whose
arguments refer to another call's result comes after it. Neighbouring calls are
put in order together in one task; only those that wait for a call elsewhere
take another round. Arguments are checked against the tool's schema, and each
linked pair is written as canonical JSON.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.frames import stored
from pomona.session import new_work_folder

#: Calls that one task puts in order, without their texts. It bounds a task's memory.
CALLS_PER_TASK = 100_000
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


#: Words of a JSON schema that are checked, and those that only explain it.
CHECKED = {"type", "enum", "required", "properties", "additionalProperties", "items"}
EXPLAINING = {"$schema", "$id", "$comment", "title", "description", "default", "examples"}


def require_known(schema: dict, at: str) -> None:
    """Raise ValueError for a schema with words or types that :func:`schema_error` cannot check."""
    if not isinstance(schema, dict) or not isinstance(schema.get("additionalProperties", False), bool):
        raise ValueError(f"{at}: only objects are schemas here, and additionalProperties true or false")
    kinds = schema.get("type", [])
    unknown = {*schema} - CHECKED - EXPLAINING | {*([kinds] if isinstance(kinds, str) else kinds)} - _TYPES.keys()
    if unknown:
        raise ValueError(f"{at}: schema words that are not supported: {', '.join(sorted(unknown))}")
    for name, inner in schema.get("properties", {}).items():
        require_known(inner, f"{at}.{name}")
    if "items" in schema:
        require_known(schema["items"], f"{at}[]")


def _is_a(value: object, kind: str) -> bool:
    if isinstance(value, bool):
        return kind == "boolean"
    return isinstance(value, _TYPES[kind]) or kind == "integer" and isinstance(value, float) and value.is_integer()


def schema_error(value: object, schema: dict, at: str = "$") -> str | None:
    """The first way in which ``value`` departs from a JSON schema, or None.

    Knows type (one or several), enum, required, properties,
    additionalProperties and items. 1.0 is an integer. A reference to another
    call's result fits any type.
    """
    if isinstance(value, dict) and set(value) == {"$result"}:
        return None
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_is_a(value, kind) for kind in kinds):
        return f"{at}: not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, inner in value.items():
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
            if error := schema_error(inner, known.get(name, {}), f"{at}.{name}"):
                return error
    if isinstance(value, list) and "items" in schema:
        return next((e for i, x in enumerate(value) if (e := schema_error(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def canonical(value: object) -> str:
    """JSON with sorted names, no spaces and plain characters; NaN and infinities are an error."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)


def references(value: object) -> set[str]:
    """Identifiers of the calls whose results ``value`` refers to, as {"$result": id}."""
    if isinstance(value, dict):
        if set(value) == {"$result"}:
            return {str(value["$result"])}
        return set().union(*map(references, value.values())) if value else set()
    return set().union(*map(references, value)) if isinstance(value, list) and value else set()


def read_call(arguments: str | None, schema: dict | None) -> tuple[str | None, list[str], str | None]:
    """A call's arguments as canonical JSON, the calls they refer to, and what is wrong with them.

    Arguments that cannot be read or written, as a cut-off answer leaves them, have neither text nor references.
    """
    try:
        value = json.loads(arguments or "")
        text, needs = canonical(value), sorted(references(value))
        "".join([text, *needs]).encode()
        return text, needs, "unknown tool" if schema is None else schema_error(value, schema)
    except RecursionError:
        return None, [], "$: nested too deeply"
    except UnicodeEncodeError:
        return None, [], "$: half a character"
    except ValueError:
        return None, [], "$: not JSON"


def _read(schemas: dict[str, dict]):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            calls = zip(batch.column("name").to_pylist(), batch.column("arguments").to_pylist(), strict=True)
            rows = [read_call(arguments, schemas.get(name)) for name, arguments in calls]
            types = (pa.string(), pa.list_(pa.string()), pa.string())
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            kept = [c for c in batch.schema.names if c != "arguments"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], names=[*kept, "arguments", "needs", "error"])

    return read


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give a level to each call that needs only calls of the same task, directly and behind those."""
    held = list(batches)
    if not held:
        return
    calls = pa.Table.from_batches(held)
    conv, ids, needs, level, usable = (calls[c].to_pylist() for c in ("conv_id", "call_id", "needs", "level", "usable"))
    behind: dict[tuple, list[int]] = {}
    for i, names in enumerate(needs):
        for need in names:
            behind.setdefault((conv[i], need), []).append(i)
    waiting = [len(names) for names in needs]
    ready = [i for i, n in enumerate(waiting) if not n]
    for i in ready:  # grows as calls become ready
        for j in behind.get((conv[i], ids[i]), ()):
            level[j], usable[j] = max(level[j], level[i] + 1), usable[j] and usable[i]
            waiting[j] -= 1
            if not waiting[j]:
                ready.append(j)
    new = {"level": pa.array(level, pa.int32()), "usable": pa.array(usable, pa.bool_()), "placed": pa.array([not n for n in waiting], pa.bool_())}
    yield from pa.table({c: calls[c] for c in calls.column_names if c not in new} | new).combine_chunks().to_batches()


def _levels(calls: DataFrame) -> DataFrame:
    """``(conv_id, call_id, level, usable)`` of the calls that can be put in order, from ``calls`` with their needs and errors.

    A round places what it can within each task, and what is left learns of
    the needs met so far. Every round is written out, so the plan stays small.
    """
    spark, ids = calls.sparkSession, ["conv_id", "call_id"]
    folder, rounds = new_work_folder(spark, "tool-order"), []
    left = calls.select(*ids, "turn", "needs", F.lit(0).alias("level"), F.col("error").isNull().alias("usable"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in left.schema) + ", placed boolean"
    count = left.count()
    while True:
        tasks = max(1, -(-count // CALLS_PER_TASK))
        rounds.append(f"{folder}/{len(rounds)}")
        left.repartitionByRange(tasks, "conv_id", "turn", "call_id").mapInArrow(_place, schema).write.parquet(rounds[-1])
        seen = spark.read.schema(schema).parquet(rounds[-1])
        rest, before = seen.where("NOT placed").drop("placed"), count
        count = rest.count()
        if count in (0, before):  # all are placed, or the rest waits for itself or for no call
            break
        met = seen.where("placed").select("conv_id", F.col("call_id").alias("need"), (F.col("level") + 1).alias("least"), F.col("usable").alias("fit"))
        needs = rest.select(*ids, F.explode("needs").alias("need")).join(met, ["conv_id", "need"], "left").groupBy(ids)
        needs = needs.agg(F.collect_list(F.when(F.col("least").isNull(), F.col("need"))).alias("needs"), F.max("least").alias("least"), F.min("fit").alias("fit"))
        level, usable = F.greatest("level", "least"), F.col("usable") & F.coalesce("fit", F.lit(True))
        left = stored(rest.drop("needs").join(needs, ids).select(*ids, "turn", "needs", level.alias("level"), usable.alias("usable")), "tool-needs")
    return spark.read.schema(schema).parquet(*rounds).where("placed").select(*ids, "level", "usable")


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link ``(conv_id, turn, call_id, name, arguments)`` calls to ``(conv_id, call_id, content)`` results.

    Returns ``(conv_id, turn, call_id, level, error, record)``, a row for each
    call. Replay a conversation by level, turn and identifier: ``level`` is 0
    for calls that need no other, else one more than the highest it needs, and
    null for calls in or behind a circle or a reference to no call. ``error``
    is why a call can't be used, or null: arguments that are no JSON, are
    nested too deeply, hold half a character or break the schema, an unknown
    tool, a missing result, or an unmet reference, which is one to a call that
    has no level or can't be used itself. A schema with words that are not
    supported is refused at once.
    ``record`` is the call with its result as canonical JSON. Repeated rows
    count once. Of several calls or results with one identifier the first by
    turn and text stays. Rows without conversation or identifier are left out.
    """
    for name, schema in schemas.items():
        require_known(schema, name)
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    ids = ["conv_id", "call_id"]
    first = calls.where(named).groupBy(ids).agg(F.min(F.struct("turn", "name", "arguments")).alias("c")).select(*ids, "c.*")
    answers = results.where(named).groupBy(ids).agg(F.min("content").alias("content"))
    conv = calls.schema["conv_id"].dataType.simpleString()
    turn = calls.schema["turn"].dataType.simpleString()
    # The tools' schemas are code-sized, whatever the number of calls.
    read = first.mapInArrow(_read(schemas), f"conv_id {conv}, call_id string, turn {turn}, name string, arguments string, needs array<string>, error string")
    error = F.coalesce("error", F.when(F.col("content").isNull(), "no result"))
    read = stored(read.join(answers, ids, "left").withColumn("error", error), "tool-calls")

    error = F.coalesce("error", F.when(~F.coalesce("usable", F.lit(False)), "unmet reference"))
    quoted = lambda c: F.to_json(F.array(c)).substr(F.lit(2), F.length(F.to_json(F.array(c))) - 2)
    parts = [F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")), F.lit(',"id":'), quoted("call_id")]
    parts += [F.lit(',"name":'), F.coalesce(quoted("name"), F.lit("null")), F.lit(',"result":'), F.coalesce(quoted("content"), F.lit("null")), F.lit("}")]
    return read.join(_levels(read), ids, "left").select("conv_id", "turn", "call_id", "level", error.alias("error"), F.concat(*parts).alias("record"))
