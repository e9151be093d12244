"""Convert tool-use conversation logs into ordered, validated, canonical training events.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. An assistant message may have
``tool_calls``: structs of ``id``, ``name``, ``arguments`` (JSON text) and, optionally,
``depends_on`` (call ids). A message with the role ``tool`` is a result, and its ``tool_call_id``
references the call. Ids are scoped to a conversation. Missing ``tool_calls`` and ``tool_call_id``
columns are treated as null.

Calls and results are hash-joined on conversation and call id, so even a very large conversation is
distributed across all tasks. Plain messages are not shuffled, and arguments are joined only to the
invalid ids, which Spark broadcasts if there are few. Only built-in Spark functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from stakemap.functions.json_bodies import parse_json_strict
from stakemap.llm.json_schema import find_violations
from stakemap.operators.joins import null_safe_join, union_by_name
from stakemap.sources.scratch import materialize

_CALL_KEY = ["conv_id", "call_id"]
_END_OF_TURN = 2**31 - 1
_OPTIONAL_COLUMNS = {
    "tool_call_id": "string",
    "tool_calls": "array<struct<id: string, name: string, arguments: string>>",
}
_PROBLEM_CONDITIONS = {
    "unknown_tool": "kind = 'call' AND argument_errors IS NULL",
    "malformed_arguments": "is_malformed",
    "invalid_arguments": "size(argument_errors) > 0",
    "repeated_call_id": "calls > 1",
    "missing_result": "kind = 'call' AND (call_id IS NULL OR results = 0)",
    "repeated_result": "results > 1",
    "orphan_result": "kind = 'result' AND coalesce(calls, 0) = 0",
    "unmet_dependency": "is_unmet",
    "cyclic_dependency": "is_cyclic",
}


def link_tool_calls(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Return one event per message, call and result. ``tools`` maps tool names to JSON Schemas.

    Sorting by ``turn`` and ``step`` puts a conversation's events in topological order: a call
    follows its message and the results it depends on, and a result immediately follows its call,
    wherever it was logged. Independent calls keep their original order.

    ``json`` is the canonical event, with sorted keys, no extra whitespace, and normalised strings
    and decimals. ``problems`` lists failed checks, and ``argument_errors`` lists schema violations.
    A dependency is unmet if no earlier call has its id; null turns sort first. Calls in or
    downstream of a cycle come last in their turn. Null or blank arguments become ``{}``, and
    malformed arguments are kept as text.

    No rows are dropped: duplicate messages produce duplicate events, and a duplicate id is flagged
    on every event that has it, with results attached to the first call. Null ids never match, a
    null ``conv_id`` is treated as a separate conversation, and other columns are ignored.
    """
    for name, data_type in _OPTIONAL_COLUMNS.items():
        if name not in map(str.lower, messages.columns):
            messages = messages.withColumn(name, lit(None).cast(data_type))
    is_result = expr("role <=> 'tool'")
    calls = _extract_ordered_calls(messages)
    results = _extract_results(messages.where(is_result))
    call_stats = _summarize_call_ids(calls, results)
    linked_calls = null_safe_join(
        _validate_calls(calls, tools),
        _find_invalid_call_ids(calls, call_stats),
        _CALL_KEY,
        "left",
    )
    linked_events = union_by_name(
        [
            linked_calls,
            null_safe_join(results, call_stats.hint("shuffle_hash"), _CALL_KEY, "left"),
        ]
    )

    is_matched_result = "kind = 'result' AND calls > 0"
    problems = (
        when(expr(condition), name) for name, condition in _PROBLEM_CONDITIONS.items()
    )
    tool_events = linked_events.select(
        "conv_id",
        expr(f"if({is_matched_result}, first_call.turn, turn) AS turn"),
        expr(f"if({is_matched_result}, first_call.step + 1, step) AS step"),
        "kind",
        "call_id",
        expr(f"if({is_matched_result}, first_call.tool, tool) AS tool"),
        "json",
        array_compact(array(*problems)).alias("problems"),
        coalesce("argument_errors", array()).alias("argument_errors"),
    )
    message_events = messages.where(~is_result).select(
        "conv_id",
        "turn",
        lit(0).alias("step"),
        lit("message").alias("kind"),
        _to_canonical_json(content=col("text"), role=col("role")),
        *(array().alias(name) for name in ("problems", "argument_errors")),
    )
    return union_by_name([tool_events, message_events])


def filter_valid_conversations(events: DataFrame) -> DataFrame:
    """Return the events of conversations in which every event passed validation."""
    events = materialize(events)
    invalid_conv_ids = events.where("size(problems) > 0").select("conv_id").distinct()
    return null_safe_join(events, invalid_conv_ids, ["conv_id"], "anti")


def _to_canonical_json(**fields: Column) -> Column:
    sorted_struct = struct(*(fields[name].alias(name) for name in sorted(fields)))
    return to_json(sorted_struct, {"ignoreNullFields": "false"}).alias("json")


def _extract_ordered_calls(messages: DataFrame) -> DataFrame:
    """Explode each message's calls and assign ``step`` in topological order (Kahn's algorithm).

    Each pass emits the calls with no pending dependencies. Calls from earlier turns are already
    complete, so only calls within the same message are considered.
    """
    has_depends_on = (
        "depends_on" in messages.schema["tool_calls"].dataType.elementType.names
    )
    deps_sql = "c.depends_on" if has_depends_on else "CAST(NULL AS array<string>)"
    calls_sql = f"transform(tool_calls, c -> struct(c.id, c.name, c.arguments, {deps_sql} AS needs))"
    is_blocked = "arrays_overlap(c.needs, state.open.id) IS TRUE"
    toposort_sql = f"""aggregate(
        listed,
        struct(slice(listed, 1, 0) AS done, listed AS open, -1 AS done_before),
        (state, unused) -> if(size(state.done) = state.done_before, state, struct(
            concat(state.done, filter(state.open, c -> NOT {is_blocked})) AS done,
            filter(state.open, c -> {is_blocked}) AS open,
            size(state.done) AS done_before)))"""
    return (
        messages.where("size(tool_calls) > 0")
        .selectExpr("conv_id", "turn", f"{calls_sql} AS listed")
        .selectExpr("conv_id", "turn", f"{toposort_sql} AS ordered")
        .selectExpr(
            "conv_id",
            "turn",
            "size(ordered.done) AS n_ordered",
            "posexplode_outer(concat(ordered.done, ordered.open)) AS (place, call)",
        )
        .selectExpr(
            "conv_id",
            "turn",
            "2 * place + 1 AS step",
            "'call' AS kind",
            "call.id AS call_id",
            "call.name AS tool",
            "call.arguments",
            "call.needs",
            "place >= n_ordered AS is_cyclic",
        )
    )


def _validate_calls(calls: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Parse, validate and serialise the calls. ``argument_errors`` is null for an unknown tool."""
    arguments_json = when(col("arguments").rlike(r"\S"), col("arguments")).otherwise(
        "{}"
    )
    errors = when(lit(False), array().cast("array<string>"))
    for name, schema in tools.items():
        errors = errors.when(
            col("tool") == name, find_violations(col("parsed"), schema)
        )
    return calls.withColumn("parsed", parse_json_strict(arguments_json)).select(
        *calls.drop("arguments", "needs").columns,
        col("parsed").isNull().alias("is_malformed"),
        errors.alias("argument_errors"),
        _to_canonical_json(
            arguments=coalesce("parsed", col("arguments").try_cast("variant")),
            id=col("call_id"),
            name=col("tool"),
            role=lit("tool_call"),
        ),
    )


def _extract_results(messages: DataFrame) -> DataFrame:
    return messages.select(
        "conv_id",
        "turn",
        lit(0).alias("step"),
        lit("result").alias("kind"),
        col("tool_call_id").alias("call_id"),
        _to_canonical_json(
            content=col("text"), id=col("tool_call_id"), role=col("role")
        ),
    )


def _summarize_call_ids(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the call count, result count and first call for each call id."""
    return materialize(
        union_by_name([calls, results])
        .where("call_id IS NOT NULL")
        .groupBy(*_CALL_KEY)
        .agg(
            expr("count_if(kind = 'call') AS calls"),
            expr("count_if(kind = 'result') AS results"),
            expr(
                "min(struct(turn, step, tool)) FILTER (WHERE kind = 'call') AS first_call"
            ),
        )
    )


def _find_invalid_call_ids(calls: DataFrame, call_stats: DataFrame) -> DataFrame:
    """Find called ids with an unmet dependency or without exactly one call and one result."""
    first_calls = call_stats.where("calls > 0").selectExpr(
        "conv_id", "call_id AS needed", "first_call"
    )
    # Messages in the same turn have no relative order, so steps must be compared too.
    cutoff_sql = (
        f"struct(turn, if(is_cyclic, {_END_OF_TURN}, step) AS step) AS waits_until"
    )
    dependencies = calls.selectExpr(
        *_CALL_KEY, cutoff_sql, "explode(array_compact(needs)) AS needed"
    )
    unmet = (
        null_safe_join(dependencies, first_calls, ["conv_id", "needed"], "left")
        .where(
            "first_call IS NULL OR struct(first_call.turn, first_call.step) >= waits_until"
        )
        .selectExpr(*_CALL_KEY, "true AS is_unmet")
    )
    unpaired = call_stats.where("calls > 1 OR calls = 1 AND results != 1")
    agg_exprs = (F.max(name).alias(name) for name in ("calls", "results", "is_unmet"))
    return materialize(
        union_by_name([unpaired, unmet.dropna(subset="call_id")])
        .groupBy(*_CALL_KEY)
        .agg(*agg_exprs)
    )
