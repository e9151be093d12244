"""Tests for linking, ordering, validating and serializing tool calls, using synthetic chats."""

import json
import random

import pytest
from pyspark.sql.functions import parse_json, transform

from stakemap.llm.json_schema import find_violations
from stakemap.llm.tool_calls import link_tool_calls, filter_valid_conversations
from tests.llm.support import (
    collect_by_key,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import column, collect_rows

MESSAGES_SCHEMA = """conv_id bigint, turn bigint, role string, text string, tool_call_id string,
    tool_calls array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>
"""
TOOLS = {
    "any": {},
    "add": {"required": ["n"], "properties": {"n": {"type": "integer"}}},
}


def make_tool_call(call_id, *dependencies, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": list(dependencies) or None,
    }


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, None, list(calls)


def make_tool_response(conv_id, turn, call_id):
    return conv_id, turn, "tool", "done", call_id, None


def collect_sorted_events(events_df):
    return sorted(
        collect_rows(events_df),
        key=lambda row: (row["conv_id"], row["turn"], row["step"]),
    )


def test_calls_are_ordered_after_their_dependency_results(spark, like_a_cluster):
    rng = random.Random(0)
    messages = []
    dependencies = {}
    for turn in (1, 100):
        for call_index in range(25):
            dependencies[f"{turn}-{call_index}"] = rng.sample(
                list(dependencies), min(len(dependencies), 2)
            )
        call_ids = rng.sample(list(dependencies)[-25:], 25)
        messages.append(
            make_assistant_message(
                1,
                turn,
                *(
                    make_tool_call(call_id, *dependencies[call_id])
                    for call_id in call_ids
                ),
            )
        )
        messages += [
            make_tool_response(1, turn + 1 + n, call_id)
            for n, call_id in enumerate(sorted(call_ids))
        ]
    events_df = link_tool_calls(make_df(spark, MESSAGES_SCHEMA, messages), TOOLS)
    assert "ShuffledHashJoin" in get_physical_plan(
        events_df
    ) and "Python" not in get_physical_plan(events_df)

    events = collect_sorted_events(events_df)
    assert len(events) == 102 and not any(event["problems"] for event in events)
    positions = {(event["kind"], event["call_id"]): n for n, event in enumerate(events)}
    for call_id, dependency_ids in dependencies.items():
        assert positions["result", call_id] == positions["call", call_id] + 1
        assert all(
            positions["result", dependency_id] < positions["call", call_id]
            for dependency_id in dependency_ids
        )


def test_reports_each_validation_error_without_dropping_rows(spark):
    calls_by_error = {
        "unknown_tool": [make_tool_call("a", name=None)],
        "malformed_arguments": [make_tool_call("a", arguments='{"n": 1} and more')],
        "invalid_arguments": [make_tool_call("a", name="add", arguments=None)],
        "repeated_call_id": [make_tool_call("a"), make_tool_call("a")],
        "unmet_dependency": [make_tool_call("a", "nothing")],
        "cyclic_dependency": [make_tool_call("a", "a")],
    }
    cases = {
        error: [make_assistant_message(0, 1, *calls), make_tool_response(0, 2, "a")]
        for error, calls in calls_by_error.items()
    }
    valid_messages = [
        make_assistant_message(0, 1, make_tool_call("a")),
        make_tool_response(0, 2, "a"),
    ]
    cases["repeated_result"] = [*valid_messages, valid_messages[1]]
    cases["missing_result"] = [
        *valid_messages,
        make_assistant_message(0, 3, make_tool_call(None)),
    ]
    cases["orphan_result"] = [
        *valid_messages,
        make_tool_response(0, 3, "b"),
        make_tool_response(0, 4, None),
    ]
    messages = [
        (n, *rest) for n, case in enumerate(cases.values()) for _, *rest in case
    ]
    messages += [(None, *rest) for _, *rest in valid_messages] + [(None,) * 6]
    events_df = link_tool_calls(
        with_conflicting_columns(
            make_df(spark, MESSAGES_SCHEMA, messages), "step", "json"
        ),
        TOOLS,
    )

    rows = collect_rows(events_df)
    assert len(rows) == len(messages) + sum(
        len(message[5] or []) for message in messages
    )
    for conv_id, error in enumerate(cases):
        conversation_rows = [row for row in rows if row["conv_id"] == conv_id]
        assert {name for row in conversation_rows for name in row["problems"]} == {
            error
        }
    assert column(filter_valid_conversations(events_df), "conv_id") == [None] * 4


def test_cycles_sort_last_and_dependencies_on_later_turns_are_unmet(spark):
    first_message = make_assistant_message(
        1,
        1,
        make_tool_call("behind", "x"),
        make_tool_call("x", "y"),
        make_tool_call("y", "x"),
        make_tool_call("early", "late"),
    )
    events_df = link_tool_calls(
        make_df(
            spark,
            MESSAGES_SCHEMA,
            [first_message, make_assistant_message(1, 2, make_tool_call("late"))],
        ),
        TOOLS,
    )
    actual = [
        (row["call_id"], row["problems"][1:])
        for row in collect_sorted_events(events_df)
        if row["call_id"]
    ]
    blocked_by_cycle = [
        (call_id, ["cyclic_dependency"]) for call_id in ("behind", "x", "y")
    ]
    assert actual == [("early", ["unmet_dependency"]), *blocked_by_cycle, ("late", [])]


@pytest.mark.parametrize("turn, turn_of_needed", [(1, 1), (None, 1), (None, None)])
def test_detects_out_of_order_dependency_with_tied_or_null_turns(
    spark, turn, turn_of_needed
):
    messages = [
        make_assistant_message(1, turn, make_tool_call("a", "b")),
        make_assistant_message(1, turn_of_needed, make_tool_call("b")),
    ]
    events_df = link_tool_calls(make_df(spark, MESSAGES_SCHEMA, messages), TOOLS)
    assert column(
        events_df.where("array_contains(problems, 'unmet_dependency')"), "call_id"
    ) == ["a"]


def test_input_without_tool_columns_yields_plain_messages(spark):
    messages_df = make_df(spark, MESSAGES_SCHEMA, [(1, 0, "user", "hi")]).drop(
        "tool_calls", "tool_call_id"
    )
    assert column(link_tool_calls(messages_df, TOOLS), "json") == [
        '{"content":"hi","role":"user"}'
    ]


def test_arguments_are_not_shuffled_when_errors_are_few(spark):
    messages_df = make_df(
        spark,
        MESSAGES_SCHEMA,
        [
            make_assistant_message(1, 1, make_tool_call("a"), make_tool_call("b")),
            make_tool_response(1, 2, "a"),
        ],
    )
    plan = get_physical_plan(link_tool_calls(messages_df, TOOLS).where("kind = 'call'"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_json_is_canonical(spark):
    long_text = 'é"\n' * 300_000
    raw_arguments = ' { "b" : [1.50, {"z": null, "a": "\\u00e9"}],\n "a": true } '
    calls = [
        make_tool_call("a", arguments=raw_arguments),
        make_tool_call("b", arguments="{oops"),
    ]
    messages = [
        (1, 0, "user", long_text, None, None),
        make_assistant_message(1, 1, *calls),
        make_tool_response(1, 2, "a"),
    ]
    calls_without_dependencies = transform(
        "tool_calls", lambda call: call.dropFields("depends_on")
    )
    messages_df = make_df(spark, MESSAGES_SCHEMA, messages).withColumn(
        "tool_calls", calls_without_dependencies
    )
    actual = [
        row["json"] for row in collect_sorted_events(link_tool_calls(messages_df, {}))
    ]
    expected = [
        {"role": "user", "content": long_text},
        {"role": "assistant", "content": None},
        {
            "role": "tool_call",
            "id": "a",
            "name": "any",
            "arguments": json.loads(raw_arguments),
        },
        {"role": "tool", "id": "a", "content": "done"},
        {"role": "tool_call", "id": "b", "name": "any", "arguments": "{oops"},
    ]
    json_options = {"sort_keys": True, "separators": (",", ":"), "ensure_ascii": False}
    assert actual == [json.dumps(event, **json_options) for event in expected]


def test_schema_violations_report_path_and_keyword(spark):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "exclusiveMaximum": 10},
            "tags": {
                "maxItems": 2,
                "items": {"type": "string", "pattern": "^#", "maxLength": 3},
            },
            "to": {"properties": {"unit": {"enum": ["m", 1]}}, "required": ["unit"]},
            "id": {"anyOf": [{"type": "boolean"}, {"const": {"a": 1, "b": 2}}]},
        },
    }
    expected = {
        '{"n": 2.0, "tags": ["#a"], "to": {"unit": 1}, "id": {"b": 2, "a": 1}}': [],
        '{"n": null, "to": 5, "tags": "no list"}': [],
        "[]": ["$: type"],
        '{"N": 1}': ["$.N: not allowed", "$.n: required"],
        '{"n": "0"}': ["$.n: type"],
        '{"n": 0.5}': ["$.n: minimum", "$.n: type"],
        '{"n": 10, "id": 1}': ["$.id: anyOf", "$.n: exclusiveMaximum"],
        '{"n": 1, "to": {"unit": "1"}}': ["$.to.unit: enum"],
        '{"n": 1, "tags": ["#long", null]}': [
            "$.tags[0]: maxLength",
            "$.tags[1]: type",
        ],
        '{"n": 1, "tags": ["#", "#", "x"]}': ["$.tags: maxItems", "$.tags[2]: pattern"],
        None: [],
    }
    json_df = make_df(spark, "text string", [(text,) for text in expected])
    rows = collect_by_key(
        json_df.withColumn("found", find_violations(parse_json("text"), schema)), "text"
    )
    assert {text: row["found"] for text, row in rows.items()} == expected


def test_supports_schema_composition_and_local_refs(spark):
    schema = {
        "$defs": {
            "price": {"type": "number", "multipleOf": 0.1},
            "a/b": {
                "prefixItems": [{"type": "string"}],
                "items": {"$ref": "#/$defs/price"},
            },
        },
        "allOf": [{"minProperties": 1}, {"maxProperties": 2}],
        "properties": {
            "cost": {"$ref": "#/$defs/price", "not": {"const": 0}},
            "row": {"$ref": "#/$defs/a~1b", "uniqueItems": True},
            "$ref": {"oneOf": [{"type": "integer"}, {"type": "number", "minimum": 5}]},
        },
    }
    expected = {
        '{"cost": 0.3, "row": ["a", 1, 0.7]}': [],
        '{"$ref": 5.5, "row": []}': [],
        "{}": ["$: minProperties"],
        '{"a": 1, "b": 2, "c": null}': ["$: maxProperties"],
        '{"cost": 0.35}': ["$.cost: multipleOf"],
        '{"cost": 0}': ["$.cost: not"],
        '{"row": [1, "a"]}': ["$.row[0]: type", "$.row[1]: type"],
        '{"row": ["a", 2, 2.0]}': ["$.row: uniqueItems"],
        '{"$ref": 7}': ["$.$ref: oneOf"],
        '{"$ref": 0.5}': ["$.$ref: oneOf"],
    }
    json_df = make_df(spark, "text string", [(text,) for text in expected])
    rows = collect_by_key(
        json_df.withColumn("found", find_violations(parse_json("text"), schema)), "text"
    )
    assert {text: row["found"] for text, row in rows.items()} == expected


@pytest.mark.parametrize(
    "schema, reason",
    [
        ({"items": {"contains": {}}}, "contains"),
        ({"properties": {"next": {"$ref": "#"}}}, "recursively"),
        ({"$ref": "other.json#/$defs/a"}, "nothing at"),
    ],
)
def test_rejects_unsupported_schemas(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        find_violations(parse_json("text"), schema)


def test_empty_input_returns_no_events(spark):
    assert (
        collect_rows(link_tool_calls(make_df(spark, MESSAGES_SCHEMA, []), TOOLS)) == []
    )
