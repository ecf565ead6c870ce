"""Tests for tool call validation and formatting. All chat turns, tools and errors are synthetic."""

import json

import pytest

from modulelake.llm.json_values import canonical, check_schema, parse, iter_violations
from modulelake.llm.tool_calls import format_conversations, topological_sort
from tests.llm.support import make_df, with_clashing_columns

MESSAGES_SCHEMA = (
    "conv_id BIGINT, turn BIGINT, role STRING, text STRING, "
    "tool_calls ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>, call_id STRING"
)
WEATHER_SCHEMA = {
    "type": "object",
    "properties": {
        "city": {"type": "string", "minLength": 2, "pattern": "^[A-Z]"},
        "days": {"type": "integer", "minimum": 1, "exclusiveMaximum": 8},
        "units": {"type": "array", "items": {"enum": ["C", "F", 1]}, "maxItems": 2},
        "note": {"anyOf": [{"type": "null"}, {"const": "brief"}]},
    },
    "required": ["city"],
    "additionalProperties": False,
}
ROUTE_SCHEMA = {
    "$defs": {
        "place": {
            "oneOf": [
                {"properties": {"at": {"type": "string"}}},
                {"properties": {"at": {"type": "array"}}},
            ]
        }
    },
    "properties": {
        "start": {"allOf": [{"$ref": "#/$defs/place"}, {"required": ["at"]}]},
        "stops": {"items": {"$ref": "#/$defs/place"}, "uniqueItems": True},
        "then": {"$ref": "#"},
    },
}
TOOLS = {"weather": WEATHER_SCHEMA, "locate": {}, "route": ROUTE_SCHEMA}


def text_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def answers(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def after(call_id):
    return json.dumps({"city": {"$result": call_id}})


@pytest.mark.parametrize(
    "arguments, expected",
    [
        ('{"city": "Oslo", "days": 7.0, "units": ["C", 1], "note": null}', []),
        ('{"city": {"$result": "a"}}', []),
        ("[]", ["$ type"]),
        (
            '{"days": true, "x": 1}',
            ["$.city required", "$.days type", "$.x unexpected"],
        ),
        ('{"city": "o"}', ["$.city minLength", "$.city pattern"]),
        ('{"city": "Oslo", "days": 8}', ["$.days exclusiveMaximum"]),
        (
            '{"city": "Oslo", "units": [true], "note": 1}',
            ["$.note anyOf", "$.units[0] enum"],
        ),
    ],
)
def test_validates_arguments_against_schema(arguments, expected):
    assert list(iter_violations(parse(arguments), WEATHER_SCHEMA)) == expected


def test_rejects_schema_with_empty_one_of():
    with pytest.raises(ValueError, match="oneOf"):
        check_schema({"properties": {"a": {"items": {"oneOf": []}}}})


@pytest.mark.parametrize(
    "schema, reason",
    [
        ({"$defs": {"a": {"allOf": [{"patternProperties": {}}]}}}, "patternProperties"),
        ({"items": {"$ref": "#/$defs/absent"}}, "absent"),
        ({"$ref": "https://schemas.example/place"}, "does not define"),
    ],
)
def test_rejects_unsupported_keywords_and_unresolved_refs(schema, reason):
    with pytest.raises(ValueError, match=reason):
        check_schema(schema)


@pytest.mark.parametrize(
    "arguments, expected",
    [
        (
            '{"start": {"at": "Oslo"}, "stops": [{"at": [60, 11]}, {"at": {"$result": "a"}}]}',
            [],
        ),
        ('{"start": {}}', ["$.start oneOf", "$.start.at required"]),
        ('{"stops": [{"at": [1]}, {"at": [1.0]}]}', ["$.stops uniqueItems"]),
        ('{"then": {"then": {"stops": [{"at": 1}]}}}', ["$.then.then.stops[0] oneOf"]),
    ],
)
def test_validates_refs_and_schema_composition(arguments, expected):
    assert list(iter_violations(parse(arguments), ROUTE_SCHEMA)) == expected


def test_excessive_nesting_under_recursive_schema_fails_only_that_call(spark):
    rows = [
        tool_call_message(1, 0, ("r", "route", '{"then":' * 500 + "{}" + "}" * 500)),
        answers(1, 1, "r"),
    ]
    (row,) = format_conversations(
        make_df(spark, rows, MESSAGES_SCHEMA), TOOLS
    ).collect()
    assert (row.n_linked, row.problems) == (1, ["malformed_arguments r"])


def test_serializes_values_to_canonical_json():
    value = parse(' {"b": [1.0, 2e1, 0.50], "a": "\\u00e9\\n"} ')
    assert canonical(value) == '{"a":"é\\n","b":[1,20,0.5]}'


@pytest.mark.parametrize(
    "text",
    ["{", "NaN", "1e999", '{"a": 1, "a": 2}', '"\\ud800"', "[" * 5000 + "]" * 5000],
    ids=len,
)
def test_rejects_invalid_or_ambiguous_json(text):
    with pytest.raises(ValueError):
        parse(text)


def test_topological_sort_respects_dependencies_and_is_stable():
    assert topological_sort([{2}, set(), {1}, set(), {5}, {4}, {4}]) == (
        [1, 2, 0, 3],
        [4, 5, 6],
    )


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        text_message(1, 0, " User", "Weather here?"),
        text_message(1, 0, " User", "Weather here?"),
        answers(1, 1, "w", "rain"),
        tool_call_message(1, 2, ("w", "weather", after("l")), ("l", "locate", None)),
        tool_call_message(1, 2, ("w", "weather", after("l")), ("l", "locate", None)),
        text_message(1, 3, "assistant", "Wet."),
        answers(1, 4, "l", "Oslo"),
        tool_call_message(
            2,
            0,
            ("a", "weather", after("b")),
            ("b", "weather", after("a")),
            ("c", "fly", "{"),
        ),
        tool_call_message(
            2, 1, ("c", "weather", "{}"), ("d", "weather", after("later")), None
        ),
        tool_call_message(2, 2, ("later", "weather", after("d"))),
        *(answers(2, 3, call_id) for call_id in ("a", "b", "c", "later", "w")),
        answers(2, 4, "a", "again"),
        text_message(None, None, None, None),
        text_message(None, 7, "user", "x" * 2_000_000),
        text_message(3, 0, "user", "tie one"),
        text_message(3, 0, "user", "tie two"),
    ]
    result = format_conversations(
        with_clashing_columns(make_df(spark, rows, MESSAGES_SCHEMA)), TOOLS
    )
    return {row.conv_id: row for row in result.collect()}


def test_links_and_sorts_out_of_order_tool_results(formatted):
    assert formatted[1][1:-1] == (0, 5, 2, 2, True, [])
    assert formatted[1].json == (
        '{"messages":[{"content":"Weather here?","role":"user"},'
        '{"content":"","role":"assistant","tool_calls":[{"arguments":{},"id":"l","name":"locate"},'
        '{"arguments":{"city":{"$result":"l"}},"id":"w","name":"weather"}]},'
        '{"content":"Oslo","role":"tool","tool_call_id":"l"},'
        '{"content":"rain","role":"tool","tool_call_id":"w"},'
        '{"content":"Wet.","role":"assistant"}]}'
    )


def test_reports_all_validation_errors_without_dropping_messages(formatted):
    assert formatted[2][1:6] == (0, 9, 6, 4, False)
    assert formatted[2].problems == [
        "cyclic_dependency a",
        "cyclic_dependency b",
        "duplicate_call_id c",
        "duplicate_result a",
        "invalid_arguments c $.city required",
        "malformed_arguments c",
        "missing_result d",
        "orphan_result w",
        "unknown_tool c",
        "unresolved_reference later",
    ]


def test_preserves_nulls_tied_turns_and_long_texts(formatted):
    messages = json.loads(formatted[None].json)["messages"]
    assert [(message["role"], len(message["content"])) for message in messages] == [
        ("user", 2e6),
        ("unknown", 0),
    ]
    assert formatted[3].n_messages == 2
    assert all(
        row.json == canonical(json.loads(row.json)) for row in formatted.values()
    )


def test_splits_long_conversation_without_separating_calls_from_results(spark):
    rows = [
        tool_call_message(1, turn, (f"c{turn}", "locate", "{}")) for turn in range(25)
    ]
    rows += [answers(1, 100 - turn, f"c{turn}") for turn in range(25)] + [
        text_message(2, 0, "user", "hi")
    ]
    parts = sorted(
        format_conversations(make_df(spark, rows, MESSAGES_SCHEMA), TOOLS, 10).collect()
    )
    assert [row[:6] for row in parts] == [
        (1, 0, 20, 10, 10, True),
        (1, 1, 20, 10, 10, True),
        (1, 2, 10, 5, 5, True),
        (2, 0, 1, 0, 0, True),
    ]
    messages = [
        message for row in parts[:3] for message in json.loads(row.json)["messages"]
    ]
    assert [message["tool_call_id"] for message in messages[1::2]] == [
        f"c{turn}" for turn in range(25)
    ]


def test_empty_input_without_tool_columns_returns_no_conversations(spark):
    turns = make_df(spark, [], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    assert format_conversations(turns, {}).collect() == []
