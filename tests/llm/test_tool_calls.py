"""Tests for tool call formatting and validation. All chat turns and tool results are synthetic."""

import json

import pytest

from headrace.llm.json_values import (
    to_canonical_json,
    check_supported,
    parse,
    find_violations,
)
from headrace.llm.tool_calls import MESSAGES_SCHEMA, format_conversations

TOOLS = {
    "add": {
        "type": "object",
        "properties": {"n": {"type": "integer", "maximum": 9}},
        "required": ["n"],
    },
    "any": True,
}


def make_message_row(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def make_tool_call_row(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_call(call_id, *depends_on, name="any", arguments="{}"):
    return call_id, name, arguments, list(depends_on)


def make_tool_result_row(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, None, call_id


def summarize_messages(row):
    """Summarize each message as its tool call IDs, the call ID it responds to, or its text content."""
    return [
        (
            [call["id"] for call in message["tool_calls"]]
            if "tool_calls" in message
            else message.get("tool_call_id", message["content"])
        )
        for message in json.loads(row.transcript)
    ]


@pytest.fixture(scope="module")
def formatted(spark):
    rows = [
        make_message_row(1, 0, "user", 'Süm "it"\n'),
        make_tool_call_row(
            1,
            1,
            make_tool_call("b", "a", name="add", arguments='{ "z": [1.50], "n": 2.0 }'),
            make_tool_call("a"),
        ),
        make_tool_result_row(1, 2, "b"),
        make_tool_result_row(1, 3, "a"),
        make_tool_result_row(1, 3, "a"),
        make_tool_result_row(2, 0, "d"),
        make_tool_call_row(
            2,
            1,
            make_tool_call("d", "b", "c"),
            make_tool_call("c", "a"),
            make_tool_call("b", "a"),
            make_tool_call("a"),
        ),
        *(make_tool_result_row(2, 2, call_id) for call_id in "abc"),
        make_tool_call_row(2, 3, make_tool_call("e", "d")),
        make_message_row(2, 4, "user", "hurry"),
        make_tool_result_row(2, 5, "e"),
        make_tool_call_row(
            3,
            0,
            make_tool_call("x", "y"),
            make_tool_call("y", "x"),
            make_tool_call("early", "late"),
            make_tool_call(None),
            None,
        ),
        make_tool_call_row(
            3,
            1,
            make_tool_call("late", name="gone"),
            make_tool_call("x", name="add", arguments='{"n": 10}'),
            make_tool_call("m", arguments="{"),
        ),
        *(
            make_tool_result_row(3, turn, call_id)
            for turn, call_id in enumerate(
                ["x", "x", "y", "early", "late", "none", None], 2
            )
        ),
        make_message_row(None, None, "user", "last"),
        make_message_row(None, 0, None, None),
        *[
            make_message_row(4, 0, "user", "tie " * 500_000),
            make_message_row(4, 0, "user", ""),
        ]
        * 2,
        *(make_tool_call_row(5, 2 * n, make_tool_call(f"c{n}")) for n in range(25)),
        *(make_tool_result_row(5, 99 - n, f"c{n}") for n in range(25)),
    ]
    messages_df = spark.createDataFrame(rows[::-1], MESSAGES_SCHEMA).selectExpr(
        "*", "1 AS place", "2 AS entries", "3 AS part"
    )
    return {
        (row.conv_id, row.part): row
        for row in format_conversations(messages_df, TOOLS, turns_per_part=10).collect()
    }


def test_transcript_is_canonical_json(formatted):
    assert formatted[1, 0][2:] == (
        4,
        2,
        2,
        [],
        True,
        '[{"content":"Süm \\"it\\"\\n","role":"user"},{"content":null,"role":"assistant","tool_calls":['
        '{"arguments":{},"id":"a","name":"any"},{"arguments":{"n":2,"z":[1.5]},"id":"b","name":"add"}]},'
        '{"content":"ok","role":"tool","tool_call_id":"a"},{"content":"ok","role":"tool","tool_call_id":"b"}]',
    )


def test_calls_are_topologically_sorted_and_followed_by_results(formatted):
    assert summarize_messages(formatted[2, 0]) == [
        ["a", "c", "b", "d"],
        "a",
        "c",
        "b",
        "d",
        ["e"],
        "e",
        "hurry",
    ]
    assert formatted[2, 0].is_valid


def test_reports_all_validation_errors_without_dropping_messages(formatted):
    assert formatted[3, 0].problems == [
        "dependency_cycle x",
        "dependency_cycle y",
        "duplicate_call_id x",
        "duplicate_result x",
        "invalid_arguments x $.n maximum",
        "malformed_arguments m",
        "missing_call_id",
        "missing_result m",
        "orphan_result none",
        "unknown_tool late",
        "unmet_dependency late",
    ]
    assert formatted[3, 0][2:5] == (9, 7, 4)


def test_handles_nulls_duplicates_and_empty_input(spark, formatted):
    assert (summarize_messages(formatted[None, 0]), formatted[None, 0].problems) == (
        [None, "last"],
        ["unknown_role"],
    )
    assert sorted(map(len, summarize_messages(formatted[4, 0]))) == [0, 2_000_000]
    assert not format_conversations(
        spark.createDataFrame([], MESSAGES_SCHEMA), TOOLS
    ).collect()


def test_splitting_long_conversation_keeps_results_with_their_calls(formatted):
    parts = [formatted[5, part] for part in range(3)]
    assert [(part.n_calls, part.n_linked) for part in parts] == [
        (10, 10),
        (10, 10),
        (5, 5),
    ]
    summaries = [summary for part in parts for summary in summarize_messages(part)]
    assert summaries == [summary for n in range(25) for summary in ([f"c{n}"], f"c{n}")]


@pytest.mark.parametrize(
    "text",
    [None, "", "NaN", "1e999", '{"a":1,"a":2}', '"\\ud800"', "[" * 100_000],
    ids=range(7),
)
def test_parse_rejects_json_that_cannot_be_canonicalized(text):
    with pytest.raises(ValueError):
        parse(text)


def test_canonical_json_normalizes_equivalent_values():
    assert (
        to_canonical_json(parse('{"b": 1e2, "a": ["\\u00e9", -0.0, 0.10]}'))
        == '{"a":["é",0,0.1],"b":100}'
    )


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (True, {"type": "integer"}, ["$ type"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (True, {"enum": [1]}, ["$ enum"]),
        (1, {"const": 1.0}, []),
        ("ab", {"anyOf": [{"maxLength": 1}, {"pattern": "^b"}]}, ["$ anyOf"]),
        (
            [1, 0],
            {"items": {"exclusiveMinimum": 0}, "minItems": 3},
            ["$ minItems", "$[1] exclusiveMinimum"],
        ),
        (
            {"x": 1},
            {"required": ["y"], "additionalProperties": False},
            ["$.y required", "$.x unexpected"],
        ),
    ],
)
def test_reports_json_schema_violations(value, schema, expected):
    assert list(find_violations(value, schema)) == expected


def test_rejects_unsupported_schema_keyword():
    with pytest.raises(ValueError, match="oneOf"):
        check_supported({"properties": {"a": {"oneOf": []}}})
