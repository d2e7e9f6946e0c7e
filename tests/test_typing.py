"""Tests for casting JSON values to Spark types."""

import json
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from headrace.functions.casts import LENIENT, Dialect, as_type, cast_json
from headrace.functions.names import camel_case, snake_case
from headrace.functions.sql import literal, project
from headrace.functions.variant import VERBATIM_RECORD, nesting_depth
from headrace.operators.quality import validate
from headrace.operators.reshape import conform_to_schema, snake_case_columns
from headrace.sources.records import with_json_object
from tests.expected.values import compact, parse
from tests.landing import utc

CASES = {
    "string": {
        "123": "123",
        "true": "true",
        "1.50": "1.50",
        '""': "",
        "null": None,
        '{"a": [1.0]}': '{"a":[1.0]}',
    },
    "bigint": {
        '"3.7"': 3,
        "-3.9": -3,
        '" 12 "': 12,
        '"1e3"': 1000,
        '""': None,
        '"x"': None,
        "1e30": None,
        "[1]": None,
    },
    "int": {
        "2147483647": 2147483647,
        "2147483648": None,
        "0.99999999999999999999999": 0,
    },
    "double": {'"1.5e-3"': 0.0015, '"Infinity"': None, '"1,5"': None, "true": None},
    "float": {'"0.5"': 0.5},
    "decimal(4,2)": {
        '"1.005"': Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99.995": None,
        '"1e-999999999"': None,
    },
    "boolean": {
        '"Y"': True,
        "42": True,
        '"maybe"': True,
        '""': False,
        "0.0": False,
        '"No"': False,
        "{}": None,
    },
    "date": {
        **dict.fromkeys(
            ('"01/15/2024"', '"15-01-2024"', '"2024/01/15"'), date(2024, 1, 15)
        ),
        '"2024-01-15T23:00:00-08:00"': date(2024, 1, 15),
        '"2023-02-29"': None,
        '"2024-01"': None,
    },
    "timestamp": {
        **dict.fromkeys(
            ('"2024-01-15 10:30:00"', '"2024-01-15T16:00+0530"', "1705314600"),
            utc("2024-01-15 10:30"),
        ),
        '"2024-01-15T10:30:61Z"': None,
        "1e300": None,
    },
    "binary": {
        '"SGk="': b"Hi",
        '"48656c6c6f"': b"Hello",
        '"Hi!"': b"Hi!",
        "[72, 105]": b"Hi",
        "[300]": None,
    },
    "array<int>": {
        '[1, "2", "x", null]': [1, 2, None, None],
        "7": [7],
        "[]": [],
        "null": None,
    },
    "map<string,int>": {
        '{"a": "1", "b": null}': [("a", 1), ("b", None)],
        "{}": [],
        "[]": None,
    },
    "map<int,string>": {'{"01": "a", "1": "b", "x": "c"}': [(1, "b")]},
    "struct<a:int,b:array<struct<c:boolean>>>": {
        '{"a": "1", "A": 2, "b": {"c": "n", "d": 1}}': {"a": 1, "b": [{"c": False}]},
        '{"other": 1}': {"a": None, "b": None},
        "{}": None,
    },
}


def _parse_records(spark, json_strings):
    return with_json_object(
        spark.createDataFrame([(text,) for text in json_strings], "text string"),
        "text",
        VERBATIM_RECORD,
    )


def _collect_values(df, expression):
    return project(df, value=expression).toArrow()["value"].to_pylist()


@pytest.mark.parametrize("ddl", CASES)
def test_lenient_cast_coerces_json_values(spark, ddl):
    records_df = _parse_records(
        spark, [f'{{"v": {raw_json}}}' for raw_json in CASES[ddl]]
    )
    assert _collect_values(
        records_df, cast_json(VERBATIM_RECORD["v"], as_type(ddl), LENIENT)
    ) == list(CASES[ddl].values())


def test_variant_field_accepts_any_json_value(spark):
    df = conform_to_schema(
        _parse_records(spark, ['{"v": {"a": [1.50]}}', '{"v": null}']),
        "v variant",
        record=VERBATIM_RECORD,
    )
    assert _collect_values(df, "to_json(v)") == ['{"a":[1.5]}', None]


def test_cast_rejects_types_without_json_representation(spark):
    with pytest.raises(TypeError, match="interval"):
        cast_json(VERBATIM_RECORD, as_type("interval day"))


def test_dialect_applies_to_nested_fields(spark):
    dialect = Dialect(
        key=camel_case, empty_text_is_null=True, absent_list_is_empty=True
    )
    schema = "outer_key struct<inner_text: string, some_list: array<int>>"
    df = conform_to_schema(
        _parse_records(spark, ['{"outerKey": {"innerText": ""}}']), schema, dialect
    )
    assert _collect_values(df, "outer_key") == [{"inner_text": None, "some_list": []}]


_SPECIAL_CHAR_TEXT = st.text("\"'\\`${}[],: \n0123456789.eE-é😀", max_size=12)
_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,40})(\.[0-9]{1,20})?([eE][-+]?[0-9]{1,2})?", fullmatch=True
)
_JSON = st.recursive(
    _NUMBERS
    | _SPECIAL_CHAR_TEXT.map(json.dumps)
    | st.sampled_from(["true", "false", "null"]),
    lambda children: st.lists(children).map(
        lambda elements: f"[ {' ,'.join(elements)}]"
    )
    | st.dictionaries(_SPECIAL_CHAR_TEXT, children).map(
        lambda members: "{"
        + ",".join(f"{json.dumps(key)} :\n{value}" for key, value in members.items())
        + "}"
    ),
    max_leaves=12,
)


def _get_nesting_depth(value):
    children = value.values() if isinstance(value, dict) else value
    return (
        1 + max(map(_get_nesting_depth, children), default=0)
        if isinstance(value, dict | list)
        else 0
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(_JSON, min_size=15, max_size=30))
def test_json_round_trip_preserves_number_formatting(spark, documents):
    records_df = _parse_records(
        spark, [f'{{"v":{document}}}' for document in documents]
    )
    assert _collect_values(records_df, VERBATIM_RECORD["v"].json) == [
        compact(parse(document)) for document in documents
    ]
    assert _collect_values(records_df, nesting_depth("text")) == [
        1 + _get_nesting_depth(parse(document)) for document in documents
    ]


def test_large_record_is_parsed_without_truncation(spark):
    long_text = 'a "quoted" 1.0, \\ ' * 100_000
    records_df = _parse_records(
        spark, [json.dumps({"text": long_text, "numbers": [1.0] * 100_000})]
    )
    assert _collect_values(records_df, VERBATIM_RECORD["text"].text) == [long_text]
    assert _collect_values(records_df, VERBATIM_RECORD["numbers"][99_999].text) == [
        "1.0"
    ]


def test_literals_and_json_keys_preserve_special_characters(spark):
    texts = [
        "it's",
        "\\'; DROP",
        "${spark.app.name}",
        'a"b',
        "a.b[0]",
        "\\u0041",
        "%_",
        "\n",
        "",
    ]
    records_df = _parse_records(spark, [json.dumps({text: text for text in texts})])
    assert _collect_values(records_df, f"array({', '.join(map(literal, texts))})") == [
        texts
    ]
    assert _collect_values(
        records_df, f"array({', '.join(VERBATIM_RECORD[text].text for text in texts)})"
    ) == [texts]


@pytest.mark.parametrize(
    ("name", "renamed"),
    [
        ("SurveyID", "survey_id"),
        ("SMTPCode", "smtp_code"),
        ("address2Line", "address2_line"),
        ("a_b", "a_b"),
    ],
)
def test_snake_case_keeps_acronyms_together(name, renamed):
    assert snake_case(name) == renamed


def test_snake_case_columns_renames_nested_fields_but_not_map_keys(spark):
    df = snake_case_columns(
        spark.sql(
            "SELECT array(map('keepMe', named_struct('innerID', 1))) AS outerList"
        )
    )
    assert _collect_values(df, "outer_list") == [[[("keepMe", {"inner_id": 1})]]]


def test_strict_validation_fails_on_first_invalid_record(spark):
    schema = "id string NOT NULL, n int"
    assert (
        validate(_parse_records(spark, ['{"id": 1}']), schema, strict=True).count() == 1
    )
    with pytest.raises(Exception, match="missing_id, bad_n"):
        validate(
            _parse_records(spark, ['{"id": 1}', '{"n": "x"}']), schema, strict=True
        ).count()
