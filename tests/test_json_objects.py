"""Tests for strict JSON parsing. The malformed documents are synthetic."""

import json

from pyspark.sql.functions import col

from daytally.functions.json_objects import json_type, with_json_value
from daytally.operators.entries import prefilter_by_keyword, read_messages
from tests.support import make_df, rows

VALID_JSON = '{"update_id": 1, "message": {"date": 2, "text": "a\\"\\u2705", "x": [{"text": "b"}]}}'
EXPECTED_FIELDS = (True, 1, 2, 'a"✅')
NULL_FIELDS = (False, None, None, None)


def read(payloads):
    messages_df = read_messages(
        make_df("payload string", [(payload,) for payload in payloads])
    )
    parsed_rows = rows(
        messages_df, "payload", "is_message", "update_id", "sent", "text"
    )
    return {payload: tuple(fields) for payload, *fields in parsed_rows}


def test_whitespace_around_object_is_allowed(spark):
    assert set(read([VALID_JSON, f" \n{VALID_JSON}\t"]).values()) == {EXPECTED_FIELDS}


def test_truncated_object_yields_null_fields(spark):
    assert set(read(VALID_JSON[:end] for end in range(len(VALID_JSON))).values()) == {
        NULL_FIELDS
    }


def test_payload_other_than_single_valid_object_yields_null_fields(spark):
    payloads = [
        None,
        "7",
        f"[{VALID_JSON}]",
        f"{VALID_JSON} x",
        f"{VALID_JSON}{VALID_JSON}",
        f"{VALID_JSON},{VALID_JSON}",
        f'{VALID_JSON}],"bytes":3}}',
        VALID_JSON.replace('"date"', "'date'"),
        VALID_JSON.replace('"b"', "NaN"),
        VALID_JSON.replace('"b"', '"b",'),
    ]
    assert read(payloads) == dict.fromkeys(payloads, NULL_FIELDS)


def test_type_mismatch_nulls_only_affected_field(spark):
    expected = {}
    for invalid_value in (None, True, 2.5, [3], {"date": 3, "text": "c"}):
        for date, text, update_id in (
            (invalid_value, "a", 1),
            (2, invalid_value, 1),
            (2, "a", invalid_value),
        ):
            payload = {"message": {"date": date, "text": text}, "update_id": update_id}
            expected_values = [
                None if field is invalid_value else field
                for field in (update_id, date, text)
            ]
            expected[json.dumps(payload)] = (True, *expected_values)
    expected['{"message": {"date": "2", "text": 7}, "update_id": 1}'] = (
        True,
        1,
        None,
        None,
    )
    expected['{"message": "gym", "update_id": 1}'] = (False, 1, None, None)
    expected['{"message": [{"date": 2}], "update_id": 1}'] = (False, 1, None, None)
    for text in ("7", "-1", "{}", "[1]", "true", "null"):
        expected[json.dumps({"message": {"text": text}})] = (True, None, None, text)
    expected['{"message": {}}'] = (True, None, None, None)
    assert read(expected) == expected


def test_prefilter_keeps_unicode_escaped_keywords(spark):
    payloads = [('"\\u0064ormir"',), ('"do\\u0072mir"',), ('"dormir"',)]
    raw_df = make_df("payload string", [*payloads, ('"gym \\u2705"',), (None,)])
    assert rows(prefilter_by_keyword(raw_df, "dormir")) == payloads


def test_json_types(spark):
    expected_types = {
        '{"a": 1}': "object",
        "[]": "array",
        '"{}"': "string",
        "false": "boolean",
        "null": "null",
        "-1": "number",
        "1.5": "number",
        "1e99": "number",
    }
    parsed_df = with_json_value(
        make_df("text string", [(text,) for text in expected_types]), "text", "value"
    )
    assert (
        dict(rows(parsed_df.select("text", json_type(col("value"))))) == expected_types
    )
