"""Tests that the raw log preserves every field of an update, regardless of ingestion path."""

import json
from uuid import UUID

import pyarrow.parquet as pq
import pytest

from daytally.plans.loads import extract_raw_events
from tests.support import rows

pytestmark = pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])


def parse_updates(body):
    try:
        return list(json.loads(body)["result"])
    except (ValueError, KeyError, TypeError):
        return []


def matches_input(stored, expected):
    if isinstance(expected, dict):
        return all(
            value is None or matches_input(stored[key], value)
            for key, value in expected.items()
        )
    return stored == expected


def test_polled_update_is_stored_with_full_payload_and_unique_id(
    request, spark, tables
):
    tables_dir = request.getfixturevalue(tables)
    bodies = pq.read_table(f"{tables_dir}/poll_responses.parquet")["body"].to_pylist()
    updates_by_id = {
        update["update_id"]: update for body in bodies for update in parse_updates(body)
    }
    stored_rows = rows(
        extract_raw_events(spark, tables_dir), "update_id", "payload", "raw_event_id"
    )

    assert all(
        json.loads(payload) == updates_by_id[update_id]
        for update_id, payload, _ in stored_rows
    )
    assert (
        len({UUID(raw_event_id) for _, _, raw_event_id in stored_rows})
        == len(stored_rows)
        > 0
    )
