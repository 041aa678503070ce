"""Tests for the daily job. All messages are synthetic."""

import json
from datetime import date, datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daytally import Snapshot, Warehouse
from daytally.jobs.daily import load_feed, run_daily
from daytally.jobs.drill import run_recovery_drill
from daytally.jobs.extract import (
    extract_responses,
    list_sealed_months,
    store_deliveries,
)
from daytally.operators.feed import parse_landed_deliveries
from daytally.sources import tables as t
from daytally.sources.offsets import FEED_STAGE, save_offset, read_offset
from daytally.sources.warehouse import WorkingCopy
from tests.support import (
    snapshot_warehouse,
    raw_row,
    make_responses_df,
    rows,
    run_with_interruptions,
    append_rows,
    make_bot_updates_df,
    update,
    write_tables,
)

GYM, SLEEP = 1, 2
DAY = date(2026, 3, 10)
NOW = datetime(2026, 3, 11, 2)
FIRST_UPDATE = {**update(100, 1, 10, "gym ❌"), "extra": {"kept": ["é", 1.5, None]}}


def prepare_warehouse(warehouse):
    append_rows(
        warehouse, t.HABITS, [(GYM, 1, "gym", None, 20), (SLEEP, 1, "dormir", None, 8)]
    )
    append_rows(
        warehouse,
        t.RAW_EVENTS,
        [raw_row(update(50, 1, 5, "gym ✅"), received="2026-02-02")],
    )
    append_rows(warehouse, t.HABITS_LOGS, [(date(2026, 3, 1), GYM, 1), (DAY, SLEEP, 3)])
    append_rows(
        warehouse, t.MONTHLY_PROGRESS, [("202602", SLEEP, 40), ("202603", GYM, 9)]
    )
    save_offset(warehouse, FEED_STAGE, 100)
    return warehouse


@pytest.fixture
def fetched(spark):
    # The error responses are synthetic.
    return make_responses_df(
        [
            update(99, 1, 9, "dormir 1", "2026-03-09 15:00"),
            FIRST_UPDATE,
            update(101, 1, 11, "gym ✅"),
        ],
        [
            FIRST_UPDATE,
            update(102, 1, 12, "dormir 7.5"),
            update(103, 1, 13, "dormir 1000"),
        ],
        [
            update(104, 1, 10, "gym ❌ resent"),
            update(105, 1, 5, "dormir 2"),
            {"update_id": 106},
        ],
        [
            update(107, 2, 10, "gym ✅"),
            update(108, 1, 14, "dormir 6", "2026-03-01 02:59"),
        ],
        json.dumps(
            {"ok": False, "error_code": 429, "result": [update(500, 1, 50, "gym ❌")]}
        ),
        "<html>Bad Gateway",
    )


def test_daily_job_end_to_end(warehouse, fetched):
    run_daily(prepare_warehouse(warehouse), fetched, NOW)

    new_events_df = warehouse.read(t.RAW_EVENTS, ["202603"])
    assert rows(new_events_df, "chat_id", "message_id", "update_id") == [
        (1, "10", 100),
        (1, "11", 101),
        (1, "12", 102),
        (1, "13", 103),
        (1, "14", 108),
        (2, "10", 107),
    ]
    assert (
        json.loads(dict(rows(new_events_df, "update_id", "payload"))[100])
        == FIRST_UPDATE
    )
    assert len(set(rows(new_events_df, "raw_event_id"))) == 6
    assert read_offset(warehouse, FEED_STAGE) == 109
    assert rows(warehouse.read(t.HABITS_LOGS)) == [
        (date(2026, 2, 28), SLEEP, 6, 108),
        (date(2026, 3, 1), GYM, 1, None),
        (DAY, GYM, 1, 101),
        (DAY, SLEEP, 7, 102),
    ]
    assert rows(warehouse.read(t.MONTHLY_PROGRESS)) == [
        ("202602", SLEEP, 40, None),
        ("202603", GYM, 2, NOW),
        ("202603", SLEEP, 7, NOW),
    ]
    assert rows(
        warehouse.read(t.REJECTED_RESPONSES), "reason", "error_code", "body"
    ) == [
        ("bad_json", None, "<html>Bad Gateway"),
        ("not_ok", 429, dict(rows(fetched, "response_id", "body"))[4]),
    ]
    assert rows(warehouse.read(t.REJECTED_UPDATES), "update_id", "reason") == [
        (106, "non_message")
    ]
    assert rows(
        warehouse.read(t.REJECTED_MESSAGES), "chat_id", "reason", "keyword"
    ) == [
        (1, "value_out_of_range", "dormir"),
        (2, "missing_dimension", "gym"),
    ]

    after_first_run = snapshot_warehouse(warehouse)
    run_daily(warehouse, fetched, NOW)
    assert snapshot_warehouse(warehouse) == after_first_run


def test_job_retried_after_write_failures_matches_uninterrupted_run(
    spark, tmp_path, fetched
):
    baseline, interrupted = (
        prepare_warehouse(Warehouse(spark, tmp_path / name))
        for name in ("calm", "troubled")
    )
    job = partial(run_daily, responses=fetched, as_of=NOW)
    job(baseline)
    assert run_with_interruptions(interrupted, job) >= 9
    assert snapshot_warehouse(interrupted, "raw_event_id") == snapshot_warehouse(
        baseline, "raw_event_id"
    )


def test_next_run_loads_messages_from_aborted_run(warehouse):
    extract_responses(
        prepare_warehouse(warehouse),
        make_responses_df([update(100, 1, 10, "dormir 8")]),
        NOW,
    )
    run_daily(warehouse, make_responses_df(), datetime(2026, 4, 2, 2))
    assert (DAY, SLEEP, 8, 100) in rows(warehouse.read(t.HABITS_LOGS))


@pytest.mark.parametrize("run_ids", [[None], ["run", "", None, "earlier"]])
def test_loads_pending_messages_regardless_of_run_id(warehouse, run_ids):
    pending_rows = [
        {
            **raw_row(update(day, 1, day, "gym ✅", f"2026-01-0{day} 15:00"), run_id),
            "update_id": day,
        }
        for day, run_id in enumerate(run_ids, 1)
    ]
    null_payload_row = {**pending_rows[0], "raw_event_id": "blank", "payload": None}
    imported_row = raw_row(update(9, 1, 9, "gym ✅", "2026-01-09 15:00"), run_ids[0])
    append_rows(
        prepare_warehouse(warehouse),
        t.RAW_EVENTS,
        [*pending_rows, pending_rows[0], null_payload_row, imported_row],
    )
    load_feed(warehouse, make_responses_df(), NOW)

    assert rows(warehouse.read(t.HABITS_LOGS, ["202601"])) == [
        (date(2026, 1, day), GYM, 1, day) for day, _ in enumerate(run_ids, 1)
    ]
    assert rows(warehouse.read(t.REJECTED_MESSAGES), "raw_event_id") == [("blank",)]


def test_retries_do_not_read_imported_payloads(spark, tmp_path):
    imported_row = raw_row(update(50, 1, 5, "gym ✅"), "imported", "2026-02-02")
    tables = {t.RAW_EVENTS: [imported_row], t.HABITS: [(GYM, 1, "gym", None, 20)]}
    source = Snapshot(spark, write_tables(tmp_path / "source", tables))
    # Change the payload column's type so that any attempt to read it as a string fails.
    raw_events_path = source.path(t.RAW_EVENTS)
    pq.write_table(
        pq.read_table(raw_events_path)
        .drop_columns("payload")
        .append_column("payload", [[0]]),
        raw_events_path,
    )

    warehouse = WorkingCopy.of(source, link=tables)
    run_recovery_drill(
        warehouse,
        make_responses_df([FIRST_UPDATE, update(101, 1, 5, "gym ✅ resent")]),
        NOW,
    )
    assert rows(warehouse.read(t.HABITS_LOGS)) == [(DAY, GYM, 0, 100)]


def test_sealing_month_does_not_skip_rows_with_uncommitted_offset(warehouse):
    run_daily(prepare_warehouse(warehouse), make_responses_df(), NOW)
    store_deliveries(
        warehouse,
        parse_landed_deliveries(make_bot_updates_df(update(100, 1, 10, "dormir 8"))),
        NOW,
    )
    run_daily(warehouse, make_responses_df(None), datetime(2026, 4, 1, 2))
    assert "202603" in list_sealed_months(warehouse)
    assert (DAY, SLEEP, 8, 100) in rows(warehouse.read(t.HABITS_LOGS))


def test_stale_and_failed_responses_do_not_change_offset(warehouse):
    extract_responses(
        prepare_warehouse(warehouse),
        make_responses_df([update(60, 1, 6, "gym ✅")], None, []),
        NOW,
    )
    assert read_offset(warehouse, FEED_STAGE) == 100
    assert warehouse.read(t.RAW_EVENTS).count() == 1


def test_first_run_needs_no_offset_and_supports_keep_fraction(warehouse):
    append_rows(warehouse, t.HABITS, [(SLEEP, 1, "dormir", None, 8)])
    run_daily(
        warehouse,
        make_responses_df([update(0, 1, 1, "dormir 7.25")]),
        NOW,
        keep_fraction=True,
    )
    assert rows(warehouse.read(t.MONTHLY_PROGRESS)) == [
        ("202603", SLEEP, Decimal("7.25"), NOW)
    ]


def test_deduplicates_against_sealed_month_without_reading_or_appending_to_it(
    warehouse,
):
    run_daily(prepare_warehouse(warehouse), make_responses_df(), NOW)
    assert list_sealed_months(warehouse) == ["202602"]
    # Corrupt the sealed partition so that any attempt to read it fails.
    for file in Path(warehouse.path(t.RAW_EVENTS), "period=202602").glob("*.parquet"):
        file.write_bytes(b"unreadable")

    late_responses_df = make_responses_df(
        [update(200, 1, 5, "dormir 2"), update(201, 1, 6, "gym ✅")]
    )
    run_daily(warehouse, late_responses_df, datetime(2026, 2, 20))
    new_events_df = warehouse.read(t.RAW_EVENTS, skip=["202602"])
    assert rows(new_events_df, "message_id", "received_at") == [
        ("6", datetime(2026, 3, 1))
    ]
    assert (DAY, GYM, 1, 201) in rows(warehouse.read(t.HABITS_LOGS))
