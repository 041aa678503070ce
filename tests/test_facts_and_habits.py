"""Tests for loading and repairing the fact and habit tables. All messages are synthetic."""

from datetime import date, datetime

import pytest

from daytally.audits.payloads import profile_payload_fields
from daytally.jobs import facts
from daytally.jobs.habits import load_habit_edits
from daytally.jobs.named_run import load_run
from daytally.operators import entries
from daytally.sources import tables as t
from tests.support import (
    snapshot_warehouse,
    make_df,
    raw_row,
    rows,
    run_with_interruptions,
    append_rows,
    update,
)

SLEEP = 1
DAY = date(2026, 3, 10)
OTHER_DAY = date(2026, 2, 1)
NOON = datetime(2026, 3, 1, 12)


@pytest.fixture
def warehouse(warehouse):
    append_rows(warehouse, t.HABITS, [(SLEEP, 1, "dormir", "horas", 8, None)])
    return warehouse


def make_raw_events(*updates):
    return make_df(t.RAW_EVENTS, map(raw_row, updates))


def test_older_message_does_not_overwrite_newer_message_or_correction(warehouse):
    facts.load_raw_rows(warehouse, make_raw_events(update(20, 1, 2, "dormir 8")))
    facts.load_raw_rows(warehouse, make_raw_events(update(10, 1, 1, "dormir 5")))
    assert rows(warehouse.read(t.HABITS_LOGS)) == [(DAY, SLEEP, 8, 20)]

    facts.load_staged_records(warehouse, make_df(t.STAGED_LOGS, [(1, DAY, 6, SLEEP)]))
    facts.load_raw_rows(warehouse, make_raw_events(update(20, 1, 2, "dormir 8")))
    assert rows(warehouse.read(t.HABITS_LOGS), "value") == [(6,)]


def test_rejected_staged_records_do_not_supersede_valid_records(warehouse):
    append_rows(warehouse, t.HABITS_LOGS, [(OTHER_DAY, SLEEP, 4)])
    records = [(1, DAY, 5, SLEEP), (2, DAY, 1000, SLEEP), (3, OTHER_DAY, None, SLEEP)]
    staged_df = make_df(
        t.STAGED_LOGS, [*records, *records, (4, None, 1, SLEEP), (5, DAY, 1, 9)]
    )
    facts.load_staged_records(warehouse, staged_df)

    assert rows(warehouse.read(t.HABITS_LOGS), "date", "value") == [
        (OTHER_DAY, None),
        (DAY, 5),
    ]
    assert rows(warehouse.read(t.REJECTED_RECORDS), "record_id", "reason") == [
        (2, "value_out_of_range"),
        (4, "null_key"),
        (5, "unknown_habit"),
    ]
    after_load = snapshot_warehouse(warehouse)
    for batch_df in (staged_df, staged_df.limit(0)):
        facts.load_staged_records(warehouse, batch_df)
        assert snapshot_warehouse(warehouse) == after_load


def test_rerun_repairs_only_affected_facts_from_latest_message(warehouse):
    raw_rows = [
        raw_row(update(1, 1, 1, "dormir 5"), "failed"),
        raw_row(update(2, 1, 2, "dormir 6"), "later"),
        raw_row(update(3, 1, 3, "dormir 7", "2026-02-01 15:00"), "later"),
    ]
    append_rows(warehouse, t.RAW_EVENTS, raw_rows)
    append_rows(warehouse, t.HABITS_LOGS, [(DAY, SLEEP, None), (OTHER_DAY, SLEEP, 1)])
    changes_df = facts.rerun_runs(warehouse, ["failed", "failed"])

    assert rows(changes_df) == [(SLEEP, DAY, None, 6, "updated")]
    assert rows(warehouse.read(t.HABITS_LOGS), "date", "value") == [
        (OTHER_DAY, 1),
        (DAY, 6),
    ]


def test_rerun_parses_only_chats_in_requested_runs(warehouse, monkeypatch):
    raw_rows = [raw_row(update(n, n % 3, n, "dormir 5"), f"run-{n}") for n in range(9)]
    append_rows(warehouse, t.RAW_EVENTS, raw_rows)
    parser_inputs = []
    original_parser = entries.read_messages
    monkeypatch.setattr(
        entries,
        "read_messages",
        lambda df: parser_inputs.append(df) or original_parser(df),
    )
    assert facts.rerun_runs(warehouse, ["run-1"]).count() == 1
    assert facts.rerun_runs(warehouse, []).isEmpty()
    assert [rows(df, "chat_id") for df in parser_inputs] == [[(1,)] * 3, []]


def test_load_run_loads_only_requested_run_and_is_idempotent(warehouse, caplog):
    texts = {1: "dormir 5", 2: "dormir 6", 3: "hola"}
    raw_rows = [raw_row(update(n, 1, n, text), "wanted") for n, text in texts.items()]
    raw_rows += [raw_row(update(4, 1, 4, "dormir 7", "2026-02-01 15:00"), "wanted")]
    append_rows(
        warehouse,
        t.RAW_EVENTS,
        [*raw_rows, raw_row(update(5, 1, 5, "dormir 9"), "other")],
    )
    append_rows(
        warehouse, t.HABITS_LOGS, [(date(2026, 3, 1), SLEEP, 8), (DAY, SLEEP, 1)]
    )

    before_load = snapshot_warehouse(warehouse)
    assert load_run(warehouse, "unknown", NOON).isEmpty() and "no rows" in caplog.text
    assert snapshot_warehouse(warehouse) == before_load
    assert rows(load_run(warehouse, "wanted", NOON)) == [
        ("event-1", "superseded", SLEEP, DAY, 5, 6, 14),
        ("event-2", "loaded", SLEEP, DAY, 6, 6, 14),
        ("event-3", "rejected", None, None, None, None, None),
        ("event-4", "loaded", SLEEP, OTHER_DAY, 7, 7, None),
    ]
    assert rows(warehouse.read(t.REJECTED_MESSAGES), "reason") == [("unrecognised",)]
    after_load = snapshot_warehouse(warehouse)
    load_run(warehouse, "wanted", NOON)
    assert snapshot_warehouse(warehouse) == after_load


def test_duplicate_json_key_uses_last_value(warehouse):
    message = '{"date": 1773154800, "text": 5, "text": "1h 7 dormir"}'
    payload = f'{{"update_id": 2, "x": 1, "x": "two", "message": {message}}}'
    raw_df = make_df(
        t.RAW_EVENTS, [{**raw_row(update(2, 1, 2, "")), "payload": payload}]
    )
    facts.load_raw_rows(warehouse, raw_df)
    assert rows(warehouse.read(t.HABITS_LOGS)) == [(DAY, SLEEP, 7, 2)]
    profile = rows(profile_payload_fields(raw_df), "path", "json_type")
    assert {("x", "string"), ("message.text", "string")} <= set(profile) and len(
        profile
    ) == 5


def test_rebuild_overwrites_facts_only_when_publish_is_set(warehouse):
    event = raw_row(update(1, 1, 1, "dormir 5"))
    append_rows(warehouse, t.RAW_EVENTS, [event, {**event, "raw_event_id": "copy"}])
    append_rows(warehouse, t.HABITS_LOGS, [(OTHER_DAY, SLEEP, 1)])

    facts.rebuild_facts(warehouse)
    assert rows(warehouse.read(t.REBUILT_LOGS)) == [(SLEEP, DAY, 1, 5, 1, "copy")]
    assert rows(warehouse.read(t.HABITS_LOGS), "date") == [(OTHER_DAY,)]
    facts.rebuild_facts(warehouse, publish=True)
    assert rows(warehouse.read(t.HABITS_LOGS)) == [(DAY, SLEEP, 5, 1)]


def test_every_raw_row_is_cleaned_or_quarantined_with_payload(warehouse):
    raw_rows = [
        raw_row(update(n, 1, n, text))
        for n, text in enumerate(["dormir 5", "hola", None])
    ]
    append_rows(warehouse, t.RAW_EVENTS, raw_rows)
    facts.transform_raw_log(warehouse)

    assert rows(warehouse.read(t.CLEAN_RECORDS)) == [
        ("event-0", "run", 0, SLEEP, DAY, 5)
    ]
    assert rows(warehouse.read(t.REJECTED_MESSAGES), "reason", "payload") == [
        ("no_text", raw_rows[2]["payload"]),
        ("unrecognised", raw_rows[1]["payload"]),
    ]


def test_quarantined_messages_are_recovered_once_habit_exists(warehouse):
    texts = ["dormir 6", "dormir 7", "dormir inf", "leer ✅"]
    facts.load_raw_rows(
        warehouse,
        make_raw_events(*[update(n, 2, n, text) for n, text in enumerate(texts)]),
    )
    append_rows(warehouse, t.HABITS, [(5, 2, "dormir")])
    assert run_with_interruptions(warehouse, facts.retry_quarantine) == 2

    assert rows(warehouse.read(t.HABITS_LOGS)) == [(DAY, 5, 7, 1)]
    assert rows(warehouse.read(t.REJECTED_MESSAGES), "raw_event_id", "reason") == [
        ("event-2", "non_finite"),
        ("event-3", "missing_dimension"),
    ]


def test_habit_edits_are_upserted_with_stable_ids(warehouse):
    change_edits = [
        (2, NOON, 1, "dormir", None, 7, None),
        (1, NOON, 1, "dormir", "siestas", 6, False),
        (3, NOON, 1, "dormir", "horas", 2**31, True),
        (4, NOON, None, "gym"),
    ]
    insert_edits = [
        (10 + n, NOON, n // 2, ("", "Dormir")[n % 2]) for n in range(10_000)
    ]
    edits_df = make_df(t.HABIT_EDITS, [*change_edits, *insert_edits])
    load_habit_edits(warehouse, edits_df)

    habits = rows(warehouse.read(t.HABITS))
    assert habits[0] == (SLEEP, 1, "dormir", None, 7, True)
    assert len({habit[0] for habit in habits}) == len(habits) == 1 + len(insert_edits)
    assert rows(warehouse.read(t.REJECTED_EDITS), "edit_id", "reason") == [
        (3, "monthly_target_out_of_range"),
        (4, "null_key"),
    ]
    after_load = snapshot_warehouse(warehouse)
    load_habit_edits(warehouse, edits_df)
    assert snapshot_warehouse(warehouse) == after_load
