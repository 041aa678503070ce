"""Tests for importing tables and purging chats. All messages and addresses are synthetic."""

import json
from datetime import UTC, date, datetime
from functools import partial

from daytally import Snapshot
from daytally.jobs.create import create_warehouse, import_batches
from daytally.jobs.daily import run_daily
from daytally.jobs.monthly import run_month_end
from daytally.jobs.purge import purge_closed_chats
from daytally.sources import tables as t
from daytally.sources.dumps import CsvDump
from tests.support import (
    ALL_TABLES,
    snapshot_warehouse,
    make_df,
    make_responses_df,
    rows,
    run_with_interruptions,
    append_rows,
    update,
    write_tables,
)

DAY = date(2026, 3, 10)
NOW = datetime(2026, 3, 11, 2)


def test_import_validates_keys_lengths_and_foreign_keys(spark, warehouse, tmp_path):
    source_tables = {
        t.RAW_EVENTS: [
            ("a", NOW, "import", 1, "1", "run"),
            ("b", None, "import", 1, "1", "run"),
            ("c", NOW, "import", 1, "2", "r" * 256),
            (None, NOW, "import", 1, "3", "run"),
        ],
        t.HABITS: [(1, 1, "🎸" * 50), (2, 1, "x" * 51), (3, 1, "leer"), (3, 2, "leer")],
        t.HABITS_LOGS: [(DAY, 1, 1), (DAY, 2, 1), (None, 1, 1)],
        t.MONTHLY_PROGRESS: [("202603", 1, 1), ("2026-03", 1, 1)],
        t.MONTHLY_REPORT: [("202603", 9, 1)],
    }
    job = partial(
        create_warehouse,
        source=Snapshot(spark, write_tables(tmp_path / "in", source_tables)),
    )
    job(warehouse)

    assert rows(warehouse.read(t.RAW_EVENTS), "raw_event_id") == [("a",), ("b",)]
    assert rows(warehouse.read(t.HABITS), "habit_id", "is_active") == [(1, None)]
    assert rows(warehouse.read(t.HABITS_LOGS), "date", "habit_id") == [(DAY, 1)]
    assert rows(warehouse.read(t.MONTHLY_PROGRESS), "month_date") == [("202603",)]
    assert rows(warehouse.read(t.IMPORT_CONFLICTS)) == [("raw_events", 1, "1", 2)]
    assert [
        rows(warehouse.read(t.IMPORT_QUARANTINES[table]), "reason")
        for table in t.LAYER_TABLES
    ] == [
        [("null_key",), ("run_id_too_long",)],
        [("name_too_long",), ("repeated_key",), ("repeated_key",)],
        [("null_key",), ("unknown_habit",)],
        [("month_date_too_long",)],
        [("unknown_habit",)],
    ]

    after_import = snapshot_warehouse(warehouse)
    job(warehouse)
    assert snapshot_warehouse(warehouse) == after_import


def test_imports_single_user_dump_with_given_chat_id(spark, warehouse, tmp_path):
    # Synthetic CSV dump.
    dump = {
        "raw_events": (
            'raw_event_id,received_at,message_id,payload\na,2026-03-02 02:00:01.5,1,"{""x"": 1}"'
        ),
        "habits": 'habit_id,name,unit,monthly_target,is_active\n1,gym,"",20,t\n2,"a,\n\\b",,,f',
        "habits_logs": "date,value,habit_id\n2026-03-01,1.00,1",
        "monthly_progress": "month_date,habit_id,mtd_value\n202603,1,1.00",
        "monthly_report": "month_date,habit_id",
    }
    for name, text in dump.items():
        (tmp_path / f"{name}.csv").write_text(text)
    create_warehouse(warehouse, CsvDump(spark, tmp_path), chat_id=77)

    assert rows(warehouse.read(t.HABITS)) == [
        (1, 77, "gym", "", 20, True),
        (2, 77, "a,\n\\b", None, None, False),
    ]
    assert rows(warehouse.read(t.RAW_EVENTS), "received_at", "payload") == [
        (datetime(2026, 3, 2, 2, 0, 1, 500_000), '{"x": 1}')
    ]
    run_daily(
        warehouse,
        make_responses_df([update(5, 77, 2, "gym ✅"), update(6, 77, 1, "gym ❌")]),
        NOW,
    )
    assert rows(warehouse.read(t.MONTHLY_PROGRESS)) == [("202603", 1, 2, NOW)]


def test_import_defaults_missing_columns_once_and_preserves_explicit_nulls(warehouse):
    batches = {
        t.RAW_EVENTS: [
            make_df(t.RAW_EVENTS, [("a", None, None, 1, "1")]),
            make_df(
                "chat_id long, message_id string",
                [(1, "2"), (1, "3" * 101), (1, "4" * 101)],
            ),
        ],
        t.HABITS: [
            make_df(t.HABITS, [(1, 1)]),
            make_df("habit_id long, chat_id long", [(2, 1)]),
        ],
        t.MONTHLY_REPORT: [
            make_df(t.MONTHLY_REPORT, [("202603", 1)]),
            make_df("month_date string, habit_id long", [("202603", 2), ("202603", 9)]),
        ],
    }
    import_batches(warehouse, batches, NOW)
    raw_events = rows(
        warehouse.read(t.RAW_EVENTS), "message_id", "received_at", "raw_event_id"
    )
    assert [(*row[:2], len(row[2])) for row in raw_events] == [
        ("1", None, 1),
        ("2", NOW, 36),
    ]
    assert rows(warehouse.read(t.HABITS), "habit_id", "is_active") == [
        (1, None),
        (2, True),
    ]
    assert rows(warehouse.read(t.MONTHLY_REPORT), "habit_id", "created_at") == [
        (1, None),
        (2, NOW),
    ]
    assert [
        warehouse.read(t.IMPORT_QUARANTINES[table]).count() for table in batches
    ] == [2, 0, 1]

    after_import = snapshot_warehouse(warehouse)
    import_batches(warehouse, batches)
    assert snapshot_warehouse(warehouse) == after_import


def test_missing_received_at_defaults_to_current_time(spark, warehouse, tmp_path):
    source = Snapshot(
        spark, write_tables(tmp_path / "in", dict.fromkeys(t.LAYER_TABLES[1:], ()))
    )
    make_df("chat_id long, message_id string", [(1, "1")]).write.parquet(
        source.path(t.RAW_EVENTS)
    )
    started_at = datetime.now(UTC)
    create_warehouse(warehouse, source)
    received_at = warehouse.read(t.RAW_EVENTS).first().received_at.replace(tzinfo=UTC)
    assert started_at <= received_at <= datetime.now(UTC)


def test_purge_removes_chat_text_from_all_tables(warehouse):
    closed_chat_update = update(1, -701, 1, "my secret")
    other_chat_update = update(2, 701, 1, "still here")
    error_bodies = [
        json.dumps({"ok": False, "result": [bot_update]})
        for bot_update in (closed_chat_update, other_chat_update)
    ]
    channel_post = {"update_id": 3, "channel_post": closed_chat_update["message"]}
    # The last body is intentionally truncated.
    run_daily(
        warehouse,
        make_responses_df(
            [closed_chat_update, other_chat_update, channel_post],
            *error_bodies,
            error_bodies[0][:-3],
        ),
        NOW,
    )
    assert str(snapshot_warehouse(warehouse)).count("my secret") == 5
    purge_closed_chats(
        warehouse, make_df(t.CHATS, [(-701, None, None, None, NOW)]), datetime.max
    )

    after_purge = snapshot_warehouse(warehouse)
    assert (
        "my secret" not in str(after_purge)
        and str(after_purge).count("still here") == 3
    )
    assert len(after_purge[t.REJECTED_RESPONSES.name]) == 3


def test_purge_covers_all_output_tables_with_chat_or_habit_id():
    input_tables = {t.BOT_UPDATES, t.STAGED_LOGS, t.HABIT_EDITS, t.CHATS}
    personal_data_tables = {
        table for table in ALL_TABLES if {"chat_id", "habit_id"} & table.columns.keys()
    }
    assert personal_data_tables - input_tables == set(t.CHAT_DATA_TABLES)


def test_interrupted_purge_recovers_and_deletes_only_the_closed_chat(warehouse):
    closed_chat_id = 701
    boundary_chat_id = 702
    unlisted_chat_id = 703
    chat_ids = (closed_chat_id, boundary_chat_id, unlisted_chat_id)
    append_rows(
        warehouse,
        t.HABITS,
        [(chat_id, chat_id, "gym", None, 4) for chat_id in chat_ids],
    )
    updates = [
        update(chat_id * 10 + message_id, chat_id, message_id, text)
        for chat_id in chat_ids
        for message_id, text in enumerate(["gym ✅", "hola"])
    ]
    cutoff = datetime(2026, 5, 1)
    closed_at_by_chat = {
        closed_chat_id: datetime(2026, 4, 30),
        boundary_chat_id: cutoff,
    }
    chats_df = make_df(
        t.CHATS,
        [
            (chat_id, "a@example.test", None, None, closed_at)
            for chat_id, closed_at in closed_at_by_chat.items()
        ],
    )
    run_daily(warehouse, make_responses_df(updates), NOW)
    run_month_end(warehouse, make_responses_df(), chats_df, datetime(2026, 4, 1, 5))
    before_purge = snapshot_warehouse(warehouse)
    expected = {
        name: [row for row in table_rows if closed_chat_id not in row]
        for name, table_rows in before_purge.items()
    }

    def purge_and_check_foreign_keys(flaky_warehouse):
        try:
            purge_closed_chats(flaky_warehouse, chats_df, cutoff)
        finally:
            habit_ids = set(rows(warehouse.read(t.HABITS), "habit_id"))
            for child_table in t.HABIT_CHILD_TABLES:
                assert set(rows(warehouse.read(child_table), "habit_id")) <= habit_ids

    assert run_with_interruptions(warehouse, purge_and_check_foreign_keys) >= 9
    assert snapshot_warehouse(warehouse) == expected != before_purge
