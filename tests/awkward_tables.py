"""Generate a full set of small tables with many nulls, duplicates, ties and boundary values.

All chats, addresses and messages here, including the malformed ones, are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from daytally.plans.defaults import NAMED_RUN, SAVED_OFFSET
from daytally.sources import tables as t
from tests.support import epoch

HOT_CHAT_ID = -7
CHAT_IDS = (HOT_CHAT_ID, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 2**40)
NAMES = (
    "gym",
    "leer",
    "ingles",
    "dormir",
    "Dormir",
    " yoga ÑU ",
    'a<b&"c"',
    "🎸",
    "",
    None,
)
TARGETS = (None, 0, -3, 1, 1, 2, 2, 3, 7, 8, 8, 16, 32, 2**31 - 1)
VALUES = (
    None,
    "0",
    "0",
    "1",
    "1",
    "1",
    "1",
    "6.25",
    "7",
    "7.5",
    "14",
    "24",
    "24.01",
    "-0.01",
)
RATIOS = (
    None,
    "0",
    "29",
    "57",
    "85.7",
    "99.99",
    "100",
    "100",
    "-3.25",
    "0.01",
    "999.99",
)
ZONES = (
    None,
    "Asia/Kathmandu",
    "Europe/Madrid",
    "europe/madrid",
    "UTC",
    "+03:00",
    "Mar/Base",
)
SLEEP_TOKENS = (
    *(
        "7",
        "7.5",
        "-6.8",
        "6.125",
        ".5",
        "8.",
        "+9",
        "1e1",
        "1_1",
        "1__1",
        "_1",
        "1_",
        "7\t",
    ),
    *(
        "999.99",
        "999.995",
        "1000",
        "-999.9",
        "3e9",
        "1e400",
        "1e-400",
        "nan",
        "-INF",
        "Infinity",
    ),
    *("7,5", "7h", "6.5d", "0x1p2", "٧", "", " 7", "\n8", "8 horas"),
)
OTHER_TEXTS = (
    *(
        "gym leer ✅",
        "dormir 8 gym",
        "gymnasio ✅",
        "anoche dormir 8",
        "dormir",
        "ingles",
    ),
    *(
        "Gym ✅",
        "GYM  ✅",
        "inglés ✅",
        "hola",
        " Hola\t",
        "",
        "  ",
        '"\\',
        "123",
        "{}",
        "ñ" * 4096,
    ),
    *(None, 17, ["gym ✅"], {"text": "gym ✅"}),
)
BUTTONS = [
    f"{name} {mark}" for name in ("gym", "leer", "ingles") for mark in "✅✅✅❌"
]
# Midnights in Buenos Aires, one during daylight saving time, and the Unix epoch.
MIDNIGHTS = (
    *("2026-06-01 03:00", "2026-06-02 03:00", "2026-06-04 03:00", "2026-05-01 03:00"),
    *("2026-07-01 03:00", "2026-01-01 03:00", "2009-01-02 02:00", "1970-01-01 00:00"),
)
INVALID_BODIES = (
    *(
        None,
        "",
        " \n",
        "<html>",
        "[]",
        "null",
        '{"ok": true} x',
        "{'ok': true}",
        '{"ok": true}',
    ),
    *(
        '{"ok": false, "error_code": 429}',
        '{"ok": 1, "error_code": "7"}',
        '{"ok": "true"}',
    ),
    *(
        '{"ok": true, "result": []}',
        '{"ok": true, "result": null}',
        '{"ok": true, "result": 3}',
    ),
)


def generate_edge_case_tables(seed: int) -> dict:
    """Generate rows for each input and layer table, keyed by table."""
    rng = Random(seed)
    habits = _generate_habits(rng)
    habit_ids = [habit[0] for habit in habits] + [999]
    raw_events = _generate_raw_events(rng)
    labels = (None, "none", "gym", "leer", "ingles", "dormir", "other")
    return {
        t.HABITS: habits,
        t.CHATS: _generate_chats(rng),
        t.HABIT_EDITS: _generate_habit_edits(rng),
        t.RAW_EVENTS: raw_events,
        t.POLL_RESPONSES: _generate_poll_responses(rng),
        t.BOT_UPDATES: _generate_bot_updates(rng),
        t.STAGED_LOGS: _generate_staged_logs(rng, habit_ids),
        t.HABITS_LOGS: _generate_facts(rng, habit_ids),
        t.MONTHLY_PROGRESS: _generate_mart_rows(rng, habit_ids, VALUES),
        t.MONTHLY_REPORT: _generate_mart_rows(rng, habit_ids, VALUES, VALUES, RATIOS),
        t.MESSAGE_LABELS: [
            (n, rng.choice(raw_events)[0], rng.choice(labels)) for n in range(400)
        ],
        t.JOB_RUNS: _generate_job_runs(rng),
    }


def _generate_habits(rng: Random) -> list[tuple]:
    habit_keys = [
        (chat_id, name) for chat_id in CHAT_IDS[:-1] for name in (*NAMES, None)
    ]
    return [
        (
            n,
            chat_id,
            name,
            rng.choice([None, "", "horas"]),
            rng.choice(TARGETS),
            _random_flag(rng),
        )
        for n, (chat_id, name) in enumerate(habit_keys)
        if rng.random() < (0.8 if name in NAMES[:4] else 0.25)
    ]


def _generate_chats(rng: Random) -> list[tuple]:
    emails = (
        None,
        "",
        " \t",
        " Ana@Example.test\n",
        "shared@example.test",
        "shared@example.test",
    )
    left_at_values = (
        None,
        None,
        None,
        _random_timestamp_near(rng, "2026-06-01 00:00"),
        _random_timestamp_near(rng, "2026-06-01 05:00"),
    )
    return [
        (
            chat_id,
            rng.choice(emails),
            rng.choice(ZONES),
            rng.choice([None, rng.choice(CHAT_IDS), rng.choice(CHAT_IDS)]),
            rng.choice([*left_at_values, datetime(2026, 2, 1)]),
        )
        for chat_id in CHAT_IDS
        if chat_id != 3
    ]


def _generate_habit_edits(rng: Random) -> list[tuple]:
    return [
        (
            edit_id,
            _random_timestamp_near(
                rng, "2026-01-01 05:00", "2026-05-01 05:00", "2026-06-01 05:00"
            ),
            rng.choice([None, *[_random_chat_id(rng)] * 9]),
            rng.choice([*NAMES, *NAMES[:4], "🎸" * 50, "x" * 51]),
            rng.choice([None, "", "veces", "veces", "é" * 50, "é" * 51]),
            rng.choice([*TARGETS, 2**31, -(2**31), -(2**31) - 1]),
            _random_flag(rng),
        )
        for edit_id in rng.sample(range(1000), 150)
    ]


def _generate_raw_events(rng: Random) -> list[tuple]:
    arrival_times = (
        "2026-05-01 05:00",
        "2026-05-04 05:00",
        "2026-06-01 05:00",
        "2026-06-01 00:00",
    )
    events = []
    for n, update_id in enumerate(rng.sample(range(400_000), 900)):
        valid_json = json.dumps(
            _generate_update(rng, update_id), ensure_ascii=rng.random() < 0.5
        )
        payload = rng.choice(
            [
                None,
                valid_json[:-1],
                valid_json + "}",
                f"[{valid_json}]",
                *[valid_json] * 40,
            ]
        )
        numeric_id = rng.choice(
            [rng.randrange(400), rng.randrange(400), rng.randrange(10**7)]
        )
        message_id = rng.choice(
            [f"0{numeric_id}", "x", "9" * 19, "-4", *[str(numeric_id)] * 30]
        )
        received_at = _random_timestamp_near(rng, *arrival_times)
        run_id = f"run-{rng.randrange(12)}"
        run_id = NAMED_RUN if run_id in ("run-10", "run-11") else run_id
        events.append(
            (
                f"e{n}",
                received_at,
                "import",
                _random_chat_id(rng),
                message_id,
                run_id,
                payload,
            )
        )
    return events


def _generate_poll_responses(rng: Random) -> list[tuple]:
    updates = [_generate_update(rng, SAVED_OFFSET + n) for n in range(-30, 400)]
    pages = [
        updates[start : start + rng.randrange(15)]
        for start in range(0, len(updates), 6)
    ]
    bodies = [json.dumps({"result": page, "ok": rng.random() < 0.9}) for page in pages]
    bodies += [*INVALID_BODIES, bodies[9][:-1], bodies[10] * 2]
    return [
        (
            n,
            f"run-{rng.randrange(30)}",
            _random_timestamp_near(rng, "2026-06-01 02:00"),
            body,
        )
        for n, body in enumerate(rng.sample(bodies, len(bodies)))
    ]


def _generate_bot_updates(rng: Random) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(400_000), 500):
        update = _generate_update(rng, update_id)
        body = update.get("message") or update.get("edited_message")
        if body:
            body["text"] = body["text"] if isinstance(body["text"], str) else None
            body["date"] = body["date"] if isinstance(body["date"], int) else None
            update["chat_id"] = rng.choice([None, *[body["chat"]["id"]] * 30])
        updates += [update] * rng.choice([1, 1, 1, 1, 3])
    return updates


def _generate_update(rng: Random, update_id: int) -> dict:
    sent_epoch = epoch(rng.choice(MIDNIGHTS)) + rng.choice(
        [-1801, -1, 0, 1799, 1800, 3600, 40_000]
    )
    texts = [f"dormir {rng.choice(SLEEP_TOKENS)}", rng.choice(OTHER_TEXTS)]
    fields = {
        "message_id": rng.randrange(400) // rng.choice([1, 20]),
        "chat": {"id": _random_chat_id(rng), "a.b": {"": None, "deep": {"er": [1]}}},
        "date": rng.choice(
            [None, str(sent_epoch), sent_epoch + 0.5, *[sent_epoch] * 30]
        ),
        "text": rng.choice([*texts, rng.choice(BUTTONS), rng.choice(BUTTONS)]),
        rng.choice(["reply_to_message", "Text"]): {
            "date": 5,
            "text": "leer ✅",
            "ok": True,
        },
        "caption": "ingles ✅",
    }
    update_type = rng.choice(
        ["my_chat_member", *["edited_message"] * 3, *["message"] * 16]
    )
    return {
        update_type: dict(rng.sample(list(fields.items()), len(fields))),
        "update_id": update_id,
    }


def _generate_staged_logs(rng: Random, habit_ids: list[int]) -> list[tuple]:
    days = (
        None,
        date(1969, 12, 31),
        date(2026, 5, 31),
        date(2026, 6, 1),
        date(2026, 6, 30),
    )
    values = (None, 0, 1, 999, -999, 1000, -1000, 2**40)
    records = [
        (n, rng.choice(days), rng.choice(values), rng.choice([None, *habit_ids[-12:]]))
        for n in range(200)
    ]
    return records + rng.sample(records, 30)


def _generate_facts(rng: Random, habit_ids: list[int]) -> list[tuple]:
    recent_days = [date(2026, 6, 17) - timedelta(days=n) for n in range(70)]
    days = [*recent_days, date(2025, 12, 31), date(2026, 1, 1)]
    return [
        (day, habit_id, _to_decimal(rng.choice([*VALUES * 20, "999.99"])))
        for habit_id in habit_ids
        for day in days[
            rng.choice([0, 0, 8, 9, 40, 72]) : rng.choice([12, 45, 45, 60, 60, 72])
        ]
        if rng.random() < 0.8
    ]


def _generate_mart_rows(
    rng: Random, habit_ids: list[int], *metric_choices: tuple
) -> list[tuple]:
    months = ("202511", "202512", "202601", "202602", "202604", "202605", "202606")
    write_times = (None, datetime(2026, 5, 20))
    return [
        (
            month,
            habit_id,
            *[_to_decimal(rng.choice(choices)) for choices in metric_choices],
            rng.choice(write_times),
        )
        for habit_id in habit_ids
        for month in months
        if rng.random() < 0.5
    ]


def _generate_job_runs(rng: Random) -> list[tuple]:
    return [
        (
            f"run-{n}",
            rng.choice(["daily", "daily", "monthly", "Daily"]),
            rng.choice(
                [
                    None,
                    *[
                        _random_timestamp_near(
                            rng, "2026-01-01 09:00", "2026-03-06 00:00"
                        )
                    ]
                    * 6,
                ]
            ),
            (None, "failed", "FAILED", "success")[n % 4],
        )
        for n in range(2, 40)
    ]


def _random_chat_id(rng: Random) -> int:
    return HOT_CHAT_ID if rng.random() < 1 / 3 else rng.choice(CHAT_IDS)


def _random_timestamp_near(rng: Random, *base_times: str) -> datetime:
    microseconds = rng.choice([-1, 0, 0, 1, rng.randrange(-(10**12), 10**12)])
    return datetime.fromisoformat(rng.choice(base_times)) + timedelta(
        microseconds=microseconds
    )


def _random_flag(rng: Random) -> bool | None:
    return rng.choice([True, True, False, None])


def _to_decimal(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)
