"""Tests for analytical queries on small synthetic datasets with hand-computed results."""

from datetime import date, datetime

import pytest

from daytally.plans import audits, insights
from daytally.sources import tables as t
from tests.support import raw_row, rows, update, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, tables: rows(
        query(spark, write_tables(tmp_path / "tables", tables))
    )


def june(day):
    return date(2026, 6, day)


def test_streaks_span_months_and_end_at_gaps_nulls_and_sleep_below_target(run):
    gym = {
        date(2026, 5, 31): 1,
        june(1): 1,
        june(2): None,
        june(3): 1,
        june(4): 2,
        june(16): 1,
    }
    sleep = {june(12): 9, june(13): 7, june(14): 8, june(15): 8}
    tables = {
        t.HABITS: [
            (1, 1, "gym"),
            (2, 1, "dormir", None, 8),
            (3, 2, "dormir", None, None),
        ],
        t.HABITS_LOGS: [
            (day, habit_id, value)
            for habit_id, values_by_day in ((1, gym), (2, sleep), (3, sleep))
            for day, value in values_by_day.items()
        ],
    }
    assert run(insights.habit_streaks, tables) == [
        (1, 2, 2, date(2026, 5, 31), 0),
        (2, 2, 2, june(14), 2),
    ]


def test_leaderboard_includes_all_ties_and_skips_ranks_after_them(run):
    ratios = [90, 90, 80, 70, 60, 50, 40, 30, 20, 10, 10, 5]
    tables = {
        t.HABITS: [
            *((n, n, "gym") for n in range(14)),
            (14, 14, "gym", None, None, False),
        ],
        t.MONTHLY_REPORT: [
            *(("202603", n, None, 10, ratio) for n, ratio in enumerate(ratios)),
            ("202603", 12, None, 0, 99),
            ("202603", 13, None, 10, None),
            ("202603", 14, None, 10, 99),
        ],
    }
    ranks = [1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10]
    assert run(insights.monthly_leaderboard, tables) == [
        ("202603", "gym", chat_id, ratios[chat_id], rank, 12)
        for chat_id, rank in enumerate(ranks)
    ]


def test_retention_cohorts_include_returning_chats_and_inactive_months(run):
    facts = [
        (1, 2025, 12),
        (1, 2026, 2),
        (2, 2025, 12),
        (3, 2025, 12),
        (4, 2026, 1),
        (9, 2026, 5),
    ]
    tables = {
        t.HABITS: [(1, 1), (2, 1), (3, 2), (4, 3)],
        t.HABITS_LOGS: [
            (date(year, month, 9), habit_id) for habit_id, year, month in facts
        ],
    }
    assert run(insights.retention_cohorts, tables) == [
        ("202512", 0, 2, 2, 1.0),
        ("202512", 1, 2, 0, 0.0),
        ("202512", 2, 2, 1, 0.5),
        ("202601", 0, 1, 1, 1.0),
        ("202601", 1, 1, 0, 0.0),
    ]


def test_sleep_outliers_deviate_by_more_than_three_hours_and_five_mads(run):
    # The medians are 7.5, 8 and 8, with median absolute deviations (MADs) of 0.5, 1 and 0.
    # The third habit has only nine non-null values.
    sleep_hours_by_habit = {
        1: [0, 5, 7, 7, 7, 8, 8, 8, 8, 11],
        2: [3, 7, 7, 7, 8, 8, 9, 9, 9, 14],
        3: [8] * 8 + [20, None],
    }
    tables = {
        t.HABITS: [(habit_id, habit_id, "dormir") for habit_id in sleep_hours_by_habit],
        t.HABITS_LOGS: [
            (june(day), habit_id, value)
            for habit_id, values in sleep_hours_by_habit.items()
            for day, value in enumerate(values, 1)
        ],
    }
    assert run(insights.sleep_outliers, tables) == [
        (1, june(1), 0, 7.5, 0.5),
        (1, june(10), 11, 7.5, 0.5),
        (2, june(10), 14, 8.0, 1.0),
    ]


def test_target_history_adds_version_only_when_valid_edit_changes_target(run):
    timestamps = [datetime(2026, 3, day) for day in range(1, 7)]
    targets = [(0, 10), (0, 12), (1, 12), (2, None), (3, 2**31), (4, None), (5, 12)]
    edits = [
        (n, timestamps[day], 1, "gym", None, target)
        for n, (day, target) in enumerate(targets)
    ]
    assert run(insights.target_history, {t.HABIT_EDITS: edits}) == [
        (1, "gym", 1, timestamps[0], timestamps[2], 12),
        (1, "gym", 2, timestamps[2], timestamps[5], None),
        (1, "gym", 3, timestamps[5], None, 12),
    ]


def test_corrections_are_ordered_by_update_id_not_send_time(run):
    texts = [
        "gym ❌",
        "gym ✅",
        "gym ✅",
        "gym ❌",
        "gym ✅",
        "dormir 7",
        "dormir 1000",
    ]
    updates = [
        update(n, 1, n, text, f"2026-06-01 {20 - n}:00") for n, text in enumerate(texts)
    ]
    tables = {
        t.HABITS: [(1, 1, "gym"), (2, 1, "dormir")],
        t.RAW_EVENTS: list(map(raw_row, updates)),
    }
    assert run(audits.fact_corrections, tables) == [(1, june(1), 5, 0, 1, 3)]
