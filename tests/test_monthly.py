"""Tests for the month-end close and email outbox. All messages and addresses are synthetic."""

from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction
from functools import partial
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from daytally.functions.goals import percent_of_target
from daytally.jobs import monthly, progress
from daytally.plans.reports import feed_to_mailbox
from daytally.sources import tables as t
from tests.support import (
    snapshot_warehouse,
    make_df,
    make_responses_df,
    rows,
    run_with_interruptions,
    append_rows,
    update,
    write_tables,
)

CLOSE = datetime(2026, 4, 1, 5)
EARLIER = datetime(2026, 3, 20)
HABITS = [
    (1, 1, "gym", None, 20),
    (2, 1, "dormir", None, 8),
    (3, 1, "leer", None, None),
    (4, 1, "ingles", None, 0),
    (5, 2, "gym", None, 0),
    (6, 2, "leer", None, 10),
    (7, 3, "pasos", None, 1),
]
VALUES_BY_HABIT = {
    1: [1] * 13,
    2: [7, 8, 8, None],
    3: [1],
    4: [None],
    5: [0],
    6: [1],
    7: [10],
}


@pytest.fixture
def warehouse(warehouse):
    append_rows(warehouse, t.HABITS, HABITS)
    fact_rows = [
        (date(2026, 3, day), habit_id, value)
        for habit_id, values in VALUES_BY_HABIT.items()
        for day, value in enumerate(values, 1)
    ]
    append_rows(warehouse, t.HABITS_LOGS, [*fact_rows, (date(2026, 4, 1), 1, 1)])
    report_rows = [
        ("202512", 1, 2, 20, 10, EARLIER),
        ("202601", 1, 10, 20, 50, EARLIER),
        ("202603", 1, 1, 20, 5, EARLIER),
        ("202603", 3, 1, 4, 25, None),
        ("202603", 6, 3, 10, 30, EARLIER),
    ]
    append_rows(warehouse, t.MONTHLY_REPORT, report_rows)
    return warehouse


def test_percentages_are_exact_and_round_half_away_from_zero(spark):
    totals = [Decimal(n) / 100 for n in (*range(-40, 400, 3), 3_099_969)]
    cases = list(product(totals, (1, 3, 8, 31), (-8, 1, 7, 16, 2**31 - 1)))
    total_col = col("total")
    days_col = col("days")
    target_col = col("target")
    result_df = make_df("total decimal(12,2), days bigint, target int", cases).select(
        "*", percent_of_target(lit("dormir"), total_col, days_col, target_col)
    )
    for total, days, target, percent in rows(result_df):
        exact_basis_points = Fraction(total) * 10_000 / (days * target)
        assert percent * 100 == int(
            exact_basis_points + Fraction(1 if exact_basis_points > 0 else -1, 2)
        )


def test_month_close_is_atomic_per_chat(warehouse):
    monthly.close_month(warehouse, CLOSE)
    assert rows(warehouse.read(t.MONTHLY_REPORT, ["202603"]).drop("month_date")) == [
        (1, 13, 20, 65, EARLIER),
        (2, Decimal("7.67"), 8, Decimal("95.83"), CLOSE),
        (3, 1, None, None, None),
        (4, None, 0, None, CLOSE),
        (6, 3, 10, 30, EARLIER),
    ]
    assert rows(warehouse.read(t.CLOSE_FAILURES), "chat_id", "habit_id", "reason") == [
        (2, 5, "zero_target"),
        (3, 7, "ratio_overflow"),
    ]


def test_failed_close_succeeds_after_target_is_corrected(warehouse):
    monthly.close_month(warehouse, CLOSE)
    warehouse.upsert(
        t.HABITS, make_df(t.HABITS, [(5, 2, "gym", None, 5), (7, 3, "pasos", None, 5)])
    )
    monthly.close_month(warehouse, CLOSE)
    assert warehouse.read(t.CLOSE_FAILURES).isEmpty()
    assert warehouse.read(t.MONTHLY_REPORT, ["202603"]).count() == len(HABITS)


def test_monthly_job_is_restartable_and_reports_existing_rows_for_failed_chats(
    warehouse,
):
    job = partial(monthly.run_monthly, as_of=CLOSE)
    assert run_with_interruptions(warehouse, job) == 3
    assert rows(warehouse.read(t.REPORT_DOCUMENTS), "chat_id", "summary") == [
        (
            1,
            "Dormir: 95.83% / 95.83%\nGym: 57.5% / 65.0%\nIngles: 0.0% / 0.0%\nLeer: 0.0% / 0.0%",
        ),
        (2, "Leer: 30.0% / 30.0%"),
    ]
    after_close = snapshot_warehouse(warehouse)
    monthly.run_monthly(warehouse, datetime(2026, 4, 2))
    assert snapshot_warehouse(warehouse) == after_close


def test_email_is_queued_once_and_deferred_until_address_exists(warehouse):
    monthly.run_monthly(warehouse, CLOSE)
    monthly.fill_outbox(
        warehouse, make_df(t.CHATS, [(1, " A@example.test\t"), (2, " ")]), CLOSE
    )
    columns = ("chat_id", "recipient", "status")
    assert rows(monthly.get_mail_statuses(warehouse, "202603"), *columns) == [
        (1, "A@example.test", "ready"),
        (2, None, "no_address"),
    ]
    updated_chats_df = make_df(t.CHATS, [(1, "b@example.test"), (2, "b@example.test")])
    monthly.fill_outbox(warehouse, updated_chats_df, CLOSE)
    assert rows(monthly.get_mail_statuses(warehouse, "202603"), *columns) == [
        (1, "A@example.test", "ready"),
        (2, "b@example.test", "ready"),
    ]


def test_amendment_preserves_target_as_of_month_close(warehouse):
    assert rows(monthly.amend_closed_months(warehouse, CLOSE)) == [
        ("202603", 1, 1, 13, 5, 65),
        ("202603", 6, 3, 1, 30, 10),
    ]
    append_rows(warehouse, t.HABITS_LOGS, [(date(2026, 3, 31), 3, 1)])
    assert rows(monthly.amend_closed_months(warehouse, CLOSE)) == [
        ("202603", 3, 1, 2, 25, 50)
    ]
    assert ("202603", 3, 2, 4, 50, None) in rows(warehouse.read(t.MONTHLY_REPORT))


def test_amendment_covers_prior_years_and_records_overflows(warehouse):
    append_rows(warehouse, t.MONTHLY_REPORT, [("202512", 7, 1, 1, 100, EARLIER)])
    append_rows(
        warehouse,
        t.HABITS_LOGS,
        [(date(2025, 12, 31), 1, 1), (date(2025, 12, 31), 7, 50)],
    )
    as_of = datetime(2026, 1, 20)
    assert rows(monthly.amend_closed_months(warehouse, as_of)) == [
        ("202512", 1, 2, 1, 10, 5)
    ]
    expected_failure = ("202512", 7, 3, 1, 50, 5000, "amend_ratio_overflow")
    assert rows(warehouse.read(t.CLOSE_FAILURES)) == [expected_failure]

    warehouse.upsert(
        t.HABITS_LOGS, make_df(t.HABITS_LOGS, [(date(2025, 12, 31), 7, 5)])
    )
    assert rows(monthly.amend_closed_months(warehouse, as_of)) == [
        ("202512", 7, 1, 5, 100, 500)
    ]
    assert warehouse.read(t.CLOSE_FAILURES).isEmpty()


def test_report_backfill_rejects_individual_rows_and_drops_months_without_facts(
    warehouse,
):
    monthly.backfill_report(warehouse, CLOSE)
    assert rows(
        warehouse.read(t.MONTHLY_REPORT), "month_date", "habit_id", "created_at"
    ) == [
        ("202603", 1, EARLIER),
        ("202603", 2, CLOSE),
        ("202603", 3, None),
        ("202603", 4, CLOSE),
        ("202603", 6, EARLIER),
        ("202604", 1, CLOSE),
    ]
    assert rows(warehouse.read(t.CLOSE_FAILURES), "habit_id") == [(5,), (7,)]


def test_progress_backfill_is_idempotent(warehouse):
    append_rows(
        warehouse,
        t.MONTHLY_PROGRESS,
        [("202601", 1, 5, EARLIER), ("202603", 1, 5, EARLIER)],
    )
    first_run_df = progress.backfill_progress(warehouse, CLOSE)
    mart_rows = rows(warehouse.read(t.MONTHLY_PROGRESS))
    second_run_df = progress.backfill_progress(warehouse, CLOSE)

    assert set(rows(first_run_df, "action")) == {("kept",), ("updated",), ("inserted",)}
    assert set(rows(second_run_df, "action")) == {("kept",), ("unchanged",)}
    assert rows(warehouse.read(t.MONTHLY_PROGRESS)) == mart_rows


def test_monthly_email_includes_last_message_of_month(spark, tmp_path):
    responses_df = make_responses_df(
        [update(7, chat_id, 1, "gym ✅", "2026-07-01 02:59") for chat_id in (1, 2)]
    )
    tables = {
        **dict.fromkeys(t.LAYER_TABLES, ()),
        t.POLL_RESPONSES: rows(responses_df),
        t.HABITS: HABITS,
        t.HABITS_LOGS: [(date(2026, 6, 1), 1, 1)],
        t.MONTHLY_REPORT: [("202605", 1, 4, 20, 20), ("202605", 5, 1, 2, 50)],
        t.CHATS: [(1, "a@example.test")],
    }
    emails_df = feed_to_mailbox(
        spark, write_tables(tmp_path / "tables", tables), offset=0
    )
    assert rows(
        emails_df, "chat_id", "month_date", "status", "close_failed", "summary"
    ) == [
        (1, "202606", "ready", False, "Gym: 15.0% / 10.0%"),
        (2, "202606", "no_address", True, "Gym: 50.0% / 0.0%"),
    ]
