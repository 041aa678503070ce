"""Tests for local date conversion and the target month of job runs."""

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from daytally.functions import dates
from tests.support import epoch, make_df, rows


@pytest.mark.parametrize(
    "zone", [dates.DEFAULT_TIMEZONE, "Asia/Kathmandu", "America/Santiago"]
)
def test_local_date_follows_historical_timezone_rules(spark, zone):
    start_dates = ["1969-12-30", "2008-10-17", "2009-03-13", "2026-04-03", "2026-09-25"]
    timestamps = [
        epoch(start) + n * 900 - n % 2 for start in start_dates for n in range(400)
    ]
    actual_df = make_df("at bigint", [(ts,) for ts in timestamps]).select(
        "at", dates.local_date(col("at"), zone)
    )
    assert dict(rows(actual_df)) == {
        ts: datetime.fromtimestamp(ts, ZoneInfo(zone)).date() for ts in timestamps
    }


def test_out_of_range_epoch_seconds_convert_to_null(spark):
    epoch_col = col("at")
    out_of_range_df = make_df("at bigint", [(2**63 - 1,), (-(2**63),), (10**13,)])
    assert set(
        rows(
            out_of_range_df.select(
                dates.local_date(epoch_col), dates.epoch_to_utc_timestamp(epoch_col)
            )
        )
    ) == {(None, None)}


def test_epoch_seconds_round_down_and_convert_back(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(2026, 9, 27, 2, 30, 1, 999),
    ]
    epoch_col = dates.epoch_seconds(col("at"))
    actual_df = make_df("at timestamp_ntz", [(ts,) for ts in timestamps]).select(
        epoch_col, dates.epoch_to_utc_timestamp(epoch_col)
    )
    truncated = [ts.replace(microsecond=0) for ts in timestamps]
    assert rows(actual_df) == [(epoch(ts.isoformat()), ts) for ts in truncated]


@pytest.mark.parametrize(
    ("job", "started_at", "month"),
    [
        ("daily", "2026-03-01 02:00", "202602"),
        ("daily", "2026-01-01 08:59:59", "202512"),
        ("daily", "2026-01-01 09:00", "202601"),
        ("daily", "2009-01-01 08:00", "200901"),
        ("monthly", "2026-03-01 05:00", "202602"),
        ("monthly", "2026-03-05 23:59:59", "202602"),
        ("monthly", "2026-03-06 00:00", "202603"),
    ],
)
def test_target_month_for_job_and_start_time(spark, job, started_at, month):
    start_time = datetime.fromisoformat(started_at)
    get_target_month = {
        "daily": dates.daily_target_month,
        "monthly": dates.monthly_target_month,
    }[job]
    month_col = dates.target_month(lit(job), dates.utc_literal(start_time))
    assert (
        get_target_month(start_time)
        == spark.range(1).select(month_col).first()[0]
        == month
    )


def test_timezone_aware_datetime_is_converted_to_utc():
    local_time = datetime(2026, 3, 5, 22, tzinfo=timezone(timedelta(hours=-3)))
    assert dates.monthly_target_month(local_time) == "202603"


@given(st.dates(max_value=date(9998, 12, 31)))
def test_date_falls_within_its_month_bounds(day):
    month = dates.format_month_key(day)
    assert dates.month_start(month) <= day < dates.month_start(month, 1)
    assert dates.year_to_date_months(month)[day.month - 1 :] == [month]
