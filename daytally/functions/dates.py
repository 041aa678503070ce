"""Local dates, month keys and the rules that determine a run's target month.

Timestamps are stored as naive UTC. Nothing here depends on the session time zone.
"""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    hour,
    last_day,
    lit,
    lpad,
    minute,
    second,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
    year,
)

# Time zone used to derive a message's local date.
DEFAULT_TIMEZONE = "America/Argentina/Buenos_Aires"
# Per-job lookback, so a run just after month end still targets the month that ended.
DAILY_LOOKBACK = timedelta(hours=6)
MONTHLY_LOOKBACK = timedelta(days=5)
# A month closes this long after the next one starts in UTC.
CLOSE_DELAY = timedelta(hours=5)

SECONDS_PER_DAY = 86_400
EPOCH = datetime(1970, 1, 1)
# Range of epoch seconds whose date has a four-digit year in every time zone.
MIN_EPOCH_SECONDS = int((datetime(1, 1, 2) - EPOCH).total_seconds())
MAX_EPOCH_SECONDS = int((datetime(9999, 12, 31) - EPOCH).total_seconds())


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC; naive input is assumed to be UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def format_month_key(day: date) -> str:
    """Format a date as a `yyyyMM` month key."""
    return f"{day.year:04d}{day.month:02d}"


def month_start(month: str, month_offset: int = 0) -> date:
    """Return the first day of a `yyyyMM` month, shifted forward by `month_offset` months."""
    first_day = date(int(month[:4]), int(month[4:]), 1)
    year_offset, month_index = divmod(first_day.month - 1 + month_offset, 12)
    return date(first_day.year + year_offset, month_index + 1, 1)


def year_to_date_months(month: str) -> list[str]:
    """Return the month keys from January of the same year through `month`."""
    return [
        f"{month[:4]}{number:02d}" for number in range(1, month_start(month).month + 1)
    ]


def daily_target_month(as_of: datetime) -> str:
    """Return the month whose progress a daily run refreshes."""
    local_time = (
        as_utc(as_of).replace(tzinfo=UTC).astimezone(ZoneInfo(DEFAULT_TIMEZONE))
    )
    return format_month_key(local_time - DAILY_LOOKBACK)


def monthly_target_month(as_of: datetime) -> str:
    """Return the month that a monthly run closes."""
    return format_month_key(as_utc(as_of) - MONTHLY_LOOKBACK)


def target_month(job_name: Column, started_at: Column) -> Column:
    """Return a run's target month as a column; null for jobs other than `daily` and `monthly`."""
    local_time = convert_timezone(lit("UTC"), lit(DEFAULT_TIMEZONE), started_at)
    return month_key(
        when(job_name == "daily", local_time - lit(DAILY_LOOKBACK)).when(
            job_name == "monthly", started_at - lit(MONTHLY_LOOKBACK)
        )
    )


def utc_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a UTC `timestamp_ntz` literal."""
    return lit(as_utc(timestamp).isoformat(" ")).cast("timestamp_ntz")


def epoch_to_utc_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC `timestamp_ntz`; null if out of range."""
    return utc_literal(EPOCH) + lit(timedelta(seconds=1)) * _null_if_out_of_range(
        seconds
    )


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a UTC `timestamp_ntz` to whole epoch seconds, rounding down."""
    days = unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + hour(timestamp) * 3600
        + minute(timestamp) * 60
        + second(timestamp)
    )


def local_date(seconds: Column, timezone: str | Column = DEFAULT_TIMEZONE) -> Column:
    """Convert epoch seconds to a local date using historical UTC offsets; null if out of range."""
    local_time = from_utc_timestamp(
        timestamp_seconds(_null_if_out_of_range(seconds)), timezone
    )
    return date_from_unix_date(
        floor(unix_seconds(local_time) / SECONDS_PER_DAY).cast("int")
    )


def month_key(date_col: Column) -> Column:
    """Return the `yyyyMM` month key of a date or `timestamp_ntz` column."""
    return lpad((year(date_col) * 100 + F.month(date_col)).cast("string"), 6, "0")


def month_close_time(day: Column) -> Column:
    """Return the UTC close time of the month containing `day`."""
    return date_add(last_day(day), 1).cast("timestamp_ntz") + lit(CLOSE_DELAY)


def _null_if_out_of_range(seconds: Column) -> Column:
    return when(seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), seconds)
