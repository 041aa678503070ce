"""Default dates, feed offset and sender for the predefined queries."""

from datetime import date, datetime

SAVED_OFFSET = 3_390_000_000
DAILY_RUN = datetime(2026, 7, 1, 2)
NAMED_RUN = "daily__2026-05-30T02:00"
NAMED_RUN_TIME = datetime(2026, 5, 30, 2)
MONTHLY_RUN = datetime(2026, 6, 1, 5)
MONTH_END_RUN = datetime(2026, 7, 1, 5)
PURGE_BEFORE = datetime(2026, 6, 1)
REPORT_MONTH = "202605"
LATEST_DAY = date(2026, 6, 15)
RISK_DAY = date(2026, 5, 18)
FORECAST_START = date(2026, 6, 1)
SENDER = "reports@daytally.invalid"
