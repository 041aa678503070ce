"""Refresh and backfill the month-to-date progress mart."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from daytally.functions.dates import daily_target_month, month_key
from daytally.operators.keyed import full_outer_join_versions, upsert_action
from daytally.operators.marts import MONTH_KEY, build_progress_rows
from daytally.session import materialize
from daytally.sources.tables import HABITS_LOGS, MONTHLY_PROGRESS
from daytally.sources.warehouse import Warehouse


def refresh_progress(warehouse: Warehouse, as_of: datetime) -> None:
    """Recompute the daily run's target month, preserving rows for habits without facts."""
    months = [daily_target_month(as_of)]
    recomputed = build_progress_rows(warehouse.read(HABITS_LOGS, months), as_of)
    warehouse.upsert(MONTHLY_PROGRESS, recomputed, months)


def refresh_touched_progress(
    warehouse: Warehouse, new_entries: DataFrame, months: list[str], as_of: datetime
) -> None:
    """Recompute only the (habit, month) rows affected by `new_entries` within `months`."""
    affected_keys = new_entries.select(
        month_key(col("date")).alias("month_date"), "habit_id"
    )
    recomputed = build_progress_rows(warehouse.read(HABITS_LOGS, months), as_of)
    updates = recomputed.join(affected_keys.distinct(), MONTH_KEY, "left_semi")
    warehouse.upsert(MONTHLY_PROGRESS, updates, months)


def backfill_progress(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Recompute all months to include late-arriving facts, and return each mart row's `action`."""
    recomputed = build_progress_rows(warehouse.read(HABITS_LOGS), as_of)
    joined = full_outer_join_versions(
        warehouse.read(MONTHLY_PROGRESS), recomputed, MONTH_KEY
    )
    row = coalesce("new", "old").alias("row")
    action = upsert_action("mtd_value").alias("action")
    merged = materialize(joined.select(*MONTH_KEY, row, action), "backfill")
    warehouse.replace(MONTHLY_PROGRESS, merged.select(*MONTH_KEY, "row.*"))
    return merged.select(*MONTH_KEY, "action")
