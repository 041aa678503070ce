"""Queries that run the load and repair jobs on a working copy."""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from daytally.jobs import (
    create,
    daily,
    drill,
    extract,
    facts,
    habits,
    named_run,
    progress,
    purge,
)
from daytally.operators.marts import MONTH_KEY
from daytally.plans.defaults import (
    DAILY_RUN,
    NAMED_RUN,
    NAMED_RUN_TIME,
    PURGE_BEFORE,
    SAVED_OFFSET,
)
from daytally.sources import tables as t
from daytally.sources.offsets import FEED_STAGE, save_offset
from daytally.sources.warehouse import Snapshot, WorkingCopy


def create_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Import the five layers into a new warehouse and return row counts per table and period."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source)
    create.create_warehouse(warehouse, source)
    period_dfs = [
        warehouse.read(table).select(lit(table.name), table.period())
        for table in t.LAYER_TABLES
    ]
    df = reduce(DataFrame.union, period_dfs).toDF("table_name", "period")
    return df.groupBy("table_name", "period").agg(count("*").alias("row_count"))


def load_habits(spark: SparkSession, folder: str) -> DataFrame:
    """Apply manual edits and return the habit dimension with new habits flagged."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source, copy=[t.HABITS])
    previous_max_id = habits.load_habit_edits(warehouse, source.read(t.HABIT_EDITS))
    is_new = (col("habit_id") > previous_max_id).alias("is_new")
    return warehouse.read(t.HABITS).select(
        "chat_id", "name", "habit_id", "unit", "monthly_target", "is_active", is_new
    )


def daily_run(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DAILY_RUN,
    offset: int = SAVED_OFFSET,
) -> DataFrame:
    """Run the full daily job and return the month-to-date mart."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(
        source, copy=[t.HABITS_LOGS, t.MONTHLY_PROGRESS], link=[t.RAW_EVENTS, t.HABITS]
    )
    save_offset(warehouse, FEED_STAGE, offset)
    daily.run_daily(warehouse, source.read_for_parsing(t.POLL_RESPONSES), as_of)
    return warehouse.read(t.MONTHLY_PROGRESS)


def daily_run_restart(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DAILY_RUN,
    offset: int = SAVED_OFFSET,
) -> DataFrame:
    """Interrupt the daily load twice, run it to completion and return the facts."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(
        source, copy=[t.HABITS_LOGS], link=[t.RAW_EVENTS, t.HABITS]
    )
    save_offset(warehouse, FEED_STAGE, offset)
    drill.run_recovery_drill(
        warehouse, source.read_for_parsing(t.POLL_RESPONSES), as_of
    )
    return warehouse.read(t.HABITS_LOGS).drop("update_id")


def extract_raw_events(
    spark: SparkSession, folder: str, offset: int = SAVED_OFFSET
) -> DataFrame:
    """Extract the saved responses and return the appended raw events with the next offset."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source, link=[t.RAW_EVENTS])
    save_offset(warehouse, FEED_STAGE, offset)
    responses = source.read_for_parsing(t.POLL_RESPONSES)
    next_offset = extract.extract_responses(warehouse, responses, datetime.now(UTC))
    return warehouse.appended(t.RAW_EVENTS).select(
        "chat_id",
        "message_id",
        "update_id",
        "data_source",
        "run_id",
        "payload",
        "raw_event_id",
        "received_at",
        lit(next_offset).cast("bigint").alias("next_offset"),
    )


def transform_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return one clean record (date, habit, value) per raw event that is a habit entry."""
    warehouse = WorkingCopy.of(Snapshot(spark, folder), link=[t.RAW_EVENTS, t.HABITS])
    facts.transform_raw_log(warehouse)
    return warehouse.read(t.CLEAN_RECORDS)


def quarantine_raw_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw events that produce no fact, with their rejection reasons."""
    warehouse = WorkingCopy.of(Snapshot(spark, folder), link=[t.RAW_EVENTS, t.HABITS])
    facts.refresh_quarantine(warehouse)
    return warehouse.read(t.REJECTED_MESSAGES).drop("received_at", "payload")


def recover_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the facts recovered from quarantine after manual edits add the missing habits."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source, copy=[t.HABITS], link=[t.RAW_EVENTS])
    facts.refresh_quarantine(warehouse)
    habits.load_habit_edits(warehouse, source.read(t.HABIT_EDITS))
    facts.retry_quarantine(warehouse)
    recovered = warehouse.read(t.HABITS_LOGS).join(warehouse.read(t.HABITS), "habit_id")
    return recovered.select("chat_id", "name", "date", "value", "update_id")


def load_core_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and load the staged records, then return the fact table."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source, copy=[t.HABITS_LOGS], link=[t.HABITS])
    facts.load_staged_records(warehouse, source.read(t.STAGED_LOGS))
    return warehouse.read(t.HABITS_LOGS).drop("update_id")


def rebuild_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the fact table from the full raw log, linking each fact to its source message."""
    warehouse = WorkingCopy.of(Snapshot(spark, folder), link=[t.RAW_EVENTS, t.HABITS])
    facts.rebuild_facts(warehouse)
    return warehouse.read(t.REBUILT_LOGS)


def rerun_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess the failed runs and return the outcome for each affected fact."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(
        source, copy=[t.HABITS_LOGS], link=[t.RAW_EVENTS, t.HABITS]
    )
    return facts.rerun_runs(
        warehouse, facts.get_failed_run_ids(source.read(t.JOB_RUNS))
    )


def load_named_run(
    spark: SparkSession,
    folder: str,
    run_id: str = NAMED_RUN,
    as_of: datetime = NAMED_RUN_TIME,
) -> DataFrame:
    """Load one run into the fact and progress tables and return each raw event's outcome."""
    warehouse = WorkingCopy.of(
        Snapshot(spark, folder),
        copy=[t.HABITS_LOGS, t.MONTHLY_PROGRESS],
        link=[t.RAW_EVENTS, t.HABITS],
    )
    return named_run.load_run(warehouse, run_id, as_of)


def update_monthly_progress(
    spark: SparkSession, folder: str, as_of: datetime = DAILY_RUN
) -> DataFrame:
    """Refresh the daily job's target month and return the month-to-date mart."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source, copy=[t.MONTHLY_PROGRESS], link=[t.HABITS_LOGS])
    progress.refresh_progress(warehouse, as_of)
    return warehouse.read(t.MONTHLY_PROGRESS)


def backfill_monthly_progress(
    spark: SparkSession, folder: str, as_of: datetime = DAILY_RUN
) -> DataFrame:
    """Recompute all months and return the month-to-date mart with the action taken per row."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source, copy=[t.MONTHLY_PROGRESS], link=[t.HABITS_LOGS])
    actions = progress.backfill_progress(warehouse, as_of)
    return warehouse.read(t.MONTHLY_PROGRESS).join(actions, MONTH_KEY)


def purge_closed_chats(
    spark: SparkSession, folder: str, before: datetime = PURGE_BEFORE
) -> DataFrame:
    """Purge closed chats and return the removed and retained row counts per layer."""
    source = Snapshot(spark, folder)
    warehouse = WorkingCopy.of(source, copy=t.LAYER_TABLES)
    removed_counts = purge.purge_closed_chats(warehouse, source.read(t.CHATS), before)
    count_dfs = [
        warehouse.read(table).select(
            lit(table.name).alias("table_name"),
            lit(removed_counts[table.name]).cast("bigint").alias("removed_rows"),
            count("*").alias("kept_rows"),
        )
        for table in t.LAYER_TABLES
    ]
    return reduce(DataFrame.union, count_dfs)
