"""Queries that audit job runs, check table integrity and reconcile the data layers."""

from pyspark.sql import DataFrame, SparkSession

from daytally.audits import integrity, messages, reconcile, runs
from daytally.sources import tables as t
from daytally.sources.warehouse import Snapshot, read_tables


def run_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each run's batch size and the feed offset to commit after it."""
    return runs.run_offsets(Snapshot(spark, folder).read_for_parsing(t.POLL_RESPONSES))


def run_target_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the target month of each daily or monthly run."""
    return runs.get_run_target_months(Snapshot(spark, folder).read(t.JOB_RUNS))


def run_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows stored, accepted and rejected by each daily run."""
    snapshot = Snapshot(spark, folder)
    raw = snapshot.read_for_parsing(t.RAW_EVENTS)
    return runs.audit_daily_runs(
        snapshot.read(t.JOB_RUNS), raw, snapshot.read(t.HABITS)
    )


def redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages redelivered by the feed and flag conflicting duplicates."""
    snapshot = Snapshot(spark, folder)
    responses = snapshot.read_for_parsing(t.POLL_RESPONSES)
    return runs.redelivered_messages(responses, snapshot.read(t.RAW_EVENTS))


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys that reference a missing habit or chat."""
    return integrity.find_foreign_key_violations(Snapshot(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate and incomplete keys in the staged batches."""
    return integrity.find_key_violations(Snapshot(spark, folder))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find staged values that exceed the range or length limits of their target tables."""
    return integrity.find_domain_violations(Snapshot(spark, folder))


def reconcile_raw_core(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which the stored facts do not match the raw log."""
    snapshot = Snapshot(spark, folder)
    raw = snapshot.read_for_parsing(t.RAW_EVENTS)
    return reconcile.reconcile_facts_with_raw(
        raw, snapshot.read(t.HABITS), snapshot.read(t.HABITS_LOGS)
    )


def reconcile_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Find rows in the progress and report marts that no longer match the facts."""
    tables = (t.HABITS_LOGS, t.HABITS, t.MONTHLY_PROGRESS, t.MONTHLY_REPORT)
    return reconcile.reconcile_marts_with_facts(*read_tables(spark, folder, *tables))


def message_id_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find ranges of message ids missing from the raw log."""
    return messages.find_message_id_gaps(Snapshot(spark, folder).read(t.RAW_EVENTS))


def messages_after_close(spark: SparkSession, folder: str) -> DataFrame:
    """Find habits and months with late-arriving entries stored after month close."""
    snapshot = Snapshot(spark, folder)
    raw = snapshot.read_for_parsing(t.RAW_EVENTS)
    return messages.find_late_entries(raw, snapshot.read(t.HABITS))


def fact_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Find days on which a habit was reported more than once, with the overwritten values."""
    snapshot = Snapshot(spark, folder)
    return messages.find_fact_corrections(
        snapshot.read_for_parsing(t.RAW_EVENTS), snapshot.read(t.HABITS)
    )


def chat_zone_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count each chat's messages whose day or month would change in its local time zone."""
    snapshot = Snapshot(spark, folder)
    return messages.count_timezone_shifts(
        snapshot.read_for_parsing(t.RAW_EVENTS), snapshot.read(t.CHATS)
    )
