"""Loading, repairing and rebuilding the daily facts."""

from collections.abc import Collection
from contextlib import AbstractContextManager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_set, max_by, when

from daytally.operators import entries
from daytally.operators.constraints import (
    filter_accepted,
    check_habit_exists,
    check_rows,
    rejected,
)
from daytally.operators.keyed import (
    broadcast_if_small,
    full_outer_join_versions,
    upsert_action,
)
from daytally.operators.screening import screened_rows
from daytally.session import cached, materialize, run_concurrently
from daytally.sources.tables import (
    CLEAN_RECORDS,
    HABITS,
    HABITS_LOGS,
    RAW_EVENTS,
    REBUILT_LOGS,
    REJECTED_MESSAGES,
    REJECTED_RECORDS,
    STAGED_LOGS,
)
from daytally.sources.warehouse import Warehouse, collect_periods

FACT_KEY = list(HABITS_LOGS.key)


def load_raw_rows(
    warehouse: Warehouse, raw: DataFrame, keep_fraction: bool = False
) -> None:
    """Turn some raw rows into facts, and quarantine those that are no entry."""
    with screened_rows(raw, warehouse.read(HABITS), keep_fraction) as screened:
        write_screened_rows(warehouse, screened)


def write_screened_rows(warehouse: Warehouse, screened: DataFrame) -> list[str]:
    """Store screened raw rows as facts and rejects, and return the months of the facts."""
    is_entry = col("reason").isNull()
    fact_months, reject_months = screened.agg(
        collect_set(when(is_entry, HABITS_LOGS.period())),
        collect_set(when(~is_entry, REJECTED_MESSAGES.period())),
    ).first()
    run_concurrently(
        warehouse.spark,
        partial(upsert_entries, warehouse, filter_accepted(screened), fact_months),
        partial(
            warehouse.insert_missing,
            REJECTED_MESSAGES,
            rejected(screened),
            reject_months,
        ),
    )
    return fact_months


def upsert_entries(
    warehouse: Warehouse, new_entries: DataFrame, months: list[str]
) -> None:
    """Let each day's last entry replace the stored fact, unless a later message set that.

    A fact remembers the update that it came from, so replayed and reordered loads do no harm.
    """
    stored = col("old.update_id")
    incoming = col("new.update_id")
    facts = entries.get_latest_entries(new_entries, FACT_KEY)
    warehouse.upsert(
        HABITS_LOGS, facts, months, when=stored.isNull() | (incoming > stored)
    )


def load_staged_records(warehouse: Warehouse, staged: DataFrame) -> None:
    """Check staged records and upsert them; per day and habit the last valid record wins."""
    checked = check_rows(staged, FACT_KEY, STAGED_LOGS.limits)
    habits = warehouse.read(HABITS)
    last = (
        filter_accepted(checked)
        .groupBy(*FACT_KEY)
        .agg(max_by("value", "record_id").alias("value"))
    )
    rejects = rejected(check_habit_exists(checked, habits)).distinct()

    def upsert_winners() -> None:
        with cached(last.join(habits, "habit_id", "left_semi")) as winners:
            months = collect_periods(HABITS_LOGS, winners)
            warehouse.upsert(HABITS_LOGS, winners, months, update=["value"])

    quarantine = partial(warehouse.insert_missing, REJECTED_RECORDS, rejects)
    run_concurrently(warehouse.spark, upsert_winners, quarantine)


def transform_raw_log(warehouse: Warehouse) -> None:
    """Split the whole raw log into `clean_records` and `rejected_messages`, parsing it once."""
    with _screen_raw_log(warehouse) as screened:
        warehouse.replace(REJECTED_MESSAGES, rejected(screened))
        warehouse.replace(CLEAN_RECORDS, filter_accepted(screened))


def refresh_quarantine(warehouse: Warehouse) -> None:
    """Make `rejected_messages` hold exactly the raw rows that are no entry by today's habits."""
    with _screen_raw_log(warehouse) as screened:
        warehouse.replace(REJECTED_MESSAGES, rejected(screened))


def retry_quarantine(warehouse: Warehouse, keep_fraction: bool = False) -> None:
    """Load the messages that were rejected for a habit which their chat has set up since.

    Only the quarantine is read, not the raw log. The messages leave it after their facts are
    stored, so a stopped run loses none.
    """
    waiting = warehouse.read(REJECTED_MESSAGES).filter(
        col("reason") == "missing_dimension"
    )
    raw = waiting.drop("reason", "keyword")
    with screened_rows(raw, warehouse.read(HABITS), keep_fraction) as screened:
        decided = materialize(screened.filter(col("habit_id").isNotNull()), "retried")
    fact_months, arrival_months = decided.agg(
        collect_set(HABITS_LOGS.period()), collect_set(REJECTED_MESSAGES.period())
    ).first()
    upsert_entries(warehouse, filter_accepted(decided), fact_months)

    stored = warehouse.read(REJECTED_MESSAGES, arrival_months)
    others = stored.join(decided, "raw_event_id", "left_anti")
    bad_values = REJECTED_MESSAGES.conform(rejected(decided))
    warehouse.replace(REJECTED_MESSAGES, others.unionByName(bad_values), arrival_months)


def rebuild_facts(
    warehouse: Warehouse, publish: bool = False, keep_fraction: bool = False
) -> None:
    """Reprocess the whole raw log into `rebuilt_logs`, where each fact names its message.

    The stored facts may hold imports and corrections that no message explains, so they are
    replaced by the rebuilt ones only on request.
    """
    with _screen_raw_log(warehouse, keep_fraction) as screened:
        warehouse.replace(REJECTED_MESSAGES, rejected(screened))
        warehouse.replace(
            REBUILT_LOGS, entries.build_facts_with_lineage(filter_accepted(screened))
        )
    if publish:
        warehouse.replace(HABITS_LOGS, warehouse.read(REBUILT_LOGS))


def get_failed_run_ids(job_runs: DataFrame) -> list[str]:
    """The ids of the failed runs. The scheduler's log grows with the days, not with the chats."""
    failed = job_runs.filter(col("state") == "failed")
    return [run.run_id for run in failed.select("run_id").collect()]


def rerun_runs(
    warehouse: Warehouse, run_ids: Collection[str], keep_fraction: bool = False
) -> DataFrame:
    """Repair the facts that the raw rows of some runs touch.

    Each such fact is set from the day's last entry of *any* run, so an old run never undoes a
    newer message. Only the messages of the chats in these runs are parsed, however late they came.
    Returns the facts with their `old_value`, `new_value` and `action`.
    """
    is_selected = col("run_id").isin(list(run_ids))
    selected = warehouse.read(RAW_EVENTS).filter(is_selected)
    chats = materialize(selected.select("chat_id").distinct(), "rerun-chats")
    raw = warehouse.read_for_parsing(RAW_EVENTS)
    theirs = raw.join(broadcast_if_small(chats), "chat_id", "left_semi")
    latest = entries.build_daily_facts(
        entries.read_messages(raw.limit(0) if chats.isEmpty() else theirs),
        warehouse.read(HABITS),
        bool_or(is_selected).alias("is_touched"),
        keep_fraction=keep_fraction,
    )
    with cached(HABITS_LOGS.conform(latest.filter("is_touched"))) as repaired:
        months = collect_periods(HABITS_LOGS, repaired)
        compared = full_outer_join_versions(
            warehouse.read(HABITS_LOGS, months), repaired, FACT_KEY
        )
        changes = compared.filter(col("new").isNotNull()).select(
            "habit_id",
            "date",
            col("old.value").alias("old_value"),
            col("new.value").alias("new_value"),
            upsert_action("value").alias("action"),
        )
        changes = materialize(changes, "repairs")
        warehouse.upsert(HABITS_LOGS, repaired, months)
    return changes


def _screen_raw_log(
    warehouse: Warehouse, keep_fraction: bool = False
) -> AbstractContextManager[DataFrame]:
    raw = warehouse.read_for_parsing(RAW_EVENTS)
    return screened_rows(raw, warehouse.read(HABITS), keep_fraction)
