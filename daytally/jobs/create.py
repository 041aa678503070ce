"""Bootstrap a warehouse from existing tables and import additional batches."""

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from daytally.jobs.extract import write_stored_ids, list_sealed_months
from daytally.operators.constraints import (
    filter_accepted,
    check_habit_exists,
    check_rows,
    check_unique,
    rejected,
    find_duplicate_keys,
)
from daytally.operators.keyed import null_safe_anti_join
from daytally.session import run_concurrently
from daytally.sources.schema import Table
from daytally.sources.tables import (
    HABIT_CHILD_TABLES,
    HABITS,
    IMPORT_CONFLICTS,
    LAYER_TABLES,
    RAW_EVENTS,
    IMPORT_QUARANTINES,
)
from daytally.sources.warehouse import Snapshot, Warehouse


def create_warehouse(
    warehouse: Warehouse,
    source: Snapshot,
    chat_id: int | None = None,
    load_time: datetime | None = None,
) -> None:
    """Create the raw, dimension, fact and mart tables from a source using `import_batches`.

    Single-user source tables have no chat column; `chat_id` identifies their owner.
    """
    batches = {
        table: [_with_default_chat_id(table, source.read_as_given(table), chat_id)]
        for table in LAYER_TABLES
    }
    import_batches(warehouse, batches, load_time)


def import_batches(
    warehouse: Warehouse,
    batches: Mapping[Table, Sequence[DataFrame]],
    load_time: datetime | None = None,
) -> None:
    """Import valid batch rows into the five layers, loading habits before their child tables.

    Missing columns use their declared defaults, such as a generated id or `load_time`, which
    defaults to the current time. Explicit nulls are preserved.

    Rows that violate a key, length or habit foreign key constraint are quarantined in
    `unimported_<table>` with a reason. Duplicate message ids or habit names within a chat need
    manual resolution, so both rows are imported and reported in `import_conflicts`.

    Existing keys are skipped, so a rerun neither creates duplicates nor overwrites later loads.
    Raw rows supplied without an id are matched on chat and message id instead.
    """
    load_time = load_time or datetime.now(UTC)

    def load_table(table: Table) -> None:
        for batch in batches.get(table, ()):
            _import_batch(warehouse, table, batch, load_time)

    def load_raw_log() -> None:
        load_table(RAW_EVENTS)
        if RAW_EVENTS in batches:
            write_stored_ids(warehouse, list_sealed_months(warehouse))

    def load_habits_and_children() -> None:
        load_table(HABITS)
        run_concurrently(
            warehouse.spark,
            *[partial(load_table, table) for table in HABIT_CHILD_TABLES],
        )

    run_concurrently(warehouse.spark, load_raw_log, load_habits_and_children)
    if conflicts := [
        _find_key_conflicts(table, warehouse.read(table))
        for table in batches
        if table.once_per_chat
    ]:
        warehouse.insert_missing(IMPORT_CONFLICTS, reduce(DataFrame.union, conflicts))


def _with_default_chat_id(
    table: Table, df: DataFrame, chat_id: int | None
) -> DataFrame:
    if chat_id is None or "chat_id" not in table.columns:
        return df
    source_chat_id = col("chat_id") if "chat_id" in df.columns else lit(None)
    return df.withColumn("chat_id", coalesce(source_chat_id, lit(chat_id)))


def _import_batch(
    warehouse: Warehouse, table: Table, batch: DataFrame, load_time: datetime
) -> None:
    """Validate and append a batch. Defaults are applied last to keep validation deterministic."""
    defaulted_columns = table.defaults.keys() - set(batch.columns)
    df = table.conform(batch).drop(*defaulted_columns)
    key = (
        table.key
        if defaulted_columns.isdisjoint(table.key)
        else ("chat_id", table.once_per_chat)
    )
    if table in HABIT_CHILD_TABLES:
        checked_df = check_habit_exists(
            check_rows(df, key, table.limits), warehouse.read(HABITS)
        )
    else:
        checked_df = check_rows(df, [*key, "chat_id"], table.limits)

    # Counts scan only the validated columns. A check runs on full rows only if it finds violations.
    duplicate_keys = find_duplicate_keys(df, key)
    duplicate_count, rejected_count = run_concurrently(
        warehouse.spark, duplicate_keys.count, rejected(checked_df).count
    )
    if duplicate_count:
        checked_df = check_unique(checked_df, duplicate_keys, key)
    if duplicate_count or rejected_count:
        quarantine = IMPORT_QUARANTINES[table]
        rejected_df = quarantine.conform(rejected(checked_df))
        existing_df = warehouse.read(quarantine)
        warehouse.append(
            quarantine,
            null_safe_anti_join(rejected_df, existing_df, rejected_df.columns),
        )
        df = filter_accepted(checked_df)
    new_rows = null_safe_anti_join(df, warehouse.read(table), key)
    warehouse.append(table, table.conform(new_rows, load_time))


def _find_key_conflicts(table: Table, df: DataFrame) -> DataFrame:
    return find_duplicate_keys(df, ["chat_id", table.once_per_chat]).select(
        lit(table.name).alias("table_name"),
        "chat_id",
        col(table.once_per_chat).alias("key_text"),
        "row_count",
    )
