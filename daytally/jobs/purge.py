"""Purge the data of chats that have closed their account."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    nvl2,
    regexp_extract_all,
    sha2,
    when,
)

from daytally.functions.dates import utc_literal
from daytally.operators.keyed import broadcast_if_small, lookup_join
from daytally.session import materialize, run_concurrently
from daytally.sources.schema import PERIOD_COLUMN, Table
from daytally.sources.tables import (
    CHAT_DATA_TABLES,
    HABIT_CHILD_TABLES,
    HABITS,
    UNATTRIBUTED_TEXT_COLUMNS,
)
from daytally.sources.warehouse import Warehouse

# Captures the numeric value of an `id` or `chat_id` field in JSON text.
_ID_FIELD_PATTERN = r'"(?:chat_)?id"\s*:\s*"?(-?\d+)'


class DanglingRowsError(RuntimeError):
    """Raised when deleting habits would leave orphaned fact or mart rows."""


def purge_closed_chats(
    warehouse: Warehouse, chats: DataFrame, cutoff: datetime
) -> dict[str, int]:
    """Delete the data of chats that left before `cutoff`; return deleted row counts per table.

    Habits are deleted last so that a retry can still map facts to these chats, and so that
    child rows are never orphaned.

    Rejected responses and updates that reference these chats are kept with their text redacted.
    Copies in the shared scratch directory are not deleted; the purge is complete once they expire.
    """
    closed_chats = chats.filter(col("left_at") < utc_literal(cutoff))
    chat_ids = broadcast_if_small(
        materialize(closed_chats.select("chat_id"), "closed-chats")
    )
    habits_to_purge = warehouse.read(HABITS).join(chat_ids, "chat_id", "left_semi")
    habit_ids = broadcast_if_small(
        materialize(habits_to_purge.select("habit_id"), "closed-habits")
    )

    def purge_table(table: Table) -> int:
        return _delete_rows_by_id(
            warehouse, table, chat_ids if "chat_id" in table.columns else habit_ids
        )

    tables = [
        table
        for table in CHAT_DATA_TABLES
        if table is not HABITS and warehouse.exists(table)
    ]
    counts = run_concurrently(
        warehouse.spark, *[partial(purge_table, table) for table in tables]
    )
    for table in filter(warehouse.exists, UNATTRIBUTED_TEXT_COLUMNS):
        _redact_closed_chats(warehouse, table, chat_ids)
    _require_no_child_rows(warehouse, habit_ids)
    deleted_counts = {
        table.name: count for table, count in zip(tables, counts, strict=True)
    }
    return {**deleted_counts, HABITS.name: purge_table(HABITS)}


def _delete_rows_by_id(warehouse: Warehouse, table: Table, ids: DataFrame) -> int:
    """Delete rows matching `ids`, rewriting only the affected periods, and return their count."""
    counts_by_id = (
        warehouse.read(table)
        .groupBy(table.period().alias(PERIOD_COLUMN), *ids.columns)
        .count()
    )
    matched = counts_by_id.join(ids, ids.columns, "left_semi")
    counts_by_period = dict(matched.groupBy(PERIOD_COLUMN).sum("count").collect())
    if counts_by_period:
        remaining = warehouse.read(table, counts_by_period).join(
            ids, ids.columns, "left_anti"
        )
        warehouse.replace(table, remaining, counts_by_period)
    return sum(counts_by_period.values())


def _redact_closed_chats(
    warehouse: Warehouse, table: Table, chat_ids: DataFrame
) -> None:
    """Redact text that references `chat_ids`. Uses a regex: JSON may be truncated or malformed."""
    text_column = UNATTRIBUTED_TEXT_COLUMNS[table]
    df = warehouse.read(table)
    is_unattributed = (
        col("chat_id").isNull() if "chat_id" in table.columns else lit(True)
    )
    digest = when(is_unattributed, sha2(text_column, 256)).alias("digest")
    extracted_id = explode(
        array_distinct(regexp_extract_all(text_column, lit(_ID_FIELD_PATTERN)))
    )
    referenced_ids = df.filter(is_unattributed).select(
        digest, extracted_id.alias("number")
    )
    matched = referenced_ids.join(
        chat_ids, col("number").try_cast("bigint") == col("chat_id"), "left_semi"
    )
    matched_digests = matched.select("digest", lit(True).alias("is_hit")).distinct()
    if not matched_digests.isEmpty():
        flagged = lookup_join(
            df.select("*", digest), matched_digests, ["digest"], table.key, "left"
        )
        warehouse.replace(
            table,
            flagged.withColumn(text_column, nvl2("is_hit", lit(None), text_column)),
        )


def _require_no_child_rows(warehouse: Warehouse, habit_ids: DataFrame) -> None:
    child_dfs = [
        warehouse.read(table).select("habit_id") for table in HABIT_CHILD_TABLES
    ]
    if (
        not reduce(DataFrame.union, child_dfs)
        .join(habit_ids, "habit_id", "left_semi")
        .isEmpty()
    ):
        raise DanglingRowsError(
            "rows of closed chats were written during the purge; run it again"
        )
