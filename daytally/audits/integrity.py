"""Integrity checks for foreign key, unique key and domain constraints across tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
    when,
)

from daytally.functions.columns import any_null, first_matching_label
from daytally.sources import tables as t
from daytally.sources.schema import Table
from daytally.sources.warehouse import Snapshot

# Maps each parent table to the tables that reference its key.
CHILD_TABLES = {
    t.HABITS: (t.STAGED_LOGS, *t.HABIT_CHILD_TABLES),
    t.CHATS: (t.HABITS, t.HABIT_EDITS, t.RAW_EVENTS),
}


def find_foreign_key_violations(source: Snapshot) -> DataFrame:
    """Find ids that reference a missing habit or chat, with row counts per child table."""
    return reduce(
        DataFrame.union, [_find_orphan_ids(source, parent) for parent in CHILD_TABLES]
    )


def find_key_violations(source: Snapshot) -> DataFrame:
    """Find keys that contain nulls or are duplicated in the batches pending load."""
    messages = source.read(t.BOT_UPDATES).filter(col("message").isNotNull())
    key_dfs = [
        _select_keys(t.STAGED_LOGS, source.read(t.STAGED_LOGS), "habit_id", "date"),
        _select_keys(t.HABIT_EDITS, source.read(t.HABIT_EDITS), "chat_id", "name"),
        _select_keys(t.BOT_UPDATES, messages, "chat_id", "message.message_id"),
    ]
    violation_type = first_matching_label(
        {
            "null_key": any_null(["owner_id", "key_text"]),
            "repeated": col("row_count") > 1,
        }
    )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "owner_id", "key_text")
        .agg(
            count("*").alias("row_count"),
            count_distinct("row_id").alias("distinct_records"),
        )
        .withColumn("problem", violation_type)
        .filter(col("problem").isNotNull())
        .select(
            "table_name",
            "owner_id",
            "key_text",
            "problem",
            "row_count",
            "distinct_records",
        )
    )


def find_domain_violations(source: Snapshot) -> DataFrame:
    """Find range and length violations in staged rows, with the observed value or length."""
    violation_dfs = [
        source.read(table).select(
            *_row_identifier_columns(table), inline(_check_column_limits(table))
        )
        for table in (t.STAGED_LOGS, t.HABIT_EDITS)
    ]
    return reduce(DataFrame.union, violation_dfs).distinct()


def _find_orphan_ids(source: Snapshot, parent: Table) -> DataFrame:
    """Find ids missing from `parent`, pre-aggregating so a hot key joins once per child table."""
    (key_col,) = parent.key
    child_key_dfs = [
        source.read(child).select(lit(child.name).alias("table_name"), key_col)
        for child in CHILD_TABLES[parent]
    ]
    return (
        reduce(DataFrame.union, child_key_dfs)
        .filter(col(key_col).isNotNull())
        .groupBy("table_name", key_col)
        .agg(count("*").alias("row_count"))
        .join(source.read(parent), key_col, "left_anti")
        .select(
            "table_name",
            lit(key_col).alias("column_name"),
            col(key_col).alias("missing_id"),
            "row_count",
        )
    )


def _row_identifier_columns(table: Table) -> list[Column]:
    (key_col,) = table.key
    return [lit(table.name).alias("table_name"), col(key_col).alias("row_id")]


def _select_keys(
    table: Table, df: DataFrame, owner_col: str, key_col: str
) -> DataFrame:
    key_text = col(key_col).cast("string").alias("key_text")
    return df.select(
        *_row_identifier_columns(table), col(owner_col).alias("owner_id"), key_text
    )


def _check_column_limits(table: Table) -> Column:
    violations = [
        when(
            limit.broken(),
            struct(
                lit(limit.column).alias("column_name"),
                lit(limit.rule).alias("rule"),
                limit.found().cast("bigint").alias("found"),
            ),
        )
        for limit in table.limits
    ]
    return array_compact(array(*violations))
