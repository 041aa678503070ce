"""Reconciliation of stored layers against their upstream sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from daytally.functions.columns import first_matching_label
from daytally.functions.goals import goal_value
from daytally.operators.entries import build_daily_facts, read_messages
from daytally.operators.keyed import full_outer_join_versions
from daytally.operators.marts import MONTH_KEY, compute_monthly_totals


def reconcile_facts_with_raw(
    raw: DataFrame, habits: DataFrame, facts: DataFrame
) -> DataFrame:
    """Find mismatches between stored facts and the latest raw log entry per habit and day."""
    join_keys = ["habit_id", "date"]
    expected = build_daily_facts(read_messages(raw), habits)
    return (
        full_outer_join_versions(
            facts.select(*join_keys, "value"),
            expected.select(*join_keys, "value"),
            join_keys,
        )
        .select(
            *join_keys,
            col("new.value").alias("raw_value"),
            col("old.value").alias("stored_value"),
            _reconciliation_status("only_raw", "only_stored", "different"),
        )
        .filter(col("status").isNotNull())
    )


def reconcile_marts_with_facts(
    facts: DataFrame, habits: DataFrame, progress: DataFrame, report: DataFrame
) -> DataFrame:
    """Find missing, orphaned or stale rows in both marts, aggregating the facts only once."""
    join_keys = ["mart", *MONTH_KEY]
    final_value = goal_value(col("name"), col("total"), col("days"))
    expected = (
        compute_monthly_totals(facts)
        .join(habits, "habit_id", "left")
        .withColumns({"monthly_progress": col("total"), "monthly_report": final_value})
        .unpivot(MONTH_KEY, ["monthly_progress", "monthly_report"], "mart", "value")
    )
    stored = _select_mart_values(progress, "monthly_progress", "mtd_value").union(
        _select_mart_values(report, "monthly_report", "final_value")
    )
    return (
        full_outer_join_versions(stored, expected, join_keys)
        .select(
            *join_keys,
            col("old.value").alias("stored_value"),
            col("new.value").alias("expected_value"),
            _reconciliation_status("missing", "orphan", "stale"),
        )
        .filter(col("status").isNotNull())
    )


def _select_mart_values(mart: DataFrame, mart_name: str, value_col: str) -> DataFrame:
    return mart.select(
        lit(mart_name).alias("mart"), *MONTH_KEY, col(value_col).alias("value")
    )


def _reconciliation_status(
    missing_label: str, orphan_label: str, mismatch_label: str
) -> Column:
    stored, expected = col("old"), col("new")
    cases = {
        missing_label: stored.isNull(),
        orphan_label: expected.isNull(),
        mismatch_label: ~stored["value"].eqNullSafe(expected["value"]),
    }
    return first_matching_label(cases).alias("status")
