"""Validate and apply manual edits to the habit dimension, and derive the target history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    lit,
    max_by,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from daytally.functions.dates import CLOSE_DELAY, month_key
from daytally.functions.goals import percent_of_target
from daytally.operators.constraints import filter_accepted, check_rows
from daytally.operators.keyed import last_per_key, merge
from daytally.operators.marts import MONTH_KEY, compute_monthly_totals
from daytally.operators.ordered import BlockedOrder
from daytally.sources.tables import HABIT_EDITS, HABITS

HABIT_NAME_KEY = ["chat_id", "name"]
SETTING_COLUMNS = ("unit", "monthly_target", "is_active")
ID_BUCKETS = 4096


def check_edits(edits: DataFrame) -> DataFrame:
    """Add a rejection `reason` to each edit, null if the edit is valid."""
    return check_rows(edits, HABIT_NAME_KEY, HABIT_EDITS.limits)


def apply_edits(habits: DataFrame, edits: DataFrame, max_habit_id: int) -> DataFrame:
    """Upsert each habit's latest valid edit; new habits get ids above `max_habit_id`.

    A surrogate key is generated for every edited habit but used only on insert. Ids are
    interleaved across hash buckets, which avoids a global sort and is deterministic across task
    retries. As with a database sequence, the ids may have gaps.
    """
    bucket = pmod(xxhash64(*HABIT_NAME_KEY), lit(ID_BUCKETS))
    row_index = (
        row_number()
        .over(Window.partitionBy(bucket).orderBy(*HABIT_NAME_KEY))
        .cast("bigint")
        - 1
    )
    latest = last_per_key(
        filter_accepted(check_edits(edits)), HABIT_NAME_KEY, "edited_at", "edit_id"
    )
    upserts = latest.withColumns(
        {
            "habit_id": row_index * ID_BUCKETS + bucket + (max_habit_id + 1),
            "is_active": coalesce("is_active", HABITS.default("is_active")),
        }
    )
    return merge(
        habits, HABITS.conform(upserts), HABIT_NAME_KEY, update=SETTING_COLUMNS
    )


def build_target_periods(edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each habit's monthly target as contiguous, versioned periods."""
    target = col("monthly_target")
    target_edits = (
        filter_accepted(check_edits(edits))
        .groupBy(*HABIT_NAME_KEY, col("edited_at").alias("valid_from"))
        .agg(max_by(target, "edit_id").cast("int").alias("monthly_target"))
    )
    order = BlockedOrder.by_time(HABIT_NAME_KEY, "valid_from")
    previous = col("before")
    is_period_start = previous.isNull() | ~previous["monthly_target"].eqNullSafe(target)
    return (
        order.with_previous(
            target_edits, "before", struct(target), keep=is_period_start
        )
        .transform(
            order.with_running_sum, "version", lit(1), valid_to=col("valid_from")
        )
        .select(
            *HABIT_NAME_KEY,
            col("version").cast("int"),
            "valid_from",
            "valid_to",
            target,
        )
    )


def compliance_at_past_targets(
    facts: DataFrame, habits: DataFrame, edits: DataFrame
) -> DataFrame:
    """Compute each month's compliance against the target in effect at that month's close.

    Edits are first deduplicated to the latest one before each close, then unioned with the
    monthly totals, so each habit's window partition has at most two rows per month.
    """
    edits_by_month = filter_accepted(check_edits(edits)).select(
        *HABIT_NAME_KEY,
        month_key(col("edited_at") - lit(CLOSE_DELAY)).alias("month_date"),
        "edited_at",
        struct("edit_id", "monthly_target").alias("edit"),
    )
    latest = last_per_key(
        edits_by_month, [*HABIT_NAME_KEY, "month_date"], "edited_at", "edit.edit_id"
    )
    habit_edits = latest.join(habits, HABIT_NAME_KEY).select(*MONTH_KEY, "edit")
    habit_window = Window.partitionBy("habit_id").orderBy("month_date")
    timeline = compute_monthly_totals(facts).unionByName(
        habit_edits, allowMissingColumns=True
    )

    edit = col("edit")
    target = when(edit.isNull(), col("monthly_target")).otherwise(
        edit["monthly_target"]
    )
    ratio = percent_of_target(col("name"), col("total"), col("days"), target)
    return (
        timeline.withColumn("edit", last(edit, ignorenulls=True).over(habit_window))
        .filter(col("days").isNotNull())
        .join(habits, "habit_id")
        .select(
            *MONTH_KEY,
            edit["edit_id"].alias("edit_id"),
            target.cast("int").alias("target_value"),
            ratio.alias("compliance_ratio"),
        )
    )
