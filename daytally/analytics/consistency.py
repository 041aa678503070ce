"""Habit consistency metrics: streaks, logging gaps, weekday profiles and retention.

A habit has at most one fact per day, so window partition size is bounded by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    lit,
    map_from_entries,
    min_by,
    months_between,
    row_number,
    sequence,
    struct,
    trunc,
    try_element_at,
    weekday,
    when,
)

from daytally.functions import goals
from daytally.functions.columns import first_matching_label
from daytally.functions.dates import month_key
from daytally.operators.keyed import prepare_skew_lookup
from daytally.session import materialize


def compute_streaks(facts: DataFrame, habits: DataFrame, as_of: date) -> DataFrame:
    """Compute each habit's streak count and its longest and current streaks of completed days.

    Sleep counts as completed when it reaches the target; other habits when the value is above 0.
    """
    value, length = col("value"), col("length")
    is_done = when(goals.is_averaged(col("name")), value >= col("monthly_target"))
    row_num = row_number().over(Window.partitionBy("habit_id").orderBy("date"))
    streaks = (
        facts.filter(col("date") <= as_of)
        .join(habits, "habit_id")
        .filter(is_done.otherwise(value > 0))
        .withColumn("run", date_sub("date", row_num))
        .groupBy("habit_id", "run")
        .agg(
            count("*").cast("int").alias("length"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )
    return streaks.groupBy("habit_id").agg(
        count("*").cast("int").alias("streaks"),
        F.max(length).alias("longest_days"),
        min_by("first_day", struct(-length, "first_day")).alias("longest_start"),
        F.max(when(col("last_day") == as_of, length).otherwise(0)).alias(
            "current_days"
        ),
    )


def build_habit_calendar(facts: DataFrame) -> DataFrame:
    """Fill date gaps between each habit's facts, distinguishing "not done" from "not logged"."""
    next_date = lead("date").over(Window.partitionBy("habit_id").orderBy("date"))
    days_since_log = col("days_since_log")
    value = col("value")
    status = first_matching_label(
        {
            "not_logged": days_since_log > 0,
            "blank": value.isNull(),
            "done": value > 0,
            "not_done": lit(True),
        }
    )
    return (
        facts.withColumn(
            "silent_days", coalesce(datediff(next_date, "date") - 1, lit(0))
        )
        .withColumn("days_since_log", explode(sequence(lit(0), "silent_days")))
        .select(
            "habit_id",
            date_add("date", days_since_log).alias("date"),
            when(days_since_log == 0, value).alias("value"),
            status.alias("status"),
            days_since_log,
        )
    )


def find_lapsed_habits(
    facts: DataFrame,
    habits: DataFrame,
    chats: DataFrame,
    as_of: date,
    quiet_days: int = 7,
) -> DataFrame:
    """Find active habits in open chats with no facts in the last `quiet_days` days."""
    last_facts = (
        facts.filter(col("date") <= as_of)
        .groupBy("habit_id")
        .agg(F.max("date").alias("last_date"))
        .withColumn("days_silent", datediff(lit(as_of), "last_date"))
    )
    habit_recency = habits.join(last_facts, "habit_id", "left")
    is_recent = coalesce(col("days_silent") < quiet_days, lit(False))
    activity = habit_recency.groupBy("chat_id").agg(
        bool_or(is_recent).alias("chat_still_logs")
    )
    return (
        habit_recency.filter(goals.is_active(col("is_active")) & ~is_recent)
        .join(prepare_skew_lookup(_exclude_closed_chats(activity, chats)), "chat_id")
        .select(
            "habit_id", "chat_id", "name", "last_date", "days_silent", "chat_still_logs"
        )
    )


def compute_weekday_profile(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Aggregate logging and completion across chats by habit name and weekday (1 is Monday)."""
    value = col("value")
    return (
        facts.filter(value.isNotNull())
        .join(habits.filter(col("name").isNotNull()), "habit_id")
        .groupBy("name", (weekday("date") + 1).alias("weekday"))
        .agg(
            count("*").alias("facts"),
            count_distinct("chat_id").alias("chats"),
            (count_if(value > 0) / count("*")).alias("done_share"),
            (F.sum(value).cast("double") / count("*")).alias("mean_value"),
        )
    )


def retention_cohorts(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of chats grouped by their first active month."""
    cohort = col("cohort")
    month_offset = col("months_later")
    active = col("active")
    cohort_counts = materialize(
        facts.join(habits, "habit_id")
        .groupBy("chat_id")
        .agg(collect_set(trunc("date", "month")).alias("months"))
        .select(array_min("months").alias("cohort"), explode("months").alias("month"))
        .groupBy(cohort, "month")
        .count(),
        "cohorts",
    )
    latest_month = cohort_counts.select(F.max("month")).scalar()
    active_chats = coalesce(
        try_element_at(active, add_months(cohort, month_offset)), lit(0)
    )
    return (
        cohort_counts.groupBy(cohort)
        .agg(map_from_entries(collect_list(struct("month", "count"))).alias("active"))
        .withColumn("age", months_between(latest_month, cohort).cast("int"))
        .withColumn("months_later", explode(sequence(lit(0), "age")))
        .select(
            month_key(cohort).alias("cohort_month"),
            month_offset,
            active[cohort].alias("cohort_chats"),
            active_chats.alias("active_chats"),
            (active_chats / active[cohort]).alias("retention"),
        )
    )


def _exclude_closed_chats(df: DataFrame, chats: DataFrame) -> DataFrame:
    return df.join(chats.filter(col("left_at").isNotNull()), "chat_id", "left_anti")
