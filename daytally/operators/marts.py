"""Aggregate daily facts into monthly progress, month-end compliance and year-to-date metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from daytally.functions import goals
from daytally.functions.columns import first_matching_label
from daytally.functions.dates import month_key, utc_literal, year_to_date_months
from daytally.operators import entries
from daytally.operators.constraints import filter_accepted
from daytally.sources.tables import HABITS_LOGS

MONTH_KEY = ["month_date", "habit_id"]
_HABIT_COLUMNS = ["habit_id", "chat_id", "name"]


def compute_monthly_totals(
    facts: DataFrame, habit_key: Sequence[str] = ("habit_id",)
) -> DataFrame:
    """Sum (`total`) and count (`days`) the non-null fact values per month and `habit_key`."""
    return facts.groupBy(month_key(col("date")).alias("month_date"), *habit_key).agg(
        F.sum("value").cast(goals.AMOUNT_TYPE).alias("total"),
        count("value").alias("days"),
    )


def build_progress_rows(facts: DataFrame, as_of: datetime) -> DataFrame:
    """Build rows for the month-to-date mart. Every habit is summed, including sleep."""
    return compute_monthly_totals(facts).select(
        *MONTH_KEY,
        col("total").alias("mtd_value"),
        utc_literal(as_of).alias("last_updated_at"),
    )


def compute_monthly_results(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute `final_value` and `ratio` per habit and month, with a `reason` for rejected rows.

    Facts are aggregated before joining habits, so the join input has one row per habit and month.
    """
    results = _with_results(compute_monthly_totals(facts).join(habits, "habit_id"))
    return results.select(
        *MONTH_KEY, "chat_id", "monthly_target", "final_value", "ratio", "reason"
    )


def build_report_rows(results: DataFrame, created_at: datetime) -> DataFrame:
    """Build rows for the report mart from the accepted monthly results."""
    return filter_accepted(results).select(
        *MONTH_KEY,
        "final_value",
        col("monthly_target").cast(goals.AMOUNT_TYPE).alias("target_value"),
        col("ratio").cast(goals.RATIO_TYPE).alias("compliance_ratio"),
        utc_literal(created_at).alias("created_at"),
    )


def find_report_amendments(
    report: DataFrame, facts: DataFrame, habits: DataFrame
) -> DataFrame:
    """Return report rows whose final value no longer matches the facts, with old and new metrics.

    The ratio uses the target stored at month close, not the current target. Rows whose new
    ratio cannot be stored have a rejection `reason`.
    """
    stored = report.select(
        *MONTH_KEY,
        col("target_value").alias("monthly_target"),
        col("final_value").alias("old_value"),
        col("compliance_ratio").alias("old_ratio"),
    )
    joined = (
        compute_monthly_totals(facts)
        .join(stored, MONTH_KEY)
        .join(habits.select(_HABIT_COLUMNS), "habit_id")
    )
    return _with_results(joined).filter(
        ~col("final_value").eqNullSafe(col("old_value"))
    )


def build_ytd_comparison(report: DataFrame, habits: DataFrame, month: str) -> DataFrame:
    """Compute `ytd_ratio` and `current_ratio` for each habit reported in the year up to `month`.

    The year-to-date mean excludes missing months. The current ratio is the maximum of the month's
    own ratio and a zero for every other reported month, so it is 0 if the month is missing.
    """
    ytd_report = report.filter(col("month_date").isin(year_to_date_months(month)))
    ratios = ytd_report.groupBy("habit_id").agg(
        *_ytd_ratio_aggregates(col("compliance_ratio"), month)
    )
    return ratios.join(habits, "habit_id").select(
        *_HABIT_COLUMNS, "ytd_ratio", "current_ratio"
    )


def build_ytd_comparison_from_messages(
    messages: DataFrame, habits: DataFrame, month: str
) -> DataFrame:
    """Compute `build_ytd_comparison` directly from messages, treating rejected ratios as null.

    The first shuffle deduplicates by day, leaving at most a year of daily rows per habit. The
    monthly totals, habit lookup and yearly aggregates all reuse the second shuffle's partitioning.
    """
    habit_key = ["chat_id", "keyword"]
    ytd_entries = entries.parse_candidate_entries(messages).filter(
        HABITS_LOGS.in_periods(year_to_date_months(month))
    )
    daily_entries = entries.get_latest_entries(
        ytd_entries, entries.DAY_KEY
    ).repartition(*habit_key)
    totals = entries.join_habits(
        compute_monthly_totals(daily_entries, habit_key),
        habits,
        "name",
        "monthly_target",
    )
    valid_ratio = when(col("reason").isNull(), col("ratio"))
    return (
        _with_results(totals)
        .groupBy(*_HABIT_COLUMNS, "keyword")
        .agg(*_ytd_ratio_aggregates(valid_ratio, month))
        .drop("keyword")
    )


def _with_results(totals: DataFrame) -> DataFrame:
    name, total, days, target = (
        col(c) for c in ("name", "total", "days", "monthly_target")
    )
    metrics = {
        "final_value": goals.goal_value(name, total, days),
        "ratio": goals.percent_of_target(name, total, days, target),
    }
    reason = first_matching_label(
        {
            "zero_target": (target == 0) & total.isNotNull(),
            "ratio_overflow": F.abs("ratio") > goals.MAX_RATIO,
        }
    )
    return totals.withColumns(metrics).withColumn("reason", reason)


def _ytd_ratio_aggregates(ratio: Column, month: str) -> list[Column]:
    current_ratio = when(col("month_date") == month, ratio).otherwise(0)
    return [
        goals.mean_ratio(ratio).alias("ytd_ratio"),
        F.max(current_ratio).cast(goals.RATIO_TYPE).alias("current_ratio"),
    ]
