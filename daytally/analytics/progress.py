"""Monthly and yearly progress toward habit targets.

A habit has at most one fact per day and one report row per month, so window partition size
is bounded by the number of days or months.
"""

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    lag,
    lit,
    substring,
    trunc,
    when,
)

from daytally.functions import goals
from daytally.functions.columns import first_matching_label

MONTHS = range(1, 13)


def compute_month_to_date_progress(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute the month-to-date total and percentage of target for each fact."""
    mtd_window = Window.partitionBy("habit_id", trunc("date", "month")).orderBy("date")
    days = count("value").over(mtd_window)
    total = F.sum("value").over(mtd_window)
    target_pct = goals.percent_of_target(
        col("name"), col("mtd_value"), col("days_logged"), col("monthly_target")
    )
    return (
        facts.join(habits, "habit_id")
        .withColumns(
            {
                "days_logged": days.cast("int"),
                "mtd_value": total.cast(goals.AMOUNT_TYPE),
            }
        )
        .select(
            "habit_id",
            "date",
            "days_logged",
            "mtd_value",
            target_pct.alias("pct_of_target"),
        )
    )


def goal_pace(facts: DataFrame, habits: DataFrame, as_of: date) -> DataFrame:
    """Classify each active goal as reached, on pace or behind at the end of day `as_of`."""
    totals = (
        facts.filter(col("date").between(as_of.replace(day=1), as_of))
        .groupBy("habit_id")
        .agg(F.sum("value").alias("total"), count("value").alias("days"))
    )
    name, total, days, target = (
        col(c) for c in ("name", "total", "days", "monthly_target")
    )
    is_averaged = goals.is_averaged(name)
    # Keep the projection as a fraction so that rounding cannot affect the status.
    numerator = total * when(is_averaged, 1).otherwise(
        monthrange(as_of.year, as_of.month)[1]
    )
    denominator = when(is_averaged, days).otherwise(as_of.day)
    status = first_matching_label(
        {
            "no_data": total.isNull(),
            "reached": ~is_averaged & (total >= target),
            "on_pace": numerator >= denominator * target,
            "behind": lit(True),
        }
    )
    return (
        habits.filter((target > 0) & goals.is_active(col("is_active")))
        .join(totals, "habit_id", "left")
        .select(
            "habit_id",
            "chat_id",
            goals.goal_value(name, total, days).alias("so_far"),
            goals.divide_and_round(numerator, denominator).alias("projected"),
            status.alias("status"),
        )
    )


def compute_ytd_history(report: DataFrame) -> DataFrame:
    """Compute the year-to-date mean ratio and month-over-month change for each report row."""
    ratio = col("compliance_ratio")
    period = col("year") * 12 + col("month")
    window = Window.partitionBy("habit_id").orderBy("year", "month")
    ytd_window = Window.partitionBy("habit_id", "year").orderBy("month")
    change = when(
        lag(period).over(window) == period - 1, ratio - lag(ratio).over(window)
    )
    return (
        _with_year_and_month(report)
        .withColumn("ratio_change", change)
        .select(
            "month_date",
            "habit_id",
            ratio,
            F.sum(ratio).over(ytd_window).alias("ytd_ratio"),
            count(ratio).over(ytd_window).cast("int").alias("ytd_months"),
            "ratio_change",
        )
        .withColumn(
            "ytd_ratio",
            goals.divide_and_round(col("ytd_ratio"), col("ytd_months")).cast(
                goals.RATIO_TYPE
            ),
        )
    )


def pivot_report_by_month(report: DataFrame, habits: DataFrame) -> DataFrame:
    """Pivot ratios by month for each habit and year, adding months on target and the best month."""
    ratio = col("compliance_ratio")
    month = col("month")
    month_cols = {num: f"m{num:02d}" for num in MONTHS}
    pivoted = (
        _with_year_and_month(report)
        .groupBy("habit_id", "year")
        .agg(
            *[
                F.max(when(month == num, ratio)).alias(name)
                for num, name in month_cols.items()
            ],
            count_if(ratio >= 100).cast("int").alias("months_met"),
        )
    )
    ratios = array(*month_cols.values())
    best_month = (
        array_position(ratios, array_max(ratios)).cast("int").alias("best_month")
    )
    return pivoted.join(habits, "habit_id").select(
        "habit_id",
        "year",
        "chat_id",
        "name",
        *month_cols.values(),
        "months_met",
        best_month,
    )


def _with_year_and_month(report: DataFrame) -> DataFrame:
    year = substring("month_date", 1, 4)
    month = substring("month_date", 5, 2)
    return report.withColumns({"year": year.cast("int"), "month": month.cast("int")})
