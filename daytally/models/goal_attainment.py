"""Predict from the first ten days of a month whether each habit will reach its target."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    dayofmonth,
    greatest,
    lag,
    last_day,
    least,
    lit,
    sqrt,
    trunc,
    when,
)

from daytally.functions.dates import month_start
from daytally.functions.goals import is_averaged
from daytally.models.logistic import fit_logistic_regression

OBSERVATION_DAYS = 10
FEATURES = (
    "margin",
    "pace",
    "recent_pace",
    "logged_share",
    "last_month",
    "has_last_month",
)


def predict_attainment(facts: DataFrame, habits: DataFrame, month: str) -> DataFrame:
    """Return the attainment `probability` and label for each sum-based goal started in `month`.

    The model is trained on earlier months and uses only the first ten days of this one.
    """
    first_day = month_start(month)
    dataset = _build_features(facts.filter(col("date") < month_start(month, 1)), habits)
    probability = fit_logistic_regression(
        dataset.filter(col("month") < first_day), FEATURES, "reached"
    )
    return dataset.filter(col("month") == first_day).select(
        "habit_id", "reached", probability.alias("probability")
    )


def _build_features(facts: DataFrame, habits: DataFrame) -> DataFrame:
    day = dayofmonth("date")
    value = col("value")
    target = col("monthly_target")
    is_observed = day <= OBSERVATION_DAYS

    def sum_if(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, value)), lit(0)).cast("double")

    monthly_totals = (
        facts.groupBy("habit_id", trunc("date", "month").alias("month"))
        .agg(
            sum_if(lit(True)).alias("total"),
            sum_if(is_observed).alias("early"),
            sum_if(is_observed & (day > OBSERVATION_DAYS // 2)).alias("recent"),
            count_if(is_observed).alias("logged"),
        )
        .join(habits.filter((target > 0) & ~is_averaged(col("name"))), "habit_id")
    )

    days_in_month = dayofmonth(last_day("month"))
    projected = col("early") * days_in_month / OBSERVATION_DAYS
    # The margin is projection minus target, in standard deviations of the remaining days' total.
    daily_rate = (F.abs("early") + 1) / (OBSERVATION_DAYS + 2)
    margin = (projected - target) / sqrt(
        daily_rate * (days_in_month - OBSERVATION_DAYS)
    )
    previous_total = lag("total").over(Window.partitionBy("habit_id").orderBy("month"))
    return monthly_totals.select(
        "habit_id",
        "month",
        (col("total") >= target).alias("reached"),
        _clamp(margin, -4, 4).alias("margin"),
        _clamp(projected / target, 0, 3).alias("pace"),
        _clamp(
            col("recent") * days_in_month / (OBSERVATION_DAYS // 2) / target, 0, 3
        ).alias("recent_pace"),
        (col("logged") / OBSERVATION_DAYS).alias("logged_share"),
        _clamp(coalesce(previous_total, projected) / target, 0, 3).alias("last_month"),
        previous_total.isNotNull().cast("double").alias("has_last_month"),
    ).filter(col("logged_share") > 0)


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
