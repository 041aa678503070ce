"""Forecast nightly sleep duration for each chat."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    weekday,
)

from daytally.analytics.sleep import is_valid_sleep_duration, get_sleep_facts
from daytally.session import materialize

MAX_SLEEP_HOURS = 14
# Prior strength: the number of nights at which a habit's own and the global estimate weigh equally.
LEVEL_PRIOR_NIGHTS = 1
WEEKEND_PRIOR_NIGHTS = 8


def forecast_sleep(
    facts: DataFrame, habits: DataFrame, start: date, days: int = 15
) -> DataFrame:
    """Forecast `days` nights from `start` for each habit with sleep logged in the preceding month.

    The forecast is the habit's baseline level plus a weekend effect on Saturdays and Sundays.
    Both are shrunk toward the global estimates when the habit has few observations. Only nights
    before `start` are used for training; later ones are returned as `actual_hours`.
    """
    day, hours = col("date"), col("value")
    nights = get_sleep_facts(facts, habits).filter(
        is_valid_sleep_duration(hours, MAX_SLEEP_HOURS)
    )
    is_weekend = (weekday(day) >= 5).cast("int")
    habit_stats = materialize(
        nights.filter(day < start)
        .groupBy("habit_id")
        .agg(
            count("*").alias("nights"),
            F.sum(hours).alias("hours"),
            F.sum(is_weekend).alias("weekend_nights"),
            F.sum(hours * is_weekend).alias("weekend_hours"),
            F.max(day).alias("last_night"),
        ),
        "nights",
    )
    level, weekend_effect = _estimate_level_and_weekend_effect(habit_stats)
    forecast = least(
        greatest(level + weekend_effect * is_weekend, lit(0.0)), lit(MAX_SLEEP_HOURS)
    )

    last_day = start + timedelta(days=days - 1)
    return (
        habit_stats.filter(col("last_night") >= add_months(lit(start), -1))
        .withColumn("date", explode(sequence(lit(start), lit(last_day))))
        .join(nights.filter(day.between(start, last_day)), ["habit_id", "date"], "left")
        .select(
            "habit_id",
            day,
            hours.alias("actual_hours"),
            forecast.alias("forecast_hours"),
        )
    )


def _estimate_level_and_weekend_effect(habit_stats: DataFrame) -> tuple[Column, Column]:
    columns = ("nights", "hours", "weekend_nights", "weekend_hours")
    nights, hours, weekend_nights, weekend_hours = (
        col(name).cast("double") for name in columns
    )
    weekday_mean = try_divide(hours - weekend_hours, nights - weekend_nights)
    observed_effect = coalesce(
        try_divide(weekend_hours, weekend_nights) - weekday_mean, lit(0.0)
    )
    observed_level = coalesce(weekday_mean, try_divide(hours, nights), lit(0.0))

    global_stats = habit_stats.agg(*[F.sum(name).alias(name) for name in columns])
    global_level, global_effect = global_stats.select(
        observed_level, observed_effect
    ).first()

    effective_nights = weekend_nights * (nights - weekend_nights) / nights
    weekend_effect = _shrink_to_prior(
        global_effect, WEEKEND_PRIOR_NIGHTS, observed_effect, effective_nights
    )
    habit_level = (hours - weekend_effect * weekend_nights) / nights
    return (
        _shrink_to_prior(global_level, LEVEL_PRIOR_NIGHTS, habit_level, nights),
        weekend_effect,
    )


def _shrink_to_prior(
    prior: float, prior_weight: float, estimate: Column, weight: Column
) -> Column:
    return (estimate * weight + prior * prior_weight) / (weight + prior_weight)
