"""Sleep metrics: rolling averages, outliers and correlation with gym activity.

A habit has at most one fact per day, so window partition size is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    median,
    sqrt,
    try_divide,
    unix_date,
    when,
)

from daytally.functions.goals import divide_and_round
from daytally.functions.texts import SLEEP_HABIT

GYM_HABIT = "gym"
WEEK_DAYS = 7
MIN_NIGHTS = 10
OUTLIER_HOURS = 3
OUTLIER_MAD_THRESHOLD = 5


def get_sleep_facts(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Return sleep facts with non-null values, joined to their habit settings."""
    sleep_habits = habits.filter(col("name") == SLEEP_HABIT)
    return facts.filter(col("value").isNotNull()).join(sleep_habits, "habit_id")


def is_valid_sleep_duration(hours: Column, max_hours: int = 24) -> Column:
    """Check that a sleep duration is plausible; unparseable messages yield 0, so it is excluded."""
    return (hours > 0) & (hours <= max_hours)


def compute_rolling_average(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute each night's trailing seven-day mean sleep and total shortfall against the target."""
    hours = col("value")
    target = col("monthly_target")
    habit_window = Window.partitionBy("habit_id").orderBy(unix_date("date"))
    week_window = habit_window.rangeBetween(1 - WEEK_DAYS, Window.currentRow)
    nights = count("*").over(week_window)
    mean = divide_and_round(F.sum(hours).over(week_window), nights)
    shortfall = when(target.isNotNull(), greatest(target - hours, lit(0)))
    return (
        get_sleep_facts(facts, habits)
        .filter(is_valid_sleep_duration(hours))
        .select(
            "habit_id",
            "date",
            hours.alias("hours"),
            nights.cast("int").alias("nights"),
            mean.cast("decimal(5,2)").alias("mean_hours"),
            F.sum(shortfall).over(week_window).cast("decimal(14,2)").alias("shortfall"),
        )
    )


def find_outliers(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Find values far from the habit's median in both hours and median absolute deviations.

    Values are scaled to integer hundredths so their medians are exactly representable as doubles.
    """
    window = Window.partitionBy("habit_id")
    hundredths = (col("value") * 100).cast("int")
    deviation = F.abs(hundredths - col("median"))
    return (
        get_sleep_facts(facts, habits)
        .withColumns(
            {"median": median(hundredths).over(window), "n": count("*").over(window)}
        )
        .filter(col("n") >= MIN_NIGHTS)
        .withColumn("spread", median(deviation).over(window))
        .filter(
            (deviation > OUTLIER_HOURS * 100)
            & (deviation > OUTLIER_MAD_THRESHOLD * col("spread"))
        )
        .select(
            "habit_id",
            "date",
            "value",
            (col("median") / 100).alias("median_hours"),
            (col("spread") / 100).alias("spread"),
        )
    )


def correlate_sleep_with_gym(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute each chat's mean sleep on gym and non-gym days, and the sleep-gym correlation.

    The sums use integer arithmetic, so a constant series has a variance of exactly zero.
    """
    name, value, sleep, trained = (
        col(c) for c in ("name", "value", "sleep", "trained")
    )
    hundredths = when(
        (name == SLEEP_HABIT) & is_valid_sleep_duration(value),
        (value * 100).cast("bigint"),
    )
    sums = (
        facts.join(habits.filter(name.isin(SLEEP_HABIT, GYM_HABIT)), "habit_id")
        .groupBy("chat_id", "date")
        .agg(
            F.max(hundredths).alias("sleep"),
            F.max(when(name == GYM_HABIT, value > 0).cast("int")).alias("trained"),
        )
        .filter(sleep.isNotNull() & trained.isNotNull())
        .groupBy("chat_id")
        .agg(
            count("*").alias("n"),
            F.sum(sleep).alias("x"),
            F.sum(trained).alias("y"),
            F.sum(sleep * sleep).alias("xx"),
            F.sum(sleep * trained).alias("xy"),
        )
    )
    n, x, y, xx, xy = (col(c) for c in ("n", "x", "y", "xx", "xy"))
    correlation = try_divide(n * xy - x * y, sqrt(n * xx - x * x) * sqrt(y * (n - y)))
    return sums.filter(n >= MIN_NIGHTS).select(
        "chat_id",
        n.cast("int").alias("days"),
        y.cast("int").alias("trained_days"),
        try_divide(xy, y * 100).alias("sleep_when_trained"),
        try_divide(x - xy, (n - y) * 100).alias("sleep_when_not"),
        F.round(correlation, 6).alias("correlation"),
    )
