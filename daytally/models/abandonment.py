"""Predict which active chats will stop logging within the next month."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    when,
)

from daytally.models.logistic import fit_logistic_regression

# Week offsets count back from the cut-off date: week 0 ends on it and week -1 follows it.
ACTIVE_WEEKS = (0, 1)
EARLIER_WEEKS = (2, 3, 4, 5)
OUTCOME_WEEKS = (-4, -3)
FEATURES = ("last_week", "week_before", "usual_week", "fading", "days_silent", "is_new")


def predict_abandonment(facts: DataFrame, habits: DataFrame, as_of: date) -> DataFrame:
    """Return the predicted `risk` and label for each chat active in the two weeks up to `as_of`.

    A chat is labelled `abandoned` if it logs nothing in weeks three and four after the cut-off.
    The model is trained on every earlier weekly cut-off whose label was known on `as_of`.
    """
    horizon = -min(OUTCOME_WEEKS)
    day, cut_off = col("date"), col("cut_off")
    training = _build_features(facts.filter(day <= as_of), habits, as_of).filter(
        cut_off >= horizon
    )
    risk = fit_logistic_regression(training, FEATURES, "abandoned")

    first_day = as_of - timedelta(weeks=max(EARLIER_WEEKS) + 1)
    scoring_facts = facts.filter(
        day.between(first_day, as_of + timedelta(weeks=horizon))
    )
    scoring = _build_features(scoring_facts, habits, as_of).filter(cut_off == 0)
    return scoring.select("chat_id", "abandoned", risk.alias("risk"))


def _build_features(facts: DataFrame, habits: DataFrame, as_of: date) -> DataFrame:
    """Build one feature row per chat and `cut_off` (weeks before `as_of`) when it was active."""
    days_ago = datediff(lit(as_of), "date")
    weekly_activity = (
        facts.join(habits, "habit_id")
        .groupBy("chat_id", floor(days_ago / 7).alias("weeks_ago"))
        .agg(
            count("*").alias("facts"),
            count_distinct("date").alias("days"),
            F.min(pmod(days_ago, lit(7))).alias("quiet_end"),
        )
    )
    week = col("week")

    def sum_weeks(column: str, *offsets: int) -> Column:
        return F.sum(when(week.isin(*offsets), col(column)).otherwise(0))

    weeks_seen = count_if(week.isin(*EARLIER_WEEKS))
    max_weekly_facts = F.max(when(week >= 0, col("facts")))
    return (
        weekly_activity.withColumn(
            "week", explode(lit([*OUTCOME_WEEKS, *ACTIVE_WEEKS, *EARLIER_WEEKS]))
        )
        .groupBy("chat_id", (col("weeks_ago") - week).alias("cut_off"))
        .agg(
            (sum_weeks("days", *OUTCOME_WEEKS) == 0).alias("abandoned"),
            sum_weeks("days", 0).alias("last_week"),
            sum_weeks("days", 1).alias("week_before"),
            (sum_weeks("days", *EARLIER_WEEKS) / greatest(weeks_seen, lit(1))).alias(
                "usual_week"
            ),
            log((sum_weeks("facts", 0) + 1) / (max_weekly_facts + 1)).alias("fading"),
            F.min(when(week >= 0, week * 7 + col("quiet_end"))).alias("days_silent"),
            (weeks_seen == 0).cast("double").alias("is_new"),
        )
        .filter(col("last_week") + col("week_before") > 0)
    )
