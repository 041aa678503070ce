"""Compliance comparisons across chats.

Nearly every chat has the same four habits, so partitioning by month and name is heavily skewed.
To avoid ranking individual rows, they are pre-aggregated by ratio (under 200,000 distinct values).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    when,
)

from daytally.functions import goals
from daytally.functions.texts import KEYWORDS
from daytally.operators.keyed import salted_join

PEER_GROUP_KEY = ["month_date", "name"]
RANKING_KEY = [*PEER_GROUP_KEY, "compliance_ratio"]


def build_leaderboard(report: DataFrame, habits: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` ranks per month and standard habit; ties share a rank and are all kept."""
    standard = habits.filter(
        col("name").isin(*KEYWORDS) & goals.is_active(col("is_active"))
    )
    rated = _get_rated_habits(report.filter(col("target_value") > 0), standard)
    top_ratios = _compute_peer_rank_counts(rated, desc("compliance_ratio")).filter(
        col("before") < top
    )
    # Safe to broadcast for any number of chats: at most `top` ratios x four habits per month.
    return rated.join(broadcast(top_ratios), RANKING_KEY).select(
        *PEER_GROUP_KEY,
        "chat_id",
        "compliance_ratio",
        (col("before") + 1).cast("int").alias("rank"),
        col("peers").alias("competitors"),
    )


def compute_peer_percentiles(report: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute the percentage of peers with a lower ratio for each rated habit and month."""
    rated = _get_rated_habits(report, habits.filter(col("name").isNotNull()))
    rank_counts = _compute_peer_rank_counts(rated, asc("compliance_ratio"))
    return salted_join(rated, rank_counts, RANKING_KEY, ["habit_id"]).select(
        "month_date",
        "habit_id",
        "compliance_ratio",
        "peers",
        (col("before") * 100 / col("peers")).alias("percentile"),
    )


def compute_compliance_rollup(report: DataFrame, habits: DataFrame) -> DataFrame:
    """Aggregate compliance by month and habit group; `all` marks subtotals and the grand total."""
    name = col("name")
    ratio = col("compliance_ratio")
    return (
        report.join(habits, "habit_id")
        .withColumn("habit_group", when(name.isin(*KEYWORDS), name).otherwise("other"))
        .cube("month_date", "habit_group")
        .agg(
            count("*").alias("reports"),
            count_distinct("chat_id").alias("chats"),
            count(ratio).alias("rated"),
            count_if(ratio >= 100).alias("met"),
            goals.mean_ratio(ratio).alias("mean_ratio"),
        )
        .fillna("all", ["month_date", "habit_group"])
    )


def _get_rated_habits(report: DataFrame, habits: DataFrame) -> DataFrame:
    return report.filter(col("compliance_ratio").isNotNull()).join(habits, "habit_id")


def _compute_peer_rank_counts(rated: DataFrame, sort_order: Column) -> DataFrame:
    """Count strictly preceding rows (`before`) and group size (`peers`) per group and ratio."""
    peer_window = Window.partitionBy(*PEER_GROUP_KEY)
    cumulative_count = F.sum("count").over(peer_window.orderBy(sort_order))
    ratio_counts = rated.groupBy(*RANKING_KEY).count()
    return ratio_counts.select(
        *RANKING_KEY,
        (cumulative_count - col("count")).alias("before"),
        F.sum("count").over(peer_window).alias("peers"),
    )
