"""Cluster chats into segments by their logging and completion rates."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    least,
    lit,
    try_divide,
    unix_date,
    weekday,
    when,
)

from daytally.functions.texts import BOOLEAN_HABITS
from daytally.session import cached, materialize, run_concurrently

RATE_COLUMNS = ("weekday_rate", "weekend_rate", "done_rate")
MIN_HISTORY_DAYS = 14
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 300
CENTRE_DECIMALS = 8
CHATS_PER_TASK = 100_000


def segment_chats(
    facts: DataFrame, habits: DataFrame, num_segments: int = 4
) -> DataFrame:
    """Return each eligible chat's rates and k-means `segment`, numbered by ascending weekday rate."""
    rates = materialize(compute_logging_rates(facts, habits), "rates")
    distances = [
        sum(
            (col(name) - coord) ** 2
            for name, coord in zip(RATE_COLUMNS, centre, strict=True)
        )
        for centre in _fit_centres(rates, num_segments)
    ]
    distance_array = array(*distances).cast("array<double>")
    nearest_index = array_position(distance_array, array_min(distance_array)) - 1
    return rates.withColumn("segment", nearest_index.cast("int"))


def compute_logging_rates(facts: DataFrame, habits: DataFrame) -> DataFrame:
    """Compute weekday/weekend logging rates and the completion rate for chats with enough history."""
    boolean_value = when(col("name").isin(*BOOLEAN_HABITS), col("value"))
    chat_stats = (
        facts.join(habits, "habit_id")
        .groupBy("chat_id", "date")
        .agg(
            count(boolean_value).alias("ticked"),
            count_if(boolean_value > 0).alias("done"),
        )
        .groupBy("chat_id")
        .agg(
            F.min("date").alias("start"),
            date_add(F.max("date"), 1).alias("stop"),
            count("*").alias("days"),
            count_if(weekday("date") < 5).alias("weekdays"),
            F.sum("ticked").alias("ticked"),
            F.sum("done").alias("done"),
        )
        .filter(col("days") >= MIN_HISTORY_DAYS)
    )
    span_weekdays = _count_weekdays_before(col("stop")) - _count_weekdays_before(
        col("start")
    )
    span_weekend_days = datediff("stop", "start") - span_weekdays
    return chat_stats.select(
        "chat_id",
        _safe_divide(col("weekdays"), span_weekdays).alias("weekday_rate"),
        _safe_divide(col("days") - col("weekdays"), span_weekend_days).alias(
            "weekend_rate"
        ),
        _safe_divide(col("done"), col("ticked")).alias("done_rate"),
    )


def _fit_centres(rates: DataFrame, num_segments: int) -> list[list[float]]:
    """Run k-means once per seed and return the sorted centres of the lowest-cost model.

    Initial centres are sampled by row position, so the input is partitioned and sorted
    deterministically. With at most `num_segments` distinct points, each point is a centre.
    """
    distinct_points = rates.select(*RATE_COLUMNS).distinct().take(num_segments + 1)
    if len(distinct_points) <= num_segments:
        return sorted(map(list, distinct_points))
    num_partitions = math.ceil(rates.count() / CHATS_PER_TASK)
    ordered = rates.repartition(num_partitions, "chat_id").sortWithinPartitions(
        "chat_id"
    )
    assembled = VectorAssembler(
        inputCols=list(RATE_COLUMNS), outputCol="features"
    ).transform(ordered)
    with cached(assembled.select("features")) as points:
        estimators = [
            KMeans(k=num_segments, seed=seed, maxIter=MAX_ITERATIONS) for seed in SEEDS
        ]
        models = run_concurrently(
            rates.sparkSession, *[partial(kmeans.fit, points) for kmeans in estimators]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(
        centre.round(CENTRE_DECIMALS).tolist() for centre in best_model.clusterCenters()
    )


def _count_weekdays_before(day: Column) -> Column:
    """Count the weekdays (Monday to Friday) before `day`, relative to a fixed origin."""
    monday = unix_date(day) - weekday(day)
    return floor(monday / 7) * 5 + least(weekday(day), lit(5))


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))
