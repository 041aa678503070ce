"""Sessionize chat activity using an inactivity gap.

A *span* has `chat_id`, `started_at` and `ended_at`. Events are first aggregated to one span per
time slot of the gap's length, so the rows per chat in a task are bounded by the time range
rather than by message volume.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from daytally.functions.dates import epoch_seconds


def aggregate_slot_spans(
    df: DataFrame, time_col: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Build one span with `aggregates` per chat and slot. No span can contain a full `gap`."""
    slot = floor(epoch_seconds(col(time_col)) / int(gap.total_seconds()))
    return (
        df.groupBy("chat_id", slot.alias("slot"))
        .agg(
            F.min(time_col).alias("started_at"),
            F.max(time_col).alias("ended_at"),
            *aggregates
        )
        .drop("slot")
    )


def sessionize_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Add `stretch_start`, the session start shared by consecutive spans less than `gap` apart."""
    window = Window.partitionBy("chat_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = previous_end.isNull() | (
        col("started_at") >= previous_end + lit(gap)
    )
    return spans.withColumn(
        "stretch_start", when(starts_session, col("started_at"))
    ).withColumn("stretch_start", F.max("stretch_start").over(window))
