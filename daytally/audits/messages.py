"""Audits for missing messages, late arrivals, corrections and time zone date shifts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    last_day,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    when,
)

from daytally.functions.dates import (
    DEFAULT_TIMEZONE,
    month_close_time,
    local_date,
    month_key,
)
from daytally.operators import entries, message_ids
from daytally.operators.ordered import IDS_PER_BLOCK_BITS, BlockedOrder

# 2012-01-01 in epoch seconds. Since then, every UTC offset has been a multiple of 15 minutes.
_QUARTER_HOUR_OFFSETS_SINCE = 1_325_376_000
_QUARTER_HOUR_SECONDS = 900


def find_message_id_gaps(raw: DataFrame) -> DataFrame:
    """Find ranges of missing ids between consecutive stored messages in each chat."""
    ids = raw.filter(col("message_id").rlike(r"\A[0-9]{1,18}\z")).select(
        "chat_id", col("message_id").try_cast("bigint").alias("id")
    )
    id_ranges = message_ids.bitmaps_to_id_ranges(message_ids.to_bitmaps(ids))
    gap_size = col("first_id") - col("previous") - 1
    order = BlockedOrder.by_id(["chat_id"], "first_id")
    return order.with_previous(
        id_ranges, "previous", col("last_id"), keep=gap_size > 0
    ).select(
        "chat_id",
        (col("previous") + 1).alias("first_missing"),
        (col("first_id") - 1).alias("last_missing"),
        gap_size.alias("missing_count"),
    )


def find_late_entries(raw: DataFrame, habits: DataFrame) -> DataFrame:
    """Count entries ingested after month close, per habit and month."""
    late_counts = (
        entries.parse_candidate_entries(entries.read_messages(raw))
        .filter(col("received_at") > month_close_time(col("date")))
        .groupBy("chat_id", "keyword", month_key(col("date")).alias("month_date"))
        .agg(
            count("*").alias("late_entries"),
            count_distinct("date").alias("late_days"),
            F.max("received_at").alias("last_received_at"),
        )
    )
    return entries.join_habits(late_counts, habits).select(
        "habit_id",
        "month_date",
        "chat_id",
        "late_entries",
        "late_days",
        "last_received_at",
    )


def find_fact_corrections(raw: DataFrame, habits: DataFrame) -> DataFrame:
    """Find days with multiple entries for a habit, with first value, final value and change count.

    Updates are aggregated in two stages, by block of adjacent ids and then by day, so no single
    task has to sort a full day of a high-volume chat.
    """
    value = col("value")
    updates = (
        entries.parse_candidate_entries(entries.read_messages(raw))
        .groupBy(*entries.DAY_KEY, "update_id", value)
        .agg(count("*").alias("entries"))
        .withColumns({"first_value": value, "final_value": value, "changes": lit(0)})
        .withColumn("block", shiftright("update_id", IDS_PER_BLOCK_BITS))
    )
    block_summaries = _merge_partial_summaries(
        updates, [*entries.DAY_KEY, "block"], "update_id"
    )
    daily_summaries = _merge_partial_summaries(
        block_summaries, entries.DAY_KEY, "block"
    )
    return entries.join_habits(
        daily_summaries.filter(col("entries") > 1), habits
    ).select("habit_id", "date", "entries", "first_value", "final_value", "changes")


def count_timezone_shifts(raw: DataFrame, chats: DataFrame) -> DataFrame:
    """Count each chat's messages whose day or month differs between its time zone and the default.

    Messages are pre-aggregated into 15-minute buckets before the time zone join, so a chat's join
    input is bounded by its time range regardless of message volume.
    """
    sent = col("sent")
    chat_zone = col("time_zone")
    bucket = when(
        sent >= _QUARTER_HOUR_OFFSETS_SINCE, sent - sent % _QUARTER_HOUR_SECONDS
    ).otherwise(sent)
    bucket_counts = (
        entries.read_messages(raw)
        .filter(sent.isNotNull())
        .groupBy("chat_id", bucket.alias("sent"))
        .count()
    )
    zones = chats.filter(
        _is_region_timezone(chats.sparkSession, "time_zone")
        & (chat_zone != DEFAULT_TIMEZONE)
    )
    default_date = col("home_day")
    chat_date = col("own_day")

    def count_messages(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        bucket_counts.join(zones, "chat_id", "left")
        .withColumns(
            {"home_day": local_date(sent), "own_day": local_date(sent, chat_zone)}
        )
        .groupBy("chat_id", coalesce(chat_zone, lit(DEFAULT_TIMEZONE)).alias("zone"))
        .agg(
            F.sum("count").alias("messages"),
            count_messages(chat_date != default_date).alias("other_day"),
            count_messages(last_day(chat_date) != last_day(default_date)).alias(
                "other_month"
            ),
        )
    )


def _merge_partial_summaries(
    partials: DataFrame, key_cols: list[str], order_col: str
) -> DataFrame:
    """Merge partial summaries by `key_cols`, including value changes at their boundaries."""
    window = Window.partitionBy(*key_cols).orderBy(order_col)
    has_changed = col("first_value") != lag("final_value").over(window)
    return (
        partials.withColumns(
            {"differs": has_changed, "place": row_number().over(window)}
        )
        .groupBy(*key_cols)
        .agg(
            F.sum("entries").alias("entries"),
            min_by("first_value", "place").alias("first_value"),
            max_by("final_value", "place").alias("final_value"),
            (F.sum("changes") + count_if("differs")).alias("changes"),
        )
    )


def _is_region_timezone(spark: SparkSession, zone_col: str) -> Column:
    """Check whether a column holds an `Area/Location` id from Spark's time zone database."""
    available_ids = (
        getattr(spark._jvm, "java.time.ZoneId").getAvailableZoneIds().toString()
    )
    names = sorted(available_ids.strip("[]").split(", "))
    regions = [
        f"'{name}'" for name in names if "/" in name and not name.startswith("SystemV/")
    ]
    return expr(f"{zone_col} IN ({', '.join(regions)})")
