"""Job run audits: feed offsets, target months, ingestion counts and redeliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    posexplode_outer,
    when,
)
from pyspark.sql.types import LongType, StructType

from daytally.functions.dates import month_key, target_month
from daytally.functions.json_objects import with_json_object
from daytally.operators import entries, feed, message_ids

_UPDATE_ID_SCHEMA = StructType().add("update_id", LongType())
_AUDIT_COUNT_COLUMNS = ["raw_rows", "chats", "entries", "rejected", "facts_touched"]


def run_offsets(responses: DataFrame) -> DataFrame:
    """Compute each run's response, failure and update counts, and the next offset to commit.

    The unpartitioned window sees one row per run, and the run count is independent of data volume.
    """
    exploded_updates = feed.parse_responses(responses).select(
        "run_id",
        "polled_at",
        "reason",
        posexplode_outer("updates").alias("position", "payload"),
    )
    run_stats = (
        with_json_object(exploded_updates, "payload", "update", _UPDATE_ID_SCHEMA)
        .groupBy("run_id")
        .agg(
            F.min("polled_at").alias("first_poll"),
            count_if(coalesce("position", lit(0)) == 0).alias("responses"),
            count("reason").alias("failed_responses"),
            count("position").alias("updates"),
            F.max("update.update_id").alias("highest_id"),
        )
    )
    next_offset = F.max("highest_id").over(Window.orderBy("first_poll", "run_id")) + 1
    return run_stats.select(
        "run_id",
        "responses",
        "failed_responses",
        "updates",
        next_offset.alias("next_offset"),
    )


def get_run_target_months(job_runs: DataFrame) -> DataFrame:
    """Return each run's target month and whether it precedes the month the run started in."""
    month = target_month(col("job_name"), col("started_at"))
    return job_runs.select(
        "run_id",
        "job_name",
        month.alias("target_month"),
        (month < month_key(col("started_at"))).alias("looks_back"),
    )


def audit_daily_runs(
    job_runs: DataFrame, raw: DataFrame, habits: DataFrame
) -> DataFrame:
    """Count the rows each daily run stored, accepted and rejected, with zeros for empty runs."""
    is_parsed = col("date").isNotNull() & col("value").isNotNull()
    daily_counts = (
        entries.parse_messages(entries.read_messages(raw))
        .withColumns({name: when(is_parsed, col(name)) for name in ("keyword", "date")})
        .groupBy("run_id", *entries.DAY_KEY)
        .agg(count("*").alias("rows"))
    )
    is_entry = col("habit_id").isNotNull()
    run_stats = (
        entries.join_habits(daily_counts, habits, how="left")
        .groupBy("run_id")
        .agg(
            F.sum("rows").alias("raw_rows"),
            count_distinct("chat_id").alias("chats"),
            F.sum(when(is_entry, col("rows"))).alias("entries"),
            F.sum(when(~is_entry, col("rows"))).alias("rejected"),
            count("habit_id").alias("facts_touched"),
        )
    )
    return (
        job_runs.join(run_stats, "run_id", "full_outer")
        .filter(col("raw_rows").isNotNull() | (col("job_name") == "daily"))
        .select(
            "run_id",
            "state",
            *[coalesce(c, lit(0)).alias(c) for c in _AUDIT_COUNT_COLUMNS]
        )
    )


def redelivered_messages(responses: DataFrame, raw: DataFrame) -> DataFrame:
    """Find feed messages that were delivered more than once or already exist in the raw log."""
    deliveries = feed.parse_polled_deliveries(feed.explode_responses(responses))
    delivery_counts = (
        feed.filter_chat_messages(deliveries)
        .filter(col("message_id").isNotNull())
        .groupBy("chat_id", col("message_id").alias("id"))
        .agg(
            count("*").alias("deliveries"),
            count_distinct("update_id").alias("distinct_updates"),
            count_distinct("text").alias("distinct_texts"),
            F.min("update_id").alias("first_update_id"),
        )
    )
    stored_bitmaps = message_ids.to_bitmaps(message_ids.with_numeric_id(raw))
    return (
        message_ids.with_membership_flag(
            delivery_counts, "already_stored", stored_bitmaps
        )
        .filter((col("deliveries") > 1) | col("already_stored"))
        .withColumnRenamed("id", "message_id")
    )
