"""Sessionize each chat's messages to measure how much effort habit logging takes."""

import operator
from collections.abc import Collection
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit

from daytally.functions.dates import (
    month_key,
    format_month_key,
    utc_literal,
    epoch_to_utc_timestamp,
)
from daytally.functions.texts import is_marked_done
from daytally.operators.feed import parse_landed_messages
from daytally.operators.spans import aggregate_slot_spans, sessionize_spans
from daytally.session import cached, run_concurrently
from daytally.sources.tables import (
    SESSION_CHANGES,
    SESSION_REJECTS,
    SESSION_UPDATES,
    SESSIONS,
)
from daytally.sources.warehouse import Warehouse, collect_periods

SESSION_GAP = timedelta(minutes=30)


def update_sessions(warehouse: Warehouse, updates: DataFrame, batch_id: int) -> None:
    """Merge a batch of landed updates into `sessions`; a late message may merge two sessions.

    To avoid double counting, the batch's changes are saved to a write-ahead log before any is
    applied. A replay reapplies the logged changes, which is idempotent. A message dated outside
    the years 1 to 9999 has no valid timestamp and is quarantined in `session_rejects`.
    """
    with cached(_parse_timestamped_messages(updates)) as messages:
        monthly_bounds = _collect_monthly_bounds(messages)
        if monthly_bounds.pop(None, None):
            out_of_range = messages.filter(col("sent_at").isNull())
            rejects = out_of_range.withColumn("reason", lit("date_out_of_range"))
            warehouse.insert_missing(SESSION_REJECTS, rejects)
        if not monthly_bounds:
            return
        min_id = min(bounds.lowest_id for bounds in monthly_bounds.values())
        seen = warehouse.read(SESSION_UPDATES, monthly_bounds).filter(
            col("update_id") >= min_id
        )
        new_messages = messages.dropna(subset="sent_at").join(
            seen, "update_id", "left_anti"
        )

        if (
            warehouse.read(SESSION_CHANGES)
            .filter(col("batch_id") == batch_id)
            .isEmpty()
        ):
            changes = compute_session_changes(
                _read_candidate_sessions(warehouse, monthly_bounds.values()),
                new_messages,
            )
            warehouse.replace(
                SESSION_CHANGES, changes.withColumn("batch_id", lit(batch_id))
            )
        run_concurrently(
            warehouse.spark,
            partial(warehouse.append, SESSION_UPDATES, new_messages),
            partial(_apply_changes, warehouse),
        )


def compute_session_changes(existing: DataFrame, messages: DataFrame) -> DataFrame:
    """Return new or extended sessions, plus the existing ones they replace, flagged `absorbed`."""
    new_spans = aggregate_slot_spans(
        messages,
        "sent_at",
        SESSION_GAP,
        count("*").alias("messages"),
        count_if("is_done").alias("done_marks"),
    )
    spans = existing.withColumn("is_new", lit(False)).unionByName(
        new_spans.withColumn("is_new", lit(True))
    )
    session_window = Window.partitionBy("chat_id", "stretch_start")
    changed = (
        sessionize_spans(spans, SESSION_GAP)
        .withColumn("changed", bool_or("is_new").over(session_window))
        .filter("changed")
    )
    merged = changed.groupBy("chat_id", "stretch_start").agg(
        F.max("ended_at"), F.sum("messages"), F.sum("done_marks"), lit(False)
    )
    absorbed = changed.filter(~col("is_new")).select(*SESSIONS.columns)
    return absorbed.withColumn("absorbed", lit(True)).union(merged)


def _parse_timestamped_messages(updates: DataFrame) -> DataFrame:
    messages = parse_landed_messages(updates).dropna(subset="sent")
    is_done = is_marked_done(col("text")).alias("is_done")
    return (
        messages.select("update_id", "chat_id", "sent", is_done)
        .distinct()
        .withColumn("sent_at", epoch_to_utc_timestamp(col("sent")))
        .withColumn("month_date", month_key(col("sent_at")))
    )


def _collect_monthly_bounds(messages: DataFrame) -> dict[str | None, Row]:
    """Collect the minimum id and time range per month, so an outlier date cannot widen them."""
    monthly_bounds = messages.groupBy("month_date").agg(
        F.min("update_id").alias("lowest_id"),
        F.min("sent_at").alias("earliest"),
        F.max("sent_at").alias("latest"),
    )
    return {bounds.month_date: bounds for bounds in monthly_bounds.collect()}


def _read_candidate_sessions(
    warehouse: Warehouse, monthly_bounds: Collection[Row]
) -> DataFrame:
    """Read sessions within `SESSION_GAP` of the bounds; sessions are partitioned by end month."""
    first_month = format_month_key(
        min(bounds.earliest for bounds in monthly_bounds) - SESSION_GAP
    )
    months = [month for month in warehouse.periods(SESSIONS) if month >= first_month]
    overlap_conditions = [
        (col("ended_at") > utc_literal(bounds.earliest - SESSION_GAP))
        & (col("started_at") < utc_literal(bounds.latest + SESSION_GAP))
        for bounds in monthly_bounds
    ]
    return warehouse.read(SESSIONS, months).filter(
        reduce(operator.or_, overlap_conditions)
    )


def _apply_changes(warehouse: Warehouse) -> None:
    changes = warehouse.read(SESSION_CHANGES)
    months = collect_periods(SESSIONS, changes)
    unchanged = warehouse.read(SESSIONS, months).join(
        changes, list(SESSIONS.key), "left_anti"
    )
    upserts = SESSIONS.conform(changes.filter(~col("absorbed")))
    warehouse.replace(SESSIONS, unchanged.unionByName(upserts), months)
