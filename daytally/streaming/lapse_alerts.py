"""Alerts for chats that are inactive for more than three days."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit

from daytally.functions.dates import month_key
from daytally.operators.keyed import null_safe_semi_join, null_safe_anti_join
from daytally.operators.spans import aggregate_slot_spans, sessionize_spans
from daytally.session import cached
from daytally.sources.schema import UNDATED_PERIOD
from daytally.sources.tables import ACTIVE_SPELLS, LAPSE_ALERTS
from daytally.sources.warehouse import Warehouse, collect_periods

INACTIVITY_THRESHOLD = timedelta(hours=72)
_MIN_LAPSE_DURATION = INACTIVITY_THRESHOLD + timedelta(microseconds=1)


def update_lapse_alerts(
    warehouse: Warehouse, raw_events: DataFrame, _batch_id: int
) -> None:
    """Merge a batch of raw events into each chat's spells (activity intervals) and update alerts.

    The state is one row per spell, not per message. An event within an existing spell changes
    nothing, so replays are idempotent; a late event can shorten or retract an alert.

    An event can only affect spells whose `returned_at` is null or not before it. Earlier months
    are therefore not read, only the batch's chats are merged, and only months with a changed spell
    are rewritten. Alerts are written first, since a replay uses the stored spells to determine
    what work remains.
    """
    timestamped = raw_events.dropna(subset="received_at")
    with cached(
        aggregate_slot_spans(timestamped, "received_at", _MIN_LAPSE_DURATION)
    ) as spans:
        first_month = spans.agg(month_key(F.min("started_at"))).first()[0]
        if first_month is None:
            return
        candidate_periods = [
            UNDATED_PERIOD,
            *(
                period
                for period in warehouse.periods(ACTIVE_SPELLS)
                if period >= first_month
            ),
        ]
        existing = null_safe_semi_join(
            warehouse.read(ACTIVE_SPELLS, candidate_periods), spans, ["chat_id"]
        )
        with cached(merge_active_spells(existing, spans)) as merged:
            row_counts = existing.unionByName(merged).groupBy(merged.columns).count()
            if periods := collect_periods(
                ACTIVE_SPELLS, row_counts.filter(col("count") == 1)
            ):
                unaffected = null_safe_anti_join(
                    warehouse.read(ACTIVE_SPELLS, periods), spans, ["chat_id"]
                )
                spells = unaffected.unionByName(
                    merged.filter(ACTIVE_SPELLS.in_periods(periods))
                )
                warehouse.replace(LAPSE_ALERTS, detect_lapses(spells), periods)
                warehouse.replace(ACTIVE_SPELLS, spells, periods)


def merge_active_spells(spells: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Sessionize existing spells with new spans, setting `returned_at` to the next spell's start."""
    spans = spells.drop("returned_at").unionByName(new_spans)
    chat_window = Window.partitionBy("chat_id").orderBy("started_at")
    return (
        sessionize_spans(spans, _MIN_LAPSE_DURATION)
        .groupBy("chat_id", col("stretch_start").alias("started_at"))
        .agg(F.max("ended_at").alias("ended_at"))
        .withColumn("returned_at", lead("started_at").over(chat_window))
    )


def detect_lapses(spells: DataFrame) -> DataFrame:
    """Return an alert for each gap that exceeds the inactivity threshold.

    Open gaps are measured up to the latest arrival time across all chats.
    """
    latest_arrival = spells.select(F.max("ended_at")).scalar()
    gaps = spells.select(
        "chat_id",
        col("ended_at").alias("last_seen_at"),
        (col("ended_at") + lit(INACTIVITY_THRESHOLD)).alias("alert_at"),
        "returned_at",
    )
    return gaps.filter(coalesce("returned_at", latest_arrival) > col("alert_at"))
