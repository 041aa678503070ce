"""Ingest the feed into the raw log.

Duplicates can arrive arbitrarily late, so each load must deduplicate against every stored key. To
avoid a full scan, finished months are *sealed*: they accept no more rows, and their keys are
indexed in the much smaller `stored_ids` table. Only unsealed months are read from the raw log.
"""

from collections.abc import Collection
from datetime import datetime, time
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from daytally.functions.dates import as_utc, format_month_key, month_start
from daytally.operators import feed
from daytally.operators.keyed import null_safe_anti_join
from daytally.operators.message_ids import to_bitmaps, with_numeric_id
from daytally.session import cached, run_concurrently
from daytally.sources.offsets import FEED_STAGE, save_offset, read_offset
from daytally.sources.tables import (
    RAW_EVENTS,
    REJECTED_RESPONSES,
    REJECTED_UPDATES,
    STORED_IDS,
)
from daytally.sources.warehouse import Warehouse


def extract_responses(
    warehouse: Warehouse, responses: DataFrame, now: datetime
) -> int | None:
    """Append new messages from saved responses to the raw log and return the next offset.

    The offset is committed last, so a retry reprocesses the same updates and skips any messages
    already stored by the interrupted attempt.
    """
    offset = read_offset(warehouse, FEED_STAGE)
    pending_df = feed.filter_from_offset(
        feed.explode_responses(responses), offset
    ).drop("text", "sent")
    with cached(pending_df):
        deliveries = feed.parse_polled_deliveries(pending_df)
        next_offset = feed.next_offset(deliveries, offset)
        run_concurrently(
            warehouse.spark,
            partial(store_deliveries, warehouse, deliveries, now, "response_id"),
            partial(quarantine_failed_responses, warehouse, pending_df),
        )
    if next_offset != offset:
        save_offset(warehouse, FEED_STAGE, next_offset)
    return next_offset


def quarantine_failed_responses(warehouse: Warehouse, checked: DataFrame) -> None:
    """Quarantine responses that failed validation, with their body and rejection reason."""
    warehouse.insert_missing(REJECTED_RESPONSES, feed.get_failed_responses(checked))


def store_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, now: datetime, *tie_break: str
) -> None:
    """Append new messages to the raw log and quarantine deliveries lacking a message or its key.

    If `now` is in or before a sealed month, the arrival time is clamped to the start of the month
    after the last sealed one.
    """
    received_at, sealed_ids = as_utc(now), None
    if sealed_months := list_sealed_months(warehouse):
        received_at = max(
            received_at, datetime.combine(month_start(sealed_months[-1], 1), time.min)
        )
        sealed_ids = warehouse.read(STORED_IDS)
    unsealed_rows = warehouse.read(RAW_EVENTS, skip=sealed_months)
    new_rows = feed.build_new_raw_rows(
        deliveries, unsealed_rows, sealed_ids, received_at, *tie_break
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.append, RAW_EVENTS, new_rows),
        partial(_quarantine_deliveries, warehouse, deliveries),
    )


def list_sealed_months(warehouse: Warehouse) -> list[str]:
    """Return the sealed months of the raw log, oldest first."""
    return warehouse.periods(STORED_IDS)


def read_unsealed_raw_rows(warehouse: Warehouse) -> DataFrame:
    """Read the raw log, excluding sealed months."""
    return warehouse.read(RAW_EVENTS, skip=list_sealed_months(warehouse))


def seal_finished_months(warehouse: Warehouse, now: datetime) -> None:
    """Seal months that ended by `now`. The fact load must already have processed all their rows."""
    current_month = format_month_key(as_utc(now))
    finished_months = {
        month for month in warehouse.periods(RAW_EVENTS) if month < current_month
    }
    write_stored_ids(
        warehouse, finished_months.difference(list_sealed_months(warehouse))
    )


def write_stored_ids(warehouse: Warehouse, months: Collection[str]) -> None:
    """Rebuild `stored_ids` for the given months from the current raw log."""
    if months:
        ids = with_numeric_id(warehouse.read(RAW_EVENTS, months))
        bitmaps = to_bitmaps(ids, RAW_EVENTS.period().alias("month_date"))
        sorted_bitmaps = bitmaps.repartitionByRange(
            *STORED_IDS.key
        ).sortWithinPartitions(*STORED_IDS.key)
        warehouse.replace(STORED_IDS, sorted_bitmaps, months)


def _quarantine_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Quarantine new rejects, deduplicating from the batch's minimum id up to skip older files."""
    update_id = col("update_id")
    min_update_id = deliveries.select(F.min("update_id")).scalar()
    existing_df = warehouse.read(REJECTED_UPDATES).filter(
        update_id.isNull() | (update_id >= min_update_id)
    )
    rejected_df = null_safe_anti_join(
        feed.get_rejected_deliveries(deliveries), existing_df, REJECTED_UPDATES.key
    )
    warehouse.append(REJECTED_UPDATES, rejected_df)
